"""Current version of each post from every landed copy of the dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.sources.posts import POST_FIELDS

VERSION_COLUMNS = (*POST_FIELDS, "ingested_at", "versions")


def line_digest(line: Column | str) -> Column:
    """SHA-256 of a line's text as 32 bytes: a fixed-size stand-in for comparing texts."""
    col = F.col(line) if isinstance(line, str) else line
    return F.unhex(F.sha2(col, 256))


def latest_post_rows(posts: DataFrame, *carried: str, fields: tuple[str, ...] = POST_FIELDS[1:]) -> DataFrame:
    """One row per ``post_id``: the ``fields`` of its latest landed row, and where that row came from.

    The latest row has the largest ``ingested_at``, ties going to the largest
    ``(file_name, line_no)``; it is picked by ``max_by`` on that three-field ordering (rows
    equal in it are copies of one line), which merges map-side, so even a post landed very
    many times reaches the shuffle as one row per task. ``carried`` names further columns.
    """
    order = ("ingested_at", "file_name", "line_no")
    latest = posts.groupBy("post_id").agg(F.max_by(F.struct(*fields, *order, *carried), F.struct(*order)).alias("_latest"))
    return latest.select("post_id", "_latest.*")


def count_versions(lines: DataFrame, digest: str = "line_digest") -> DataFrame:
    """``(post_id, versions)``: distinct line texts per post, told apart by their 32-byte digests."""
    return lines.select("post_id", digest).distinct().groupBy("post_id").agg(F.count(F.lit(1)).alias("versions"))


def latest_post_versions(posts: DataFrame, digest: str = "line_digest") -> DataFrame:
    """One row per ``post_id``: the fields of its latest landed row and its version count.

    ``posts`` holds the strict post fields plus ``ingested_at``, ``file_name``,
    ``line_no`` and a ``digest`` of the raw line (see :func:`line_digest`). Both parts come
    out hash-partitioned by ``post_id`` and are joined without another shuffle. Replaying
    rows already seen changes nothing, since a maximum and a distinct count are idempotent.
    """
    return latest_post_rows(posts).join(count_versions(posts, digest), "post_id").select(*VERSION_COLUMNS)
