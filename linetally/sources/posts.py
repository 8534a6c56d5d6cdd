"""Parsers for the Q&A post dump.

A dump line is ``ID<SEP>TYPE,PARENT,CREATED,COMMENTS,BODY``. The strict parser keeps
all six fields as text; the lenient parser reads only type and parent, trimmed. Both
are column expressions over the landed lines, so a job that needs two columns never
materialises the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.checks import require
from linetally.functions.text import after_first, before_first, java_trim

POST_FIELDS = ("post_id", "post_type", "parent_id", "created", "n_comments", "body")


def _strict_rest(text: str, sep: str) -> Column:
    """The text after the first ``sep`` without trailing commas.

    Trailing empty fields are dropped, as a Java split drops them, so a body keeps its
    inner commas but loses trailing ones. Trimming with a character set walks and copies
    the whole string, so it only runs on the few lines that end with a comma.
    """
    rest = after_first(text, sep)
    return F.when(rest.endswith(F.lit(",")), F.rtrim(rest, F.lit(","))).otherwise(rest)


def _nth_field(rest: Column, n: int) -> Column:
    """The ``n``-th (1-based) comma field of ``rest``, by prefix scans rather than a split."""
    upto = F.substring_index(rest, ",", n)
    return upto if n == 1 else F.substring_index(upto, ",", -1)


def _strict_fields(text: str, sep: str) -> dict[str, Column]:
    # Only rows with at least four fields after trailing commas go pass validation, and
    # for those the first four fields read the same with or without the trailing commas,
    # so they are cut from the raw rest with cheap prefix scans; a job that needs only
    # type and parent never copies the body. The body is the fifth part of one split
    # into at most five parts, inner commas kept.
    rest = after_first(text, sep)
    body = F.get(F.split(_strict_rest(text, sep), ",", 5), 4)
    return {
        "post_id": before_first(text, sep),
        "post_type": _nth_field(rest, 1),
        "parent_id": _nth_field(rest, 2),
        "created": _nth_field(rest, 3),
        "n_comments": _nth_field(rest, 4),
        "body": F.coalesce(body, F.lit("")),
    }


def strict_ok(text: str = "line", sep: str = "\t") -> Column:
    """True when a line has at least four comma fields after trailing commas go.

    That holds exactly when the rest, with trailing commas removed, still reaches past
    its third comma. Lengths are compared in bytes, which needs no walk over the string.
    """
    rest = _strict_rest(text, sep)
    return F.octet_length(rest) > F.octet_length(F.substring_index(rest, ",", 3))


def parse_posts_strict(lines: DataFrame, sep: str = "\t", text: str = "line",
                       keep: tuple[str, ...] | None = None) -> DataFrame:
    """Six text columns per non-NULL dump line; a line with fewer than four fields fails the job.

    ``post_id`` is the text before the first ``sep``; the rest loses trailing commas and
    splits at commas into at most five fields, the fifth (``body``) keeping inner commas
    and defaulting to ``''``. Nothing is trimmed. ``keep`` names input columns to carry
    through (default: all but the raw line).
    """
    src = lines.where(F.col(text).isNotNull())
    carried = [c for c in src.columns if c != text] if keep is None else list(keep)
    checked = require(src, strict_ok(text, sep), "malformed post line (fewer than four fields)", F.col(text))
    return checked.select(*carried, *[c.alias(name) for name, c in _strict_fields(text, sep).items()])


def parse_posts_lenient(lines: DataFrame, sep: str = "\t", text: str = "line",
                        keep: tuple[str, ...] | None = None) -> DataFrame:
    """Post id, trimmed type and trimmed parent per non-NULL dump line.

    Only the first two comma fields are read; a line with fewer than two fails the job.
    ``post_id`` stays untrimmed.
    """
    src = lines.where(F.col(text).isNotNull())
    carried = [c for c in src.columns if c != text] if keep is None else list(keep)
    rest = after_first(text, sep)
    checked = require(src, F.instr(rest, ",") > 0, "malformed post line (fewer than two fields)", F.col(text))
    return checked.select(
        *carried,
        before_first(text, sep).alias("post_id"),
        java_trim(_nth_field(rest, 1)).alias("post_type"),
        java_trim(_nth_field(rest, 2)).alias("parent_id"))


def classify_posts(lines: DataFrame, sep: str = "\t", text: str = "line") -> DataFrame:
    """Every dump row, with ``ok`` and the strict fields of good rows (NULL otherwise).

    A row is good when its line is non-NULL, has at least four fields after trailing
    commas are removed, and its created field has at least seven characters (what the
    month report needs). Nothing fails; bad rows are meant for a quarantine.
    """
    fields = _strict_fields(text, sep)
    ok = F.col(text).isNotNull() & F.coalesce(strict_ok(text, sep), F.lit(False)) \
        & F.coalesce(F.length(fields["created"]) >= 7, F.lit(False))
    carried = [c for c in lines.columns if c != text]
    return lines.select(
        *carried, F.col(text), ok.alias("ok"),
        *[F.when(ok, fields[name]).alias(name) for name in POST_FIELDS])


def parse_posts_both(lines: DataFrame, sep: str = "\t", text: str = "line") -> DataFrame:
    """Strict and lenient readings of each non-NULL dump line side by side.

    Columns: ``post_id``, strict ``post_type`` and ``parent_id``, and the trimmed
    ``lenient_type`` and ``lenient_parent``. Lines the strict parser rejects fail the job
    (a strictly valid line always has the two fields the lenient reading needs).
    """
    src = lines.where(F.col(text).isNotNull())
    checked = require(src, strict_ok(text, sep), "malformed post line (fewer than four fields)", F.col(text))
    strict = _strict_fields(text, sep)
    return checked.select(
        strict["post_id"].alias("post_id"), strict["post_type"].alias("post_type"),
        strict["parent_id"].alias("parent_id"),
        java_trim(strict["post_type"]).alias("lenient_type"), java_trim(strict["parent_id"]).alias("lenient_parent"))
