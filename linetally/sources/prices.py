"""Parsers for house-sale lines: ``AREA,PRICE`` lines and ``AREA@PRICE`` feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.checks import require
from linetally.functions.text import (
    after_first,
    before_first,
    field,
    java_trim,
    plain_decimal,
    split_fields,
    whole_number,
)


def _carried(df: DataFrame, text: str, keep: tuple[str, ...] | None) -> list[str]:
    return [c for c in df.columns if c != text] if keep is None else list(keep)


def parse_delimited_prices(lines: DataFrame, sep: str = ",", text: str = "line",
                           keep: tuple[str, ...] | None = None) -> DataFrame:
    """``area`` = field 1 and ``price`` = field 2 (DOUBLE), both Java-trimmed.

    Lines are split at every ``sep``; later fields are ignored. NULL lines give no row;
    a line with fewer than two fields or a non-numeric price fails the job.
    """
    src = lines.where(F.col(text).isNotNull())
    parts = split_fields(text, sep, 3)
    price = plain_decimal(field(parts, 1))
    checked = require(src, price.isNotNull(), "malformed sale line", F.col(text))
    return checked.select(*_carried(src, text, keep),
                          java_trim(field(parts, 0)).alias("area"), price.alias("price"))


def parse_keyed_prices(lines: DataFrame, sep: str = "@", text: str = "line", whole: bool = True,
                       value_field_sep: str | None = None,
                       keep: tuple[str, ...] | None = None) -> DataFrame:
    """Key-value sale lines: ``area`` = text before the first ``sep``, untrimmed.

    The price is the text after the separator (only up to ``value_field_sep`` when given),
    Java-trimmed and read as a whole number (``whole=True``, BIGINT) or a decimal (DOUBLE).
    A missing or unreadable price fails the job.
    """
    src = lines.where(F.col(text).isNotNull())
    value = after_first(text, sep)
    if value_field_sep is not None:
        value = before_first(value, value_field_sep)
    price = whole_number(value) if whole else plain_decimal(value)
    checked = require(src, price.isNotNull(), "malformed sale line", F.col(text))
    return checked.select(*_carried(src, text, keep),
                          before_first(text, sep).alias("area"), price.alias("price"))


def parse_trimmed_keyed_prices(lines: DataFrame, sep: str = "@", text: str = "line",
                               keep: tuple[str, ...] | None = None) -> DataFrame:
    """Key-value sale lines with both area and price Java-trimmed, price as DOUBLE."""
    src = lines.where(F.col(text).isNotNull())
    price = plain_decimal(after_first(text, sep))
    checked = require(src, price.isNotNull(), "malformed sale line", F.col(text))
    return checked.select(*_carried(src, text, keep),
                          java_trim(before_first(text, sep)).alias("area"), price.alias("price"))


def classify_delimited_prices(lines: DataFrame, sep: str = ",", text: str = "line") -> DataFrame:
    """Every sale row with ``ok``; area and price only for good rows.

    Good: the line is non-NULL, has at least two fields and its trimmed second field is a
    number. Nothing fails; the bad rows are meant for a quarantine.
    """
    parts = split_fields(text, sep, 3)
    price = plain_decimal(field(parts, 1))
    ok = F.coalesce(price.isNotNull(), F.lit(False))
    carried = [c for c in lines.columns if c != text]
    return lines.select(*carried, F.col(text),
                        F.when(ok, java_trim(field(parts, 0))).alias("area"),
                        F.when(ok, price).alias("price"),
                        ok.alias("ok"))
