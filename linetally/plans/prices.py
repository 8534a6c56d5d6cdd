"""Jobs over house-sale lines: ``price_lines`` (``AREA,PRICE``) and ``price_feed`` (``AREA@PRICE``).

Each public function takes a session and the folder holding the landing tables and
returns its result as a DataFrame; jobs that publish output also take an ``output``
folder. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.keyed import keyed_transform
from linetally.operators.quantiles import far_from_quartiles
from linetally.operators.stats import approx_quantiles, grouped_mean, price_summary
from linetally.plans.common import lines_of, output_folder, write_job_result
from linetally.sinks.tables import read_split_table, write_split_table
from linetally.sinks.text import REPLACE, tsv_line
from linetally.sources.keyvalue import split_key_value
from linetally.sources.landing import PRICE_FEED, PRICE_LINES, read_table
from linetally.sources.prices import (
    classify_delimited_prices,
    parse_delimited_prices,
    parse_keyed_prices,
    parse_trimmed_keyed_prices,
)

# Java-style trim in DuckDB: characters U+0000 to U+0020 removed from both ends.
_JT = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

PRICE_MEAN_DELIMITED_SQL = f"""
SELECT {_JT.format(x="split_part(line, ',', 1)")} AS area,
       avg(CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE)) AS mean_price
FROM price_lines WHERE line IS NOT NULL GROUP BY 1"""

PRICE_MEAN_KEYVALUE_SQL = f"""
SELECT split_part(line, ',', 1) AS area,
       avg(CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE)) AS mean_price
FROM price_lines WHERE line IS NOT NULL GROUP BY 1"""

_FEED_PRICE = _JT.format(x="CASE WHEN strpos(line, '@') > 0 THEN substr(line, strpos(line, '@') + 1) ELSE '' END")

PRICE_TRUNCATED_MEAN_SQL = f"""
SELECT split_part(line, '@', 1) AS area,
       CAST(sum(CAST({_FEED_PRICE} AS BIGINT)) // count(*) AS DOUBLE) AS mean_price
FROM price_feed WHERE line IS NOT NULL GROUP BY 1"""

PRICE_EXACT_MEAN_FEED_SQL = f"""
SELECT split_part(line, '@', 1) AS area,
       CAST(sum(CAST({_FEED_PRICE} AS BIGINT)) AS DOUBLE) / count(*) AS mean_price
FROM price_feed WHERE line IS NOT NULL GROUP BY 1"""

PRICE_MEAN_BOTH_FEEDS_SQL = f"""
WITH sales AS (
  SELECT {_JT.format(x="split_part(line, ',', 1)")} AS area,
         CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE) AS price
  FROM price_lines WHERE line IS NOT NULL
  UNION ALL
  SELECT {_JT.format(x="split_part(line, '@', 1)")} AS area, CAST({_FEED_PRICE} AS DOUBLE) AS price
  FROM price_feed WHERE line IS NOT NULL)
SELECT area, count(*) AS n_sales, avg(price) AS mean_price FROM sales GROUP BY area"""

PRICE_AREA_SUMMARY_SQL = f"""
WITH sales AS (
  SELECT {_JT.format(x="split_part(line, ',', 1)")} AS area,
         CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE) AS price
  FROM price_lines WHERE line IS NOT NULL)
SELECT area, count(*) AS n_sales, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM sales GROUP BY area"""

SCAN_PRICE_LINES_SQL = f"""
SELECT file_name, line_no, {_JT.format(x="split_part(line, ',', 1)")} AS area,
       CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE) AS price
FROM price_lines WHERE line IS NOT NULL"""

SCAN_PRICE_FEED_KV_SQL = """
SELECT file_name, line_no, split_part(line, '@', 1) AS key,
       CASE WHEN strpos(line, '@') > 0 THEN substr(line, strpos(line, '@') + 1) ELSE '' END AS value
FROM price_feed WHERE line IS NOT NULL"""

PRICE_INGEST_QUARANTINE_SQL = f"""
WITH c AS (
  SELECT file_name, line_no, line,
         TRY_CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE) AS p,
         line IS NOT NULL AND strpos(line, ',') > 0 AS has_two
  FROM price_lines)
SELECT file_name, line_no,
       CASE WHEN coalesce(has_two AND p IS NOT NULL, false) THEN {_JT.format(x="split_part(line, ',', 1)")} END AS area,
       CASE WHEN coalesce(has_two AND p IS NOT NULL, false) THEN p END AS price,
       coalesce(has_two AND p IS NOT NULL, false) AS ok
FROM c"""

KEYED_TRANSFORM_PRICE_TOTALS_SQL = f"""
SELECT split_part(line, '@', 1) AS area, CAST(sum(CAST({_FEED_PRICE} AS BIGINT)) AS BIGINT) AS total_price
FROM price_feed WHERE line IS NOT NULL GROUP BY 1"""

KEYED_TRANSFORM_HOOK_SQL = f"""
SELECT split_part(line, '@', 1) AS area, count(*) AS n_sales,
       CAST(sum(CAST({_FEED_PRICE} AS BIGINT)) AS BIGINT) AS total_price
FROM price_feed WHERE line IS NOT NULL GROUP BY 1"""


def _mean_line():
    return tsv_line(["area"], ["mean_price"])


def price_mean_delimited_job(spark: SparkSession, tables: str, output: str | None = None,
                             mode: str = REPLACE) -> DataFrame:
    """Floating-point mean price per trimmed area of ``AREA,PRICE`` lines, written as text."""
    sales = parse_delimited_prices(lines_of(spark, tables, PRICE_LINES), keep=())
    means = grouped_mean(sales, ["area"], "price", truncate=False, mean="mean_price")
    return write_job_result(spark, means, "price_mean_delimited", output, ["area"], _mean_line(), mode)


def price_mean_keyvalue_job(spark: SparkSession, tables: str, output: str | None = None,
                            mode: str = REPLACE, sep: str = ",") -> DataFrame:
    """Mean decimal price per key before the first ``sep`` (untrimmed), written as text."""
    sales = parse_keyed_prices(lines_of(spark, tables, PRICE_LINES), sep=sep, whole=False,
                               value_field_sep=",", keep=())
    means = grouped_mean(sales, ["area"], "price", truncate=False, mean="mean_price")
    return write_job_result(spark, means, "price_mean_keyvalue", output, ["area"], _mean_line(), mode)


def price_truncated_mean_job(spark: SparkSession, tables: str, output: str | None = None,
                             mode: str = REPLACE, sep: str = "@") -> DataFrame:
    """Integer mean of whole-number feed prices per untrimmed area, truncated toward zero."""
    sales = parse_keyed_prices(lines_of(spark, tables, PRICE_FEED), sep=sep, whole=True, keep=())
    means = grouped_mean(sales, ["area"], "price", truncate=True, as_double=True, mean="mean_price")
    return write_job_result(spark, means, "price_truncated_mean", output, ["area"], _mean_line(), mode)


def price_exact_mean_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Untruncated mean per untrimmed feed area."""
    sales = parse_keyed_prices(lines_of(spark, tables, PRICE_FEED), sep="@", whole=True, keep=())
    return grouped_mean(sales, ["area"], "price", truncate=False, mean="mean_price")


def _both_feeds(spark: SparkSession, tables: str) -> DataFrame:
    lines = parse_delimited_prices(lines_of(spark, tables, PRICE_LINES), keep=())
    feed = parse_trimmed_keyed_prices(lines_of(spark, tables, PRICE_FEED), sep="@", keep=())
    return lines.unionByName(feed)


def price_mean_both_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """``(area, n_sales, mean_price)`` over both feeds, areas trimmed so they line up."""
    return grouped_mean(_both_feeds(spark, tables), ["area"], "price", truncate=False,
                        mean="mean_price", count="n_sales")


def price_area_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per trimmed area: sale count, minimum, maximum and mean price."""
    return price_summary(parse_delimited_prices(lines_of(spark, tables, PRICE_LINES), keep=()))


def scan_price_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, line_no, area, price)`` from comma sale lines; malformed lines fail."""
    return parse_delimited_prices(lines_of(spark, tables, PRICE_LINES))


def scan_price_feed_kv(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, line_no, key, value)``: feed lines split at the first ``@``."""
    return split_key_value(lines_of(spark, tables, PRICE_FEED), sep="@")


def price_ingest_quarantine(spark: SparkSession, tables: str, output: str | None = None,
                            mode: str = REPLACE) -> DataFrame:
    """Split sale rows into a typed table and a quarantine of unusable rows.

    One pass writes ``<output>/ok=true`` (the typed sales) and ``<output>/ok=false`` (the
    quarantine with the raw line, which good rows leave NULL); the written table is
    returned, one row per input row.
    """
    path = output_folder(spark, "price_ingest", output, mode)
    src = read_table(spark, tables, PRICE_LINES).select("file_name", "line_no", "line")
    classified = classify_delimited_prices(src).withColumn("line", F.when(~F.col("ok"), F.col("line")))
    write_split_table(classified, path, "ok", mode)
    return read_split_table(spark, path, classified.schema).select("file_name", "line_no", "area", "price", "ok")


def approx_price_quantiles_by_area(spark: SparkSession, tables: str) -> DataFrame:
    """``(area, p25, p50, p75)`` of comma-feed prices per trimmed area."""
    sales = parse_delimited_prices(lines_of(spark, tables, PRICE_LINES), keep=())
    return approx_quantiles(sales, ["area"], "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


# Example use of the user hook: the map step reads key and whole-number value,
# the combine and reduce steps sum values per key.
def _map_feed_line(batch: pd.DataFrame) -> pd.DataFrame:
    parts = batch["line"].str.split("@", n=1, expand=True).reindex(columns=[0, 1])
    value = parts[1].fillna("").str.strip("".join(chr(c) for c in range(0x21)))
    return pd.DataFrame({"area": parts[0], "price": value.astype("int64")})


def _sum_prices(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby("area", as_index=False, sort=False)["price"].sum()


def _total_prices(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"area": [rows["area"].iloc[0]], "total_price": [int(rows["price"].sum())]})


def keyed_transform_price_totals(spark: SparkSession, tables: str, combine: bool = True) -> DataFrame:
    """``(area, total_price)``: the user hook run with a map, a combine and a reduce function."""
    lines = lines_of(spark, tables, PRICE_FEED, ("line",))
    return keyed_transform(lines, _map_feed_line, "area string, price long", ["area"], _total_prices,
                           "area string, total_price long", combine_fn=_sum_prices if combine else None)


def _map_feed_sale(batch: pd.DataFrame) -> pd.DataFrame:
    sales = _map_feed_line(batch)
    return pd.DataFrame({"area": sales["area"], "n_sales": 1, "total_price": sales["price"]})


def _sum_sales(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby("area", as_index=False, sort=False)[["n_sales", "total_price"]].sum()


def keyed_transform_hook(spark: SparkSession, tables: str) -> DataFrame:
    """The generic hook on the ``@`` feed: per-area sale counts and totals via user functions.

    The same user function serves as combine and reduce, so a hot area reaches its
    reducer as a handful of partial sums rather than every sale.
    """
    lines = lines_of(spark, tables, PRICE_FEED, ("line",))
    schema = "area string, n_sales long, total_price long"
    return keyed_transform(lines, _map_feed_sale, schema, ["area"], _sum_sales, schema, combine_fn=_sum_sales)


PRICE_FEED_COMPARISON_SQL = f"""
WITH a AS (
  SELECT {_JT.format(x="split_part(line, ',', 1)")} AS area,
         CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE) AS price
  FROM price_lines WHERE line IS NOT NULL),
b AS (
  SELECT {_JT.format(x="split_part(line, '@', 1)")} AS area, CAST({_FEED_PRICE} AS DOUBLE) AS price
  FROM price_feed WHERE line IS NOT NULL),
sa AS (SELECT area, count(*) AS n, avg(price) AS m FROM a GROUP BY area),
sb AS (SELECT area, count(*) AS n, avg(price) AS m FROM b GROUP BY area)
SELECT coalesce(sa.area, sb.area) AS area, coalesce(sa.n, 0) AS n_lines, sa.m AS mean_lines,
       coalesce(sb.n, 0) AS n_feed, sb.m AS mean_feed
FROM sa FULL OUTER JOIN sb ON sa.area = sb.area"""


def price_feed_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Per trimmed area: sale count and mean price of each feed side by side.

    Shows whether the comma lines and the ``@`` feed agree on an area. Each feed is
    aggregated on its own (partial aggregates absorb a dominant area) and only the small
    per-area summaries are joined.
    """
    def summary(sales: DataFrame, suffix: str) -> DataFrame:
        return sales.groupBy("area").agg(F.count(F.lit(1)).alias(f"n_{suffix}"),
                                         F.avg("price").alias(f"mean_{suffix}"))
    lines = summary(parse_delimited_prices(lines_of(spark, tables, PRICE_LINES), keep=()), "lines")
    feed = summary(parse_trimmed_keyed_prices(lines_of(spark, tables, PRICE_FEED), sep="@", keep=()), "feed")
    joined = lines.join(feed, "area", "full_outer")
    return joined.select("area", F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"), "mean_lines",
                         F.coalesce(F.col("n_feed"), F.lit(0)).alias("n_feed"), "mean_feed")


PRICE_OUTLIERS_SQL = f"""
WITH sales AS (
  SELECT DISTINCT file_name, line_no, {_JT.format(x="split_part(line, ',', 1)")} AS area,
         CAST({_JT.format(x="split_part(line, ',', 2)")} AS DOUBLE) AS price
  FROM price_lines WHERE line IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY price) AS r, count(*) OVER (PARTITION BY area) AS n FROM sales),
quartiles AS (
  SELECT area, min(price) FILTER (WHERE 4 * r >= n) AS q1, min(price) FILTER (WHERE 4 * r >= 3 * n) AS q3 FROM ranked GROUP BY area),
limits AS (SELECT area, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles)
SELECT file_name, line_no, area, price, low, high FROM sales JOIN limits USING (area) WHERE price < low OR price > high"""


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Sales far out of line with their area, with the limits they break, to be checked before they distort its mean.

    A limit lies one and a half times the distance of the quartiles beyond them; lines that landed twice count once.
    """
    sales = parse_delimited_prices(lines_of(spark, tables, PRICE_LINES)).dropDuplicates(["file_name", "line_no"])
    return far_from_quartiles(sales, "area", "price", spread="line_no").select("file_name", "line_no", "area", "price", "low", "high")
