"""A generic user hook: a flat-map per row, optional pre-aggregation, then a function per key.

Users supply pandas functions. ``map_fn`` turns a batch of input rows into any number of
``map_schema`` rows; ``combine_fn`` (optional) pre-aggregates a batch of mapped rows
into fewer rows of the same schema; ``reduce_fn`` turns all rows of one key into output
rows. Spark partitions and shuffles the work; the functions only ever see one Arrow
batch or one key group.

A combine step must be associative and commutative and must keep the key columns, so it
can run any number of times at any level. With one, a hot key never reaches its reducer
as a large group: mapped rows are combined per task (flushing whenever the running
partial grows past ``flush_rows``), the partials are hash-partitioned by key and
combined again as they stream through each partition, so the reducer sees a handful
of rows per key however many tasks produced them. The combine must accept rows of many
keys at once (a pandas ``groupby`` inside it does that).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linetally.session import ship_package

PandasFn = Callable[[pd.DataFrame], pd.DataFrame]


def _combining_mapper(map_fn: PandasFn, combine_fn: PandasFn | None, flush_rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        pending_rows = 0
        for batch in batches:
            mapped = map_fn(batch)
            if combine_fn is None:
                if len(mapped):
                    yield mapped
                continue
            if len(mapped) == 0:
                continue
            pending.append(combine_fn(mapped))
            pending_rows += len(pending[-1])
            if len(pending) > 1:
                merged = combine_fn(pd.concat(pending, ignore_index=True))
                pending, pending_rows = [merged], len(merged)
            if pending_rows >= flush_rows:
                yield pending[0]
                pending, pending_rows = [], 0
        if pending:
            yield pending[0]
    return run


def keyed_transform(df: DataFrame, map_fn: PandasFn, map_schema: StructType | str, keys: list[str],
                    reduce_fn: PandasFn, out_schema: StructType | str, combine_fn: PandasFn | None = None,
                    flush_rows: int = 100_000) -> DataFrame:
    """Apply the user's map, optional combine and per-key reduce as one Spark plan."""
    ship_package(df.sparkSession)
    mapped = df.mapInPandas(_combining_mapper(map_fn, combine_fn, flush_rows), map_schema)
    if combine_fn is not None:
        # Second combine level: the per-task partials of a key meet in one partition and
        # are merged batch by batch there, one Python call per Arrow batch (not per key).
        mapped = mapped.repartition(*keys).mapInPandas(
            _combining_mapper(_unchanged, combine_fn, flush_rows), mapped.schema)
    return mapped.groupBy(*keys).applyInPandas(reduce_fn, out_schema)


def _unchanged(batch: pd.DataFrame) -> pd.DataFrame:
    return batch
