"""Approximate heavy hitters: find the most frequent rows without counting every distinct row.

Each task builds a Misra-Gries sketch with a fixed number of counters, and only the sketches are shuffled. Merging
them preserves the error bound (Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.storage import materialize
from orderflow.tasks import iter_chunks, register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_PER_CHUNK = 500_000


def find_heavy_hitters(
    df: DataFrame, min_share: Fraction, max_error: Fraction
) -> DataFrame:
    """Return the distinct rows that make up at least ``min_share`` of ``df``, with ``estimate`` and ``total`` counts.

    Estimates never overcount, and undercount by at most ``max_error`` times the total. There are therefore no false
    negatives, and no row below ``min_share - max_error`` is returned. The input must not contain nulls.
    """
    keys = df.columns
    unit_counts = df.withColumn("estimate", F.lit(1).cast("bigint"))
    build_sketch = partial(
        _build_frequency_sketch, keys=keys, counters=math.ceil(1 / max_error)
    )
    sketches = unit_counts.mapInArrow(build_sketch, unit_counts.schema.toNullable())
    merged = materialize(
        sketches.groupBy(*keys).agg(F.sum("estimate").alias("estimate"))
    )
    total = merged.agg(F.sum("estimate")).first()[0] or 0
    heavy_hitters = merged.dropna().filter(
        F.col("estimate") >= math.ceil((min_share - max_error) * total)
    )
    return heavy_hitters.withColumn("total", F.lit(total).cast("bigint"))


def _build_frequency_sketch(
    batches: Iterator[pa.RecordBatch], keys: list[str], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most ``counters`` counts, plus one row with null keys that holds the sum of all decrements."""
    sketch, total_decrement = None, 0
    for chunk in iter_chunks(batches, _ROWS_PER_CHUNK):
        combined = (
            chunk
            if sketch is None
            else pa.concat_tables([sketch, chunk], promote_options="default")
        )
        grouped = combined.group_by(keys, use_threads=False).aggregate(
            [("estimate", "sum")]
        )
        counts = grouped["estimate_sum"].to_numpy()
        threshold = (
            np.partition(counts, -counters - 1)[-counters - 1]
            if len(counts) > counters
            else 0
        )
        total_decrement += int(np.minimum(counts, threshold).sum())
        sketch = (
            grouped.select(keys)
            .append_column("estimate", pa.array(counts - threshold))
            .filter(counts > threshold)
        )
    if sketch is not None:
        schema = pa.schema(field.with_nullable(True) for field in sketch.schema)
        yield from sketch.cast(schema).to_batches()
        yield pa.RecordBatch.from_pylist([{"estimate": total_decrement}], schema)
