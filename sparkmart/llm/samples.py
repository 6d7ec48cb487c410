"""Deterministic, size-limited sampling of training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.runtime.actions import materialize_as_literal

MAX_LABELS = 1_000


def lot(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def balanced_sample(
    examples: DataFrame, max_rows: int, seed: int, item: str = "text"
) -> DataFrame:
    """Return a class-balanced sample of up to ``max_rows`` distinct rows of ``label`` and the ``item`` column.

    Rare labels are included in full, and their unused quota is redistributed to the others. Rows with a null
    in either column are excluded. The result is independent of row order and partitioning.
    """
    examples = examples.filter(F.col("label").isNotNull())
    label_counts = materialize_as_literal(
        examples.groupBy("label").count().limit(MAX_LABELS + 1)
    )
    counts = sorted(row["count"] for row in label_counts.collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    quota = max(
        ((max_rows - sum(counts[:k])) / (len(counts) - k) for k in range(len(counts))),
        default=0,
    )
    keyed = examples.join(F.broadcast(label_counts), "label").withColumn(
        "place", lot(seed, item) * F.col("count")
    )
    sampled = keyed.filter(
        F.col(item).isNotNull() & (F.col("place") < quota)
    ).distinct()
    return sampled.orderBy("place", "label").limit(max_rows).select("label", item)
