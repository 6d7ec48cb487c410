"""Row generators: number series, date spines and row replication."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_constant, quoted
from sparkmart.functions.times import MONTHS_PER_UNIT, SECONDS_PER_UNIT, to_naive_utc
from sparkmart.runtime.session import get_shuffle_partitions

_MIN_COPIES_PER_CHUNK = 1_024


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound`` inclusive, in the column ``generated_number``."""
    if upper_bound <= 0:
        raise ValueError(f"the upper bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def date_spine(
    spark: SparkSession, datepart: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Generate one row per period from ``start`` to ``end`` (exclusive), in the column ``date_<datepart>``.

    Each offset is added directly to ``start``, so a monthly spine from October 31 gives November 30 and then
    December 31. The column holds dates if ``start`` is a date and periods are whole days, else UTC timestamps.
    """
    start_utc = to_naive_utc(start)
    end_utc = to_naive_utc(end)
    if start_utc >= end_utc:
        raise ValueError(f"there is no period from {start} to before {end}")
    if datepart in SECONDS_PER_UNIT:
        last_offset = (end_utc - start_utc) // timedelta(
            seconds=SECONDS_PER_UNIT[datepart]
        )
    elif datepart in MONTHS_PER_UNIT:
        last_offset = (
            (end_utc.year - start_utc.year) * 12 + end_utc.month - start_utc.month
        ) // MONTHS_PER_UNIT[datepart]
    else:
        raise ValueError(
            f"datepart must be one of {[*SECONDS_PER_UNIT, *MONTHS_PER_UNIT]}, not {datepart!r}"
        )
    period = F.timestamp_add(datepart, F.col("id"), as_constant(start_utc))
    has_time = isinstance(start, datetime) or datepart in ("second", "minute", "hour")
    return (
        spark.range(last_offset + 1)
        .filter(period < as_constant(end_utc))
        .select((period if has_time else period.cast("date")).alias(f"date_{datepart}"))
    )


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times. Large counts are split into chunks and distributed across tasks."""
    chunk_size = F.greatest(F.ceil(F.sqrt("_times")), F.lit(_MIN_COPIES_PER_CHUNK))
    columns = [quoted(name) for name in df.columns]
    return (
        df.withColumn("_times", repeat_count.cast("bigint"))
        .filter(F.col("_times") > 0)
        .withColumn("_from", F.explode(F.sequence(F.lit(1), "_times", chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "_from")
        .withColumn(
            "_copy",
            F.explode(
                F.sequence("_from", F.least(F.col("_from") + chunk_size - 1, "_times"))
            ),
        )
        .select(*columns)
    )
