"""Column profiling statistics for choosing check thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkmart.functions.columns import quoted
from sparkmart.operators.unions import concat_frames
from sparkmart.runtime.actions import create_literal_df

# Each grouping set's rows include the columns of all sets, so wide tables are profiled in column batches.
_COLUMNS_PER_SCAN = 12


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts of rows and of missing, empty, distinct and duplicate values for every column.

    Each column is read once and aggregated in its own grouping set.
    """
    table_columns = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    frequencies = [
        _value_frequencies(table, df.select(*map(quoted, columns)))
        for table, df in tables.items()
        for columns in batched(df.columns, _COLUMNS_PER_SCAN)
    ]
    # Add a placeholder row per column, so that the columns of an empty table are reported too.
    columns_df = create_literal_df(
        frequencies[0].sparkSession,
        table_columns,
        "table_name string, column_name string",
    )
    value_count = F.col("copies")
    is_not_null = ~F.col("is_missing")
    return (
        concat_frames([*frequencies, columns_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(~is_not_null, value_count)).alias("missing_count"),
            F.sum(F.when(F.col("is_empty"), value_count)).alias("empty_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.count_if(is_not_null & (value_count > 1)).alias("duplicate_count"),
        )
        .fillna(0)
    )


def _value_frequencies(table: str, df: DataFrame) -> DataFrame:
    columns = [F.col(quoted(name)) for name in df.columns]
    string_columns = [
        F.col(quoted(field.name))
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    # In the rows of one grouping set, all other columns are null.
    column_name = F.coalesce(
        *[F.when(F.grouping(c) == 0, name) for c, name in zip(columns, df.columns)]
    )
    is_missing = F.least(F.lit(True), *[column.isNull() for column in columns])
    is_empty = F.coalesce(*[column == "" for column in string_columns], F.lit(False))
    counts = df.groupingSets([[column] for column in columns], *columns).agg(
        column_name.alias("_column_name"), F.count("*").alias("_copies")
    )
    return counts.select(
        F.lit(table), "_column_name", "_copies", is_missing, is_empty
    ).toDF("table_name", "column_name", "copies", "is_missing", "is_empty")
