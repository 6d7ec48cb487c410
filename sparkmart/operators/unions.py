"""Unions of tables with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from sparkmart.functions.columns import ColumnOrSql, as_condition, names_except, quoted


def concat_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no frames to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the plan shallow, which matters with hundreds of DataFrames.
    middle = len(dfs) // 2
    left_df = concat_frames(dfs[:middle])
    right_df = concat_frames(dfs[middle:])
    return left_df.unionByName(right_df, allowMissingColumns=True)


def union_relations(
    relations: Mapping[str, DataFrame],
    column_override: Mapping[str, DataType | str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "source_relation",
    where: ColumnOrSql | None = None,
) -> DataFrame:
    """Union named tables using their merged schema, with columns in first-seen order.

    Each column takes the casing and type of its first occurrence, unless ``column_override`` specifies
    another type. ``include`` or ``exclude`` restricts the columns, ``where`` filters each input on its own
    columns, and the first column identifies the source unless ``source_column_name`` is ``None``. Name
    matching is case-insensitive.
    """
    fields = _select_fields(relations.values(), include, exclude)
    overrides = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        input_columns = {name.lower(): F.col(quoted(name)) for name in df.columns}
        columns = [
            input_columns.get(key, F.lit(None))
            .cast(overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in fields.items()
        ]
        lineage_columns = (
            []
            if source_column_name is None
            else [F.lit(source).alias(source_column_name)]
        )
        return df.filter(as_condition(where)).select(*lineage_columns, *columns)

    return concat_frames(align_schema(source, df) for source, df in relations.items())


def _select_fields(
    dfs: Iterable[DataFrame], include: Sequence[str], exclude: Sequence[str]
) -> dict[str, StructField]:
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    fields: dict[str, StructField] = {}
    for df in dfs:
        for field in df.schema:
            fields.setdefault(field.name.lower(), field)
    selected_names = names_except(
        fields, names_except(fields, include) if include else exclude
    )
    if not selected_names:
        raise ValueError("no column is left to stack")
    return {key: fields[key] for key in selected_names}
