"""Helpers for finding catalog tables by name pattern and unioning them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_constant, quoted
from sparkmart.operators.reshape import column_values
from sparkmart.operators.unions import union_relations
from sparkmart.sources.warehouse import Warehouse


class TableName(NamedTuple):
    catalog: str
    namespace: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(".".join(map(quoted, self)))


def find_tables(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    catalog: str | None = None,
) -> list[TableName]:
    """List persistent tables and views whose namespace and name match, skipping names that match ``exclude``.

    Patterns are case-insensitive and match the whole name: ``%`` matches any string and ``_`` one character.
    """
    catalog = catalog or spark.catalog.currentCatalog()
    namespaces = [
        row[0].strip("`")
        for row in spark.sql(f"SHOW NAMESPACES IN {quoted(catalog)}").collect()
    ]
    return [
        table
        for namespace in sorted(namespaces)
        if _matches_like_pattern(namespace, schema_pattern)
        for table in _list_matching_tables(
            spark, catalog, namespace, table_pattern, exclude
        )
    ]


def scan_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
    catalog: str | None = None,
) -> DataFrame:
    """Union the tables matched by ``find_tables``, recording ``namespace.table`` in ``source_relation``."""
    tables = find_tables(spark, schema_pattern, table_pattern, exclude, catalog)
    if not tables:
        raise LookupError(f"no table matches {schema_pattern}.{table_pattern}")
    return union_relations(
        {
            f"{table.namespace}.{table.name}".lower(): table.read(spark)
            for table in tables
        }
    )


def scan_by_prefix(
    spark: SparkSession,
    schema: str,
    prefix: str,
    exclude: str = "",
    catalog: str | None = None,
) -> DataFrame:
    """Union the tables in ``schema`` that start with ``prefix``, recording the table name in ``source_relation``."""
    candidates = find_tables(spark, schema, f"{prefix}%", exclude, catalog)
    tables = [
        table for table in candidates if table.namespace.lower() == schema.lower()
    ]
    if not tables:
        raise LookupError(f"no table in {schema} starts with {prefix}")
    return union_relations({table.name.lower(): table.read(spark) for table in tables})


def write_shards(warehouse: Warehouse, df: DataFrame, shard_name: Column) -> None:
    """Write ``df`` as one table per value of ``shard_name``, such as one per month."""
    names = [name for (name,) in df.select(shard_name).distinct().collect()]
    warehouse.replace_routed(df, shard_name, dict.fromkeys(names, df.columns))


def stored_column_values(
    spark: SparkSession,
    table: str | DataFrame | None,
    column: str,
    default: Sequence[Any] | None = None,
    **options: Any,
) -> DataFrame:
    """Return ``column_values`` for a table that may not exist yet.

    If ``table`` is ``None`` or is not in the catalog, return the ``default`` values with a null count,
    or raise ``LookupError`` if no default is given.
    """
    if isinstance(table, str) and spark.catalog.tableExists(table):
        table = spark.table(table)
    if isinstance(table, DataFrame):
        return column_values(table, column, **options)
    if default is None:
        raise LookupError(
            f"the table to take {column} from does not exist, and there are no default values"
        )
    values = F.explode(F.array(*map(as_constant, default)))
    return spark.range(1).select(
        values.alias("value"), F.lit(None).cast("bigint").alias("row_count")
    )


def _list_matching_tables(
    spark: SparkSession, catalog: str, namespace: str, pattern: str, exclude: str
) -> list[TableName]:
    table_rows = spark.sql(
        f"SHOW TABLES IN {quoted(catalog)}.{quoted(namespace)}"
    ).collect()
    names = sorted(row.tableName for row in table_rows if not row.isTemporary)
    return [
        TableName(catalog, namespace, n)
        for n in names
        if _matches_like_pattern(n, pattern) and not _matches_like_pattern(n, exclude)
    ]


def _matches_like_pattern(name: str, pattern: str) -> bool:
    regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
