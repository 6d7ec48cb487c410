"""Line-by-line loading of potentially malformed CSV files.

All functions work on rows of ``file_name``, ``line_no`` (1-based, header first) and ``line_bytes``. These come
from a table of staged lines or directly from files via ``read_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.csv_fields import parse_value, split_fields, unquote
from sparkmart.operators.lookups import join_lookup
from sparkmart.operators.projections import with_computed_once
from sparkmart.runtime.scratch import Scratch, spill
from sparkmart.sources.layouts import Layout

STAGED_ENCODING = "ISO-8859-1"

REJECT_COLUMNS = ("file_name", "line_no", "reason", "rejected_line")

# Candidate types for inference, narrowest first, mapped to the value types each accepts. The fallback is string.
INFERRED_TYPES = {
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "timestamp": ["timestamp"],
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as numbered lines. Large files are split across tasks."""
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # Materialize the rows, because two scans of the same files may partition them differently.
    return _assign_line_numbers(spill(_with_row_ids(with_file_positions(text_df))))


def with_file_positions(text_df: DataFrame) -> DataFrame:
    """Return the rows of a ``text`` source as ``line_bytes``, with their file name and split offset.

    The source must use LF as its only line separator. A trailing CR is stripped; any other CR is preserved.
    """
    line = F.col("value").cast("binary")
    length = F.length(line) - F.endswith(line, F.lit(b"\r")).cast("int")
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.substring(line, 1, length).alias("line_bytes"),
    )


def number_batch_lines(batch_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign line numbers to a micro-batch of a ``with_file_positions`` stream, whose partitioning is fixed."""
    return _assign_line_numbers(_with_row_ids(batch_df), scratch)


def _with_row_ids(lines_df: DataFrame) -> DataFrame:
    """Add ``row_id``. One task reads a split in file order, so its IDs are consecutive and stable across retries."""
    return lines_df.withColumn("row_id", F.monotonically_increasing_id())


def _assign_line_numbers(
    lines_df: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Number the lines of each file using per-split line counts, which avoids sorting the lines."""
    split_keys = ["file_name", "split_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *split_keys, (last_line_no - F.col("last_id")).alias("offset")
    )
    line_no = F.col("row_id") + F.col("offset")
    joined_df = join_lookup(lines_df, offsets_df, split_keys, scratch=scratch)
    return joined_df.select("file_name", line_no.alias("line_no"), "line_bytes")


def parse_lines(
    lines_df: DataFrame, layout: Layout, encoding: str = STAGED_ENCODING
) -> DataFrame:
    """Parse every line after the header, without a shuffle.

    A valid line has its values in the layout's columns and a null ``reason``. A rejected line has
    its text in ``rejected_line`` and the reason ``malformed_quotes``, ``wrong_field_count`` or
    ``invalid_<column>``.
    """
    fields_df = (
        lines_df.filter(F.col("line_no") > 1)
        .select("file_name", "line_no", F.decode("line_bytes", encoding).alias("line"))
        .withColumn("fields", split_fields(F.col("line")))
    )
    text_cols = {
        f"{field.column}_text": unquote(F.get("fields", i))
        for i, field in enumerate(layout.fields)
    }
    typed_cols = {
        field.column: parse_value(F.col(f"{field.column}_text"), field.type)
        for field in layout.fields
    }

    reason = F.when(F.col("fields").isNull(), "malformed_quotes")
    reason = reason.when(F.size("fields") != len(layout.fields), "wrong_field_count")
    for name in layout.columns:
        reason = reason.when(
            F.col(f"{name}_text").isNotNull() & F.col(name).isNull(), f"invalid_{name}"
        )

    validated_df = with_computed_once(
        fields_df.withColumns(text_cols).withColumns(typed_cols), "reason", reason
    )
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return validated_df.withColumn("rejected_line", rejected_line).select(
        *layout.columns, *REJECT_COLUMNS
    )


def infer_schemas(lines_df: DataFrame, encoding: str = STAGED_ENCODING) -> DataFrame:
    """Infer the narrowest type for each column of each file, as a load without a schema would.

    Only well-formed lines with the header's field count are considered. Cells are aggregated by file, field
    count and position, and only groups containing a header cell are kept. This avoids joining lines to headers.
    """
    is_header = F.col("line_no") == 1
    cells_df = (
        lines_df.select(
            "file_name", "line_no", F.decode("line_bytes", encoding).alias("line")
        )
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            "file_name",
            "line_no",
            F.size("fields").alias("width"),
            F.posexplode_outer("fields"),
        )
        .filter(F.col("pos").isNotNull())
        .withColumn("text", unquote(F.col("col")))
    )
    text = F.col("text")
    kind = F.when(is_header, "header").when(text.isNull(), "empty")
    for dtype in INFERRED_TYPES:
        kind = kind.when(parse_value(text, dtype).isNotNull(), dtype)

    def count_cells(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("count")).otherwise(0))

    group_keys = ["file_name", "width", "pos"]
    counts_df = (
        cells_df.groupBy(
            *group_keys,
            kind.otherwise("string").alias("kind"),
            F.when(is_header, text).alias("label"),
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            (count_cells("header") > 0).alias("in_header"),
            F.max("label").alias("column_name"),
            count_cells(*INFERRED_TYPES, "string").alias("filled_count"),
            *[
                count_cells(*kinds).alias(f"{dtype}_count")
                for dtype, kinds in INFERRED_TYPES.items()
            ],
        )
    )
    inferred_type = F.when(F.col("filled_count") == 0, "string")
    for dtype in INFERRED_TYPES:
        inferred_type = inferred_type.when(
            F.col(f"{dtype}_count") == F.col("filled_count"), dtype
        )
    return counts_df.filter("in_header").select(
        "file_name",
        (F.col("pos") + 1).alias("position"),
        "column_name",
        "filled_count",
        inferred_type.otherwise("string").alias("inferred_type"),
    )
