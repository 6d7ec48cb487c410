"""Lossless reading and writing of CSV files with a header row."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from sparkmart.functions.columns import quoted
from sparkmart.operators.projections import with_utc_times
from sparkmart.runtime.files import HadoopPath
from sparkmart.sources.layouts import Layout

# Use standard CSV quoting. Spark's defaults escape with backslashes, trim spaces and drop NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain newlines, so files are not splittable on read. Cap their size instead.
MAX_ROWS_PER_FILE = 2_000_000

_OUTPUT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the dataset at ``path`` with UTF-8 CSV files. Timestamps are written in UTC with an explicit offset.

    Raises ``FileExistsError`` if the folder contains anything other than the output of a previous write.
    """
    existing_files = HadoopPath(df.sparkSession, path).names()
    if unexpected_files := [
        name for name in existing_files if not _OUTPUT_FILE_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]}, which is not part of a staged data set"
        )
    df = with_utc_times(df)

    def format_timestamp(name: str) -> Column:
        return F.concat(F.col(quoted(name)).cast("string"), F.lit("+00:00"))

    timestamps = {
        f.name: format_timestamp(f.name)
        for f in df.schema
        if isinstance(f.dataType, TimestampNTZType)
    }
    writer = df.withColumns(timestamps).write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    keep_empty_strings: bool = False,
) -> DataFrame:
    """Read CSV files, failing on a mismatched header or malformed row. The schema is inferred if not given.

    Declare timestamp columns as ``timestamp``; they are returned as ``timestamp_ntz`` in UTC. Empty fields
    are read as null, unless ``keep_empty_strings`` preserves quoted ones as empty strings. For files that
    may contain malformed lines, see ``sparkmart.sources.staged_lines``.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    if keep_empty_strings:
        # Unquoted empty fields are always null. Use a random null marker so that no other value matches it.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return with_utc_times(
        reader.csv(path, schema, encoding=encoding, inferSchema=schema is None)
    )


def write_staged(df: DataFrame, layout: Layout, staging_dir: str) -> None:
    """Overwrite a raw table's staged dataset, using the layout's labels as the header."""
    labelled_df = df.select(
        *[F.col(field.column).alias(field.label) for field in layout.fields]
    )
    write_csv(labelled_df, f"{staging_dir}/{layout.dataset}")


def read_staged(
    spark: SparkSession,
    layout: Layout,
    staging_dir: str,
    keep_empty_strings: bool = False,
) -> DataFrame:
    """Read a dataset written by ``write_staged``, using the raw table's column names and types."""
    schema = ", ".join(f"{quoted(field.label)} {field.type}" for field in layout.fields)
    staged_df = read_csv(
        spark,
        f"{staging_dir}/{layout.dataset}",
        schema,
        keep_empty_strings=keep_empty_strings,
    )
    return staged_df.toDF(*layout.columns)
