"""Lossless reads and writes of tables stored as Parquet, CSV or JSON Lines directories."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

FORMATS = ("parquet", "csv", "json")

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Quoting follows RFC 4180. An empty field is null, and a quoted empty field is the empty string.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}


def write_files(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` in parallel, overwriting existing output, and return the written rows."""
    _check_format(file_format)
    df.write.options(**_WRITE_OPTIONS[file_format]).save(
        path, file_format, mode="overwrite"
    )
    return read_files(df.sparkSession, path, df.schema, file_format)


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read files with an explicit schema. For CSV it must match the header's columns in order."""
    _check_format(file_format)
    reader = spark.read.schema(schema)
    if file_format == "csv":
        # Spark also nulls quoted fields equal to `nullValue`, so use a value absent from the data.
        reader = reader.options(
            **_CSV_DIALECT,
            multiLine="true",
            enforceSchema="false",
            nullValue=uuid.uuid4().hex,
        )
    return reader.load(path, file_format)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or []]


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {FORMATS}")
