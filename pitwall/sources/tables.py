"""Read landed Parquet tables by their explicit schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema.

    Columns are selected by name in schema order, so a file that carries
    extra columns still yields the declared layout, and the scan reads only
    the columns later steps keep (Parquet column pruning).
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name)).select(*schema.fieldNames())


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; None if none was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table_stream(spark: SparkSession, base: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed table as a file stream with its declared schema.

    A table lands either as one file or as a folder of files; both are read
    as a glob under ``base`` so new files arriving there are picked up.
    """
    schema = SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("basePath", base.rstrip("/"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]").select(*schema.fieldNames())
