"""Headed CSV files, read by a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.text import nan_to_null

# Quotes inside a text are doubled, and quoted texts may hold line breaks.
FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}


def _located(spark: SparkSession, folder: str, name: str) -> tuple[str, list[str]]:
    """Where a file is, and its header: in the folder or else in ``raw``."""
    for path in (f"{folder.rstrip('/')}/{name}", f"{folder.rstrip('/')}/raw/{name}"):
        try:
            return path, spark.read.options(**FORMAT).csv(path).columns
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"{name} is neither in {folder} nor in its subfolder raw")


def _read(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    path, header = _located(spark, folder, name)
    header = [h.strip() for h in header]
    absent = set(schema.fieldNames()) - set(header)
    if absent:
        raise ValueError(f"{path} has no column {', '.join(sorted(absent))}")
    types = {f.name: f.dataType for f in schema.fields}
    # Columns that nobody asked for keep their place under a name of their own.
    layout = T.StructType([T.StructField(h if h in types else f"_other_{i}", types.get(h, T.StringType()))
                           for i, h in enumerate(header)])
    rows = spark.read.options(**FORMAT).schema(layout).csv(path)

    def value(field: T.StructField):
        if isinstance(field.dataType, T.StringType):
            return F.nullif(F.col(field.name), F.lit("")).alias(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return nan_to_null(field.name).alias(field.name)
        return F.col(field.name)

    return rows.select(*map(value, schema.fields))


def read_csv_files(spark: SparkSession, folder: str, names: Sequence[str], schema: T.StructType) -> DataFrame:
    """The rows of all named files, in the schema's columns and types.

    Columns are found by their trimmed header name, so their order may differ
    between files.  Texts stay as they are; only an empty one is null, as is
    a number that isn't one.  A missing file or column is an error.
    """
    return reduce(DataFrame.unionByName, [_read(spark, folder, name, schema) for name in names])
