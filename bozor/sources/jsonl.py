"""JSON-lines extracts: one JSON object per line.

Writes keep null fields, exact decimals and microsecond timestamps so that a
dataset reads back unchanged with the table's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.sources.store import check_no_overlap

CORRUPT_COLUMN = "_corrupt_record"

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON object per row. `overwrite` replaces the dataset, `append` adds to it."""
    if mode not in ("overwrite", "append", "error", "errorifexists", "ignore"):
        raise ValueError(f"unknown write mode {mode!r}")
    if mode == "overwrite":
        check_no_overlap(df, path)
    df.write.mode(mode).options(**_WRITE_OPTIONS).json(path)


def scan_jsonl(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mode: str = "PERMISSIVE",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read JSON lines with a declared schema.

    In the default permissive mode a broken line becomes a row of nulls; with
    `corrupt_column` set, that column holds the line's exact text. Keys not in
    the schema are dropped and absent keys read as null. With a corrupt
    column, lines are read as text and parsed with ``from_json``, so any
    column, the corrupt one alone included, can be queried.
    """
    if not corrupt_column:
        return spark.read.option("mode", mode).schema(schema).json(path)
    full = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType(), True)])
    options = {"mode": mode, "columnNameOfCorruptRecord": corrupt_column}
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select(F.from_json("value", full, options).alias("row"))
    return parsed.select(*[F.col(f"row.{field.name}").alias(field.name) for field in full.fields])


def scan_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON lines, deriving column names and types from the data.

    Columns come out in alphabetical order; times stay text; numbers with a
    fraction become doubles.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def scan_json_documents(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read whole-file JSON documents; a top-level array gives one row per element."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows: 1-based position, column name and SQL type name."""
    rows = [(i + 1, field.name, field.dataType.simpleString()) for i, field in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
