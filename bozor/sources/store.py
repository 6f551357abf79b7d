"""The silver store: tables kept as folders of files at a path, with no catalog.

Writes replace a table's whole content. Spark's commit protocol stages task
output in a hidden ``_temporary`` folder and publishes it only at job commit,
so readers never see the files of a job that stopped part way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bozor.session import qualified_path


def _same_form(uri: str) -> str:
    """One spelling per location: ``file:///x`` and ``file:/x`` compare equal, with a trailing slash."""
    if uri.startswith("file:///"):
        uri = "file:/" + uri[len("file:///"):]
    return uri.rstrip("/") + "/"


def input_roots(df: DataFrame) -> list[str]:
    """The folders and files that the DataFrame was told to read, spelled as paths, not as encoded URIs.

    Their number depends on the query, not on how many files the tables have.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation":
            relation = leaf.relation()
            if relation.getClass().getSimpleName() == "HadoopFsRelation":
                paths = relation.location().rootPaths()
                roots += [paths.apply(k).toString() for k in range(paths.size())]
    return roots


def check_no_overlap(df: DataFrame, path: str) -> None:
    """Refuse a destination that contains, or lies inside, a path the DataFrame reads.

    Overwriting a table that the same plan reads would delete the input before
    it is read; the check runs before anything is deleted. Both sides are
    qualified, so any spelling of a location is recognised.
    """
    spark = df.sparkSession
    destination = _same_form(qualified_path(spark, path))
    for source in input_roots(df):
        src = _same_form(qualified_path(spark, source))
        if src.startswith(destination) or destination.startswith(src):
            raise ValueError(f"refusing to write {path}: the query reads {source}")


def write_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write a table to `path`, by default replacing whatever was there.

    `format` is any Spark data source name (``parquet`` by default; ``delta``
    works where its package is installed). `partition_by` enables partition
    pruning for readers that filter on those columns.
    """
    if mode in ("overwrite", "error", "errorifexists"):
        check_no_overlap(df, path)
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a stored table back by path."""
    return spark.read.format(format).load(path)


def scan_table_path(spark: SparkSession, path: str, format: str = "parquet", columns: str = "*") -> DataFrame:
    """Query a stored table by its path in SQL, with no catalog entry."""
    if "`" in path:
        raise ValueError("a table path may not contain a backtick")
    return spark.sql(f"SELECT {columns} FROM {format}.`{path}`")
