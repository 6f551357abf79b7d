"""Landing of drop files and exported reports in the bronze layer.

Bronze datasets are folders written by Spark. A routed payment file is stored
as a row (file name, landing time, body) of its route's dataset, so the file
keeps its own name and byte-exact body while the folder is written in
parallel; the silver job reads the rows exactly as it reads the drop folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bozor.functions import rules
from bozor.functions.schemas import AD_REPORT
from bozor.sources.payments import latest_landing
from bozor.sources.store import check_no_overlap

ROUTE_COLUMN = "route"


def route_of(file_name: F.Column, routes: Mapping[str, str] | None = None) -> F.Column:
    """The bronze route of a file name by case-sensitive prefix, else null."""
    routes = rules.PAYMENT_ROUTES if routes is None else routes
    result: F.Column = F.lit(None).cast(T.StringType())
    for prefix, route in reversed(list(routes.items())):
        result = F.when(file_name.startswith(prefix), F.lit(route)).otherwise(result)
    return result


def routed_files(files: DataFrame, routes: Mapping[str, str] | None = None) -> DataFrame:
    """Files with a route (any extension), each name once with its latest landing."""
    tagged = files.withColumn(ROUTE_COLUMN, route_of(F.col("file_name"), routes)).filter(
        F.col(ROUTE_COLUMN).isNotNull()
    )
    return latest_landing(tagged)


def land_by_prefix(files: DataFrame, bronze_root: str, routes: Mapping[str, str] | None = None) -> dict[str, str]:
    """Store every routed file by name under ``<bronze_root>/<route>``, replacing the route; unrouted files stay out.

    Returns each route's folder. A route without files is empty, which is not an error.
    """
    routes = rules.PAYMENT_ROUTES if routes is None else routes
    folders = {route: f"{bronze_root.rstrip('/')}/{route}" for route in routes.values()}
    for path in folders.values():
        check_no_overlap(files, path)
    for route, path in folders.items():
        # Each route reads only the files that its prefixes can match.
        own = {prefix: target for prefix, target in routes.items() if target == route}
        started = reduce(or_, [F.col("file_name").startswith(prefix) for prefix in own])
        landed = routed_files(files.filter(started), routes).filter(F.col(ROUTE_COLUMN) == route)
        landed.select("file_name", "landed_at", "body").write.mode("overwrite").parquet(path)
    return folders


def read_landed_drops(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """The landed drop files of all routes: route, file_name, landed_at and body."""
    schema = "file_name string, landed_at timestamp, body string"
    landed = [
        spark.read.schema(schema).parquet(path).select(F.lit(route).alias(ROUTE_COLUMN), "file_name", "landed_at", "body")
        for route, path in folders.items()
    ]
    return reduce(DataFrame.unionByName, landed)


_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A value may hold line breaks, so one task reads a file whole; this keeps files small.
_CSV_ROWS_PER_FILE = 1_000_000


def land_csv(report: DataFrame, bronze_root: str, folder: str = "ads") -> str:
    """Write a text report as CSV with a header under ``<bronze_root>/<folder>``, replacing it.

    Values are written as they are, spaces and line breaks included: empty text
    as a quoted empty field, commas and quotes inside values quoted.
    """
    path = f"{bronze_root.rstrip('/')}/{folder}"
    check_no_overlap(report, path)
    report.write.mode("overwrite").option("maxRecordsPerFile", _CSV_ROWS_PER_FILE).options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType = AD_REPORT) -> DataFrame:
    """Read a CSV report with its header, every column as text; empty text stays empty."""
    return spark.read.options(**_CSV_OPTIONS).options(nullValue=None, multiLine=True).schema(schema).csv(path)
