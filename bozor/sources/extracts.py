"""Full extracts of the operational database into JSON-lines datasets, and their landing.

An extract reads each allow-listed table in parallel (file splits for a
file-based source, key ranges for JDBC) and writes one JSON-lines dataset per
table. Each write replaces the dataset through Spark's commit protocol: task
output stays hidden until the job commits, so a run that stops part way
never leaves half a table visible, and the next run replaces rather than
appends to what is there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bozor.functions import rules
from bozor.session import path_exists
from bozor.sources.jsonl import write_jsonl
from bozor.sources.store import check_no_overlap

TableReader = Callable[[str], DataFrame]


def extract_file_name(table: str, schema: str = "public") -> str:
    """Name of a table's extract, as the JSON-lines target names it."""
    return f"{schema}-{table}.jsonl"


@dataclass
class ExtractResult:
    table: str
    path: str
    rows: int


def select_tables(available: Iterable[str], allow_list: Iterable[str]) -> list[str]:
    """The allow-listed tables that exist, in allow-list order; nothing else is extracted."""
    present = set(available)
    return [table for table in allow_list if table in present]


def extract_tables(
    read: TableReader,
    available: Iterable[str],
    destination: str,
    allow_list: Iterable[str] = rules.EXTRACT_ALLOW_LIST,
    mode: str = "overwrite",
    schema_name: str = "public",
    parallel: bool = True,
) -> list[ExtractResult]:
    """Extract every allow-listed table in full to ``<destination>/<schema>-<table>.jsonl``.

    `read` returns a table as a DataFrame (see ``parquet_tables`` and
    ``bozor.sources.jdbc.jdbc_tables``). Rows are counted during the write.
    The tables' jobs are submitted together so Spark runs them side by side.
    """

    def extract(table: str) -> ExtractResult:
        observation = Observation(f"extract_{table}")
        df = read(table).observe(observation, F.count(F.lit(1)).alias("rows"))
        path = f"{destination.rstrip('/')}/{extract_file_name(table, schema_name)}"
        write_jsonl(df, path, mode)
        return ExtractResult(table, path, int(observation.get["rows"]))

    chosen = select_tables(available, allow_list)
    if not parallel or len(chosen) <= 1:
        return [extract(table) for table in chosen]
    with ThreadPoolExecutor(max_workers=len(chosen)) as pool:
        return list(pool.map(extract, chosen))


def parquet_tables(spark: SparkSession, root: str, names: Mapping[str, str]) -> TableReader:
    """A table reader over Parquet files: table name -> ``<root>/<file name>.parquet``."""
    from bozor.sources.tables import read_raw

    def read(table: str) -> DataFrame:
        return read_raw(spark, root, names[table])

    return read


@dataclass
class LandingResult:
    source_name: str
    destination: str
    lines: int


def land_by_manifest(
    spark: SparkSession,
    source_root: str,
    bronze_root: str,
    manifest: Mapping[str, str] = rules.EXTRACT_MANIFEST,
) -> list[LandingResult]:
    """Copy each listed extract's lines, unparsed, into its bronze folder.

    Every listed extract must exist; a missing one fails the job before
    anything is landed. Files not in the manifest are ignored.
    """
    missing = [name for name in manifest if not path_exists(spark, f"{source_root.rstrip('/')}/{name}")]
    if missing:
        raise FileNotFoundError(f"listed extracts are missing: {missing}")
    results = []
    for name, folder in manifest.items():
        observation = Observation(f"land_{name}")
        lines = spark.read.text(f"{source_root.rstrip('/')}/{name}").observe(
            observation, F.count(F.lit(1)).alias("lines")
        )
        destination = f"{bronze_root.rstrip('/')}/{folder}"
        check_no_overlap(lines, destination)
        lines.write.mode("overwrite").text(destination)
        results.append(LandingResult(name, folder, int(observation.get["lines"])))
    return results
