"""Tables that a job writes and reads again, so that later steps start from files.

They lie in a folder of their own under the cluster's shared checkpoint folder.
A lost executor costs only the steps since the last such table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bozor.session import checkpoint_root


class Scratch:
    """Writes DataFrames under one new folder; ``drop`` removes a table written here, and ``clear`` all of them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/bozor-scratch/{job}-{uuid.uuid4().hex[:12]}"
        self._count = 0
        self._written: dict[int, str] = {}
        self._paths: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{self._count}-{name}"
        self._paths.add(path)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(stored)] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that nothing reads any more. Only what ``keep`` returned is touched."""
        for table in tables:
            self._delete(self._written.pop(id(table), None))

    def clear(self) -> None:
        """Delete every table written here. What was built from them must be stored by now."""
        for path in list(self._paths):
            self._delete(path)

    def _delete(self, path: str | None) -> None:
        if path in self._paths:
            self._paths.remove(path)
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
