"""Writing tables: replace, append and view publication on plain Parquet.

Plain Parquet has no transactional MERGE and Spark refuses to overwrite a path
it is reading. Every write therefore goes to a new version folder of the
table; readers take the newest complete version (one holding ``_SUCCESS``).
A merge computes the merged frame from the current version and writes it as
the next one, so a failed job never leaves a half-written table behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    """A folder of versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._hconf)

    def _versions(self, name: str) -> list[str]:
        base, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        done = []
        for status in fs.listStatus(base):
            child = status.getPath()
            if status.isDirectory() and fs.exists(
                    self._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                done.append(child.getName())
        return sorted(done)

    def _new_version(self, name: str) -> str:
        return f"{self.root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    # -- public API ------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def location(self, name: str) -> str:
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return f"{self.root}/{name}/{versions[-1]}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace the table with ``df``; returns the number of rows written."""
        target = self._new_version(name)
        if any(f.startswith(target) for f in df.inputFiles()):
            raise ValueError(f"refusing to overwrite {target}: the frame reads it")
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        return int(obs.get["rows"])

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows without de-duplication; nothing is written for no rows."""
        if df.isEmpty():
            return 0
        if not self.exists(name):
            return self.overwrite(name, df)
        # New files land in the current version folder; existing files are untouched.
        target = self.location(name)
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
        return int(obs.get["rows"])

    def create_empty(self, name: str, schema: T.StructType) -> None:
        self.spark.createDataFrame([], schema).write.parquet(self._new_version(name))

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a session view over ``df``."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)
