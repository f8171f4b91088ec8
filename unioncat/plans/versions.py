"""Versioned tables on plain Parquet folders.

Nothing is ever overwritten: each write goes to a new numbered folder, and a
small commit file written last makes it visible.  A retried write of the same
version goes to a folder of its own beside the unfinished one, so readers
always see complete rows.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path


#: Hours after which a claim of a run that never ended is void.
CLAIM_HOURS = 12


def default_root(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


class VersionedTable:
    """Numbered versions ``v=000001`` ... under ``root``, each with a ``_COMMITTED`` marker."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _versions(self, spark: SparkSession) -> list[int]:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_COMMITTED")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, spark: SparkSession) -> int | None:
        v = self._versions(spark)
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def write(self, df: DataFrame, version: int | None = None, meta: dict | None = None) -> int:
        """Write ``df`` as a new version (or as ``version``, for an idempotent retry) and commit it."""
        spark = df.sparkSession
        if version is None:
            last = self.latest(spark)
            version = 1 if last is None else last + 1
        self.stage(df, version)
        self.commit(spark, version, meta)
        return version

    def save(self, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write ``df`` as a new version and return the written rows."""
        return self.read(df.sparkSession, self.write(df, meta=meta))

    def _tries(self, spark: SparkSession, version: int) -> list[tuple[str, bool]]:
        """Folders written for ``version``, in order, and whether each is complete."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(version))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [st.getPath() for st in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((p.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))
                      for p in found if p.getName().startswith("data-"))

    def stage(self, df: DataFrame, version: int) -> None:
        """Write the rows of ``version`` without making it visible; ``read`` can already open it by number."""
        n = len(self._tries(df.sparkSession, version)) + 1
        df.write.parquet(f"{self.path(version)}/data-{n:04d}")

    def commit(self, spark: SparkSession, version: int, meta: dict | None = None) -> None:
        self._put(spark, self.path(version) + "/_COMMITTED", json.dumps(meta or {}))

    def _put(self, spark: SparkSession, path: str, text: str) -> None:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        out = p.getFileSystem(conf).create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def meta(self, spark: SparkSession, version: int | None = None) -> dict:
        version = self.latest(spark) if version is None else version
        if version is None:
            return {}
        return json.loads(self._get(spark, self.path(version) + "/_COMMITTED") or "{}")

    def _get(self, spark: SparkSession, path: str) -> str:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = "".join(iter(reader.readLine, None))
        reader.close()
        return text

    def _data(self, spark: SparkSession, version: int) -> str:
        complete = [name for name, done in self._tries(spark, version) if done]
        if not complete:
            raise FileNotFoundError(f"no complete rows under {self.path(version)}")
        return f"{self.path(version)}/{complete[-1]}"

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        return spark.read.parquet(self._data(spark, version))

    def read_all(self, spark: SparkSession) -> DataFrame | None:
        """The rows of all committed versions together, for tables that only grow; None before the first."""
        paths = [self._data(spark, v) for v in self._versions(spark)]
        return spark.read.parquet(*paths) if paths else None

    @contextmanager
    def claim(self, spark: SparkSession, task: str) -> Iterator[bool]:
        """Whether this run may do ``task``: False while another one does.

        A run that was lost leaves its claim behind, which ends after ``CLAIM_HOURS``.
        """
        Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder, name = Path(self.root), f"_ACTIVE-{task}-{uuid.uuid4().hex}"
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

        def active() -> list[str]:
            since = time.time() * 1000 - CLAIM_HOURS * 3_600_000
            found = fs.listStatus(folder) if fs.exists(folder) else []
            return sorted(f.getPath().getName() for f in found if f.getPath().getName().startswith(f"_ACTIVE-{task}-") and f.getModificationTime() > since)

        if active():
            yield False
            return
        mine = Path(folder, name)
        fs.createNewFile(mine)
        try:
            yield active()[0] == name
        finally:
            fs.delete(mine, False)

    def read_some(self, spark: SparkSession, versions: list[int]) -> DataFrame:
        return spark.read.parquet(*(self._data(spark, v) for v in versions))

    def read_latest(self, spark: SparkSession) -> DataFrame:
        v = self.latest(spark)
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.read(spark, v)


__all__ = ["VersionedTable", "default_root"]
