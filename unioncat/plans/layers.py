"""Tables with one row per key that grow by layers.

A version writes only the rows that it changes, and the newest row of a key counts. Rows lie in buckets of their key, so a
caller that needs a few keys reads the buckets of these alone. A bucket with many layers is merged into one.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .versions import VersionedTable

#: A bucket of this many layers is merged, and a table has no more buckets than this.
LAYERS, BUCKETS = 8, 512


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a new table: the shuffle partitions, or a part of them that divides them evenly.

    Rows that an aggregation or a join on the key has dealt out then lie with their bucket already, and each task writes a few
    buckets without another shuffle.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return next(b for b in range(min(n, BUCKETS), 0, -1) if n % b == 0)


class KeyedTable(VersionedTable):
    """Versions of a table with unique ``key``, as layers under ``v=.../data-...`` and ``v=.../merged-...``.

    With ``more`` columns, ``key`` and these are unique together; ``key`` alone still says where a row lies.

    The file ``_LAYERS`` of a version names, for every bucket, the folders whose rows make it up, oldest first.
    """

    def __init__(self, root: str, key: str, *more: str):
        super().__init__(root)
        self.key, self.unique = key, [key, *more]

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(buckets))

    def plan(self, spark: SparkSession, version: int | None) -> dict:
        """The layers of a version, committed or only staged."""
        return {} if version is None else json.loads(self._get(spark, self.path(version) + "/_LAYERS") or "{}")

    def _write(self, df: DataFrame, folder: str, buckets: int) -> list[str]:
        """Writes rows by bucket and returns the buckets that got any."""
        spark = df.sparkSession
        df.withColumn("_bucket", self._bucket(buckets)).write.partitionBy("_bucket").parquet(f"{self.root}/{folder}")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in found]
        return [n.removeprefix("_bucket=") for n in names if n.startswith("_bucket=")]

    def stage(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the whole table of ``version`` without making it visible."""
        self._stage(df, version, {})

    def stage_added(self, df: DataFrame, version: int, gone: Column | None = None, before: int | None = None) -> None:
        """Write rows that replace or join those of version ``before``; where ``gone`` holds, the key has no row any more."""
        old = self.plan(df.sparkSession, before)
        self._stage(df.withColumn("_gone", F.lit(False) if gone is None else gone), version, old)

    def _stage(self, df: DataFrame, version: int, old: dict) -> None:
        spark = df.sparkSession
        df = df if "_gone" in df.columns else df.withColumn("_gone", F.lit(False))
        buckets = old.get("buckets") or bucket_count(spark)
        n = len(self._tries(spark, version)) + 1
        folder = f"v={version:06d}/data-{n:04d}"
        layers = {b: list(found) for b, found in old.get("layers", {}).items()}
        for b in self._write(df, folder, buckets):
            layers.setdefault(b, []).append(folder)
        plan = {"buckets": buckets, "schema": df.schema.json(), "rows": folder, "layers": layers}
        full = {b: found for b, found in layers.items() if len(found) >= LAYERS}
        if full:
            merged = f"v={version:06d}/merged-{n:04d}"
            self._write(self._read(spark, {**plan, "layers": full}), merged, buckets)
            plan["layers"] = layers | dict.fromkeys(full, [merged])
        self._put(spark, self.path(version) + "/_LAYERS", json.dumps(plan))

    def add(self, df: DataFrame, gone: Column | None = None, before: int | None = None) -> int:
        """Commit a new version: version ``before`` with the rows of ``df`` in place of those with the same keys."""
        spark = df.sparkSession
        version = (self.latest(spark) or 0) + 1
        self.stage_added(df, version, gone, before)
        self.commit(spark, version)
        return version

    def changed(self, spark: SparkSession, version: int) -> DataFrame:
        """The rows that a version wrote itself."""
        plan = self.plan(spark, version)
        return self._layer(spark, plan, plan["rows"], None).where("NOT _gone").drop("_gone")

    def touched(self, spark: SparkSession, version: int) -> DataFrame:
        """The keys of all rows that a version wrote or took away."""
        plan = self.plan(spark, version)
        return self._layer(spark, plan, plan["rows"], None).select(self.key)

    def _layer(self, spark: SparkSession, plan: dict, folder: str, buckets: list[str] | None) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(plan["schema"]))
        paths = [f"{self.root}/{folder}/_bucket={b}" for b in buckets] if buckets else [f"{self.root}/{folder}"]
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)

    def _read(self, spark: SparkSession, plan: dict) -> DataFrame:
        """The newest row of every key in the layers of a plan, rows that are gone included."""
        first: dict[str, list[str]] = {}
        later: dict[str, list[str]] = {}
        for b, (base, *upper) in plan["layers"].items():
            first.setdefault(base, []).append(b)
            for folder in upper:
                later.setdefault(folder, []).append(b)
        if not first:
            return spark.createDataFrame([], T.StructType.fromJson(json.loads(plan["schema"])))
        base = reduce(DataFrame.unionByName, (self._layer(spark, plan, f, b) for f, b in first.items()))
        if not later:
            return base
        # Folder names sort by version, and the greatest holds the newest row of a key.
        upper = reduce(DataFrame.unionByName, (self._layer(spark, plan, f, b).withColumn("_layer", F.lit(f.split("/")[0])) for f, b in later.items()))
        newest = F.max_by(F.struct(*base.columns), "_layer").alias("row")
        upper = upper.groupBy(*(F.col(c).alias(f"_{c}") for c in self.unique)).agg(newest).select("row.*")
        return base.join(upper.select(*self.unique), self.unique, "left_anti").unionByName(upper)

    def read(self, spark: SparkSession, version: int, keys: DataFrame | None = None) -> DataFrame:
        """The table at a version, or only its rows for the values of column ``key`` in ``keys``, from their buckets alone."""
        plan = self.plan(spark, version)
        if keys is None:
            return self._read(spark, plan).where("NOT _gone").drop("_gone")
        wanted = keys.select(self.key).distinct()
        touched = {str(r[0]) for r in wanted.select(self._bucket(plan["buckets"])).distinct().collect()}
        plan["layers"] = {b: found for b, found in plan["layers"].items() if b in touched}
        return self._read(spark, plan).where("NOT _gone").drop("_gone").join(wanted, self.key, "left_semi")

    def read_all(self, spark: SparkSession) -> DataFrame | None:
        version = self.latest(spark)
        return None if version is None else self.read(spark, version)
