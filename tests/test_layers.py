"""Layered tables against a plain dictionary of rows."""

import random

from pyspark.sql import functions as F

from unioncat.plans import layers
from unioncat.plans.layers import KeyedTable

SCHEMA = "id string, value long, tags array<string>, drop boolean"


def rows(df):
    return {r["id"]: (r["value"], r["tags"]) for r in df.drop("drop").collect()}


def test_versions_read_as_a_dictionary(spark, scratch, monkeypatch):
    """Made-up rows added, replaced and removed at random; buckets are merged on the way."""
    monkeypatch.setattr(layers, "LAYERS", 3)
    rng = random.Random(5)
    table = KeyedTable(f"{scratch}/t", "id")
    batch = lambda n: [(f"k{i}", rng.randrange(99), [str(i)], False) for i in rng.sample(range(60), n)]
    first = batch(50)
    version = table.write(spark.createDataFrame(first, SCHEMA))
    want = {1: {r[0]: r[1:3] for r in first}}
    for _ in range(5):
        new = [(*r[:3], rng.random() < 0.3) for r in batch(8)]
        now = want[version] | {r[0]: r[1:3] for r in new}
        version = table.add(spark.createDataFrame(new, SCHEMA), F.col("drop"), version)
        want[version] = {k: v for k, v in now.items() if (k, True) not in {(r[0], r[3]) for r in new}}
        assert rows(table.changed(spark, version)) == {r[0]: r[1:3] for r in new if not r[3]}
    for v, expected in want.items():
        assert rows(table.read(spark, v)) == expected
    some = spark.createDataFrame([("k1",), ("k2",), ("k2",), ("none",)], "id string")
    assert rows(table.read(spark, version, some)) == {k: v for k, v in want[version].items() if k in ("k1", "k2")}
    assert any("merged" in f for found in table.plan(spark, version)["layers"].values() for f in found)


def test_small_additions_write_small_files(spark, scratch):
    table = KeyedTable(f"{scratch}/t", "id")
    big = spark.range(5000).select(F.col("id").cast("string").alias("id"), (F.col("id") * 7).alias("value"), F.array().cast("array<string>").alias("tags"), F.lit(False).alias("drop"))
    first = table.write(big)
    second = table.add(big.where("id = '17'").withColumn("value", F.lit(1).cast("long")), before=first)
    files = table.changed(spark, second).inputFiles()
    assert len(files) == 1 and table.read(spark, second).count() == 5000
    read = table.read(spark, second, big.where("id = '17'"))
    assert [r["value"] for r in read.collect()] == [1] and len({f.split("_bucket=")[1].split("/")[0] for f in read.inputFiles()}) == 1


def test_empty_tables(spark, scratch):
    table = KeyedTable(f"{scratch}/t", "id")
    none = spark.createDataFrame([], SCHEMA)
    version = table.write(none)
    assert table.read(spark, version).count() == table.read(spark, version, none).count() == 0
    version = table.add(spark.createDataFrame([("a", 1, [], False)], SCHEMA), before=version)
    assert table.read(spark, version).count() == 1 and table.read(spark, table.add(none, before=version)).count() == 1
