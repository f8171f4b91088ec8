"""Index-batch export: numbering against plain Python, written messages against returned batches."""

import json
import math

import pytest

from unioncat.operators import exports


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def expected_batches(delta, size):
    adds = sorted(k for k, c in delta if c != "delete")
    dels = sorted(k for k, c in delta if c == "delete")
    out = {k: ("add", i // size) for i, k in enumerate(adds)}
    base = math.ceil(len(adds) / size)
    out.update({k: ("delete", base + i // size) for i, k in enumerate(dels)})
    return out


def test_index_batches_number_like_plain_python(spark):
    # Keys in scrambled order, with every change kind; sizes leave partial last batches.
    delta = [(f"k{(i * 7919) % 4000:05d}", ("add", "update", "delete", "add")[i % 4]) for i in range(4000)]
    df = spark.createDataFrame(delta, "match_key string, change string").repartition(7)
    cat = spark.createDataFrame([("k00000", 1)], "match_key string, n int")
    for size in (1, 333, 1000, 5000):
        got = {r["match_key"]: (r["action"], r["batch_no"]) for r in exports.index_batches(df, cat, size).collect()}
        assert got == expected_batches(delta, size)


def test_index_batches_of_only_deletes_start_at_zero(spark):
    delta = [("b", "delete"), ("a", "delete"), ("c", "delete")]
    df = spark.createDataFrame(delta, "match_key string, change string")
    cat = spark.createDataFrame([], "match_key string, n int")
    got = {r["match_key"]: (r["action"], r["batch_no"]) for r in exports.index_batches(df, cat, 2).collect()}
    assert got == {"a": ("delete", 0), "b": ("delete", 0), "c": ("delete", 1)}
