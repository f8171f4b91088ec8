"""The record store, fields and keys against a plain-Python reading of the same pages."""

import pytest
from pyspark.sql import functions as F

from unioncat import schemas
from unioncat.functions.marc import FIELD_COLUMNS
from unioncat.operators import store
from unioncat.sources.tables import read_table

from . import bruteforce


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, read_table(spark, root, "feed_pages"), bruteforce.store(root)


def test_store_matches_bruteforce(case):
    root, pages, expected = case
    got = {r["record_id"]: r.asDict() for r in store.harvest_records(pages).collect()}
    assert set(got) == set(expected)
    for rid, e in expected.items():
        g = got[rid]
        assert (g["source"], g["datestamp"], g["deleted"]) == (e["source"], e["datestamp"], e["deleted"]), rid
        assert (g["match_key"], g["key_type"], g["is_national"]) == (e["match_key"], e["key_type"],
                                                                     e["is_national"]), rid
        assert (g["xml"] is None) == e["deleted"]


def test_fields_match_bruteforce(case):
    root, pages, expected = case
    live = store.live(store.record_store(pages, FIELD_COLUMNS)).collect()
    for r in live:
        assert {c: r[c] for c in FIELD_COLUMNS} == expected[r["record_id"]]["f"], r["record_id"]


def test_full_harvest_ignores_tombstones(spark, data_dir):
    root = f"{data_dir}/odd"
    expected = bruteforce.store(root, full=True)
    got = {r["record_id"]: r for r in store.full_harvest(read_table(spark, root, "feed_pages")).collect()}
    assert set(got) == set(expected)
    assert all(got[k]["match_key"] == v["match_key"] for k, v in expected.items())


def test_upsert_equals_full_store_and_replay_is_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    pages = read_table(spark, root, "feed_pages")
    cut = pages.agg(F.percentile_approx(F.unix_micros("window_start"), 0.6)).first()[0]
    t = F.timestamp_micros(F.lit(cut))
    old = store.current_versions(store.keyed_deliveries(pages.where(F.col("window_start") < t)), [])
    batch = store.keyed_deliveries(pages.where(F.col("window_start") >= t))
    once = store.upsert_records(old, batch)
    twice = store.upsert_records(once.drop("old_match_key"), batch)
    cols = store.STORE_COLUMNS
    full = store.harvest_records(pages).select(*cols)
    assert once.select(*cols).exceptAll(full).count() == 0 and full.exceptAll(once.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0


def test_keying_does_not_hand_parsed_records_on(spark):
    """Text, words and keys are read out of a record in one step; the last steps copy short columns only."""
    rows = store.keyed_deliveries(spark.createDataFrame([], schemas.FEED_PAGES)).select("record_id", "match_key", "words", "xml")
    last = rows._jdf.queryExecution().optimizedPlan()
    assert "marc" not in {a.split("#")[0] for a in last.references().mkString(" ").split()}
    assert "marc" not in {a.split("#")[0] for a in last.children().head().output().mkString(" ").split()}
