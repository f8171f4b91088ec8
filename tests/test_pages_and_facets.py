"""Repeated pages, busy archive hours, and facet counts that follow the saved catalogue."""

import pytest
from pyspark.sql import functions as F

from unioncat.operators import search
from unioncat.plans import catalog
from unioncat.plans.state import State
from unioncat.sources import feed
from unioncat.sources.tables import read_table

SCHEMA = "source string, path string, window_start timestamp, page_no int, xml string"


def page(identifier, filler=""):
    """A page made up for the test, with one deleted record."""
    return (f"<OAI-PMH><ListRecords><record><header status='deleted'><identifier>{identifier}</identifier>"
            f"<datestamp>2030-01-01T05:00:00Z</datestamp></header></record></ListRecords><!--{filler}--></OAI-PMH>")


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))


@pytest.mark.parametrize("names", [feed.REPEATED_NAMES, 0])
def test_only_exact_repeats_go(spark, monkeypatch, names):
    monkeypatch.setattr(feed, "REPEATED_NAMES", names)
    rows = [("A", "p", None, 0, page("a")), ("A", "p", None, 0, page("a")), ("A", "p", None, 0, page("b")),
            ("A", "p", None, 1, page("a")), (None, None, None, None, None), (None, None, None, None, None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    assert same(feed.distinct_pages(pages).drop("page_hash"), pages.distinct())
    split = feed.split_pages(pages.where("xml IS NOT NULL"))
    assert sorted((r["page_no"], r["record_id"]) for r in split.collect()) == [(0, "a"), (0, "b"), (1, "a")]
    assert feed.distinct_pages(pages.limit(0)).count() == 0


def test_text_of_unique_pages_is_not_shuffled(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/feed_pages.parquet")
    plan = feed.distinct_pages(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("LeftSemi") and plan.index("LeftAnti") < plan.index("Aggregate")


def test_facets_follow_refreshes_and_edits(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    pages = read_table(spark, root, "feed_pages")
    cut = pages.agg(F.percentile_approx(F.col("window_start").cast("long"), 0.7)).first()[0]
    st = State(spark, scratch)
    catalog.save_catalog(spark, root, st, F.timestamp_seconds(F.lit(cut)))
    full = lambda: search.facet_counts(State(spark, scratch).read("catalog"))
    before = catalog.facet_counts(spark, root, saved=scratch)
    assert same(before, full())
    catalog.refresh_catalog(spark, root, out=scratch)
    assert len(State(spark, scratch).saved["facets"]) == 2
    after = catalog.facet_counts(spark, root, saved=scratch)
    assert same(after, full()) and not same(after, before)
    catalog.apply_annotation_changes(spark, root, out=scratch)
    assert same(catalog.facet_counts(spark, root, saved=scratch), full())
    # A catalogue that is written as a whole makes the saved counts void.
    catalog.reload_offers(spark, root, out=scratch)
    assert not State(spark, scratch).has("facets")
    assert same(catalog.facet_counts(spark, root, saved=scratch), full())
