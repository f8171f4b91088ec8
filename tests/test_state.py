"""Runs that write their outputs: each saved table is read back and compared with a build from scratch."""

import pytest
from pyspark.sql import functions as F

from unioncat.operators import catalog, store
from unioncat.plans import catalog as catalog_jobs
from unioncat.plans import common, harvest, state
from unioncat.plans.state import State
from unioncat.sources import feed
from unioncat.sources.tables import read_exchange, read_table

# Made up for the test: one good record, one without a readable payload.
PAGE = """<OAI-PMH><ListRecords>
<record><header><identifier>good</identifier><datestamp>2030-01-01T00:00:00Z</datestamp></header>
<metadata><record><leader>x</leader><datafield tag="245" ind1=" " ind2=" "><subfield code="a">New</subfield></datafield></record></metadata></record>
<record><header><identifier>bad</identifier><datestamp>2030-01-02T00:00:00Z</datestamp></header><metadata></metadata></record>
</ListRecords></OAI-PMH>"""


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def both(spark, root):
    """Stored and newly arrived pages together."""
    return read_table(spark, root, "feed_pages").unionByName(read_table(spark, root, "incoming_pages"))


def test_full_harvest_replaces_the_saved_store(spark, root, scratch):
    first = harvest.full_harvest(spark, root, out=scratch)
    again = harvest.full_harvest(spark, root, out=scratch)
    assert same(first, again) and same(first, store.full_harvest(read_table(spark, root, "feed_pages")))
    assert State(spark, scratch).saved["store"] == 2


def test_refresh_takes_late_pages_and_equals_rebuild(spark, root, scratch):
    """One feed's pages of old windows arrive only after newer ones of all feeds have been read."""
    tables = f"{scratch}/tables"
    for name in ("feeds", "holdings", "offers", "offer_items", "demands", "votes", "libraries"):
        read_table(spark, root, name).write.parquet(f"{tables}/{name}.parquet")
    pages, slow = read_table(spark, root, "feed_pages"), F.col("source") == "LIB001"
    cut = common.default_cut(spark, root)
    arrived = f"{tables}/feed_pages.parquet"
    pages.where(~slow).write.parquet(arrived)
    catalog_jobs.refresh_catalog(spark, tables, cut, out=f"{scratch}/state")
    late = pages.where(slow)
    late.where(F.col("page_no") == 0).write.mode("append").parquet(arrived)
    first = catalog_jobs.refresh_catalog(spark, tables, out=f"{scratch}/state")
    late.where(F.col("page_no") != 0).write.mode("append").parquet(arrived)
    assert same(first, catalog_jobs.refresh_catalog(spark, tables, out=f"{scratch}/state")) == (late.where("page_no != 0").count() == 0)
    full = catalog.rebuild_catalog(store.live(store.record_store(pages, common.CATALOG_INPUTS)),
                                   read_table(spark, root, "holdings"), read_exchange(spark, root))
    st = State(spark, f"{scratch}/state")
    assert same(st.read("catalog"), full)
    catalog_jobs.refresh_catalog(spark, tables, out=f"{scratch}/state")
    again = State(spark, f"{scratch}/state")
    assert again.catalog.changed(spark, again.saved["catalog"]).count() == 0 and same(again.read("catalog"), full)


def test_harvested_records_reach_the_catalogue_later(spark, root, scratch):
    """A store that harvests moved on is indexed by the next refresh."""
    tables = f"{scratch}/tables"
    for name in ("feeds", "holdings", "offers", "offer_items", "demands", "votes", "libraries"):
        read_table(spark, root, name).write.parquet(f"{tables}/{name}.parquet")
    pages = read_table(spark, root, "feed_pages")
    cut = common.default_cut(spark, root)
    pages.where(F.col("window_start") < F.lit(cut)).write.parquet(f"{tables}/feed_pages.parquet")
    catalog_jobs.rebuild_catalog(spark, tables, out=f"{scratch}/state")
    catalog_jobs.full_text_search(spark, tables, saved=f"{scratch}/state")
    pages.where(F.col("window_start") >= F.lit(cut)).write.mode("append").parquet(f"{tables}/feed_pages.parquet")
    harvest.harvest_records(spark, tables, out=f"{scratch}/state")
    got = catalog_jobs.refresh_catalog(spark, tables, out=f"{scratch}/state")
    assert same(got, catalog_jobs.rebuild_catalog(spark, root).drop("offers", "demands"))
    search = lambda **saved: catalog_jobs.full_text_search(spark, root, "nová praha", **saved)
    assert same(search(saved=f"{scratch}/state"), search())


def test_positions_stop_at_failed_pages(spark, root, scratch):
    """Made-up page facts: a feed's position waits for a page that failed until it has come."""
    facts = lambda *rows: spark.createDataFrame(rows, "source string, day int, page_no int, error_code string").select(
        "source", F.date_add(F.lit("2030-01-01"), F.col("day")).cast("timestamp").alias("window_start"), "page_no", "error_code",
        F.lit(None).cast("timestamp").alias("high_water"))
    days = lambda df: {r["source"]: (r["last_window"].day, r["resume_from"].day, len(r["open_pages"])) for r in df.collect()}
    st = State(spark, scratch)
    st.finish(state.positions(st, facts(("a", 1, 0, None), ("a", 2, 0, "malformed"), ("a", 2, 1, "badArgument"), ("a", 4, 0, None), ("b", 3, 0, "noRecordsMatch"))), store=1)
    assert days(st.positions.read_latest(spark)) == {"a": (5, 3, 2), "b": (4, 4, 0)}
    st.finish(state.positions(st, facts(("a", 2, 0, None), ("a", 6, 0, None))), store=1)
    assert days(st.positions.read_latest(spark)) == {"a": (7, 3, 1), "b": (4, 4, 0)}
    st.finish(state.positions(st, facts(("a", 2, 1, None))), store=1)
    assert days(st.positions.read_latest(spark)) == {"a": (7, 7, 0), "b": (4, 4, 0)}


def expected_report(spark, root, both):
    """The nightly report counted in plain Python from the two stores."""
    old = {r["record_id"]: r for r in common.record_store(spark, root).collect()}
    new = store.record_store(both).collect()
    incoming = {(r["source"], r["path"], r["window_start"], r["page_no"])
                for r in read_table(spark, root, "incoming_pages").drop("xml").collect()}
    ex = read_exchange(spark, root)
    known = {r["library_id"] for r in ex.libraries.collect()}
    demands = [r["match_key"] for r in ex.demands.collect() if r["library_id"] in known]
    want = {}
    for r in new:
        if (r["source"], r["path"], r["window_start"], r["page_no"]) not in incoming:
            continue
        w = want.setdefault(r["source"], dict(n_live=0, n_deleted=0, titles=set(), n_notices=0))
        w["n_deleted" if r["deleted"] else "n_live"] += 1
        before = old.get(r["record_id"])
        w["titles"] |= {k for k in (r["match_key"], before and before["match_key"]) if k is not None}
        if not r["deleted"]:
            w["n_notices"] += demands.count(r["match_key"])
    return {s: (w["n_live"], w["n_deleted"], len(w["titles"]), w["n_notices"]) for s, w in want.items()}


def test_nightly_update_equals_a_build_over_all_pages(spark, root, both, scratch):
    got = {r["source"]: r for r in harvest.nightly_update(spark, root, out=scratch).collect()}
    want = expected_report(spark, root, both)
    assert {s: (r["n_live"], r["n_deleted"], r["n_titles"], r["n_notices"]) for s, r in got.items()} == {
        s: want.get(s, (0, 0, 0, 0)) for s in got}
    assert set(want) <= set(got)
    distinct = read_table(spark, root, "incoming_pages").distinct().groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in distinct} == {s: r["n_pages"] for s, r in got.items()}
    st = State(spark, scratch)
    full = catalog.rebuild_catalog(store.live(store.record_store(both, common.CATALOG_INPUTS)),
                                   read_table(spark, root, "holdings"), read_exchange(spark, root))
    assert same(st.read("catalog"), full)
    sent = st.outbox.read_all(spark).count()
    archived = spark.read.parquet(f"{scratch}/archive").count()
    repeated = harvest.nightly_update(spark, root, out=scratch)
    again = State(spark, scratch)
    assert {r["source"]: r for r in repeated.collect()} == got
    assert same(again.read("catalog"), full) and again.outbox.read_all(spark).count() == sent
    assert spark.read.parquet(f"{scratch}/archive").count() == archived


def test_unreadable_record_ends_the_run_or_is_set_aside(spark, root, scratch):
    tables = f"{scratch}/tables"
    for name in ("feeds", "holdings", "offers", "offer_items", "demands", "votes", "libraries"):
        read_table(spark, root, name).write.parquet(f"{tables}/{name}.parquet")
    pages = spark.createDataFrame([("s", "s/1", 1, PAGE), ("s", "s/2", 2, "<OAI-PMH><error code='badArgument'/></OAI-PMH>")],
                                  "source string, path string, page_no int, xml string")
    pages.withColumn("window_start", F.lit("2030-01-01").cast("timestamp")).write.parquet(f"{tables}/feed_pages.parquet")
    with pytest.raises(ValueError, match="unreadable record"):
        harvest.harvest_records(spark, tables, out=f"{scratch}/state", on_reject="fail")
    assert State(spark, f"{scratch}/state").saved == {}
    got = harvest.harvest_records(spark, tables, out=f"{scratch}/state")
    assert [r["record_id"] for r in got.collect()] == ["good"]
    aside = State(spark, f"{scratch}/state").quarantine.read_latest(spark).collect()
    assert {(r["path"], r["pos"], r["record_id"], r["reason"]) for r in aside} == {
        ("s/1", 1, "bad", "unparsable record"), ("s/2", -1, None, "badArgument")}


def test_delta_between_saved_catalogues(spark, root, scratch):
    """Equal to a comparison of two full builds."""
    cut = common.default_cut(spark, root)
    old = common.catalogue(spark, root, before=cut)
    want = catalog.catalog_delta(old, catalog_jobs.rebuild_catalog(spark, root))
    got = catalog_jobs.catalog_delta(spark, root, cut, out=scratch)
    assert same(got, want) and want.count() > 0
    assert catalog_jobs.catalog_delta(spark, root, out=scratch).count() == 0


def test_catalogue_is_built_from_the_saved_store(spark, root, scratch, monkeypatch):
    """Pages are parsed once, for the store, and what is kept of them for it leaves their text out."""
    written, keep = [], state.stored
    monkeypatch.setattr(state, "shared_dir", lambda _: scratch)
    monkeypatch.setattr(state, "stored", lambda df, name: written.append((name, df.columns)) or keep(df, name))
    common.saved_store(spark, root)
    assert catalog_jobs.saved_catalogue(spark, root).read("catalog").count() > 0
    parsed = [columns for name, columns in written if name == "parsed-pages"]
    assert len(parsed) == 1 and "xml" not in parsed[0]
