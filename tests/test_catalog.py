"""The merged, annotated catalogue against plain-Python grouping; refresh equals rebuild."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from unioncat.operators import catalog, store
from unioncat.plans import catalog as catalog_jobs
from unioncat.plans import common
from unioncat.plans.state import State
from unioncat.sources.tables import Exchange, read_exchange, read_table

from . import bruteforce


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def expected_catalog(root):
    st = bruteforce.store(root)
    live = {k: v for k, v in st.items() if not v["deleted"]}
    hold = defaultdict(set)
    for h in rows(root, "holdings"):
        hold[h["record_id"]].add((h["copy_id"], h["status"]))
    groups = defaultdict(list)
    for rid, r in live.items():
        groups[r["match_key"]].append(rid)
    cat = {}
    for k, ids in groups.items():
        ids.sort()
        first = live[ids[0]]
        copies = {c for i in ids for c in hold.get(i, ())}
        cat[k] = dict(key_type=first["key_type"], title=first["title"], year=first["year"],
                      is_national=any(live[i]["is_national"] for i in ids), n_records=len(ids),
                      n_copies=len({c for c, _ in copies}), record_ids=ids,
                      sources=sorted({live[i]["source"] for i in ids}),
                      statuses=sorted({s for _, s in copies if s is not None}))
    libs = {l["library_id"]: l["code"] for l in rows(root, "libraries")}
    offers = {o["offer_id"]: o for o in rows(root, "offers")}
    items = {i["item_id"]: i for i in rows(root, "offer_items")}
    ann = defaultdict(lambda: dict(offer_ids=set(), offers=[], demand_libraries=[], wanted_by=[], declined_by=[]))
    for i in items.values():
        o = offers.get(i["offer_id"])
        if o and o["closed"] and i["match_key"] is not None:
            a = ann[i["match_key"]]
            a["offer_ids"].add(o["offer_id"])
            a["offers"].append(i["item_id"])
            if i["receiver_id"] in libs:
                a["wanted_by"].append(libs[i["receiver_id"]])
    for d in rows(root, "demands"):
        if d["library_id"] in libs and d["match_key"] is not None:
            ann[d["match_key"]]["demand_libraries"].append(libs[d["library_id"]])
    for v in rows(root, "votes"):
        i = items.get(v["item_id"])
        if i and v["library_id"] in libs and i["match_key"] is not None:
            ann[i["match_key"]]["wanted_by" if v["wants"] else "declined_by"].append(libs[v["library_id"]])
    return cat, ann


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_rebuild_matches_bruteforce(spark, root):
    cat, ann = expected_catalog(root)
    got = {r["match_key"]: r.asDict() for r in catalog_jobs.rebuild_catalog(spark, root).collect()}
    assert set(got) == set(cat) | set(ann)
    for k, g in got.items():
        if k in cat:
            e = cat[k]
            for c in e:
                assert g[c] == e[c], (k, c)
        else:
            assert g["n_records"] == 0 and g["record_ids"] == [] and g["title"] is None
        a = ann.get(k)
        if a is None:
            assert g["offer_ids"] == g["demand_libraries"] == g["wanted_by"] == g["declined_by"] == []
            continue
        assert g["offer_ids"] == sorted(a["offer_ids"])
        assert [o["item_id"] for o in g["offers"]] == sorted(a["offers"])
        assert g["demand_libraries"] == sorted(a["demand_libraries"])
        assert g["wanted_by"] == sorted(a["wanted_by"])
        assert g["declined_by"] == sorted(a["declined_by"])


def test_refresh_equals_rebuild(spark, root):
    pages = read_table(spark, root, "feed_pages")
    hold, ex = read_table(spark, root, "holdings"), read_exchange(spark, root)
    for q in (0.3, 0.7):
        cut = pages.agg(F.percentile_approx(F.unix_micros("window_start"), q)).first()[0]
        t = F.timestamp_micros(F.lit(cut))
        old_store = store.current_versions(store.keyed_deliveries(pages.where(F.col("window_start") < t)),
                                           common.CATALOG_INPUTS)
        old_cat = catalog.rebuild_catalog(store.live(old_store), hold, ex)
        new_store = store.upsert_records(old_store, store.keyed_deliveries(pages.where(F.col("window_start") >= t)))
        fresh = catalog.refresh_catalog(old_cat, new_store, hold, ex, new_store.where(F.col("window_start") >= t))
        full = catalog_jobs.rebuild_catalog(spark, root)
        assert fresh.exceptAll(full).count() == 0 and full.exceptAll(fresh).count() == 0


def test_annotation_edits_equal_rebuild_over_edited_tables(spark, root):
    ex = read_exchange(spark, root)
    cat = catalog_jobs.rebuild_catalog(spark, root)
    # Made-up edit list: withdraw every archived offer and every unanswered vote, attach open offers.
    edits = (ex.offers.where("archived").select(F.lit("offer").alias("kind"), F.col("offer_id").alias("id"),
                                                F.lit("withdraw").alias("action"), F.lit(1).alias("seq"))
             .union(ex.offers.where("not closed").select(F.lit("offer"), "offer_id", F.lit("add"), F.lit(1)))
             .union(ex.votes.where(F.col("wants").isNull()).select(F.lit("vote"), "vote_id", F.lit("withdraw"),
                                                                   F.lit(1))))
    got = catalog.apply_annotation_changes(cat, ex, edits)
    new_ex, _ = catalog.edited_exchange(ex, edits)
    recs = common.live_records(spark, root, common.CATALOG_INPUTS)
    want = catalog.rebuild_catalog(recs, read_table(spark, root, "holdings"), new_ex)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_exchange_edits_from_their_table(spark, root, scratch):
    """Each id's last add or withdrawal counts; the changed titles equal a rebuild over tables changed by hand."""
    ex, last = read_exchange(spark, root), {}
    for e in sorted(rows(root, "exchange_edits"), key=lambda e: e["edit_no"]):
        for kind in ("offer", "demand", "vote"):
            if e[f"{kind}_id"] is not None and e["action"] in ("add", "withdraw"):
                last[kind, e[f"{kind}_id"]] = e["action"]
    ids = lambda kind, action: [i for (k, i), a in last.items() if (k, a) == (kind, action)] or [-1]
    closed = (F.col("closed") | F.col("offer_id").isin(ids("offer", "add"))) & ~F.col("offer_id").isin(ids("offer", "withdraw"))
    edited = Exchange(ex.offers.withColumn("closed", closed), ex.offer_items, ex.demands.where(~F.col("demand_id").isin(ids("demand", "withdraw"))),
                      ex.votes.where(~F.col("vote_id").isin(ids("vote", "withdraw"))), ex.libraries)
    before = catalog_jobs.rebuild_catalog(spark, root)
    recs = common.live_records(spark, root, common.CATALOG_INPUTS)
    after = catalog.rebuild_catalog(recs, read_table(spark, root, "holdings"), edited)
    got = catalog_jobs.apply_annotation_changes(spark, root)
    want = catalog.changed_annotations(before, after)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    catalog_jobs.apply_annotation_changes(spark, root, out=scratch)
    saved = State(spark, scratch).read("catalog")
    assert saved.exceptAll(after).count() == 0 and after.exceptAll(saved).count() == 0


def test_unknown_actions_hide_nothing(spark):
    """Made-up edits: the later one is no known action."""
    edits = spark.createDataFrame([(1, "withdraw", 5, None, 7), (2, "Withdraw ", 5, None, None), (3, None, None, 6, None)],
                                  "edit_no long, action string, offer_id long, demand_id long, vote_id long")
    assert {tuple(r) for r in catalog.single_edits(edits).collect()} == {("offer", 5, "withdraw", 1), ("vote", 7, "withdraw", 1)}


def test_holdings_by_source_matches_bruteforce(spark, data_dir):
    from unioncat.plans import catalog as catalog_jobs
    root = f"{data_dir}/odd"
    st = bruteforce.store(root)
    copies = defaultdict(set)
    for h in rows(root, "holdings"):
        copies[(h["record_id"], h["status"])].add(h["copy_id"])
    want = defaultdict(lambda: [0, 0])
    for (rid, status), ids in copies.items():
        r = st.get(rid)
        source = r["source"] if r is not None and not r["deleted"] else None
        want[(source, status)][0] += len(ids)
        want[(source, status)][1] += rid is not None
    got = {(r["source"], r["status"]): [r["n_copies"], r["n_records"]]
           for r in catalog_jobs.holdings_by_source(spark, root).collect()}
    assert got == dict(want)
    assert any(s is None for s, _ in got) and any(status is None for _, status in got)
