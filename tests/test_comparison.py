"""Contradictions, shared collections and conservation gaps against plain Python over the live records."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from unioncat.functions import filing
from unioncat.operators import store
from unioncat.plans import catalog, common, harvest
from unioncat.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def conflicts(rows):
    """Expected rows from ``match_key, record_id`` and the (value, meaning) of every field."""
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["record_id"].encode()):
        for field in ("title", "author", "year"):
            value, meaning = r[field]
            if meaning:
                groups[r["match_key"], field].append((r["record_id"], value, meaning))
    for (key, field), said in groups.items():
        n = Counter(m for _, _, m in said)
        if len(n) > 1:
            usual = max(n, key=lambda m: n[m])  # Of equals the first, which the smallest identifier has.
            value = next(v for _, v, m in said if m == usual)
            yield key, field, len(said), len(n), value, tuple(i for i, _, m in said if m != usual)


def test_merge_conflicts(spark, root):
    pages = read_table(spark, root, "feed_pages").unionByName(read_table(spark, root, "incoming_pages"))
    recs = store.live(store.record_store(pages, ["title", "author", "year"]))
    text = lambda c: F.array(c, F.when(filing.filing_key(F.col(c)) != "", filing.variant_fingerprint(F.col(c)))).alias(c)
    rows = recs.select("match_key", "record_id", text("title"), text("author"), F.array("year", "year").alias("year")).collect()
    got = {(*tuple(r)[:5], tuple(r["outliers"])) for r in harvest.merge_conflicts(spark, root).collect()}
    assert got == set(conflicts(rows)) and got


def test_collection_overlap(spark, root):
    titles = defaultdict(set)
    for r in common.live_records(spark, root).select("source", "match_key").collect():
        titles[r["source"]].add(r["match_key"])
    holders = Counter(k for found in titles.values() for k in found)
    want = set()
    for a, b in combinations(sorted(titles), 2):
        both = titles[a] & titles[b]
        want.add((a, b, len(titles[a]), len(titles[b]), len(both), sum(holders[k] == 2 for k in both), len(both) / len(titles[a] | titles[b])))
    assert {tuple(r) for r in catalog.collection_overlap(spark, root).collect()} == want and want


def test_conservation_gaps(spark, root):
    merged = {r["match_key"]: r for r in catalog.merge_records(spark, root).collect()}
    marked = defaultdict(list)
    for r in catalog.classify_shelfmarks(spark, root).collect():
        marked[r["record_id"]].append(r["is_conservation"])
    source = {r["record_id"]: r["source"] for r in common.live_records(spark, root).select("record_id", "source").collect()}
    ex, lines = common.exchange(spark, root), defaultdict(set)
    open_offers = {r["offer_id"] for r in ex.offers.collect() if r["closed"] is True and r["archived"] is False}
    for r in ex.offer_items.collect():
        if r["receiver_id"] is None and r["offer_id"] in open_offers:
            lines[r["match_key"]].add(r["item_id"])
    want = {(k, m["title"], m["year"], m["n_copies"], len({source[i] for i in m["record_ids"] if marked[i]}), tuple(sorted(lines[k])))
            for k, m in merged.items() if m["is_national"] and not any(c for i in m["record_ids"] for c in marked[i])}
    got = {(*tuple(r)[:5], tuple(r["open_items"])) for r in catalog.conservation_gaps(spark, root).collect()}
    assert got == want and want
