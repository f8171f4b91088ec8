"""Pages to request again, unreadable records and last copies, on small made-up pages and against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from unioncat.operators import  store
from unioncat.plans import common, exchange
from unioncat.sources import feed

from .test_feed_rows import HEAD, escaped, marc, page, rec

SCHEMA = "source string, path string, window_start timestamp, page_no int, xml string"
W1, W2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def error(code, *records):
    return HEAD + f'<error code="{code}">made up</error><ListRecords>{"".join(records)}</ListRecords></OAI-PMH>'


@pytest.fixture(scope="module")
def pages(spark):
    # All pages are made up for the test.
    good = rec("oai:x:1", "2024-01-01T10:00:00Z", marc("A"))
    cut = rec("oai:x:2", "2024-01-01T10:00:00Z", escaped(marc("B"))[:60])
    plain = rec("oai:x:3", "2024-01-01T11:00:00Z", "no record here")
    rows = [
        ("S", "a", W1, 0, page(good, cut, plain, token="t1")), ("S", "a", W1, 0, page(good, cut, plain, token="t1")),
        ("S", "b", W1, 1, page(good, token="t2")[:300]),
        ("S", "c", W2, 0, page(rec("oai:x:2", "2024-01-02T10:00:00Z", marc("B")), token="u1")),
        ("T", "d", W1, 0, error("noRecordsMatch")), ("T", "e", W2, 0, error("badArgument", rec("oai:x:9", "2024-01-02T10:00:00Z", marc("E")))),
        ("U", "f", W1, 0, page(good, token="v1")), ("U", "g", W1, 1, error("badArgument")), ("U", "g", W1, 1, page(good)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_error_page_yields_no_records(pages):
    assert store.harvest_records(pages).where("record_id = 'oai:x:9'").count() == 0
    facts = feed.page_facts(pages).where("path = 'e'").first()
    assert (facts["is_error"], facts["n_records"], facts["high_water"]) == (True, 0, None)


def test_sets_stay_in_record_xml(spark):
    xml = page(rec("oai:x:1", "2024-01-01T10:00:00Z", marc("A"))).replace("</header>", "<setSpec>m</setSpec><setSpec>n</setSpec></header>")
    row = feed.split_pages(spark.createDataFrame([("S", "a", W1, 0, xml)], SCHEMA)).first()
    assert "<setSpec>m</setSpec>" in row["record_xml"] and "<setSpec>n</setSpec>" in row["record_xml"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_last_copies(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    ex = common.exchange(spark, root)
    prefixes = {r[0] for r in common.table(spark, root, "prefixes").collect()}
    copies = defaultdict(dict)
    for r in common.table(spark, root, "holdings").collect():
        parts = (r["shelfmark"] or "").split(" ")
        copies[r["record_id"]][r["copy_id"]] = r["shelfmark"] is not None and (parts[0] in prefixes or " ".join(parts[:2]) in prefixes)
    held = defaultdict(lambda: defaultdict(list))
    for r in common.live_records(spark, root).select("record_id", "match_key", "source").collect():
        held[r["match_key"]][r["source"]] += copies[r["record_id"]].values()
    codes = {r["library_id"]: r["code"] for r in ex.libraries.collect()}
    offers = {r["offer_id"] for r in ex.offers.where(F.col("closed") & ~F.col("archived")).collect()}
    want = set()
    for r in ex.offer_items.where("receiver_id IS NULL").collect():
        if r["offer_id"] in offers:
            code = codes.get(r["library_id"])
            other = [c for s, c in held.get(r["match_key"], {}).items() if s != code and c] if r["match_key"] else []
            n = sum(map(len, other))
            want.add((r["item_id"], r["offer_id"], r["match_key"], code, len(other), n, sum(map(sum, other)), n == 0))
    assert {tuple(r) for r in exchange.last_copy_check(spark, root).collect()} == want and want
