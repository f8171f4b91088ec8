"""The live harvest: windows, tokens, failures and resumption, from recorded tables and from a made-up provider."""

import datetime as dt
import os
import xml.etree.ElementTree as ET
from collections import defaultdict

from unioncat import schemas
from unioncat.operators import store
from unioncat.plans import harvest
from unioncat.plans.state import State
from unioncat.sources.tables import read_table


def read(xml):
    """(good, tokens, records) of one answer, or None."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    name = lambda e: e.tag.split("}")[-1]
    errors = [e.get("code") for e in root if name(e) == "error"]
    if any(e != "noRecordsMatch" for e in errors):
        return None
    lists = [e for e in root if name(e) == "ListRecords"]
    parts = [e for part in lists for e in part]
    return [e.text for e in parts if name(e) == "resumptionToken" and e.text], sum(name(e) == "record" for e in parts)


def walk(pages):
    """What a harvest sees of every window, request by request."""
    answers = defaultdict(set)
    for r in pages:
        answers[r["source"], r["window_start"], r["page_no"]].add((r["path"], r["xml"]))
    out = {}
    for source, start in {k[:2] for k in answers}:
        n = n_records = 0
        token, complete = None, False
        while True:
            good = [g for _, xml in answers[source, start, n] if (g := read(xml)) is not None]
            if not good:
                break
            n, n_records = n + 1, n_records + sum(g[1] for g in good)
            tokens = [t for g in good for t in g[0]]
            if not tokens:
                token, complete = None, True
                break
            token = min(tokens)
        out[source, start] = (n, n_records, complete, token)
    return out


def test_recorded_pages(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    pages = read_table(spark, root, "feed_pages").unionByName(read_table(spark, root, "incoming_pages"))
    want = walk(pages.collect())
    got = {(r["source"], r["window_start"]): tuple(r)[2:] for r in harvest.harvest_feed(spark, root, out=scratch).collect()}
    assert got == want and {w[2] for w in want.values()} == {True, False}
    st = State(spark, scratch)
    asked = {(s, w, n) for (s, w), (k, *_) in want.items() for n in range(k)}
    seen = [r for r in pages.distinct().collect() if (r["source"], r["window_start"], r["page_no"]) in asked]
    records = store.record_store(spark.createDataFrame(seen, schemas.FEED_PAGES)).select(*store.STORE_COLUMNS)
    saved = st.read("store").select(*store.STORE_COLUMNS)
    assert saved.exceptAll(records).count() == records.exceptAll(saved).count() == 0
    first = {}
    for (s, w), row in want.items():
        if not row[2]:
            first[s] = min(w, first.get(s, w))
    reached = {r["source"]: r["resume_from"] for r in st.positions.read_latest(spark).collect()}
    assert all(reached[s] == w for s, w in first.items())
    again = {(r["source"], r["window_start"]): tuple(r)[2:] for r in harvest.harvest_feed(spark, root, out=scratch).collect()}
    assert again == want
