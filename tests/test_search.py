"""Search, facets, statistics and terms against plain Python over the collected catalogue."""

import math
import statistics
from collections import Counter

import pytest

from unioncat.operators import search
from unioncat.plans import catalog as catalog_jobs


@pytest.fixture(scope="module")
def cat(spark, data_dir):
    df = catalog_jobs.rebuild_catalog(spark, f"{data_dir}/odd").cache()
    return df, [r.asDict() for r in df.collect()]


def passes(r, source=None, national=None, status=None, skip_source=False):
    return ((skip_source or source is None or source in r["sources"])
            and (national is None or r["is_national"] == national)
            and (status is None or status in r["statuses"]))


@pytest.mark.parametrize("flt", [{}, {"source": "LIB001"}, {"source": "LIB003", "national": True},
                                 {"status": "A", "national": False}])
def test_facets(cat, flt):
    df, rows = cat
    want = Counter()
    for r in rows:
        if passes(r, skip_source=True, **flt):
            for v in set(r["sources"]):
                want[("source", v)] += 1
        if passes(r, **flt):
            for v in set(r["offer_ids"]):
                want[("offer", str(v))] += 1
            if r["is_national"] is not None:
                want[("national", str(r["is_national"]).lower())] += 1
            for v in set(r["statuses"]):
                want[("status", v)] += 1
            want[("copies", str(r["n_copies"]))] += 1
    got = {(x["facet"], x["value"]): x["n_titles"] for x in search.facet_counts(df, **flt).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("flt", [{}, {"source": "LIB001"}, {"source": "no such source"}])
def test_year_stats(cat, flt):
    df, rows = cat
    ys = [r["year"] for r in rows if passes(r, **flt) and r["year"]]
    g = search.year_stats(df, **flt).first()
    assert g["n"] == len(ys) and g["missing"] == sum(1 for r in rows if passes(r, **flt) and not r["year"])
    assert g["sum"] == sum(ys) and g["sum_of_squares"] == sum(y * y for y in ys)
    assert g["min"] == (min(ys) if ys else None) and g["max"] == (max(ys) if ys else None)
    if len(ys) >= 2:
        assert math.isclose(g["stddev"], statistics.stdev(ys)) and math.isclose(g["mean"], statistics.mean(ys))
    else:
        assert g["stddev"] is None


def test_search_limit_and_order(cat):
    df, rows = cat
    want = sorted(r["match_key"] for r in rows if r["year"] is not None and 1950 <= r["year"] <= 1990
                  and "LIB001" in r["sources"])[:7]
    got = [r["match_key"] for r in search.search_catalog(df, 1950, 1990, "LIB001", None, 7).collect()]
    assert got == want


@pytest.mark.parametrize("field,prefix", [("sources", ""), ("statuses", ""), ("sources", "LIB00"),
                                          ("wanted_by", "")])
def test_term_counts(cat, field, prefix):
    df, rows = cat
    c = Counter(t for r in rows for t in set(r[field]) if t.startswith(prefix))
    want = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = [(r["term"], r["n_titles"], r["rank"]) for r in search.term_counts(df, field, prefix, 5).collect()]
    assert got == [(t, n, i + 1) for i, (t, n) in enumerate(want)]


def test_year_quantiles_within_rank_bound(cat):
    df, rows = cat
    ys = sorted(r["year"] for r in rows if r["year"])
    n = len(ys)
    for r in search.approx_year_quantiles(df).collect():
        ranks = [i + 1 for i, y in enumerate(ys) if y == r["year"]]
        assert any(abs(k - r["q"] * n) <= 0.01 * n + 1 for k in ranks)


def test_filter_annotated(cat):
    df, rows = cat
    want = {r["match_key"] for r in rows if r["demand_libraries"] or r["declined_by"]}
    got = {r["match_key"] for r in search.filter_annotated(df, ["demands", "declined"]).collect()}
    assert got == want
