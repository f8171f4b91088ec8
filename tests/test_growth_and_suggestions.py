"""Monthly growth and title suggestions against plain-Python readings of the same tables."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from unioncat.functions import filing
from unioncat.operators import growth, similar_titles
from unioncat.plans import catalog as catalog_jobs
from unioncat.plans import harvest

from . import bruteforce

ORDER = ("datestamp", "window_start", "page_no", "pos", "path", "source")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def following(month):
    return (month.replace(day=28) + dt.timedelta(days=7)).replace(day=1)


def growth_by_hand(deliveries):
    """One look at all earlier deliveries for every month."""
    dated = sorted((d for d in deliveries if d["datestamp"] is not None), key=lambda d: tuple(d[c] for c in ORDER))
    month, out = dated[0]["datestamp"].date().replace(day=1), {}
    while month <= dated[-1]["datestamp"].date():
        current = {d["record_id"]: d for d in dated if d["datestamp"].date() < following(month)}
        live = defaultdict(list)
        for d in current.values():
            if not d["deleted"]:
                live[d["source"]].append(d["match_key"])
                live[None].append(d["match_key"])
        out |= {(month, s): (len(live[s]), len(set(live[s]))) for s in {None} | {d["source"] for d in dated}}
        month = following(month)
    return out


def test_growth(spark, root):
    deliveries = [{**d, "match_key": None if d["deleted"] else bruteforce.key(d["f"])[0]} for d in bruteforce.deliveries(root)]
    got = harvest.catalog_growth(spark, root).collect()
    assert {(r["month"], r["source"]): (r["n_live"], r["n_titles"]) for r in got} == growth_by_hand(deliveries)


def test_growth_of_records_that_move(spark):
    """Made-up deliveries of few records, which change title and source and come back after a deletion."""
    rng = random.Random(4)
    rows = []
    for i in range(150):
        day = None if i % 40 == 0 else dt.datetime(2030, 1, 1) + dt.timedelta(days=rng.randrange(500))
        gone = rng.random() < 0.3
        rows.append((f"r{rng.randrange(12)}", gone, None if gone else f"k{rng.randrange(4)}", day, dt.datetime(2030, 1, 1), 0, i, "p", rng.choice("ab")))
    schema = "record_id string, deleted boolean, match_key string, datestamp timestamp, window_start timestamp, page_no int, pos int, path string, source string"
    df = spark.createDataFrame(rows, schema)
    got = growth.catalog_growth(df).collect()
    want = growth_by_hand([r.asDict() for r in df.collect()])
    assert {(r["month"], r["source"]): (r["n_live"], r["n_titles"]) for r in got} == want and len(got) == len(want)
    assert growth.catalog_growth(df.where("false")).count() == 0


def suggestions(rows, titles, least):
    """Every listed title held against every catalogue title."""
    out = {}
    for id, words in rows.items():
        scored = [(len(words & w) / len(words | w), k) for k, w in titles.items() if words and w]
        best = max((s for s, _ in scored), default=0)
        if best >= least:
            keys = [k for s, k in scored if s == best]
            out[id] = (min(keys), best, len(keys))
    return out


@pytest.mark.parametrize("least", [0.2, 0.5, 0.6, 1.0])
def test_suggestions_among_common_words(spark, least):
    """Made-up titles of few different words, so that every word is common."""
    rng = random.Random(9)
    title = lambda: " ".join(rng.choice(["Dějiny", "PRAHA", "a", "nové", "mapa,", "kniha", "chata", "hata"]) for _ in range(rng.randrange(7)))
    known, asked = [(f"k{i:03}", title()) for i in range(150)] + [("k999", None)], [(i, title()) for i in range(60)] + [(99, None)]
    cat, rows = spark.createDataFrame(known, "match_key string, title string"), spark.createDataFrame(asked, "id long, title string")
    cut = lambda df, id: {r[id]: set(r["w"] or []) for r in df.select(id, filing.words(F.col("title")).alias("w")).collect()}
    got = similar_titles.most_similar(rows, cat, least).collect()
    assert {r["id"]: (r["match_key"], r["similarity"], r["n_best"]) for r in got} == suggestions(cut(rows, "id"), cut(cat, "match_key"), least)
    assert all(r["catalog_title"] == dict(known)[r["match_key"]] for r in got)


def test_long_titles_ask_for_few_sizes(spark):
    """A made-up title of 40 words, which titles of 20 to 80 words can resemble."""
    title = spark.createDataFrame([([f"w{i:02}" for i in range(40)],)], "rare array<string>")
    rows = similar_titles.asking(title, 0.5).groupBy("word").count().collect()
    assert len(rows) == 21 and {r["count"] for r in rows} == {3}


def test_search_by_words(spark, root):
    """Scores by hand over the words of all live records."""
    from math import log

    from unioncat.operators import store
    from unioncat.plans import common
    titles = defaultdict(set)
    for r in common.live_records(spark, root, ["words"]).collect():
        titles[r["match_key"]] |= set(r["words"] or [])
    common_word = max((w for ws in titles.values() for w in ws), key=lambda w: sum(w in ws for ws in titles.values()))
    rare = min(next(ws for ws in titles.values() if len(ws) > 3))
    asked = {common_word, rare}
    n = {w: sum(w in ws for ws in titles.values()) for w in asked}
    weigh = lambda ws: round(sum(log(1 + len(titles) / n[w]) for w in sorted(asked & ws)), 6)
    want = sorted((-weigh(ws), k, len(asked & ws)) for k, ws in titles.items() if asked & ws)[:30]
    # The filing key writes some letters with a bar, which the words of a query may not hold.
    if any("|" in w for w in asked):
        pytest.skip("the words of this table cannot be typed")
    got = catalog_jobs.full_text_search(spark, root, f"{rare} {common_word.lower()}, {rare}", 30).orderBy("rank").collect()
    assert [(-r["score"], r["match_key"], r["n_words"]) for r in got] == want and [r["rank"] for r in got] == list(range(1, len(want) + 1))
    assert store.WORD_FIELDS == ("100", "245", "650")
