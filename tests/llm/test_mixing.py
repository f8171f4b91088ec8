import pytest

from unioncat.llm.mixing import mix_sources, source_targets, take_documents, words_taken


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Targets by sharing out again whatever full sources leave."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, full = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set()
    while left > 1e-6 and len(full) < len(names):
        part = left / sum(weight[s] for s in names if s not in full)
        left = 0.0
        for s in [s for s in names if s not in full]:
            target[s] += part * weight[s]
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = repeats * sizes[s]
                full.add(s)
    return target


@pytest.fixture()
def rows():
    """Made-up sources of very different sizes; one of them has no name and one has no words."""
    text = lambda n: " ".join(["w"] * n)
    docs = [(i, text(i % 90), "big") for i in range(400)] + [(1000 + i, text(40), "mid") for i in range(60)]
    docs += [(2000, text(7), "small"), (2001, None, "empty"), (2002, "", "empty"), (2003, text(500), None), (2004, text(3), None)]
    return docs + [(2004, text(3), None), (None, text(11), "mid"), (3000, text(5000), "long"), (3001, text(1), "é")]


def test_targets(spark, rows):
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r["source"]: r["target"] for r in got} == pytest.approx(plain_targets(sizes), abs=1e-3)


def test_every_source_meets_its_target(make_docs, rows):
    docs = make_docs(rows)
    taken = words_taken(mix_sources(docs, block_words=16)).collect()
    assert sorted((str(r["doc_id"]), r["size"]) for r in taken) == sorted((str(i), len((t or "").split())) for i, t, _ in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in taken)
    by_source = {}
    for r in taken:
        key = (r["source_size"], r["target"])
        by_source[key] = by_source.get(key, 0) + r["taken"]
    assert all(abs(n - target) <= 1 for (_, target), n in by_source.items())
    assert sorted(map(tuple, taken), key=str) == sorted(map(tuple, words_taken(mix_sources(docs.repartition(5), block_words=16)).collect()), key=str)


def test_slots_keep_the_shares_throughout(make_docs):
    rows = [(i, "w " * 64, "abc"[i % 3]) for i in range(900)]
    mixture = mix_sources(make_docs(rows), block_words=64).where("slot IS NOT NULL").toPandas()
    # The first source is full at twice its size; the others share the rest as 1 to 2.
    for part in range(3):
        stretch = mixture[(mixture.slot >= part * 400) & (mixture.slot < part * 400 + 400)]
        shares = stretch.groupby("source_no").size() / len(stretch)
        assert shares.tolist() == pytest.approx([4 / 9, 5 / 27, 10 / 27], abs=0.01)


def test_no_documents(make_docs):
    assert words_taken(mix_sources(make_docs([]))).count() == 0


def test_taken_documents_keep_all_columns(make_docs):
    docs = make_docs([(i, "w " * 64, "abc"[i % 3]) for i in range(30)])
    assert take_documents(docs).schema == docs.schema
