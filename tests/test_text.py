"""Filing order, title variants, duplicate groups and identifier clusters."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from unioncat.functions import filing
from unioncat.operators import text
from unioncat.plans import catalog as catalog_jobs
from unioncat.plans import harvest as harvest_jobs


def test_filing_order(spark):
    titles = ["ihned", "chata", "hrad", "dům", "čaj", "cena"]
    got = text.sort_titles(spark.createDataFrame([(t,) for t in titles], "title string")).orderBy("rank").collect()
    assert [r["title"] for r in got] == ["cena", "čaj", "dům", "hrad", "chata", "ihned"]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5, 6]


def test_filing_key_rules(spark):
    df = spark.createDataFrame([("Æsop's [Fables]: ß×ł  Ĳ ",)], "t string")
    assert df.select(filing.filing_key(F.col("t"))).first()[0] == "AESOPS FABLES  SS L  IJ"


def test_variant_fingerprint_sample(spark):
    df = spark.createDataFrame([("Šedá řeka teče (2x, pomalu) 1877",), ("chata",), ("hata",)], "t string")
    got = [r[0] for r in df.select(filing.variant_fingerprint(F.col("t"))).collect()]
    assert got[0] == hashlib.md5(b"sedarekatece2xpomalu1877").hexdigest()
    assert got[1] == got[2]


def test_sort_titles_ranks_are_a_permutation(spark, data_dir):
    got = catalog_jobs.sort_titles(spark, f"{data_dir}/odd").collect()
    keys = sorted((r["sort_key"], r["title"]) for r in got)
    by_rank = [(r["sort_key"], r["title"]) for r in sorted(got, key=lambda r: r["rank"])]
    assert by_rank == keys and sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))


def test_group_duplicates_folds(spark):
    rows = [("1", "Žlutý kůň", "Novák", "k1"), ("2", "zluty  KUN", "novák", "k2"), ("3", "Jiný", "x", "k3")]
    df = spark.createDataFrame(rows, "record_id string, title string, author string, match_key string")
    got = text.group_duplicates(df).collect()
    assert len(got) == 1 and got[0]["record_ids"] == ["1", "2"] and got[0]["n_match_keys"] == 2
    assert text.group_duplicates(df, fold=False).count() == 0


def test_identifier_clusters_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    recs = __import__("unioncat.plans.common", fromlist=["x"]).live_fields(spark, root)
    from unioncat.functions import keys as K
    links = recs.select(
        "record_id", "match_key",
        F.when(K.isbn_ok(F.col("f020a")), K.isbn13(F.col("f020a"))).alias("i"),
        F.when(F.col("f015a") != "", F.col("f015a")).alias("n"),
        F.when(F.col("title") != "", filing.variant_fingerprint(F.concat("title", "author", "year"))).alias("v"),
    ).collect()
    parent = {r["record_id"]: r["record_id"] for r in links}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in links:
        for kind in ("match_key", "i", "n", "v"):
            if r[kind] is None:
                continue
            k = (kind, r[kind])
            if k in first:
                a, b = find(first[k]), find(r["record_id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = r["record_id"]
    members = defaultdict(list)
    for rid in parent:
        members[find(rid)].append(rid)
    want = {rid: (min(m), len(m)) for m in members.values() for rid in m}
    got = {r["record_id"]: (r["cluster_id"], r["cluster_size"]) for r in harvest_jobs.identifier_clusters(spark, root).collect()}
    assert got == want
