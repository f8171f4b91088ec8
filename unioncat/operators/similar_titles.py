"""The most similar catalogue title for each listed title, by the words they share.

Titles are compared as sets of words.  Two sets of a given similarity share a
word among their rarest few, so only titles that do are compared; that holds for
common words too, so nothing is left out.  Equal sets are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import filing


def word_sets(titles: DataFrame) -> DataFrame:
    """``titles`` with their sorted words in ``words``; titles without words are left out."""
    return titles.withColumn("words", F.sort_array(filing.words(F.col("title")))).where(F.size("words") > 0)


def rarest_first(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """Distinct ``words`` with the same words in ``rare``, those of the fewest catalogue titles first."""
    words = sets.select("words", F.explode("words").alias("word")).join(counts, "word", "left")
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))
    return words.groupBy("words").agg(order["word"].alias("rare"))


def _least(size: Column, share: float) -> Column:
    """The smallest whole number that is at least ``share`` of a size."""
    return F.ceil(size * F.lit(share) - F.lit(1e-9)).cast("int")


def offered(rare: Column, share: float) -> Column:
    """The words that a set has to offer for a comparison: all but the most common ones."""
    return F.slice(rare, F.lit(1), F.size(rare) - _least(F.size(rare), share) + 1)


def _band(size: Column) -> Column:
    """Sizes by their number of binary digits."""
    return F.length(F.bin(size))


def asking(sets: DataFrame, share: float) -> DataFrame:
    """One row per offered word of a set and band of sizes that a set of the given similarity can have."""
    n = F.size("rare")
    bands = F.sequence(_band(_least(n, share)), _band(F.floor(n / F.lit(share) + F.lit(1e-9))))
    return sets.select("rare", F.explode(bands).alias("band")).select("band", F.explode(offered(F.col("rare"), share)).alias("word"), F.col("rare").alias("asked"))


def most_similar(rows: DataFrame, catalog: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """For each row of ``rows`` (with a ``title``) the most similar title of ``catalog`` (``match_key, title``).

    Adds ``match_key, catalog_title, similarity, n_best``.  Similarity is the
    number of words in both titles over that in either, at least
    ``min_similarity`` (above 0).  Ties go to the smallest key, and ``n_best``
    counts the keys that reach the same similarity.
    """
    known = word_sets(catalog).groupBy("words").agg(F.min(F.struct("match_key", "title")).alias("first"), F.count(F.lit(1)).alias("n_keys"))
    asked = word_sets(rows)
    counts = known.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Sizes must fit as well; as part of the join key they also break up the most common words.
    left = asking(rarest_first(asked.select("words").distinct(), counts), min_similarity)
    right = rarest_first(known, counts).select(_band(F.size("rare")).alias("band"), F.explode(offered(F.col("rare"), min_similarity)).alias("word"), F.col("rare").alias("other"))
    # A pair that shares several offered words is compared at the first of them.
    met = F.array_intersect(offered(F.col("asked"), min_similarity), offered(F.col("other"), min_similarity))
    pairs = left.join(right, ["word", "band"]).where(F.get(met, F.lit(0)) == F.col("word"))
    shared = F.size(F.array_intersect("asked", "other"))
    pairs = pairs.withColumn("similarity", shared / (F.size("asked") + F.size("other") - shared)).where(F.col("similarity") >= min_similarity)
    pairs = pairs.select(F.sort_array("asked").alias("words"), F.sort_array("other").alias("other"), "similarity")
    found = pairs.join(known.withColumnRenamed("words", "other"), "other").groupBy("words", "similarity").agg(F.min("first").alias("first"), F.sum("n_keys").alias("n_best"))
    best = found.groupBy("words").agg(F.max_by(F.struct("first", "n_best"), "similarity").alias("best"), F.max("similarity").alias("similarity"))
    return asked.join(best, "words").select(
        *rows.columns, F.col("best.first.match_key").alias("match_key"), F.col("best.first.title").alias("catalog_title"), "similarity", F.col("best.n_best").alias("n_best"))
