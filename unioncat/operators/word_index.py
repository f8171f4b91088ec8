"""A word index over catalogue titles: which titles hold a word, and the search that ranks them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import dims


def title_words(live_store: DataFrame) -> DataFrame:
    """Per match key of live records: the title of the one with the smallest id, and the words of all of them.

    Equal words of a title are first put together, so one with very many records never lies in a single task.
    """
    rows = live_store.select("match_key", F.struct("record_id", "title").alias("record"), F.explode_outer("words").alias("word"))
    rows = rows.groupBy("match_key", "word").agg(F.min("record").alias("record"))
    return rows.groupBy("match_key").agg(F.min("record")["title"].alias("title"), F.sort_array(F.collect_list("word")).alias("words"))


def postings(titles: DataFrame) -> DataFrame:
    """One row per word and title."""
    return titles.select(F.explode("words").alias("word"), "match_key")


def changed_postings(old: DataFrame, new: DataFrame) -> tuple[DataFrame, Column]:
    """The postings in which two versions of some titles differ, and the condition for those that are gone."""
    none = F.array().cast("array<string>")
    a, b = F.coalesce("was", none), F.coalesce("words", none)
    j = old.select("match_key", F.col("words").alias("was")).join(new.select("match_key", "words"), "match_key", "full")
    differ = lambda x, y, gone: F.transform(F.array_except(x, y), lambda w: F.struct(w.alias("word"), F.lit(gone).alias("left")))
    rows = j.select(F.explode(F.concat(differ(a, b, True), differ(b, a, False))).alias("p"), "match_key")
    return rows.select("p.word", "match_key", "p.left"), F.col("left")


def best_titles(hits: DataFrame, n_titles: int, limit: int) -> DataFrame:
    """The ``limit`` titles that hold the rarest words: ``rank, match_key, score, n_words``.

    ``hits`` are the postings of the searched words.  A word of n titles weighs
    ln(1 + n_titles / n), and a title's score adds up its words, to 6 decimals;
    ties go to the smaller key.
    """
    weights = hits.groupBy("word").agg(F.log(1 + F.lit(n_titles) / F.count(F.lit(1))).alias("weight"))
    found = hits.join(dims.small(weights), "word").groupBy("match_key").agg(F.round(F.sum("weight"), 6).alias("score"), F.count(F.lit(1)).cast("int").alias("n_words"))
    order = [F.desc("score"), F.asc("match_key")]
    return found.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
