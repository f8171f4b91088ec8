"""Title text: filing order, duplicate groups and title variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import filing
from ..functions import keys as K
from . import ranking


def sort_titles(titles: DataFrame, column: str = "title") -> DataFrame:
    """Distinct titles with their filing key and their 1-based rank in filing order.

    The rank is computed without a single-partition window: rows are range
    partitioned and sorted on (key, title), numbered within partitions, and
    offset by the sizes of earlier partitions.
    """
    t = titles.select(F.col(column).alias("title")).where(F.col("title").isNotNull()).distinct()
    keyed = t.withColumn("sort_key", filing.filing_key(F.col("title")))
    return ranking.global_rank(keyed, ["sort_key", "title"], "rank").select("title", "sort_key", "rank")


def group_duplicates(records: DataFrame, fold: bool = True) -> DataFrame:
    """Fingerprints of title and author shared by at least two records.

    With ``fold`` the fingerprint ignores spaces, case and Czech accents;
    without it, it is the MD5 of title, a tab and author as they are.
    """
    fp = K.fingerprint(F.col("title"), F.col("author")) if fold else \
        F.md5(F.concat_ws("\t", F.col("title"), F.col("author")))
    g = records.select(fp.alias("fingerprint"), "record_id", "match_key").groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        F.count_distinct("match_key").alias("n_match_keys"))
    return g.where(F.col("n_records") >= 2)


def group_title_variants(records: DataFrame) -> DataFrame:
    """Variant fingerprints of titles shared by at least two records."""
    g = (records.select(filing.variant_fingerprint(F.col("title")).alias("variant"), "title", "match_key")
         .groupBy("variant").agg(F.count(F.lit(1)).alias("n_records"),
                                 F.sort_array(F.collect_set("title")).alias("titles"),
                                 F.count_distinct("match_key").alias("n_match_keys")))
    return g.where(F.col("n_records") >= 2)


def cross_key_duplicates(records: DataFrame) -> DataFrame:
    """Books split across keys: one title+author+year variant carrying several match keys."""
    v = filing.variant_fingerprint(F.concat(F.col("title"), F.col("author"), F.col("year")))
    g = (records.where(F.col("title") != "").select(v.alias("variant"), "match_key", "key_type")
         .groupBy("variant").agg(F.sort_array(F.collect_set("match_key")).alias("match_keys"),
                                 F.sort_array(F.collect_set("key_type")).alias("key_types"),
                                 F.count(F.lit(1)).alias("n_records")))
    return g.where(F.size("match_keys") >= 2)


__all__ = ["sort_titles", "group_duplicates", "group_title_variants", "cross_key_duplicates"]
