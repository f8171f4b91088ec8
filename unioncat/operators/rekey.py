"""Recompute stored keys from stored XML, and measure what a change of rules moves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..sources.feed import XML_OPTIONS
from . import matching


def reparse(store: DataFrame) -> DataFrame:
    """Stored rows with their XML parsed again into ``marc`` (corrupt rows flagged)."""
    return store.withColumn("marc", F.from_xml(F.col("xml"), schemas.MARC_RECORD, XML_OPTIONS))


def rekey_records(live_store: DataFrame, rules: str = "compat") -> tuple[DataFrame, DataFrame]:
    """(rekeyed rows, rejects): old and new key of every live record, from its stored XML.

    A record whose XML does not parse goes to the rejects with its id.
    """
    parsed = reparse(live_store.select("record_id", F.col("match_key").alias("old_match_key"),
                                       F.col("key_type").alias("old_key_type"), "xml"))
    ok = F.col("marc._corrupt_record").isNull()
    keyed = matching.with_match_key(matching.with_normalized(matching.with_match_fields(parsed.where(ok))), rules)
    rows = keyed.select("record_id", "old_match_key", "old_key_type",
                        F.col("match_key").alias("new_match_key"), F.col("key_type").alias("new_key_type"),
                        (F.col("match_key") != F.col("old_match_key")).alias("changed"))
    rejects = parsed.where(~ok).select("record_id", F.col("marc._corrupt_record").alias("xml"))
    return rows, rejects


def key_migration_impact(rekeyed: DataFrame, offer_items: DataFrame, demands: DataFrame) -> DataFrame:
    """Old groups that split or merge under new keys, and the annotations they strand.

    A group is stable when all its members map to one new key that no other
    old group maps to.  ``merged_with`` counts other old keys sharing any of
    its new keys: for a group with one new key that is the new key's other
    old keys; only split groups are joined back to the old keys of their new
    keys, so no all-pairs product is formed inside a large new key.
    """
    edges = rekeyed.select(F.col("old_match_key").alias("old"), F.col("new_match_key").alias("new"))
    members = edges.groupBy("old").agg(F.count(F.lit(1)).alias("n_records"),
                                       F.count_distinct("new").alias("n_new_keys"))
    pairs = edges.distinct()
    olds_per_new = pairs.groupBy("new").agg(F.count(F.lit(1)).alias("n_old"))
    single = (members.where(F.col("n_new_keys") == 1).join(pairs, "old").join(olds_per_new, "new")
              .select("old", (F.col("n_old") - 1).alias("merged_with")))
    split_pairs = members.where(F.col("n_new_keys") > 1).select("old").join(pairs, "old")
    split = (split_pairs.join(pairs.withColumnRenamed("old", "other"), "new")
             .where(F.col("other") != F.col("old")).groupBy("old")
             .agg(F.count_distinct("other").alias("merged_with")))
    split = members.where(F.col("n_new_keys") > 1).select("old").join(split, "old", "left").fillna(0)
    impact = members.join(single.unionByName(split), "old")
    unstable = impact.where((F.col("n_new_keys") > 1) | (F.col("merged_with") > 0))
    lines = offer_items.groupBy(F.col("match_key").alias("old")).agg(F.count(F.lit(1)).alias("n_offer_lines"))
    dem = demands.groupBy(F.col("match_key").alias("old")).agg(F.count(F.lit(1)).alias("n_demands"))
    out = unstable.join(lines, "old", "left").join(dem, "old", "left")
    return out.select(F.col("old").alias("old_match_key"), "n_records", "n_new_keys",
                      F.col("merged_with").cast("bigint").alias("merged_with"),
                      F.coalesce("n_offer_lines", F.lit(0)).cast("bigint").alias("n_offer_lines"),
                      F.coalesce("n_demands", F.lit(0)).cast("bigint").alias("n_demands"))
