"""Exact duplicates through an extendible-hash index kept on shared files.

Texts are equal when their bytes agree after every run of white space is replaced by one space.

1. Spark groups rows by hash key *and* normalised text, so bytes decide, and copies shrink to one entry per task before
   anything is shuffled. Every distinct text gives one index entry.
2. The directory starts with one bucket. It doubles, one more leading bit of the key at a time, and every doubling
   splits the buckets that hold more than ``capacity`` entries. It has at most ``2 ** DIRECTORY_BITS`` slots.
3. Owner tasks take ranges of whole buckets, put entries that share a key into a chain, and write them in key order.
   Different texts with the same key are thus different links of a chain.
4. Every row looks up its key and chain link, and learns which document stays.

Nulls and odd rows: a null text counts as empty, and all empty texts are equal. A null id is larger than any other. Of
rows that repeat both id and text, one stays. Other columns, whatever their names, play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import SPACE, free_name, stored

#: The directory tells buckets apart by this many leading bits of a key at most; this bounds what is broadcast.
DIRECTORY_BITS = 16

#: Exact duplicates as DuckDB SQL: what ``find_copies`` returns.
FIND_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACE}+", " ")


def hash_key(body: Column, key_bits: int = 64) -> Column:
    """The leading ``key_bits`` bits of a 64-bit hash; the bits after them are zero."""
    key = F.xxhash64(body)
    return key if key_bits == 64 else F.shiftleft(F.shiftrightunsigned(key, 64 - key_bits), 64 - key_bits)


def directory(entries: DataFrame, capacity: int) -> DataFrame:
    """``(slot, bucket)``: the bucket of every slot in use, named by its first slot."""
    slots = entries.groupBy(F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).alias("slot")).count()
    by_depth = slots.select(
        "slot", "count", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS - 1))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)"))
    overfull = by_depth.groupBy("depth", "prefix").agg((F.sum("count") > capacity).alias("split"))
    return (
        by_depth.join(overfull, ["depth", "prefix"])
        .groupBy("slot")
        .agg(F.sum(F.col("split").cast("int")).alias("depth"))
        .select(
            "slot",
            F.expr(f"shiftleft(shiftright(slot, {DIRECTORY_BITS} - depth), {DIRECTORY_BITS} - depth)").alias("bucket"),
        )
    )


def build_index(docs: DataFrame, text: str = "text", id: str = "doc_id", capacity: int = 20_000, key_bits: int = 64) -> DataFrame:
    """One row per distinct text: ``bucket, key, link, keep_id, group_size, text_sha256``, read from the index files."""
    texts = docs.select(F.col(id).alias("doc_id"), normalised(F.col(text)).alias("body"))
    entries = stored(
        texts.groupBy(hash_key(F.col("body"), key_bits).alias("key"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")),
        "copies-entries",
    )
    slot = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    chain = Window.partitionBy("bucket", "key").orderBy("keep_id", "text_sha256")
    owned = (
        entries.withColumn("slot", slot)
        .join(F.broadcast(directory(entries, capacity)), "slot")
        .drop("slot")
        .repartitionByRange("bucket")
        .withColumn("link", F.row_number().over(chain))
    )
    return stored(owned.select("bucket", "key", "link", "keep_id", "group_size", "text_sha256"), "copies-index")


def find_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", capacity: int = 20_000, key_bits: int = 64) -> DataFrame:
    """For every row its ``doc_id, keep_id, group_size, kept, text_sha256`` and its ``link`` in the key's chain."""
    index = build_index(docs, text, id, capacity, key_bits)
    body = normalised(F.col(text))
    rows = (
        docs.select(F.col(id).alias("doc_id"), hash_key(body, key_bits).alias("key"), F.sha2(body, 256).alias("text_sha256"))
        .groupBy("doc_id", "key", "text_sha256")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    return (
        rows.join(index.drop("bucket"), ["key", "text_sha256"])
        .withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)).alias("kept"),
            "text_sha256",
            "link",
        )
    )


def drop_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", capacity: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for every distinct text."""
    index = build_index(docs, text, id, capacity)
    place = free_name(docs, "place")
    keepers = index.select(F.concat_ws(":", "text_sha256", F.col("keep_id").cast("string")).alias(place))
    rows = docs.withColumn(place, F.concat_ws(":", F.sha2(normalised(F.col(text)), 256), F.col(id).cast("string")))
    return rows.join(keepers, place, "left_semi").dropDuplicates([place]).drop(place)
