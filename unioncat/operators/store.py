"""The record store: one row per record identifier with its current version.

A delivery's version order is (datestamp, window_start, page_no, pos), with
path and source as final tie-breakers so the order is total.  The newest
version wins and tombstones compete like any version, so an old version that
arrives after a delete never revives the record.

The winner per identifier is a ``max_by`` aggregate: Spark combines it
map-side before the shuffle, so an identifier delivered very many times never
lands whole in one task, and only the columns a caller asks for travel
through the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import filing
from ..functions.marc import FIELD_COLUMNS, field_texts, subfield_values
from ..sources import feed
from . import matching

VERSION_ORDER = ["datestamp", "window_start", "page_no", "pos", "path", "source"]
STORE_COLUMNS = ["record_id", "source", "datestamp", "deleted", "match_key", "key_type", "is_national"]
PROVENANCE = ["window_start", "page_no", "pos", "path"]
#: Author, title and subjects: the fields whose words a title can be found by.
WORD_FIELDS = ("100", "245", "650")


def catalog_year(c008: Column) -> Column:
    """Publication year from 008 positions 8-11: an int literal from 1000 to 2049, else 0."""
    s = F.substring(c008, 8, 4)
    v = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))
    return F.when((v >= 1000) & (v <= 2049), v).otherwise(F.lit(0))


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """Per ``key``, the ``payload`` columns of the row with the greatest ``order``."""
    v = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(v.alias("_v")).select(key, "_v.*")


def keyed_deliveries(pages: DataFrame, rules: str = "compat", escaped: bool = True,
                     keep_rejects: bool = False) -> DataFrame:
    """Every parseable delivery with an identifier, with its fields and keys.

    Tombstones carry null keys.  Deliveries whose payload cannot be parsed
    are rejects and are left out (``route_changes`` reports them).
    """
    d = feed.deliveries(pages, escaped).where(F.col("record_id").isNotNull())
    if not keep_rejects:
        d = d.where(F.col("parse_ok"))
    live = ~F.col("deleted") & F.col("parse_ok")
    # Everything is read out of the parsed record in one step, so that the steps after it need not copy the record.
    d = d.withColumns({
        "_xml": F.when(live, feed.marc_xml(F.col("marc"))),
        "_subjects": F.when(live, F.array_distinct(subfield_values(F.col("marc"), "650", "a"))),
        "_text": F.when(live, F.array_join(field_texts(F.col("marc"), WORD_FIELDS), " ")),
    })
    k = matching.keyed(d, "marc", rules)
    return k.select(
        *[c for c in k.columns if c not in ("match_key", "key_type", "is_national", "_xml", "_subjects", "_text")],
        F.when(live, F.col("match_key")).alias("match_key"),
        F.when(live, F.col("key_type")).alias("key_type"),
        F.when(live, F.col("is_national")).alias("is_national"),
        F.when(live, catalog_year(F.col("c008"))).alias("catalog_year"),
        F.col("_xml").alias("xml"),
        F.col("_subjects").alias("subjects"),
        F.when(live, filing.words(F.col("_text"))).alias("words"),
    )


def current_versions(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """One row per identifier: ``columns`` of its newest delivery, plus provenance."""
    payload = list(dict.fromkeys([c for c in STORE_COLUMNS if c != "record_id"] + PROVENANCE + list(columns)))
    return latest_per_key(deliveries, "record_id", VERSION_ORDER, payload)


def record_store(pages: DataFrame, columns: list[str] = (), full: bool = False, rules: str = "compat") -> DataFrame:
    """The record store built from harvested pages.

    ``full`` is a full harvest: tombstones are skipped, so identifiers whose
    deliveries are all deletes are absent.  ``columns`` adds delivery columns
    (match fields, normalized fields, ``xml``, ``catalog_year``) to each row.
    """
    d = keyed_deliveries(pages, rules)
    if full:
        d = d.where(~F.col("deleted"))
    return current_versions(d, list(columns))


def live(store: DataFrame) -> DataFrame:
    return store.where(~F.col("deleted"))


def harvest_records(pages: DataFrame) -> DataFrame:
    """Incremental harvest: the current version of every identifier, tombstones kept."""
    return record_store(pages, ["xml"]).select(*STORE_COLUMNS, "xml")


def full_harvest(pages: DataFrame) -> DataFrame:
    """Full harvest: tombstones ignored; the store is rebuilt from live deliveries only."""
    return record_store(pages, ["xml"], full=True).select(
        "record_id", "source", "datestamp", "match_key", "key_type", "is_national", "xml")


def live_fields(pages: DataFrame) -> DataFrame:
    """Live records with all extracted and normalized match fields."""
    return live(record_store(pages, FIELD_COLUMNS + matching.NORMALIZED_COLUMNS))


def upsert_records(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of keyed deliveries to a store; keep each identifier's newest version.

    Stored rows keep their provenance columns, so they compete with the batch
    on the same total order; at equal datestamps the batch's later window
    wins.  ``old_match_key`` is the stored key (null if absent or a
    tombstone).  Replaying the batch changes nothing.
    """
    cols = [c for c in store.columns if c not in ("old_match_key",)]
    incoming = batch.select(*cols)
    merged = current_versions(store.select(*cols).unionByName(incoming), [c for c in cols if c != "record_id"])
    old = store.select("record_id", F.when(~F.col("deleted"), F.col("match_key")).alias("old_match_key"))
    return merged.join(old, "record_id", "left")


def newer_versions(store: DataFrame, newest: DataFrame) -> DataFrame:
    """The rows of ``newest`` (one per identifier) that replace those of a store or are new to it.

    ``old_match_key`` is the key that the record had in the store, null if it was absent or deleted.
    """
    order = F.struct(*VERSION_ORDER)
    old = store.select("record_id", order.alias("_stored"), F.when(~F.col("deleted"), F.col("match_key")).alias("old_match_key"))
    j = newest.join(old, "record_id", "left")
    return j.where(F.col("_stored").isNull() | (order > F.col("_stored"))).drop("_stored")


def apply_deletes(deliveries: DataFrame, store: DataFrame) -> DataFrame:
    """Identifiers whose current version is a tombstone, with the key they last had.

    ``last_match_key`` is the key of the newest non-deleted delivery before
    the tombstone; ``had_live`` says whether any live version existed.
    """
    tomb = store.where(F.col("deleted")).select("record_id", "source", F.col("datestamp").alias("deleted_at"))
    last_live = latest_per_key(deliveries.where(~F.col("deleted")), "record_id", VERSION_ORDER, ["match_key"])
    return (tomb.join(last_live.withColumnRenamed("match_key", "last_match_key"), "record_id", "left")
            .select("record_id", "source", "deleted_at", "last_match_key",
                    F.col("last_match_key").isNotNull().alias("had_live")))


def scan_changes(store: DataFrame, since, as_of) -> DataFrame:
    """Stored rows with ``since < datestamp <= as_of`` (no lower bound when ``since`` is None)."""
    cond = F.col("datestamp") <= F.lit(as_of).cast("timestamp")
    if since is not None:
        cond = cond & (F.col("datestamp") > F.lit(since).cast("timestamp"))
    return store.where(cond).select("record_id", "source", "datestamp", "deleted", "match_key", "key_type")


def _after(cursor, place: Column | None = None) -> Column:
    """Whether a place in time is after a (datestamp, identifier) cursor; a missing datestamp comes first."""
    here = F.struct(F.lit(cursor[0]).cast("timestamp").alias("datestamp"), F.lit(cursor[1]).alias("record_id"))
    return (F.struct("datestamp", "record_id") if place is None else place) > here


def timeline(store: DataFrame) -> DataFrame:
    """The store's rows dealt out by datestamp and identifier; ``part`` numbers the ranges, each of them sorted."""
    order = [F.asc_nulls_first("datestamp"), F.asc("record_id")]
    n = int(store.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = store.select("record_id", "datestamp", "deleted").repartitionByRange(n, *order).sortWithinPartitions(*order)
    return rows.withColumn("part", F.spark_partition_id())


def timeline_ranges(rows: DataFrame) -> DataFrame:
    """The last place and the number of rows of every part of a timeline."""
    return rows.groupBy("part").agg(F.max(F.struct("datestamp", "record_id")).alias("last"), F.count(F.lit(1)).alias("n"))


def timeline_part(rows: DataFrame, ranges: DataFrame, after=None, size: int = 100) -> DataFrame:
    """The parts of a timeline that hold the ``size`` rows after a cursor.

    Part numbers rise with the rows, so Parquet statistics let the scan skip the files of all other parts.
    """
    here = Window.orderBy("part")
    left = ranges if after is None else ranges.where(_after(after, F.col("last")))
    # The first part may have few rows after the cursor, so only the parts between it and another one count.
    between = F.sum("n").over(here.rowsBetween(Window.unboundedPreceding, -1)) - F.first("n").over(here)
    first, last = left.withColumn("between", F.coalesce(between, F.lit(-1))).where(F.col("between") < size).agg(F.min("part"), F.max("part")).first()
    return rows.where("false") if first is None else rows.where(F.col("part").between(first, last))


def page_records(store: DataFrame, after=None, size: int = 100) -> DataFrame:
    """The next ``size`` rows after a (datestamp, record_id) cursor, ties never skipped; rows without datestamp come first."""
    rows = store.select("record_id", "datestamp", "deleted")
    if after is not None:
        rows = rows.where(_after(after))
    order = [F.asc_nulls_first("datestamp"), F.asc("record_id")]
    return rows.orderBy(*order).limit(size).withColumn("seq", F.row_number().over(Window.orderBy(*order))).select(
        "seq", "record_id", "datestamp", "deleted")


def representative_records(live_store: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the live member with the smallest identifier (map-side combined ``min_by``)."""
    rows = live_store.select("match_key", "record_id", "source", "datestamp")
    if keys is not None:
        rows = rows.where(F.col("match_key").isin(list(keys)))
    v = F.min_by(F.struct("record_id", "source", "datestamp"), F.col("record_id"))
    return rows.groupBy("match_key").agg(v.alias("_v")).select("match_key", "_v.*")


def lookup_records(ids: DataFrame, store: DataFrame) -> DataFrame:
    """The live stored record for each requested id; a miss gives nulls and ``<xml/>``."""
    live_rows = live(store).select("record_id", "source", "datestamp", "match_key", "xml")
    j = ids.select("record_id").distinct().join(live_rows, "record_id", "left")
    found = F.col("source").isNotNull()
    return j.select("record_id", found.alias("found"), "source", "datestamp", "match_key",
                    F.when(found, F.col("xml")).otherwise(F.lit("<xml/>")).alias("xml"))
