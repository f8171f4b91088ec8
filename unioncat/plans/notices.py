"""Notification and offer-expiry jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import notices
from . import common, versions


def default_as_of(spark: SparkSession, root: str):
    """Midnight after the newest offer date: the moment an expiry run would look at the offers."""
    d = common.table(spark, root, "offers").agg(F.max("offer_date")).first()[0]
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) if d else dt.datetime(1970, 1, 1)


OUTBOX = "kind string, offer_id long, item_id long, library_id long, recipient string, subject string, body string"


def expire_offers(spark: SparkSession, root: str, as_of=None, days: int = notices.EXPIRY_DAYS) -> DataFrame:
    as_of = default_as_of(spark, root) if as_of is None else as_of
    return notices.expire_offers(common.table(spark, root, "offers"), common.table(spark, root, "libraries"),
                                 as_of, days)


def expiry_notices(spark: SparkSession, root: str, as_of=None, days: int = notices.EXPIRY_DAYS, **template) -> DataFrame:
    as_of = default_as_of(spark, root) if as_of is None else as_of
    return notices.expiry_notices(common.exchange(spark, root), as_of, days, **template)


def offer_expiry_run(spark: SparkSession, root: str, as_of=None, days: int = notices.EXPIRY_DAYS,
                     outbox: str | None = None, offers_out: str | None = None, **template) -> DataFrame:
    """Notify, then archive: append new notices to the outbox, then write the offers snapshot.

    Notices already in the outbox (same ``notice_id``) are not appended
    again, and the offers snapshot is written only after the outbox commit,
    so a retry after a failure neither loses nor repeats a notice.  While
    another run for the same time is active, nothing is done.
    """
    as_of = default_as_of(spark, root) if as_of is None else as_of
    ex = common.exchange(spark, root)
    box = versions.VersionedTable(outbox or versions.default_root(spark, "outbox"))
    snap = versions.VersionedTable(offers_out or versions.default_root(spark, "offers"))
    with box.claim(spark, f"{as_of}".replace(" ", "T").replace(":", "-")) as free:
        if free:
            offers = snap.read_latest(spark) if snap.latest(spark) else ex.offers
            ex = type(ex)(offers, ex.offer_items, ex.demands, ex.votes, ex.libraries)
            fresh = notices.expiry_notices(ex, as_of, days, **template)
            sent = box.read_all(spark)
            if sent is not None:
                fresh = fresh.join(sent.select("notice_id"), "notice_id", "left_anti")
            box.write(fresh)
            snap.write(notices.expire_offers(offers, ex.libraries, as_of, days).drop("expired_now"))
    if box.latest(spark) is None:
        return spark.createDataFrame([], OUTBOX)
    return box.read_all(spark).select("kind", "offer_id", "item_id", "library_id", "recipient", "subject", "body")


def demand_notices(spark: SparkSession, root: str, cut=None, **template) -> DataFrame:
    """Notices for demands matched by records that arrived in pages at or after ``cut``."""
    cut = common.default_cut(spark, root) if cut is None else cut
    s = common.stored_records(spark, root)
    arrivals = s.where(F.col("window_start") >= F.lit(cut).cast("timestamp"))
    return notices.demand_notices(arrivals, common.exchange(spark, root), **template)

