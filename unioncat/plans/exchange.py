"""Exchange jobs: lines, libraries, validation, matching and activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import exchange, holdings
from . import common, versions


def offer_lines(spark: SparkSession, root: str, offer_ids=None, keys=None) -> DataFrame:
    return exchange.offer_lines(common.exchange(spark, root), offer_ids, keys)


def demand_lines(spark: SparkSession, root: str) -> DataFrame:
    return exchange.demand_lines(common.exchange(spark, root))


def vote_lines(spark: SparkSession, root: str, vote_ids=None) -> DataFrame:
    return exchange.vote_lines(common.exchange(spark, root), vote_ids)


def library_profiles(spark: SparkSession, root: str, role: str | None = None) -> DataFrame:
    return exchange.library_profiles(common.table(spark, root, "libraries"), common.table(spark, root, "roles"), role)


def validate_exchange_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows that break references between the exchange tables, written to a quarantine table."""
    table = versions.VersionedTable(out or versions.default_root(spark, "exchange-quarantine"))
    return table.save(exchange.validate_exchange_tables(common.exchange(spark, root)))


def update_libraries(spark: SparkSession, root: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the libraries as the contact edits in ``library_edits`` leave them, dated ``as_of`` (default: today)."""
    edits = common.table(spark, root, "library_edits").withColumnRenamed("edit_no", "seq")
    table = versions.VersionedTable(out or versions.default_root(spark, "libraries"))
    return table.save(exchange.update_libraries(common.table(spark, root, "libraries"), edits, as_of or dt.date.today()))


def offer_protocol(spark: SparkSession, root: str) -> DataFrame:
    return exchange.offer_protocol(common.exchange(spark, root))


def offer_demand_matches(spark: SparkSession, root: str) -> DataFrame:
    return exchange.offer_demand_matches(common.exchange(spark, root))


def library_activity(spark: SparkSession, root: str) -> DataFrame:
    return exchange.library_activity(common.exchange(spark, root))


def allocate_offers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give open offer lines to libraries that want them, and write the lines with their receivers as a new version."""
    ex = common.exchange(spark, root)
    work = out or versions.default_root(spark, "allocation")
    chosen = versions.VersionedTable(f"{work}/allocations")
    chosen.write(exchange.allocate_offers(ex))
    chosen = chosen.read_latest(spark)
    new = chosen.select("item_id", F.col("receiver_id").alias("_receiver"))
    given = F.col("_receiver").isNotNull()
    lines = ex.offer_items.join(new, "item_id", "left").select(
        *[c for c in ex.offer_items.columns if c not in ("receiver_id", "received_at")],
        F.coalesce("receiver_id", "_receiver").alias("receiver_id"),
        F.when(given, F.current_timestamp()).otherwise(F.col("received_at")).alias("received_at"))
    versions.VersionedTable(f"{work}/offer_items").write(lines.select(*ex.offer_items.columns))
    return chosen


def last_copy_check(spark: SparkSession, root: str) -> DataFrame:
    """For each open offer line, how many copies other libraries hold."""
    classified = holdings.classify_shelfmarks(common.table(spark, root, "holdings"), common.table(spark, root, "prefixes"))
    return exchange.last_copy_check(common.exchange(spark, root), common.live_records(spark, root), classified)
