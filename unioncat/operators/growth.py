"""Growth of the union catalogue month by month, from the times at which each record version came and went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import VERSION_ORDER


def versions_by_month(deliveries: DataFrame) -> DataFrame:
    """Per record and month in which it was delivered, the version that holds from the end of that month.

    Many deliveries of one record are combined before they are shuffled.
    """
    month = F.trunc("datestamp", "month").alias("month")
    newest = F.max_by(F.struct("source", "deleted", "match_key"), F.struct(*VERSION_ORDER)).alias("v")
    return deliveries.where("datestamp IS NOT NULL").groupBy("record_id", month).agg(newest).select("record_id", "month", "v.*")


def comings_and_goings(versions: DataFrame) -> DataFrame:
    """``source, match_key, month, change``: how many more live records a title has from that month on.

    Each version adds a record until the month of the next one.
    """
    following = F.lead("month").over(Window.partitionBy("record_id").orderBy("month"))
    live = versions.withColumn("until", following).where("NOT deleted")
    events = F.array(F.struct("month", F.lit(1).alias("change")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))
    rows = live.select("source", "match_key", F.explode(events).alias("e")).where("e.month IS NOT NULL")
    return rows.groupBy("source", "match_key", "e.month").agg(F.sum("e.change").alias("change")).where("change != 0")


def _titles(changes: DataFrame, by: list[str]) -> DataFrame:
    """Changes in the number of titles that have any live record."""
    now = F.sum("change").over(Window.partitionBy(*by, "match_key").orderBy("month"))
    rows = changes.groupBy(*by, "match_key", "month").agg(F.sum("change").alias("change")).withColumn("now", now)
    held, before = (F.col("now") > 0).cast("int"), (F.col("now") - F.col("change") > 0).cast("int")
    return rows.groupBy(*by, "month").agg(F.sum(held - before).alias("titles"))


def catalog_growth(deliveries: DataFrame) -> DataFrame:
    """Live records and distinct titles at the end of every month: ``month, source, n_live, n_titles``.

    One row per month for every source that ever delivered, and one with a null
    source for all of them together.  Needs keyed deliveries; those without a
    datestamp are left out.  ``deliveries`` is read twice, so pass stored rows.
    """
    changes = comings_and_goings(versions_by_month(deliveries))
    records = changes.groupBy("source", "month").agg(F.sum("change").alias("live"))
    per_source = records.join(_titles(changes, ["source"]), ["source", "month"], "full")
    union = changes.groupBy("month").agg(F.sum("change").alias("live")).join(_titles(changes, []), "month", "full").withColumn("source", F.lit(None).cast("string"))
    dated = deliveries.where("datestamp IS NOT NULL")
    month = F.trunc("datestamp", "month")
    first, last = dated.agg(F.min(month), F.max(month)).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    # A rollup lists every source, and null for all of them.
    grid = dated.rollup("source").count().select("source", F.explode(months).alias("month"))
    changed = per_source.unionByName(union).select("month", F.struct("source").alias("of"), "live", "titles")
    rows = grid.withColumn("of", F.struct("source")).join(changed, ["month", "of"], "left")
    so_far = Window.partitionBy("of").orderBy("month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(f"n_{c}")
    return rows.select("month", "source", total("live"), total("titles"))
