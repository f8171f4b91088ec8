"""Streaming demand alerts: one notice per (demand, record), across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import notices, store
from ..plans.versions import VersionedTable
from ..sources.tables import Exchange
from .common import committed, run


def alerts_batch(batch: DataFrame, batch_id: int, outbox: VersionedTable, ex: Exchange) -> None:
    spark = batch.sparkSession
    if committed(outbox, spark, batch_id):
        return
    arrivals = (store.keyed_deliveries(batch).where(~F.col("deleted"))
                .select("record_id", "match_key", "title").dropDuplicates(["record_id", "match_key"]))
    fresh = notices.demand_notices(arrivals, ex).dropDuplicates(["demand_id", "record_id"])
    sent = outbox.read_all(spark)
    if sent is not None:
        fresh = fresh.join(sent.select("demand_id", "record_id"), ["demand_id", "record_id"], "left_anti")
    outbox.write(fresh, version=batch_id + 1)


def stream_demand_alerts(spark: SparkSession, pages: DataFrame, ex: Exchange, outbox_root: str,
                         checkpoint: str) -> DataFrame:
    box = VersionedTable(outbox_root)
    run(pages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: alerts_batch(df, bid, box, ex)))
    return box.read_all(spark)
