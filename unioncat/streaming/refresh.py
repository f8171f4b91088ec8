"""Streaming index: keep the catalogue current from the store's change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, store
from ..plans import state
from ..plans.layers import KeyedTable
from ..sources.tables import Exchange
from .common import committed, run

CHANGE_SCHEMA = "record_id string, deleted boolean, match_key string, old_match_key string, batch_id bigint"


def refresh_batch(changes: DataFrame, batch_id: int, cat: KeyedTable, store_table: KeyedTable,
                  holdings: DataFrame, ex: Exchange) -> None:
    """Recompute the groups this batch's records left or joined, and write these alone; idempotent per batch id.

    Change rows appear before their store version is committed, so the store
    is read at the version of the newest change if that is ahead.
    """
    spark = changes.sparkSession
    if committed(cat, spark, batch_id):
        return
    newest = changes.agg(F.max("batch_id")).first()[0]
    versions = [v for v in (store_table.latest(spark), None if newest is None else newest + 1) if v is not None]
    if not versions:
        return
    last = cat.latest(spark)
    if last is None:
        cat.write(catalog.rebuild_catalog(store.live(store_table.read(spark, max(versions))), holdings, ex), version=batch_id + 1)
        return
    keys, members = state.touched_titles(cat, last, store_table, max(versions), changes)
    rows, gone = state.titles_anew(keys, catalog.merged_titles(members, holdings, ex, keys), "n_records")
    cat.stage_added(rows, batch_id + 1, gone, last)
    cat.commit(spark, batch_id + 1)


def stream_refresh(spark: SparkSession, changes_root: str, catalog_root: str, store_root: str,
                   holdings: DataFrame, ex: Exchange, checkpoint: str) -> KeyedTable:
    """Run the refresh stream over all change rows written so far."""
    cat, st = KeyedTable(catalog_root, "match_key"), KeyedTable(store_root, "record_id")
    changes = spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true").parquet(changes_root)
    run(changes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: refresh_batch(df, bid, cat, st, holdings, ex)))
    return cat
