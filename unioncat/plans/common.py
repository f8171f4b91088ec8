"""Shared inputs of the jobs: tables, the record store and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.marc import FIELD_COLUMNS
from ..operators import catalog, matching, store
from ..session import configure
from ..sources.tables import Exchange, read_exchange, read_table
from . import state

CATALOG_INPUTS = ["title", "catalog_year"]


def pages(spark: SparkSession, root: str, name: str = "feed_pages") -> DataFrame:
    """Feed pages, spread over the session's cores when the files give fewer splits.

    Parsing is CPU-bound per page; a table stored as a few large row groups
    would otherwise be parsed by a few tasks.  A table that already splits
    into enough partitions is read as it is, with no shuffle.
    """
    configure(spark)
    return spread(read_table(spark, root, name))


def spread(p: DataFrame) -> DataFrame:
    """``p`` in at least two partitions per core.

    Pages are dealt out by name: dealing them out in turn would first sort their whole text.
    """
    want = p.sparkSession.sparkContext.defaultParallelism * 2
    return p.repartition(want, *state.PAGE) if p.rdd.getNumPartitions() < want else p


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def exchange(spark: SparkSession, root: str) -> Exchange:
    configure(spark)
    return read_exchange(spark, root)


def record_store(spark: SparkSession, root: str, columns=(), full: bool = False, before=None,
                 rules: str = "compat") -> DataFrame:
    """The store over all pages, or over pages with ``window_start < before``."""
    p = pages(spark, root)
    if before is not None:
        p = p.where(F.col("window_start") < F.lit(before).cast("timestamp"))
    return store.record_store(p, list(columns), full=full, rules=rules)


def saved_store(spark: SparkSession, root: str) -> state.State:
    """The state saved for the tables as they are, with a record store; it is built if no query needed it before."""
    configure(spark)
    st = state.snapshot(spark, root)
    if not st.has("store"):
        state.save_store(st, pages(spark, root))
    return st


def stored_records(spark: SparkSession, root: str) -> DataFrame:
    """Live records of the saved store with their keys, title, year, words and XML."""
    return store.live(saved_store(spark, root).read("store"))


def live_records(spark: SparkSession, root: str, columns=(), before=None) -> DataFrame:
    return store.live(record_store(spark, root, columns, before=before))


def live_fields(spark: SparkSession, root: str) -> DataFrame:
    return live_records(spark, root, FIELD_COLUMNS + matching.NORMALIZED_COLUMNS)


def catalogue(spark: SparkSession, root: str, before=None) -> DataFrame:
    """The rebuilt catalogue over all pages (or pages before a cut)."""
    recs = live_records(spark, root, CATALOG_INPUTS, before=before)
    return catalog.rebuild_catalog(recs, table(spark, root, "holdings"), exchange(spark, root))


def default_cut(spark: SparkSession, root: str):
    """A cut that leaves roughly the newest tenth of harvest windows as the new batch."""
    p = pages(spark, root)
    v = p.agg(F.percentile_approx(F.unix_micros("window_start"), 0.9, 10000).alias("c")).first()["c"]
    return None if v is None else spark.range(1).select(F.timestamp_micros(F.lit(v)).alias("t")).first()["t"]
