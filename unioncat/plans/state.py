"""Saved state of a union catalogue, and the runs that move it forward.

A run reads the versions that the last finished run named, writes its outputs
as new versions, and saves the feed positions last, together with the numbers
of the versions that belong to them.  A run that stops earlier therefore
leaves the state as it was and is simply started again.

Record store, catalogue and word index are layered tables: a run reads the
buckets of the keys that it touches and writes the rows that it changes.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, dims, notices, search, store, word_index
from ..session import freed_shuffles, scratch_path, shared_dir, small_tasks
from ..sources import archive, feed
from ..sources.tables import Exchange
from .layers import KeyedTable
from .versions import VersionedTable

PAGE = ["source", "path", "window_start", "page_no"]
NOTICE = ["demand_id", "record_id"]
#: What the store keeps of a record besides its keys: enough to merge, index, look up and rekey it.
STORED = ["title", "catalog_year", "words", "xml"]
#: Changes of the facet counts that are kept apart before they are added up.
FACET_CHANGES = 16


class State:
    """The tables of one catalogue under ``folder``, opened at the versions of the last finished run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        table = lambda kind, name, *keys: kind(f"{self.folder}/{name}", *keys)
        self.store, self.catalog = table(KeyedTable, "store", "record_id"), table(KeyedTable, "catalog", "match_key")
        self.words, self.postings = table(KeyedTable, "words", "match_key"), table(KeyedTable, "postings", "word", "match_key")
        self.positions, self.pages, self.quarantine, self.outbox, self.seen, self.timeline, self.ranges, self.progress, self.facets = (
            table(VersionedTable, n) for n in ("positions", "pages", "quarantine", "outbox", "seen", "timeline", "ranges", "progress", "facets"))
        self.saved = self.positions.meta(spark)

    def has(self, name: str) -> bool:
        return self.saved.get(name) is not None

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame | None:
        """A table as the last finished run left it, or its rows for some ``keys``; None before the first."""
        version = self.saved.get(name)
        return None if version is None else getattr(self, name).read(self.spark, version, *([] if keys is None else [keys]))

    def finish(self, positions: DataFrame, **versions: int | list[int] | None) -> None:
        """Save the feed positions and the versions that belong to them; tables not named keep theirs.

        A new store makes the old timeline void, and a new catalogue the facet counts that do not come with it.
        """
        stale = ({"timeline": None} if "store" in versions else {}) | ({"facets": None} if "catalog" in versions else {})
        self.positions.write(positions, meta={**self.saved, **stale, **versions})
        self.saved = self.positions.meta(self.spark)


def mark_read(state: State, light: DataFrame, reset: bool = False) -> dict[str, list[int]]:
    """Note that pages have been read; this counts once the run is finished with the returned versions."""
    return {"seen": [*([] if reset else state.saved.get("seen", [])), state.seen.write(light)]}


def snapshot(spark: SparkSession, root: str) -> State:
    """The state saved for the tables under ``root`` as their files are now; new files begin a new one.

    Queries that only read share it, so the first of them builds what it needs and the others find it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    name = hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]
    return State(spark, f"{shared_dir(spark)}/unioncat/snapshot-{name}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for rows that several steps use."""
    path = scratch_path(df.sparkSession, name)
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unread_pages(state: State, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages that no finished run has read, whatever their window, and how many rows of each there are.

    Pages are known by feed, path, window and number, so light columns are
    compared alone.  Where more rows bear a name than were read, as after a
    failed page was requested again, all of them are read again.
    """
    light = pages.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n_rows"))
    if not state.saved.get("seen"):
        return pages, light
    known = state.seen.read_some(state.spark, state.saved["seen"]).groupBy(*PAGE).agg(F.sum("n_rows").alias("_known"))
    light = light.join(known, PAGE, "left").withColumn("n_rows", F.col("n_rows") - F.coalesce("_known", F.lit(0)))
    light = stored(light.where("n_rows > 0").drop("_known"), "unread-pages")
    since = light.agg(F.min("window_start")).first()[0]
    newest = F.lit(False) if since is None else F.col("window_start") >= F.lit(since)
    return pages.where(newest).join(dims.small(light.select(*PAGE)), PAGE, "left_semi"), light


def check_pages(state: State, pages: DataFrame, feeds: DataFrame, on_reject: str, fresh: DataFrame | None = None) -> DataFrame:
    """Archive a batch of pages and set bad pages and unreadable records aside with their reason.

    Returns one light row per distinct page.  With ``on_reject='fail'`` an
    unreadable record ends the run before anything of the state is written.
    ``fresh`` lists the pages that are not in the archive yet (default: all).
    """
    if on_reject not in ("fail", "set_aside"):
        raise ValueError("on_reject must be 'fail' or 'set_aside'")
    facts = stored(feed.page_facts(pages), "page-facts")
    if on_reject == "fail":
        bad = facts.where("n_rejected > 0").select("path", "page_no").first()
        if bad is not None:
            raise ValueError(f"unreadable record in page {bad['page_no']} of {bad['path']}")
    state.pages.write(facts)
    state.quarantine.write(bad_pages(facts).unionByName(bad_records(facts)))
    if fresh is not None:
        pages = pages.join(dims.small(fresh.select(*PAGE)), PAGE, "left_semi")
    archive.archive_pages(pages, feeds, f"{state.folder}/archive")
    return facts


def is_bad() -> F.Column:
    """A malformed page, or one with an error other than an empty answer."""
    return F.col("error_code").isNotNull() & (F.col("error_code") != "noRecordsMatch")


def bad_pages(facts: DataFrame) -> DataFrame:
    return facts.where(is_bad()).select(*PAGE, F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("record_id"),
                                        F.col("error_code").alias("reason"))


def bad_records(facts: DataFrame) -> DataFrame:
    return facts.select(*PAGE, F.explode("rejects").alias("r")).select(
        *PAGE, "r.pos", "r.record_id", F.lit("unparsable record").alias("reason"))


def positions(state: State, facts: DataFrame, reset: bool = False) -> DataFrame:
    """Per feed, how far it is harvested; ``reset`` forgets earlier runs.

    ``last_window`` is the newest window of which a page has come, and
    ``high_water`` the latest datestamp.  ``open_pages`` are pages without a good
    answer so far.  The next harvest starts at ``resume_from``, the first window
    with such a page, so an error is never passed over.
    """
    page = F.struct("window_start", "page_no")
    rows = facts.select("source", page.alias("page"), is_bad().alias("bad"), "high_water")
    if state.saved and not reset:
        old = state.positions.read_latest(state.spark)
        last = F.struct(F.col("last_window").alias("window_start"), F.lit(None).cast("int").alias("page_no"))
        rows = (rows.unionByName(old.select("source", last.alias("page"), F.lit(False).alias("bad"), "high_water"))
                .unionByName(old.select("source", F.explode("open_pages").alias("page"), F.lit(True).alias("bad"), "high_water")))
    pages = rows.groupBy("source", "page").agg(F.bool_and("bad").alias("bad"), F.max("high_water").alias("high_water"))
    feeds = pages.groupBy("source").agg(
        F.max("page.window_start").alias("last_window"), F.max("high_water").alias("high_water"),
        F.sort_array(F.collect_list(F.when(F.col("bad"), F.col("page")))).alias("open_pages"))
    first = F.get("open_pages", F.lit(0))["window_start"]
    return feeds.select("source", "last_window", F.coalesce(first, F.col("last_window")).alias("resume_from"), "high_water", "open_pages")


def parsed_pages(pages: DataFrame, text: bool = True) -> DataFrame:
    """``pages`` parsed once and for all, for everything that is read out of them.

    Only the archive needs their ``text`` besides, which is half of what is written.
    """
    parsed = feed.parse_pages(pages)
    return stored(parsed if text else parsed.drop("xml"), "parsed-pages")


def text_bytes(rows: DataFrame, length: Column | str = "page_bytes") -> int:
    """The length of all text of parsed pages, or of other rows with a ``length``."""
    return rows.agg(F.sum(length)).first()[0] or 0


def save_store(state: State, pages: DataFrame) -> DataFrame:
    """Build and save the record store from ``pages`` alone; returns the feeds' positions."""
    parsed = parsed_pages(pages, text=False)
    light = parsed.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("n_rows"))
    with small_tasks(state.spark, text_bytes(parsed)):
        version = state.store.write(store.current_versions(store.keyed_deliveries(parsed), STORED).withColumn("old_match_key", F.lit(None).cast("string")))
    reached = positions(state, feed.page_facts(parsed), reset=True)
    state.finish(reached, store=version, catalog=None, words=None, postings=None, unindexed=None, **mark_read(state, light, reset=True))
    return state.positions.read_latest(state.spark)


def store_pages(state: State, pages: DataFrame, full: bool = False) -> int:
    """Apply ``pages`` to the record store; writes the records that changed and returns the new version.

    ``full`` starts afresh and ignores tombstones.  Rows carry
    ``old_match_key``, the key that the record had before the run that wrote it.
    """
    batch = store.keyed_deliveries(pages)
    if full:
        batch = batch.where(~F.col("deleted"))
    newest = store.current_versions(batch, STORED)
    before = None if full else state.saved.get("store")
    with small_tasks(state.spark, text_bytes(pages)):
        if before is None:
            return state.store.write(newest.withColumn("old_match_key", F.lit(None).cast("string")))
        newest = stored(newest, "deliveries")
        old = state.store.read(state.spark, before, newest)
        return state.store.add(store.newer_versions(old, newest), before=before)


def notify(state: State, arrivals: DataFrame, ex: Exchange) -> DataFrame:
    """Append the demand notices of arriving live records to the outbox, each (demand, record) once.

    Returns the notices of all arrivals, those sent earlier included.
    """
    due = notices.demand_notices(arrivals, ex)
    sent = state.outbox.read_all(state.spark)
    state.outbox.write(due if sent is None else due.join(sent.select(*NOTICE), NOTICE, "left_anti"))
    return due


def index_store(state: State, version: int, holdings: DataFrame, ex: Exchange, anew: bool = False) -> dict:
    """Bring the catalogue up to a store version: only the titles of records changed since, or with ``anew`` all of them.

    Returns the new versions.  A word index that the catalogue has goes along.
    """
    spark, before, runs = state.spark, state.saved.get("catalog"), state.saved.get("unindexed")
    if anew or before is None or runs is None:
        rows = catalog.rebuild_catalog(store.live(state.store.read(spark, version)), holdings, ex)
        return {"catalog": state.catalog.write(rows), "words": None, "postings": None, "unindexed": []}
    runs = [*runs, version] if version not in (*runs, state.saved["store"]) else runs
    keys_of = lambda v: state.store.changed(spark, v).select("record_id", "match_key", "old_match_key")
    changed = reduce(DataFrame.unionByName, map(keys_of, runs)) if runs else keys_of(version).limit(0)
    keys, members = touched_titles(state.catalog, before, state.store, version, changed)
    written = {"catalog": state.catalog.add(*titles_anew(keys, catalog.merged_titles(members, holdings, ex, keys), "n_records"), before=before), "unindexed": []}
    if state.has("words"):
        written |= reindex_words(state, keys, word_index.title_words(members))
    return written | recount_facets(state, keys, state.catalog.changed(spark, written["catalog"]))


def count_facets(state: State) -> None:
    """Count the facets of the saved catalogue and save the counts with it."""
    version = state.facets.write(search.facet_counts(state.read("catalog")))
    state.finish(state.positions.read_latest(state.spark), facets=[version])


def saved_facets(state: State) -> DataFrame:
    """The facet counts of the saved catalogue, from its first count and all changes since."""
    return search.add_facets(state.facets.read_some(state.spark, state.saved["facets"])).where("n_titles > 0")


def recount_facets(state: State, keys: DataFrame, new: DataFrame) -> dict[str, list[int]]:
    """Bring saved facet counts up to date for the titles ``keys``, whose catalogue rows are now ``new``; reads no others."""
    if not state.has("facets"):
        return {}
    versions = [*state.saved["facets"], state.facets.write(search.facet_changes(state.read("catalog", keys), new))]
    if len(versions) > FACET_CHANGES:
        versions = [state.facets.write(search.add_facets(state.facets.read_some(state.spark, versions)).where("n_titles > 0"))]
    return {"facets": versions}


def touched_titles(cat: KeyedTable, before: int, records: KeyedTable, version: int, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The keys of the titles that changed records left or joined, and all live records that these titles have now."""
    spark = changed.sparkSession
    keys = stored(changed.select(F.explode(F.array("old_match_key", "match_key")).alias("match_key")).where("match_key IS NOT NULL").distinct(), "touched-titles")
    listed = cat.read(spark, before, keys).select(F.explode("record_ids").alias("record_id"))
    current = records.read(spark, version, listed.unionByName(changed.select("record_id")))
    return keys, stored(store.live(current).drop("xml").join(keys, "match_key", "left_semi"), "touched-records")


def titles_anew(keys: DataFrame, rows: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """Rows for all ``keys``, and the condition for those that have none any more, by a column that is never null."""
    return keys.join(rows, "match_key", "left"), F.col(column).isNull()


def index_words(state: State) -> None:
    """Build the word index over the saved store."""
    records = store.live(state.read("store"))
    # Each word is dealt out with its title and key, about a hundred bytes.
    with small_tasks(state.spark, 100 * text_bytes(records, F.size("words"))):
        titles = state.words.write(word_index.title_words(records))
        found = state.postings.write(word_index.postings(state.words.read(state.spark, titles)))
    state.finish(state.positions.read_latest(state.spark), words=titles, postings=found)


def reindex_words(state: State, keys: DataFrame, new: DataFrame) -> dict[str, int]:
    """Bring the word index up to date for the titles ``keys``, whose words are now ``new``."""
    new = stored(new, "title-words")
    old = state.read("words", keys)
    return {"words": state.words.add(*titles_anew(keys, new, "words"), before=state.saved["words"]),
            "postings": state.postings.add(*word_index.changed_postings(old, new), before=state.saved["postings"])}


def update_report(facts: DataFrame, changed: DataFrame, due: DataFrame) -> DataFrame:
    """Per source of a batch: its pages, records set aside, records now current, titles touched and notices."""
    pages = facts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(is_bad()).alias("n_bad_pages"),
        F.sum("n_rejected").cast("bigint").alias("n_set_aside"), F.max("high_water").alias("high_water"))
    records = changed.groupBy("source").agg(F.count_if(~F.col("deleted")).alias("n_live"),
                                            F.count_if("deleted").alias("n_deleted"))
    titles = (changed.select("source", F.explode(F.array("old_match_key", "match_key")).alias("key"))
              .groupBy("source").agg(F.count_distinct("key").alias("n_titles")))
    sent = (due.select("record_id").join(changed.select("record_id", "source"), "record_id")
            .groupBy("source").agg(F.count(F.lit(1)).alias("n_notices")))
    counts = ["n_live", "n_deleted", "n_titles", "n_notices"]
    return (pages.join(records, "source", "left").join(titles, "source", "left").join(sent, "source", "left")
            .select("source", "n_pages", "n_bad_pages", "n_set_aside",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "high_water"))
