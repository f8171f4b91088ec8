"""Harvest-side jobs: record store, parsing, routing and keying of feed pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import comparison, dims, matching, progress, store
from ..session import small_tasks
from ..sources import feed, oai
from . import common, state, versions


def _harvest(spark: SparkSession, root: str, st: state.State, on_reject: str, full: bool) -> None:
    """Archive, quarantine and store the pages that no run has read, notify, and save the feeds' positions last."""
    pages, light = common.table(spark, root, "feed_pages"), None
    if not full:
        pages, light = state.unread_pages(st, pages)
    parsed = state.parsed_pages(common.spread(pages))
    light = parsed.groupBy(*state.PAGE).agg(F.count(F.lit(1)).alias("n_rows")) if light is None else light
    facts = state.check_pages(st, parsed, common.table(spark, root, "feeds"), on_reject)
    version = state.store_pages(st, parsed, full=full)
    if not full:
        state.notify(st, store.live(st.store.changed(spark, version)), common.exchange(spark, root))
    runs = st.saved.get("unindexed")
    st.finish(state.positions(st, facts, reset=full), store=version, unindexed=None if full or runs is None else [*runs, version],
              **state.mark_read(st, light, reset=full))


def harvest_records(spark: SparkSession, root: str, out: str | None = None, on_reject: str = "set_aside") -> DataFrame:
    """Every identifier with its current version, key, national flag and MARC XML.

    Pages that the store saved under ``out`` does not know yet compete with its
    records. The run leaves there the new store, the page archive, the
    quarantine, one row of facts per page, demand notices and, last, each
    feed's position.
    """
    st = state.State(spark, out or versions.default_root(spark, "harvest"))
    _harvest(spark, root, st, on_reject, full=False)
    return st.read("store").select(*store.STORE_COLUMNS, "xml")


def full_harvest(spark: SparkSession, root: str, out: str | None = None, on_reject: str = "set_aside") -> DataFrame:
    """The store built afresh from live deliveries; it replaces the saved one and resets the feeds' positions."""
    st = state.State(spark, out or versions.default_root(spark, "harvest"))
    _harvest(spark, root, st, on_reject, full=True)
    return st.read("store").select("record_id", "source", "datestamp", "match_key", "key_type", "is_national", "xml")


def resume_harvest(spark: SparkSession, root: str, cut=None, out: str | None = None) -> DataFrame:
    """Go on with the harvest saved under ``out`` and return the store as if it had never stopped.

    Only pages that it has not read are taken. Without a saved harvest, one
    over the pages before ``cut`` comes first.
    """
    st = state.State(spark, out or versions.default_root(spark, "resume"))
    if not st.has("store"):
        cut = common.default_cut(spark, root) if cut is None else cut
        state.save_store(st, common.pages(spark, root).where(F.col("window_start") < F.lit(cut).cast("timestamp")))
    _harvest(spark, root, st, "set_aside", full=False)
    return st.read("store").select(*store.STORE_COLUMNS)


def harvest_feed(spark: SparkSession, root: str, fetch=None, until=None, since=None, per_provider: int = 1,
                 out: str | None = None) -> DataFrame:
    """Fetch every feed window by window and bring archive, store and positions up to date; one row per window.

    ``fetch`` maps a URL to a document; the windows then run from where each
    feed stands (at first: its last run, or ``since``) to ``until``.  Without it
    the recorded pages in ``feed_pages`` and ``incoming_pages`` answer the
    requests.  A request without a good answer is repeated once and then given
    up.  Its window goes on from there in the next run on the same ``out``, and
    the feed's position waits for it.
    """
    st = state.State(spark, out or versions.default_root(spark, "feeds"))
    feeds, before = common.table(spark, root, "feeds"), st.read("progress")
    if fetch is None:
        pages = _all_pages(spark, root).join(dims.small(feeds.select("source")), "source", "left_semi")
    else:
        due = state.stored(_due_windows(st, feeds, before, since, until), "due-windows")
        pages = state.stored(oai.harvest_feed(due, feeds, fetch, per_provider=per_provider, give_up=True).drop("url"), "fetched-pages")
        due = due.withColumnRenamed("window_from", "window_start")
        if before is not None:
            before = before.join(due.where("token IS NULL").select(*progress.WINDOW), progress.WINDOW, "left_anti")
    parsed = state.parsed_pages(common.spread(pages))
    asked = state.stored(progress.requests(progress.answers(parsed), before), "requests")
    windows = progress.follow_windows(asked, before)
    if fetch is not None:
        silent = due.select(*progress.WINDOW).join(windows, progress.WINDOW, "left_anti")
        windows = windows.unionByName(silent.withColumns({"complete": F.lit(False), "n_pages": F.lit(0), "n_records": F.lit(0), "next_page": F.lit(0)}), allowMissingColumns=True)
    windows = state.stored(windows, "windows")
    got = parsed.join(dims.small(asked.where("asked").select("source", "window_start", "page_no")), ["source", "window_start", "page_no"], "left_semi")
    facts = state.check_pages(st, got, feeds, "set_aside")
    version = state.store_pages(st, got)
    state.notify(st, store.live(st.store.changed(spark, version)), common.exchange(spark, root))
    given_up = windows.where("NOT complete").select("source", "window_start", F.col("next_page").alias("page_no"), F.lit("missing").alias("error_code"))
    runs = st.saved.get("unindexed")
    st.finish(state.positions(st, facts.unionByName(given_up, allowMissingColumns=True)), store=version, progress=st.progress.write(windows),
              unindexed=None if runs is None else [*runs, version], **state.mark_read(st, got.groupBy(*state.PAGE).agg(F.count(F.lit(1)).alias("n_rows"))))
    return windows.drop("next_page")


def _due_windows(st: state.State, feeds: DataFrame, before: DataFrame | None, since, until) -> DataFrame:
    """The windows that each feed has to be asked for, with the tokens of those that were left incomplete."""
    from ..operators import windows
    until = until or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = F.lit(since).cast("timestamp")
    if before is None:
        due = windows.harvest_windows(feeds, feeds.select("source", start.alias("earliest")), until)
        return due.withColumns({"token": F.lit(None).cast("string"), "start_page": F.lit(None).cast("int")})
    reached = st.positions.read_latest(st.spark).select("source", "resume_from", "last_window")
    feeds = feeds.join(reached, "source", "left").withColumn("last_run", F.coalesce("resume_from", "last_run"))
    due = windows.harvest_windows(feeds, feeds.select("source", start.alias("earliest")), until).join(reached.drop("resume_from"), "source", "left")
    old = before.select("source", F.col("window_start").alias("window_from"), "complete", F.when(~F.col("complete"), F.col("resume_token")).alias("token"),
                        F.when(F.col("resume_token").isNotNull(), F.col("next_page")).alias("start_page"))
    # The newest window may have been asked for before it was over.
    settled = F.coalesce(F.col("complete") & (F.col("window_from") < F.col("last_window")), F.lit(False))
    return due.join(old, ["source", "window_from"], "left").where(~settled).drop("complete", "last_window")


def nightly_update(spark: SparkSession, root: str, out: str | None = None, on_reject: str = "set_aside") -> DataFrame:
    """Take newly arrived pages into the saved store and catalogue; one row per feed says what they changed.

    Where ``out`` holds no saved state yet, it is first built from the pages
    harvested so far. A repeated run changes nothing and reports the same.
    """
    from . import catalog
    st = state.State(spark, out or versions.default_root(spark, "nightly"))
    if not st.has("catalog"):
        catalog.save_catalog(spark, root, st)
    ex = common.exchange(spark, root)
    pages = common.pages(spark, root, "incoming_pages")
    _, light = state.unread_pages(st, pages)
    parsed = state.parsed_pages(pages)
    facts = state.check_pages(st, parsed, common.table(spark, root, "feeds"), on_reject, light)
    version = state.store_pages(st, parsed)
    index = state.index_store(st, version, common.table(spark, root, "holdings"), ex)
    arrived = store.keyed_deliveries(parsed).select("record_id")
    current = state.stored(st.store.read(spark, version, arrived).drop("xml", "words").join(facts.select(*state.PAGE), state.PAGE, "left_semi"), "arrived")
    due = state.notify(st, store.live(current), ex)
    st.finish(state.positions(st, facts), store=version, **index, **state.mark_read(st, light))
    return state.update_report(facts, current, due)


def split_pages(spark: SparkSession, root: str) -> DataFrame:
    return feed.split_pages(common.pages(spark, root))


def parse_records(spark: SparkSession, root: str, escaped: bool = True) -> DataFrame:
    """Non-deleted deliveries of distinct pages parsed into typed MARC fields."""
    d = feed.deliveries(feed.distinct_pages(common.pages(spark, root)), escaped).where(~F.col("deleted"))
    m = F.col("marc")
    ok = m["_corrupt_record"].isNull() & m.isNotNull()
    return d.select(
        "record_id", "datestamp",
        F.when(ok, m["leader"]).alias("leader"),
        F.when(ok, F.transform(m["controlfield"], lambda c: F.struct(c["_tag"].alias("tag"),
                                                                      c["_VALUE"].alias("value"))))
        .alias("controlfields"),
        F.when(ok, F.transform(m["datafield"], lambda d_: F.struct(
            d_["_tag"].alias("tag"), d_["_ind1"].alias("ind1"), d_["_ind2"].alias("ind2"),
            F.transform(d_["subfield"], lambda s: F.struct(s["_code"].alias("code"), s["_VALUE"].alias("value")))
            .alias("subfields")))).alias("datafields"),
        F.when(~ok, F.coalesce(m["_corrupt_record"], F.lit(""))).alias("corrupt"),
    )


def route_changes(spark: SparkSession, root: str, full: bool = False, out: str | None = None,
                  on_reject: str = "set_aside") -> DataFrame:
    """Route of every delivery: upsert, delete, skip or reject (with a reason).

    Rejects go to the quarantine table under ``out``, or end the run with ``on_reject='fail'``.
    """
    j = feed.split_rows(common.pages(spark, root))
    route = (F.when(F.col("error_code").isNotNull(), F.lit("reject"))
             .when(~F.coalesce(F.col("parse_ok"), F.lit(False)), F.lit("reject"))
             .when(F.col("deleted"), F.lit("skip" if full else "delete"))
             .otherwise(F.lit("upsert")))
    reason = (F.when(F.col("error_code").isNotNull(), F.col("error_code"))
              .when(~F.coalesce(F.col("parse_ok"), F.lit(False)), F.lit("unparsable record")))
    work = out or versions.default_root(spark, "routes")
    routed = versions.VersionedTable(f"{work}/routes").save(j.select(
        "path", "page_no", "pos", "record_id", "datestamp", route.alias("route"), reason.alias("reason")))
    rejects = routed.where("route = 'reject'")
    if on_reject == "fail":
        bad = rejects.first()
        if bad is not None:
            raise ValueError(f"{bad['reason']} in page {bad['page_no']} of {bad['path']}")
    versions.VersionedTable(f"{work}/quarantine").write(rejects)
    return routed


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    return matching.extract_fields(common.live_fields(spark, root))


def normalize_match_fields(spark: SparkSession, root: str) -> DataFrame:
    return matching.normalize_match_fields(common.live_fields(spark, root))


def assign_match_keys(spark: SparkSession, root: str) -> DataFrame:
    return matching.assign_match_keys(common.live_records(spark, root))


def flag_national(spark: SparkSession, root: str) -> DataFrame:
    return matching.flag_national(common.live_records(spark, root))


def audit_identifiers(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    return matching.audit_identifiers(common.live_records(spark, root, ["f020a"]), strict)


def upsert_records(spark: SparkSession, root: str, cut=None, out: str | None = None) -> DataFrame:
    """The store before ``cut`` with the deliveries of later pages applied to it, written as a new version."""
    cut = common.default_cut(spark, root) if cut is None else cut
    p = common.pages(spark, root)
    t = F.lit(cut).cast("timestamp")
    old = store.current_versions(store.keyed_deliveries(p.where(F.col("window_start") < t)), [])
    batch = store.keyed_deliveries(p.where(F.col("window_start") >= t))
    table = versions.VersionedTable(out or versions.default_root(spark, "store"))
    return table.save(store.upsert_records(old, batch)).select(*store.STORE_COLUMNS, "old_match_key")


def apply_deletes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Records that their feed deleted; the titles they leave are written as keys to refresh."""
    d = store.keyed_deliveries(common.pages(spark, root))
    work = out or versions.default_root(spark, "deletes")
    gone = versions.VersionedTable(f"{work}/deleted").save(store.apply_deletes(d, store.current_versions(d, [])))
    titles = gone.where("had_live").select(F.col("last_match_key").alias("match_key")).distinct()
    versions.VersionedTable(f"{work}/titles_to_refresh").write(titles)
    return gone


def scan_changes(spark: SparkSession, root: str, since=None, as_of=None) -> DataFrame:
    s = common.saved_store(spark, root).read("store")
    if as_of is None:
        as_of = s.agg(F.max("datestamp")).first()[0]
    return store.scan_changes(s, since, as_of)


def page_records(spark: SparkSession, root: str, after=None, size: int = 100) -> DataFrame:
    """The ``size`` stored records after the cursor ``after``, a pair of datestamp and identifier.

    They come from a copy of the store in that order, of which a page reads only the files that hold it.
    """
    st = common.saved_store(spark, root)
    if not st.has("timeline"):
        written = st.timeline.write(store.timeline(st.read("store")))
        ranges = st.ranges.write(store.timeline_ranges(st.timeline.read(spark, written)))
        st.finish(st.positions.read_latest(spark), timeline=written, ranges=ranges)
    return store.page_records(store.timeline_part(st.read("timeline"), st.read("ranges"), after, size), after, size)


def representative_records(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return store.representative_records(store.live(common.saved_store(spark, root).read("store")), keys)


def lookup_records(spark: SparkSession, root: str) -> DataFrame:
    """The stored record of every identifier the holdings name."""
    ids = common.table(spark, root, "holdings").select("record_id")
    return store.lookup_records(ids, common.saved_store(spark, root).read("store"))


def record_versions(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import reports
    d = store.keyed_deliveries(common.pages(spark, root), keep_rejects=True)
    d = state.stored(d.select(*dict.fromkeys([*feed.PAGE_KEY, "pos", "parse_ok", *store.STORE_COLUMNS])), "all-deliveries")
    return reports.record_versions(d, store.current_versions(d.where("parse_ok"), []))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import reports
    return reports.run_summary(feed.page_facts(common.pages(spark, root)))


def catalog_growth(spark: SparkSession, root: str) -> DataFrame:
    """Live records and distinct titles per feed and in all, at the end of every month."""
    from ..operators import growth
    d = store.keyed_deliveries(common.pages(spark, root)).select("record_id", "deleted", "match_key", *store.VERSION_ORDER)
    return growth.catalog_growth(state.stored(d, "dated-deliveries"))


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import reports
    return reports.source_quality_report(common.saved_store(spark, root).read("store"), common.table(spark, root, "holdings"))


def harvest_windows(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Each feed's backlog cut into windows of its unit, up to ``until`` (default: the newest window start)."""
    from ..operators import windows
    p = common.pages(spark, root)
    if until is None:
        until = p.agg(F.max("window_start")).first()[0]
    feeds = common.table(spark, root, "feeds")
    new = p.join(dims.small(feeds.where("last_run IS NULL").select("source")), "source", "left_semi")
    earliest = feed.deliveries(new).groupBy("source").agg(F.min("datestamp").alias("earliest"))
    return windows.harvest_windows(feeds, earliest, until)


def rekey_records(spark: SparkSession, root: str, rules: str = "compat", out: str | None = None) -> DataFrame:
    """Old and new key of every live record; writes the store under its new keys, and records that do not parse."""
    from ..operators import rekey
    work = out or versions.default_root(spark, "rekey")
    live = versions.VersionedTable(f"{work}/before").save(common.stored_records(spark, root))
    rows, rejects = rekey.rekey_records(live, rules)
    rows = versions.VersionedTable(f"{work}/keys").save(rows)
    new = rows.select("record_id", F.col("new_match_key").alias("match_key"), F.col("new_key_type").alias("key_type"))
    with small_tasks(spark, state.text_bytes(live, F.octet_length("xml"))):
        versions.VersionedTable(f"{work}/store").write(live.drop("match_key", "key_type").join(new, "record_id"))
    versions.VersionedTable(f"{work}/rejects").write(rejects)
    return rows


def key_migration_impact(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import rekey
    rows, _ = rekey.rekey_records(common.stored_records(spark, root), "clean")
    return rekey.key_migration_impact(rows, common.table(spark, root, "offer_items"),
                                      common.table(spark, root, "demands"))


def approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import search
    return search.approx_distinct_titles(common.stored_records(spark, root))


def approx_top_terms(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    from ..operators import search
    return search.frequent_terms(common.live_records(spark, root, ["subjects"]), "subjects", support)


def identifier_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of live records linked by key, ISBN-13, national number or title variant."""
    from ..functions import filing
    from ..functions import keys as K
    from ..operators import clusters
    recs = common.live_fields(spark, root)
    variant = filing.variant_fingerprint(F.concat(F.col("title"), F.col("author"), F.col("year")))
    links = F.array(
        F.concat(F.lit("k:"), F.col("match_key")),
        F.when(K.isbn_ok(F.col("f020a")), F.concat(F.lit("i:"), K.isbn13(F.col("f020a")))),
        F.when(F.col("f015a") != "", F.concat(F.lit("n:"), F.col("f015a"))),
        F.when(F.col("title") != "", F.concat(F.lit("v:"), variant)))
    edges = recs.select("record_id", F.explode(F.filter(links, lambda x: x.isNotNull())).alias("link"))
    comp = clusters.connected_components(edges)
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster_id").select("record_id", "cluster_id", "cluster_size")


def extract_paths(spark: SparkSession, root: str) -> DataFrame:
    from ..operators import paths
    return paths.page_paths(common.pages(spark, root))


def _all_pages(spark: SparkSession, root: str) -> DataFrame:
    return common.pages(spark, root).unionByName(common.pages(spark, root, "incoming_pages"))


def pages_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Pages of stored and newly arrived harvests that must be requested again."""
    from ..operators import followup
    return followup.pages_to_refetch(_all_pages(spark, root))


def open_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrived unreadable, and whether a later delivery settled the matter."""
    from ..operators import followup
    return followup.open_rejects(_all_pages(spark, root))


def merge_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Titles, from stored and newly arrived pages together, whose merged records contradict each other."""
    records = store.record_store(_all_pages(spark, root), ["title", "author", "year"])
    return comparison.merge_conflicts(store.live(records))
