"""Catalogue jobs: merge, rebuild, annotate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import filing
from ..operators import catalog, comparison, holdings, search, text, word_index
from ..operators import exchange as exchange_ops
from ..sources import feed
from . import common, state, versions


def merge_records(spark: SparkSession, root: str) -> DataFrame:
    recs = common.live_records(spark, root, common.CATALOG_INPUTS)
    return catalog.merge_records(recs, common.table(spark, root, "holdings"))


def shared_titles_report(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose members come from at least two sources, with copy counts."""
    m = merge_records(spark, root)
    return (m.withColumn("n_sources", F.size("sources").cast("bigint")).where(F.col("n_sources") >= 2)
            .select("match_key", "key_type", "title", "n_records", "n_sources", "n_copies", "is_national"))


def save_catalog(spark: SparkSession, root: str, st: state.State, before=None) -> DataFrame:
    """Build store and catalogue from all pages (or those before a window) and save both with the feeds' positions."""
    pages = common.pages(spark, root)
    if before is not None:
        pages = pages.where(F.col("window_start") < F.lit(before).cast("timestamp"))
    facts = state.save_store(st, pages)
    index = state.index_store(st, st.saved["store"], common.table(spark, root, "holdings"), common.exchange(spark, root), anew=True)
    st.finish(facts, **index)
    return st.read("catalog")


def rebuild_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole catalogue built anew from the stored records; it replaces the saved one in one step."""
    st = state.State(spark, out) if out else state.snapshot(spark, root)
    if not st.has("store"):
        return save_catalog(spark, root, st)
    index = state.index_store(st, st.saved["store"], common.table(spark, root, "holdings"), common.exchange(spark, root), anew=True)
    st.finish(st.positions.read_latest(spark), **index)
    return st.read("catalog")


def attach_offers(spark: SparkSession, root: str) -> DataFrame:
    return catalog.attach_offers(common.exchange(spark, root))


def attach_demands(spark: SparkSession, root: str) -> DataFrame:
    return catalog.attach_demands(common.exchange(spark, root))


def attach_votes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.attach_votes(common.exchange(spark, root))


def refresh_catalog(spark: SparkSession, root: str, cut=None, out: str | None = None) -> DataFrame:
    """Bring the catalogue saved under ``out`` up to date with the pages that no run has read yet.

    That includes pages of old windows that arrived late. Only titles that
    their records left or joined are merged and written again. Without a saved
    catalogue one is first built from the pages before ``cut``.
    """
    st = state.State(spark, out or versions.default_root(spark, "catalog"))
    if not st.has("catalog"):
        save_catalog(spark, root, st, common.default_cut(spark, root) if cut is None else cut)
    pages, light = state.unread_pages(st, common.table(spark, root, "feed_pages"))
    parsed = state.parsed_pages(common.spread(pages), text=False)
    version = state.store_pages(st, parsed)
    index = state.index_store(st, version, common.table(spark, root, "holdings"), common.exchange(spark, root))
    st.finish(state.positions(st, feed.page_facts(parsed)), store=version, **index, **state.mark_read(st, light))
    return st.read("catalog").drop("offers", "demands")


def saved_catalogue(spark: SparkSession, root: str) -> state.State:
    """The state saved for the tables as they are, with a catalogue; it is built if no query needed it before."""
    common.configure(spark)
    st = state.snapshot(spark, root)
    if not st.has("catalog"):
        rebuild_catalog(spark, root)
        st = state.snapshot(spark, root)
    return st


def _catalogue(spark, root):
    return saved_catalogue(spark, root).read("catalog")


def _reload(spark: SparkSession, root: str, kind: str, fresh: DataFrame, out: str | None) -> DataFrame:
    """The catalogue saved under ``out`` (built first if there is none) with one kind of annotation attached anew."""
    st = state.State(spark, out or versions.default_root(spark, "catalog"))
    if not st.has("catalog"):
        save_catalog(spark, root, st)
    version = st.catalog.write(catalog.reload_annotations(st.read("catalog"), kind, fresh))
    st.finish(st.positions.read_latest(spark), catalog=version)
    return st.read("catalog")


def reload_offers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    cat = _reload(spark, root, "offers", catalog.attach_offers(common.exchange(spark, root)), out)
    return cat.where(F.size("offer_ids") > 0).select("match_key", "n_records", "offer_ids", "offers")


def reload_demands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    cat = _reload(spark, root, "demands", catalog.attach_demands(common.exchange(spark, root)), out)
    return cat.where(F.size("demands") > 0).select("match_key", "n_records", "demand_libraries", "demands")


def reload_votes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    cat = _reload(spark, root, "votes", catalog.attach_votes(common.exchange(spark, root)), out)
    return (cat.where((F.size("wanted_by") > 0) | (F.size("declined_by") > 0))
            .select("match_key", "n_records", "wanted_by", "declined_by"))


def reset_annotations(spark: SparkSession, root: str, kinds=("offers", "demands", "votes"), keys=None) -> DataFrame:
    return catalog.annotation_counts(catalog.reset_annotations(_catalogue(spark, root), kinds, keys))


def apply_annotation_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add or withdraw the offers, demands and votes that ``exchange_edits`` names; returns the titles that change.

    Only these titles are read and written. With ``out`` they change in the catalogue saved there; otherwise they are
    written to a table of their own, and the catalogue that other queries read stays as the exchange tables have it.
    """
    st = state.State(spark, out) if out else saved_catalogue(spark, root)
    if not st.has("catalog"):
        save_catalog(spark, root, st)
    edited, keys = catalog.edited_exchange(common.exchange(spark, root), catalog.single_edits(common.table(spark, root, "exchange_edits")))
    keys = state.stored(keys, "edited-titles")
    old = st.read("catalog", keys)
    new = state.stored(catalog.edited_titles(old, edited, keys), "edited-rows")
    if out:
        version = st.catalog.add(*state.titles_anew(keys, new, "n_records"), before=st.saved["catalog"])
        st.finish(st.positions.read_latest(spark), catalog=version, **state.recount_facets(st, keys, new))
    changed = catalog.changed_annotations(old, new)
    return versions.VersionedTable(f"{out or versions.default_root(spark, 'edits')}/edited").save(changed)


def two_catalogues(spark: SparkSession, root: str, cut=None, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The catalogue over the pages before ``cut`` and the refreshed one, both for the titles that the refresh touched."""
    st = state.State(spark, out or versions.default_root(spark, "catalogues"))
    if not st.has("catalog"):
        save_catalog(spark, root, st, common.default_cut(spark, root) if cut is None else cut)
    before = st.saved["catalog"]
    refresh_catalog(spark, root, out=st.folder)
    after = state.State(spark, st.folder).saved["catalog"]
    keys = st.catalog.touched(spark, after)
    return st.catalog.read(spark, before, keys), st.catalog.read(spark, after, keys)


def catalog_delta(spark: SparkSession, root: str, cut=None, out: str | None = None) -> DataFrame:
    """Titles that the pages since the catalogue saved under ``out`` (or since ``cut``) added, changed or removed."""
    return catalog.catalog_delta(*two_catalogues(spark, root, cut, out))


def search_catalog(spark: SparkSession, root: str, year_from=None, year_to=None, source=None, national=None,
                   limit: int = 100) -> DataFrame:
    return search.search_catalog(_catalogue(spark, root), year_from, year_to, source, national, limit)


def full_text_search(spark: SparkSession, root: str, words: str = "dějiny Praha", limit: int = 100, saved: str | None = None) -> DataFrame:
    """The titles that best match a few words of their authors, titles and subjects.

    The word index is saved with the catalogue (under ``saved``, or for the tables as they are) by the first search.
    Later ones read the postings of the searched words alone.
    """
    st = state.State(spark, saved) if saved else saved_catalogue(spark, root)
    if not st.has("words"):
        state.index_words(st)
    asked = spark.range(1).select(F.explode(filing.words(F.lit(words))).alias("word"))
    found = state.stored(word_index.best_titles(st.read("postings", asked), st.read("words").count(), limit), "found-titles")
    titles = st.read("words", found).select("match_key", "title")
    return found.join(titles, "match_key").select("rank", "match_key", "title", "score", "n_words")


def filter_annotated(spark: SparkSession, root: str, kinds=("offers", "demands", "wanted", "declined")) -> DataFrame:
    return search.filter_annotated(_catalogue(spark, root), kinds)


def facet_counts(spark: SparkSession, root: str, source=None, national=None, status=None, saved: str | None = None) -> DataFrame:
    """Titles per facet value in the catalogue saved under ``saved``, or for the tables as they are.

    Counts without a filter are saved by the first call, and every refresh adds what its titles change. Filtered ones are
    counted from the catalogue.
    """
    st = state.State(spark, saved) if saved else saved_catalogue(spark, root)
    if (source, national, status) != (None, None, None):
        return search.facet_counts(st.read("catalog"), source, national, status)
    if not st.has("facets"):
        state.count_facets(st)
    return state.saved_facets(st)


def year_stats(spark: SparkSession, root: str, source=None, national=None, status=None) -> DataFrame:
    return search.year_stats(_catalogue(spark, root), source, national, status)


def term_counts(spark: SparkSession, root: str, field: str = "sources", prefix: str = "", limit: int = 10) -> DataFrame:
    return search.term_counts(_catalogue(spark, root), field, prefix, limit)


def approx_year_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return search.approx_year_quantiles(_catalogue(spark, root))


def classify_shelfmarks(spark: SparkSession, root: str) -> DataFrame:
    return holdings.classify_shelfmarks(common.table(spark, root, "holdings"), common.table(spark, root, "prefixes"))


def collection_flags(spark: SparkSession, root: str) -> DataFrame:
    cls = classify_shelfmarks(spark, root)
    return holdings.collection_flags(common.stored_records(spark, root), cls)


def holdings_by_source(spark: SparkSession, root: str) -> DataFrame:
    return holdings.holdings_by_source(common.stored_records(spark, root), common.table(spark, root, "holdings"))


def localize_labels(spark: SparkSession, root: str, locale: str = "cs", prefix: str = "status") -> DataFrame:
    return holdings.localize_labels(common.table(spark, root, "holdings"), common.table(spark, root, "translations"),
                                    locale, prefix)


def group_duplicates(spark: SparkSession, root: str, fold: bool = True) -> DataFrame:
    return text.group_duplicates(common.live_fields(spark, root), fold)


def group_title_variants(spark: SparkSession, root: str) -> DataFrame:
    return text.group_title_variants(common.live_fields(spark, root))


def sort_titles(spark: SparkSession, root: str) -> DataFrame:
    return text.sort_titles(common.stored_records(spark, root))


def cross_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return text.cross_key_duplicates(common.live_fields(spark, root))


def orphan_annotations(spark: SparkSession, root: str) -> DataFrame:
    return exchange_ops.orphan_annotations(common.stored_records(spark, root), common.exchange(spark, root))


def collection_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many titles every two libraries' feeds share, and how many of these nobody else supplies."""
    return comparison.collection_overlap(common.stored_records(spark, root))


def conservation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """National titles without any conservation copy, with general copies and open offer lines that could fill the gap."""
    return comparison.conservation_gaps(common.stored_records(spark, root), classify_shelfmarks(spark, root), common.exchange(spark, root))
