"""The merged catalogue: one row per match key, annotated with the exchange.

Members come from the live record store; holdings are reduced per record
before they meet the records, and offers, demands and votes are each
aggregated per key before the sides are joined.  Every side is therefore
already hash-partitioned on ``match_key`` when the full outer joins run, and
no key's raw rows are ever gathered except into the output arrays the
catalogue row itself holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..sources.tables import Exchange
from . import dims

MEMBER_COLUMNS = ["key_type", "title", "year", "is_national", "n_records", "n_copies",
                  "record_ids", "sources", "statuses"]
ANNOTATION_COLUMNS = ["offer_ids", "offers", "demand_libraries", "demands", "wanted_by", "declined_by"]
CATALOG_COLUMNS = ["match_key"] + MEMBER_COLUMNS + ANNOTATION_COLUMNS

_EMPTY = {
    "record_ids": "array<string>", "sources": "array<string>", "statuses": "array<string>",
    "offer_ids": "array<bigint>", "demand_libraries": "array<string>",
    "wanted_by": "array<string>", "declined_by": "array<string>",
}


def _empty(name: str):
    if name == "offers":
        return F.array().cast("array<" + schemas.OFFER_DETAIL.simpleString() + ">")
    if name == "demands":
        return F.array().cast("array<" + schemas.DEMAND_DETAIL.simpleString() + ">")
    return F.array().cast(_EMPTY[name])


def copies_per_record(holdings: DataFrame) -> DataFrame:
    """Per record id: distinct copies and their distinct non-null statuses.

    Exactly repeated rows count once.  Both steps aggregate map-side, so a
    record holding a large share of all copies is combined before the shuffle.
    """
    distinct = holdings.select("record_id", "copy_id", "status").distinct()
    return distinct.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_copies"), F.collect_set("status").alias("statuses"))


def merge_records(live_store: DataFrame, holdings: DataFrame) -> DataFrame:
    """One row per match key of live records.

    key_type, title and year come from the member with the smallest id;
    is_national is an OR; copies are those of member records.
    Needs ``record_id, source, match_key, key_type, title, catalog_year,
    is_national`` on ``live_store``.
    """
    recs = live_store.select("record_id", "source", "match_key", "key_type", "title",
                             F.col("catalog_year").alias("year"), "is_national")
    per_rec = recs.join(copies_per_record(holdings), "record_id", "left")
    first = F.min_by(F.struct("key_type", "title", "year"), F.col("record_id"))
    g = per_rec.groupBy("match_key").agg(
        first.alias("_first"),
        F.bool_or("is_national").alias("is_national"),
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("n_copies"), F.lit(0)).cast("bigint").alias("n_copies"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.flatten(F.collect_set(F.sort_array(F.coalesce(F.col("statuses"), F.array().cast("array<string>"))))).alias("_st"),
    )
    return g.select("match_key", "_first.key_type", "_first.title", "_first.year", "is_national",
                    "n_records", "n_copies", "record_ids", "sources",
                    F.sort_array(F.array_distinct("_st")).alias("statuses"))


def offer_lines_closed(ex: Exchange) -> DataFrame:
    """Lines of closed offers joined to their offer (lines of unknown offers drop)."""
    offers = ex.offers.where(F.col("closed")).select("offer_id", "offer_date",
                                                     F.col("library_id").alias("owner_id"))
    return ex.offer_items.join(offers, "offer_id")


def attach_offers(ex: Exchange, lines: DataFrame | None = None) -> DataFrame:
    """Per key: offer ids, one detail struct per line (by item_id), and receivers."""
    lines = offer_lines_closed(ex) if lines is None else lines
    detail = F.struct(*[F.col(f.name) for f in schemas.OFFER_DETAIL])
    return (lines.where(F.col("match_key").isNotNull()).groupBy("match_key").agg(
        F.sort_array(F.collect_set("offer_id")).alias("offer_ids"),
        F.sort_array(F.collect_list(detail)).alias("offers"),
        F.sort_array(F.collect_list("receiver_id")).alias("receivers")))


def attach_demands(ex: Exchange, libraries: DataFrame | None = None) -> DataFrame:
    """Per key: demanding library codes (one per demand) and demand details by id."""
    libs = dims.small(ex.libraries.select("library_id", F.col("code").alias("library"))) \
        if libraries is None else libraries
    d = ex.demands.where(F.col("match_key").isNotNull()).join(libs, "library_id")
    detail = F.struct("demand_id", "library", "record_id", "copy_id")
    return d.groupBy("match_key").agg(
        F.sort_array(F.collect_list("library")).alias("demand_libraries"),
        F.sort_array(F.collect_list(detail)).alias("demands"))


def vote_entries(ex: Exchange, libraries: DataFrame | None = None) -> DataFrame:
    """(match_key, code, wants) for every vote and every receiver of a closed offer's line."""
    libs = dims.small(ex.libraries.select("library_id", "code")) if libraries is None else libraries
    votes = (ex.votes.join(ex.offer_items.select("item_id", "match_key"), "item_id")
             .where(F.col("match_key").isNotNull())
             .join(libs, "library_id")
             .select("match_key", "code", F.coalesce(F.col("wants"), F.lit(False)).alias("wants")))
    receivers = (offer_lines_closed(ex).where(F.col("match_key").isNotNull() & F.col("receiver_id").isNotNull())
                 .join(libs.withColumnRenamed("library_id", "receiver_id"), "receiver_id")
                 .select("match_key", "code", F.lit(True).alias("wants")))
    return votes.unionByName(receivers)


def attach_votes(ex: Exchange, entries: DataFrame | None = None) -> DataFrame:
    """Per key: libraries that want it and libraries that declined it (codes, sorted)."""
    e = vote_entries(ex) if entries is None else entries
    return e.groupBy("match_key").agg(
        F.sort_array(F.collect_list(F.when(F.col("wants"), F.col("code")))).alias("wanted_by"),
        F.sort_array(F.collect_list(F.when(~F.col("wants"), F.col("code")))).alias("declined_by"))


def assemble(members: DataFrame, offers: DataFrame, demands: DataFrame, votes: DataFrame) -> DataFrame:
    """Full outer join of the per-key sides; absent sides become zero members or empty arrays.

    The three annotation sides are joined with each other first, so the
    members side -- the large one, already hash-partitioned on ``match_key``
    by its aggregation -- takes part in a single join and is not shuffled
    again.
    """
    annotations = (offers.select("match_key", "offer_ids", "offers")
                   .join(demands, "match_key", "full")
                   .join(votes, "match_key", "full"))
    j = members.join(annotations, "match_key", "full")
    out = []
    for c in CATALOG_COLUMNS:
        if c in ("n_records", "n_copies"):
            out.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        elif c in _EMPTY or c in ("offers", "demands"):
            out.append(F.coalesce(F.col(c), _empty(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def rebuild_catalog(live_store: DataFrame, holdings: DataFrame, ex: Exchange) -> DataFrame:
    """The whole catalogue from live records, holdings and the exchange tables."""
    libs = dims.small(ex.libraries.select("library_id", "code"))
    return assemble(merge_records(live_store, holdings), attach_offers(ex),
                    attach_demands(ex, libs.withColumnRenamed("code", "library")),
                    attach_votes(ex, vote_entries(ex, libs)))


def refresh_catalog(old_catalog: DataFrame, store: DataFrame, holdings: DataFrame, ex: Exchange,
                    changes: DataFrame) -> DataFrame:
    """Rebuild only the groups that changed records left or joined.

    ``changes`` holds ``old_match_key`` and ``match_key`` of changed records
    (the output of ``upsert_records`` restricted to changed rows).  Clean
    keys keep their rows; dirty keys are recomputed from the current store,
    holdings and exchange tables, so the result equals a full rebuild.
    """
    dirty = (changes.select(F.col("old_match_key").alias("match_key"))
             .unionByName(changes.select("match_key"))
             .where(F.col("match_key").isNotNull()).distinct())
    kept = old_catalog.join(dirty, "match_key", "left_anti")
    live_dirty = store.where(~F.col("deleted")).join(dirty, "match_key", "left_semi")
    return kept.select(*CATALOG_COLUMNS).unionByName(merged_titles(live_dirty, holdings, ex, dirty))


def merged_titles(members: DataFrame, holdings: DataFrame, ex: Exchange, keys: DataFrame) -> DataFrame:
    """The catalogue rows of the titles ``keys``, whose live records are ``members``; titles with nothing left have none."""
    holdings = holdings.join(members.select("record_id"), "record_id", "left_semi")
    libs = dims.small(ex.libraries.select("library_id", "code"))
    offers = attach_offers(ex).join(keys, "match_key", "left_semi")
    demands = attach_demands(ex, libs.withColumnRenamed("code", "library")).join(keys, "match_key", "left_semi")
    votes = attach_votes(ex, vote_entries(ex, libs)).join(keys, "match_key", "left_semi")
    return assemble(merge_records(members, holdings), offers, demands, votes)


KIND_COLUMNS = {"offers": ["offer_ids", "offers"], "demands": ["demand_libraries", "demands"],
                "votes": ["wanted_by", "declined_by"]}


def reset_annotations(catalog: DataFrame, kinds=("offers", "demands", "votes"), keys=None) -> DataFrame:
    """Empty the arrays of the chosen kinds, everywhere or only for ``keys``.

    Clearing offers for given keys clears their votes too.  Rows are never
    removed.
    """
    kinds = set(kinds)
    if keys is not None and "offers" in kinds:
        kinds.add("votes")
    scope = F.lit(True) if keys is None else F.col("match_key").isin(list(keys))
    cols = {c for k in kinds for c in KIND_COLUMNS[k]}
    return catalog.select(*[F.when(scope, _empty(c)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
                            for c in catalog.columns])


def annotation_counts(catalog: DataFrame) -> DataFrame:
    return catalog.select("match_key", "n_records", F.size("offers").alias("n_offer_lines"),
                          F.size("demands").alias("n_demands"), F.size("wanted_by").alias("n_wanted"),
                          F.size("declined_by").alias("n_declined"))


def reload_annotations(catalog: DataFrame, kind: str, fresh: DataFrame) -> DataFrame:
    """Replace one kind of annotation everywhere with ``fresh`` (per-key arrays).

    Keys of ``fresh`` missing from the catalogue are added with zero members.
    """
    cols = KIND_COLUMNS[kind]
    base = catalog.select(*[c for c in catalog.columns if c not in cols])
    j = base.join(fresh.select("match_key", *cols), "match_key", "full")
    out = []
    for c in CATALOG_COLUMNS:
        if c in ("n_records", "n_copies"):
            out.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
        elif c in _EMPTY or c in ("offers", "demands"):
            out.append(F.coalesce(F.col(c), _empty(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def single_edits(edits: DataFrame) -> DataFrame:
    """``kind, id, action, seq`` of every offer, demand and vote that a table of edits names.

    Actions other than exactly ``add`` and ``withdraw`` are left out here, so they never hide an earlier edit.
    """
    named = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(f"{k}_id").alias("id")) for k in ("offer", "demand", "vote")))
    rows = edits.where(F.col("action").isin("add", "withdraw")).select(F.explode(named).alias("e"), "action", F.col("edit_no").alias("seq"))
    return rows.select("e.kind", "e.id", "action", "seq").where("id IS NOT NULL")


def edited_exchange(ex: Exchange, edits: DataFrame) -> tuple[Exchange, DataFrame]:
    """The exchange as individual edits leave it, and the keys those edits touch.

    ``edits`` has ``kind`` (offer, demand, vote), ``id``, ``action`` (add,
    withdraw) and ``seq``; per (kind, id) only the edit with the highest
    ``seq`` counts.  A withdrawn offer, demand or vote leaves its table; an
    added offer counts as closed.
    """
    last = edits.groupBy("kind", "id").agg(F.max_by("action", "seq").alias("action"))
    pick = lambda k, a: dims.small(last.where((F.col("kind") == k) & (F.col("action") == a)).select("id"))
    w_off, a_off = pick("offer", "withdraw"), pick("offer", "add")
    w_dem, w_vote = pick("demand", "withdraw"), pick("vote", "withdraw")
    offers = (ex.offers.join(w_off.withColumnRenamed("id", "offer_id"), "offer_id", "left_anti")
              .join(a_off.withColumnRenamed("id", "offer_id").withColumn("_add", F.lit(True)), "offer_id", "left")
              .withColumn("closed", F.col("closed") | F.coalesce(F.col("_add"), F.lit(False))).drop("_add"))
    demands = ex.demands.join(w_dem.withColumnRenamed("id", "demand_id"), "demand_id", "left_anti")
    votes = ex.votes.join(w_vote.withColumnRenamed("id", "vote_id"), "vote_id", "left_anti")
    touched_offers = w_off.unionByName(a_off).withColumnRenamed("id", "offer_id")
    keys = (ex.offer_items.join(touched_offers, "offer_id", "left_semi").select("match_key")
            .unionByName(ex.demands.join(last.where(F.col("kind") == "demand").select(
                F.col("id").alias("demand_id")), "demand_id", "left_semi").select("match_key"))
            .unionByName(ex.votes.join(last.where(F.col("kind") == "vote").select(F.col("id").alias("vote_id")),
                                       "vote_id", "left_semi")
                         .join(ex.offer_items.select("item_id", "match_key"), "item_id").select("match_key"))
            .where(F.col("match_key").isNotNull()).distinct())
    return Exchange(offers, ex.offer_items, demands, votes, ex.libraries), keys


def edited_titles(touched: DataFrame, ex: Exchange, keys: DataFrame) -> DataFrame:
    """The catalogue rows of ``keys`` with annotations from ``ex`` and the members that they have in ``touched``."""
    libs = dims.small(ex.libraries.select("library_id", "code"))
    offers = attach_offers(ex).join(keys, "match_key", "left_semi")
    demands = attach_demands(ex, libs.withColumnRenamed("code", "library")).join(keys, "match_key", "left_semi")
    votes = attach_votes(ex, vote_entries(ex, libs)).join(keys, "match_key", "left_semi")
    return assemble(touched.select("match_key", *MEMBER_COLUMNS).where(F.col("n_records") > 0), offers, demands, votes)


def apply_annotation_changes(catalog: DataFrame, ex: Exchange, edits: DataFrame) -> DataFrame:
    """The catalogue after individual edits; only the touched keys are recomputed.

    Returns the full new catalogue; ``changed_annotations`` lists the keys
    whose arrays differ.
    """
    new_ex, keys = edited_exchange(ex, edits)
    fresh = edited_titles(catalog.join(keys, "match_key", "left_semi"), new_ex, keys)
    return catalog.join(keys, "match_key", "left_anti").select(*CATALOG_COLUMNS).unionByName(fresh)


def changed_annotations(old: DataFrame, new: DataFrame) -> DataFrame:
    cols = ["offer_ids", "demand_libraries", "wanted_by", "declined_by"]
    o = old.select("match_key", F.struct(*cols).alias("_o"))
    n = new.select("match_key", *cols, F.struct(*cols).alias("_n"))
    j = n.join(o, "match_key", "full")
    return j.where(~F.col("_n").eqNullSafe(F.col("_o"))).select(
        "match_key", *[F.coalesce(F.col(c), _empty(c)).alias(c) for c in cols])


def catalog_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, deleted or updated between two catalogue versions."""
    cols = [c for c in CATALOG_COLUMNS if c != "match_key"]
    o = old.select("match_key", F.struct(*cols).alias("_o"), F.lit(True).alias("_in_old"))
    n = new.select("match_key", F.struct(*cols).alias("_n"), F.lit(True).alias("_in_new"))
    j = o.join(n, "match_key", "full")
    change = (F.when(F.col("_in_old").isNull(), F.lit("add")).when(F.col("_in_new").isNull(), F.lit("delete"))
              .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("update")))
    return j.select("match_key", change.alias("change")).where(F.col("change").isNotNull())
