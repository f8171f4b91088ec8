"""Queries over the catalogue: search, annotation filters, facets, statistics, terms.

Facets explode each row's (facet, value) pairs once and count them in a
single map-side combined aggregation; statistics are one ``agg``; top-k uses
Spark's ordered limit, which keeps only k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _filters(source=None, national=None, status=None) -> tuple[Column, Column]:
    """(every filter, every filter but the source filter)."""
    true = F.lit(True)
    s = F.array_contains("sources", source) if source is not None else true
    n = (F.col("is_national") == F.lit(national)) if national is not None else true
    st = F.array_contains("statuses", status) if status is not None else true
    rest = F.coalesce(n & st, F.lit(False))
    return F.coalesce(s & rest, F.lit(False)), rest


def search_catalog(catalog: DataFrame, year_from=None, year_to=None, source=None, national=None,
                   limit: int = 100) -> DataFrame:
    """Rows passing the year range and every filter, the ``limit`` smallest keys, in key order."""
    cond = F.lit(True)
    if year_from is not None:
        cond = cond & (F.col("year") >= year_from)
    if year_to is not None:
        cond = cond & (F.col("year") <= year_to)
    if source is not None:
        cond = cond & F.array_contains("sources", source)
    if national is not None:
        cond = cond & (F.col("is_national") == F.lit(national))
    return (catalog.where(F.coalesce(cond, F.lit(False)))
            .select("match_key", "title", "year", "is_national", "sources", "n_records")
            .orderBy("match_key").limit(limit))


ANNOTATION_ARRAYS = {"offers": "offer_ids", "demands": "demand_libraries",
                     "wanted": "wanted_by", "declined": "declined_by"}


def filter_annotated(catalog: DataFrame, kinds=("offers", "demands", "wanted", "declined")) -> DataFrame:
    cond = F.lit(False)
    for k in kinds:
        cond = cond | (F.size(ANNOTATION_ARRAYS[k]) > 0)
    return catalog.where(cond).select(
        "match_key", F.size("offer_ids").alias("n_offers"), F.size("demand_libraries").alias("n_demands"),
        F.size("wanted_by").alias("n_wanted"), F.size("declined_by").alias("n_declined"))


def facet_counts(catalog: DataFrame, source=None, national=None, status=None) -> DataFrame:
    """Titles per facet value; the source facet ignores the source filter (multi-select)."""
    every, but_source = _filters(source, national, status)

    def pairs(facet, values, gate):
        vals = F.when(gate, F.coalesce(F.array_distinct(values), F.array().cast("array<string>")))
        return F.transform(F.coalesce(vals, F.array().cast("array<string>")),
                           lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))

    one = lambda c: F.when(c.isNotNull(), F.array(c.cast("string"))).otherwise(F.array().cast("array<string>"))
    allpairs = F.concat(
        pairs("source", F.col("sources"), but_source),
        pairs("offer", F.transform("offer_ids", lambda x: x.cast("string")), every),
        pairs("national", one(F.col("is_national")), every),
        pairs("status", F.col("statuses"), every),
        pairs("copies", one(F.col("n_copies")), every),
    )
    return (catalog.select(F.explode(allpairs).alias("p")).groupBy("p.facet", "p.value")
            .agg(F.count(F.lit(1)).alias("n_titles")))


def facet_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What facet counts gain or lose where the catalogue rows ``old`` give way to ``new``."""
    less = facet_counts(old).withColumn("n_titles", -F.col("n_titles"))
    return add_facets(facet_counts(new).unionByName(less)).where("n_titles <> 0")


def add_facets(counts: DataFrame) -> DataFrame:
    """Facet counts and their later changes as one row per facet value."""
    return counts.groupBy("facet", "value").agg(F.sum("n_titles").alias("n_titles"))


def year_stats(catalog: DataFrame, source=None, national=None, status=None) -> DataFrame:
    every, _ = _filters(source, national, status)
    rows = catalog.where(every)
    y = F.when(F.col("year") != 0, F.col("year"))
    return rows.agg(
        F.count(y).alias("n"),
        F.count_if(y.isNull()).alias("missing"),
        F.min(y).alias("min"), F.max(y).alias("max"),
        F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("sum"),
        F.coalesce(F.sum(y.cast("bigint") * y.cast("bigint")), F.lit(0)).cast("bigint").alias("sum_of_squares"),
        F.avg(y).alias("mean"),
        F.stddev_samp(y).alias("stddev"),
    )


TERM_FIELDS = ("sources", "statuses", "demand_libraries", "wanted_by", "declined_by")


def term_counts(catalog: DataFrame, field: str = "sources", prefix: str = "", limit: int = 10) -> DataFrame:
    """The ``limit`` most frequent terms of a field, once per title, ties by term."""
    if field not in TERM_FIELDS:
        raise ValueError(f"field must be one of {TERM_FIELDS}")
    terms = catalog.select(F.explode(F.array_distinct(field)).alias("term"))
    if prefix:
        terms = terms.where(F.col("term").startswith(F.lit(prefix)))
    top = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_titles"))
           .orderBy(F.desc("n_titles"), F.asc("term")).limit(limit))
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_titles"), F.asc("term"))))


def approx_distinct_titles(live_store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source and overall (source null): live records and a HyperLogLog++ key estimate."""
    return (live_store.rollup("source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("match_key", rsd).cast("double").alias("n_titles_est")))


QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_year_quantiles(catalog: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate year quantiles (rank error at most n / accuracy) over titles with a year."""
    rows = catalog.where(F.col("year").isNotNull() & (F.col("year") != 0))
    qs = rows.agg(F.percentile_approx("year", list(quantiles), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "year")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("year").cast("int").alias("year"))


def frequent_terms(records: DataFrame, column: str = "subjects", support: float = 0.01) -> DataFrame:
    """Terms found in at least ``support`` of the records, each counted once per record.

    Counts are exact (a map-side combined aggregate), so every frequent term
    is reported and none below the support threshold.
    """
    n = records.count()
    counts = (records.select("record_id", F.explode(F.array_distinct(column)).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n_est")))
    return counts.where(F.col("n_est") >= F.lit(n * support)).select("term", "n_est")
