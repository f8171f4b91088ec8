"""Export layouts: match-field text, title-list TSV, documents and index batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.title_lists import MATCH_COLUMNS
from . import ranking

EXPORT_FIELDS = ["f020a", "f022a", "f015a", "f245a", "f245b", "f245c", "f245n", "f245p", "f250a", "author",
                 "f110a", "f111a", "f260a", "f260b", "year"]


def match_field_lines(records: DataFrame) -> DataFrame:
    """Fifteen raw match columns per live record, each followed by a tab."""
    line = F.concat(*[F.concat(F.coalesce(F.col(c), F.lit("")), F.lit("\t")) for c in EXPORT_FIELDS])
    return records.select("record_id", line.alias("line"))


def _quoted(c: str):
    return F.concat(F.lit('"'), F.replace(F.coalesce(F.col(c), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def title_list_lines(rows: DataFrame) -> DataFrame:
    """The eleven match columns, quoted (inner quotes doubled), tab-separated."""
    return rows.select("list_id", "line_no", F.concat_ws("\t", *[_quoted(c) for c in MATCH_COLUMNS]).alias("line"))


def documents(df: DataFrame, fmt: str = "json", key: str = "match_key") -> DataFrame:
    """One JSON or XML document per row carrying every column; nulls omitted."""
    body = F.struct(*[F.col(c) for c in df.columns])
    if fmt == "json":
        doc = F.to_json(body)
    elif fmt == "xml":
        doc = F.to_xml(body, {"rowTag": "doc", "indent": ""})
    else:
        raise ValueError("fmt must be json or xml")
    return df.select(F.col(key).alias("match_key"), doc.alias("document"))


def index_batches(delta: DataFrame, new_catalog: DataFrame, size: int = 1000) -> DataFrame:
    """Assign every delta key to one add or delete message of at most ``size`` documents.

    Keys are numbered within each action in key order (in parallel, by
    range partitions); message numbers of deletes follow those of adds.
    """
    act = delta.select("match_key", F.when(F.col("change") == "delete", F.lit("delete"))
                       .otherwise(F.lit("add")).alias("action"))
    ranked = ranking.global_rank(act, ["action", "match_key"], "_r")
    firsts = ranked.groupBy("action").agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("action").rowsBetween(Window.unboundedPreceding, -1)
    base = firsts.withColumn("_base", F.coalesce(F.sum(F.ceil(F.col("_n") / size)).over(w), F.lit(0)))
    j = ranked.join(F.broadcast(base), "action")
    return j.select("match_key", "action",
                    (F.col("_base") + F.floor((F.col("_r") - F.col("_first")) / size)).cast("int").alias("batch_no"))


def index_messages(batches: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Message text per batch: add documents carry the full new row, deletes only the key."""
    adds = (batches.where(F.col("action") == "add").join(new_catalog, "match_key")
            .select("batch_no", "action", F.to_json(F.struct(*[F.col(c) for c in new_catalog.columns])).alias("doc")))
    dels = (batches.where(F.col("action") == "delete")
            .select("batch_no", "action", F.to_json(F.struct("match_key")).alias("doc")))
    return adds.unionByName(dels)
