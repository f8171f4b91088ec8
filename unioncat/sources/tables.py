"""Read the catalogue's Parquet tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``root/name.parquet`` read with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Exchange:
    """The book-exchange tables, read together."""

    offers: DataFrame
    offer_items: DataFrame
    demands: DataFrame
    votes: DataFrame
    libraries: DataFrame


def read_exchange(spark: SparkSession, root: str) -> Exchange:
    return Exchange(*(read_table(spark, root, n) for n in ("offers", "offer_items", "demands", "votes", "libraries")))


def read_exchange_jdbc(spark: SparkSession, url: str, tables: dict[str, str] | None = None,
                       properties: dict | None = None, num_partitions: int = 8) -> Exchange:
    """The exchange tables from a relational database.

    Each table is read with Spark's JDBC source, partitioned on its id column
    so that executors read ranges in parallel; columns are cast to the
    declared schema.
    """
    from pyspark.sql import functions as F

    names = {"offers": "offers", "offer_items": "offer_items", "demands": "demands",
             "votes": "votes", "libraries": "libraries"}
    names.update(tables or {})
    ids = {"offers": "offer_id", "offer_items": "item_id", "demands": "demand_id",
           "votes": "vote_id", "libraries": "library_id"}
    out = []
    for logical in ("offers", "offer_items", "demands", "votes", "libraries"):
        bounds = (spark.read.jdbc(url, f"(SELECT MIN({ids[logical]}) lo, MAX({ids[logical]}) hi "
                                       f"FROM {names[logical]}) b", properties=properties or {}).first())
        if bounds is None or bounds[0] is None:
            df = spark.read.jdbc(url, names[logical], properties=properties or {})
        else:
            df = spark.read.jdbc(url, names[logical], column=ids[logical], lowerBound=int(bounds[0]),
                                 upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                                 properties=properties or {})
        schema = schemas.TABLES[logical]
        lower = {c.lower(): c for c in df.columns}
        out.append(df.select([F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema]))
    return Exchange(*out)
