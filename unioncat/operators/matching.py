"""Deduplication keys for bibliographic records.

``with_match_fields`` pulls the match-relevant subfields out of a parsed
record; ``with_normalized`` derives the comparable form (part number, edition
and year digits, natural-order author, joined title and imprint);
``with_match_key`` applies the first usable rule of ISBN, ISSN, national
bibliography number and descriptive fields.  There is no fuzzy matching and
no transitive closure: one spelling difference gives a different key.
All three are narrow projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.marc import FIELD_COLUMNS, match_fields

NORMALIZED_COLUMNS = ["part", "edition", "year", "author", "title", "imprint"]


def with_match_fields(df: DataFrame, marc: str = "marc") -> DataFrame:
    """Add the string columns ``f020a`` ... ``c008`` (never null)."""
    return df.select("*", *match_fields(F.col(marc)))


def with_normalized(df: DataFrame) -> DataFrame:
    """Add part (int), edition, year, author, title and imprint."""
    c = F.col
    year = K.leading_digits(c("f260c"))
    return df.select(
        "*",
        K.part_number(c("f245n")).alias("part"),
        K.leading_digits(c("f250a")).alias("edition"),
        year.alias("year"),
        K.natural_author(c("f100a"), c("ind1_100"), c("f245c")).alias("author"),
        F.concat(c("f245a"), c("f245b")).alias("title"),
        F.concat_ws(" ", c("f260a"), c("f260b"), year).alias("imprint"),
    )


def descriptive_values(rules: str = "compat") -> list:
    """The values hashed by the ``fields`` rule, in order."""
    c = F.col
    part = K.part_number(c("f245n")).cast("string") if rules == "compat" else K.part_number_clean(c("f245n"))
    return [c("f245a"), c("f245b"), part, c("f245p"), K.leading_digits(c("f250a")), c("author"),
            c("f110a"), c("f111a"), c("f260a"), c("f260b"), K.leading_digits(c("f260c"))]


def _kt(key, key_type):
    return F.struct(key.alias("k"), key_type.alias("t"))


def with_match_key(df: DataFrame, rules: str = "compat", id_col: str = "record_id") -> DataFrame:
    """Add ``match_key`` and ``key_type`` from the extracted fields and ``author``.

    compat: ISBN and ISSN values pass the lenient ISBN test and are hashed
    raw; the descriptive fields are hashed with no delimiter, so a record
    with every field empty gets H("0").  clean: the bare ISBN-13, a valid
    ISSN, delimited fields, and the record id for empty records.
    """
    c = F.col
    if rules == "compat":
        key = (F.when(K.isbn_ok(c("f020a")), _kt(K.fingerprint(c("f020a")), F.lit("isbn")))
               .when(K.isbn_ok(c("f022a")), _kt(K.fingerprint(c("f022a")), F.lit("issn")))
               .when(c("f015a") != "", _kt(K.fingerprint(c("f015a")), F.lit("ccnb")))
               .otherwise(_kt(K.fingerprint(*descriptive_values("compat")), F.lit("fields"))))
    elif rules == "clean":
        vals = descriptive_values("clean")
        empty = F.concat(*vals) == ""
        isbn = K.isbn13(c("f020a"))
        issn = K.issn_valid(c("f022a"))
        key = (F.when(isbn.isNotNull(), _kt(K.fingerprint(isbn), F.lit("isbn")))
               .when(issn.isNotNull(), _kt(K.fingerprint(issn), F.lit("issn")))
               .when(c("f015a") != "", _kt(K.fingerprint(c("f015a")), F.lit("ccnb")))
               .when(empty, _kt(K.fingerprint(c(id_col)), F.lit("fields")))
               .otherwise(_kt(K.fingerprint(*vals, delimiter=K.CLEAN_DELIMITER), F.lit("fields"))))
    else:
        raise ValueError(f"unknown rules {rules!r}")
    return (df.withColumn("_key", key)
            .withColumn("match_key", c("_key").getField("k"))
            .withColumn("key_type", c("_key").getField("t")).drop("_key"))


def with_national(df: DataFrame, country: str = "xr", language: str = "cze", per_value: bool = False) -> DataFrame:
    c = F.col
    return df.withColumn("is_national", K.national_flag(c("c008"), c("f044a"), c("f041a"), c("f041h"),
                                                        country, language, per_value))


def keyed(df: DataFrame, marc: str = "marc", rules: str = "compat") -> DataFrame:
    """Fields, normalized form, match key and national flag for parsed records."""
    return with_national(with_match_key(with_normalized(with_match_fields(df, marc)), rules))


def extract_fields(records: DataFrame) -> DataFrame:
    return records.select("record_id", *FIELD_COLUMNS)


def normalize_match_fields(records: DataFrame) -> DataFrame:
    return records.select("record_id", *NORMALIZED_COLUMNS)


def assign_match_keys(records: DataFrame) -> DataFrame:
    return records.select("record_id", "match_key", "key_type")


def flag_national(records: DataFrame) -> DataFrame:
    return records.select("record_id", "is_national")


def audit_identifiers(records: DataFrame, strict: bool = False) -> DataFrame:
    """Per source and ISBN status, the number of records (map-side combined)."""
    return (records.select("source", K.isbn_status(F.col("f020a"), strict).alias("isbn_status"))
            .groupBy("source", "isbn_status").agg(F.count(F.lit(1)).alias("n_records")))
