"""Values read out of raw XML documents by path, ignoring namespaces.

Paths are written with ``local-name()`` tests so that prefixed and
default-namespace documents read alike; only well-formed documents reach the
XPath functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import feed


def local_path(*steps: str) -> str:
    """``//a/b`` over local names: ``local_path('header', 'identifier')``."""
    return "//" + "/".join(f"*[local-name()='{s}']" for s in steps)


def first_text(xml: Column, path: str) -> Column:
    return F.xpath_string(xml, F.lit(path))


def all_texts(xml: Column, path: str) -> Column:
    return F.xpath(xml, F.lit(path + "/text()"))


def page_paths(pages: DataFrame) -> DataFrame:
    """Per distinct well-formed page: response date, identifiers, deletes, token, error code."""
    parsed = feed.parse_pages(pages.select("source", "path", "window_start", "page_no", "xml"))
    ok = parsed.where(F.col("p._corrupt_record").isNull()).dropDuplicates(feed.PAGE_KEY)
    x = F.col("xml")
    ids = all_texts(x, local_path("header", "identifier"))
    has_error = F.xpath_boolean(x, F.lit("boolean(" + local_path("error") + ")"))
    return ok.select(
        "path", "window_start", "page_no",
        first_text(x, local_path("responseDate")).alias("response_date"),
        ids.alias("identifiers"),
        F.array_join(ids, " - ").alias("identifiers_joined"),
        F.xpath_int(x, F.lit("count(" + local_path("header") + "[@status='deleted'])")).alias("deleted_count"),
        first_text(x, local_path("resumptionToken")).alias("token"),
        F.when(has_error, first_text(x, "(" + local_path("error") + ")[1]/@code")).alias("error_code"),
    )
