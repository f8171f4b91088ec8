"""Harvested OAI-PMH pages: parse, split into record deliveries, route.

A page is one ``ListRecords`` response.  It is parsed once with Spark's
native ``from_xml`` against a declared schema (namespaces ignored, so
``marc:``-prefixed and default-namespace records read alike; surrounding
spaces kept, so fixed positions in control field 008 hold).  A page that is
not well-formed lands in the corrupt column.  Records are exploded with their
0-based position.  A MARC payload sent as entity-escaped text arrives as the
``metadata`` element's text -- already unescaped once by the parser -- and is
parsed a second time.

Everything here is narrow: no shuffle happens until records are grouped by
identifier, except for pages whose name occurs again.  Exact duplicate page
rows are recognised by a page hash, so that deduplication can shuffle light
columns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

PAGE_KEY = ["source", "path", "window_start", "page_no", "page_hash"]

#: Names of repeated pages that every task gets, eight bytes each; with more of them, all pages are compared in a shuffle.
REPEATED_NAMES = 2_000_000


def with_page_hash(pages: DataFrame) -> DataFrame:
    """Add ``page_hash``: two independent 64/32-bit hashes of the whole row.

    Exact duplicate rows share it, so distinct pages can be counted and
    deduplicated on light columns without moving page text.
    """
    cols = [F.col(c) for c in ("source", "path", "window_start", "page_no", "xml")]
    return pages.withColumn("page_hash", F.concat_ws(":", F.xxhash64(*cols).cast("string"),
                                                     F.hash(*cols).cast("string")))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with exactly repeated rows once.

    Feed, path, window and number name a page. Names are counted first, without reading page text, and only pages whose
    name occurs again are compared as a whole. The text of all others stays where it is.
    """
    name = F.xxhash64("source", "path", "window_start", "page_no")
    again = pages.groupBy(name.alias("_name")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_name")
    rows = pages if "page_hash" in pages.columns else with_page_hash(pages)
    if again.limit(REPEATED_NAMES + 1).count() > REPEATED_NAMES:
        return rows.dropDuplicates(PAGE_KEY)
    named, again = rows.withColumn("_name", name), F.broadcast(again)
    repeated = named.join(again, "_name", "left_semi").dropDuplicates(PAGE_KEY)
    return named.join(again, "_name", "left_anti").unionByName(repeated).drop("_name")


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per page row with its parse in column ``p`` (no shuffle); pages that have one stay as they are."""
    return pages if "p" in pages.columns else with_page_hash(pages.select("source", "path", "window_start", "page_no", "xml")).withColumns({
        "page_bytes": F.octet_length("xml"), "p": F.from_xml(F.col("xml"), schemas.OAI_PAGE, XML_OPTIONS)})


def page_status(p: Column) -> tuple[Column, Column]:
    """(malformed, error_code) of a parsed page."""
    malformed = p["_corrupt_record"].isNotNull()
    error = F.when(malformed, F.lit("malformed")).otherwise(
        F.when(p["error"].isNotNull(), F.coalesce(p["error"]["_code"], F.lit(""))))
    return malformed, error


def parse_datestamp(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` as an instant; null when unparsable."""
    return F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def marc_of(metadata: Column, escaped: bool = True) -> Column:
    """The parsed MARC record of a delivery's metadata element.

    Inline records come straight from the page parse; escaped text is parsed
    again.  The result carries ``_corrupt_record`` when the payload cannot be
    parsed, and is null when there is no payload at all.
    """
    inline = metadata["record"]
    text = F.trim(metadata["_VALUE"])
    inline_struct = F.struct(inline["leader"].alias("leader"), inline["controlfield"].alias("controlfield"),
                             inline["datafield"].alias("datafield"), F.lit(None).cast("string").alias("_corrupt_record"))
    if escaped:
        second = F.from_xml(text, schemas.MARC_RECORD, XML_OPTIONS)
    else:
        second = F.struct(F.lit(None).cast("string").alias("leader"),
                          F.lit(None).cast(schemas.CONTROLFIELDS).alias("controlfield"),
                          F.lit(None).cast(schemas.DATAFIELDS).alias("datafield"),
                          text.alias("_corrupt_record"))
    return (F.when(inline.isNotNull(), inline_struct)
            .when(F.coalesce(text, F.lit("")) != "", second))


def deliveries(pages: DataFrame, escaped: bool = True) -> DataFrame:
    """One row per record element of every well-formed page without an error element.

    Columns: source, path, window_start, page_no, page_hash, pos, record_id,
    datestamp, deleted, marc (parsed record or null), parse_ok (a live
    delivery whose payload parsed; tombstones are true).  Duplicate page rows
    give duplicate deliveries with equal ``page_hash``.
    """
    parsed = parse_pages(pages)
    # The outer form keeps the optimizer from inferring a non-empty filter on
    # the array, which would inline (and repeat) the page parse.
    records = F.when(F.col("p.error").isNull(), F.col("p.ListRecords.record"))
    exploded = (parsed.select(*PAGE_KEY, records.alias("recs"))
                .select(*PAGE_KEY, F.posexplode_outer("recs").alias("pos", "r"))
                .where(F.col("r").isNotNull()))
    header = F.col("r.header")
    deleted = F.coalesce(header["_status"] == "deleted", F.lit(False))
    marc = F.when(~deleted, marc_of(F.col("r.metadata"), escaped))
    return exploded.select(
        *PAGE_KEY, "pos",
        header["identifier"].alias("record_id"),
        parse_datestamp(header["datestamp"]).alias("datestamp"),
        deleted.alias("deleted"),
        marc.alias("marc"),
    ).withColumn("parse_ok", F.col("deleted") | (F.col("marc").isNotNull() & F.col("marc._corrupt_record").isNull()))


def marc_xml(marc: Column) -> Column:
    """Serialise a parsed record back to MARC XML (compact, element order kept)."""
    body = F.struct(marc["leader"].alias("leader"), marc["controlfield"].alias("controlfield"),
                    marc["datafield"].alias("datafield"))
    return F.to_xml(body, {"rowTag": "record", "indent": ""})


def split_rows(pages: DataFrame) -> DataFrame:
    """``split_pages`` rows plus ``parse_ok`` (the record's payload parses; tombstones true)."""
    return _split(pages)


def split_pages(pages: DataFrame) -> DataFrame:
    """One row per record of each distinct page; one row per malformed or error page.

    ``pos`` is the 0-based record position, ``list_size`` and ``token`` come
    from the page's resumption token, ``error_code`` is set (with ``pos`` -1)
    for error and malformed pages, and ``record_xml`` is the record element
    serialised again (header and metadata).
    """
    return _split(pages).drop("parse_ok")


def _split(pages: DataFrame) -> DataFrame:
    parsed = parse_pages(distinct_pages(pages))
    p = F.col("p")
    malformed, error = page_status(p)
    token = p["ListRecords"]["resumptionToken"]
    records = F.when(error.isNull(), F.coalesce(p["ListRecords"]["record"], F.array()))
    base = parsed.select(
        *PAGE_KEY,
        error.alias("error_code"),
        token["_completeListSize"].try_cast("int").alias("list_size"),
        F.when(token.isNotNull(), F.coalesce(token["_VALUE"], F.lit(""))).otherwise(F.lit("")).alias("token"),
        F.when(error.isNotNull(), F.array(F.lit(None))).otherwise(records).alias("recs"),
    )
    rows = base.select(*PAGE_KEY, "error_code", "list_size", "token",
                       F.posexplode_outer("recs").alias("pos", "r")).where(F.col("pos").isNotNull())
    header = F.col("r.header")
    out = rows.select(
        "source", "path", "window_start", "page_no", "page_hash",
        F.when(F.col("error_code").isNotNull(), F.lit(-1)).otherwise(F.col("pos")).alias("pos"),
        header["identifier"].alias("record_id"),
        parse_datestamp(header["datestamp"]).alias("datestamp"),
        F.when(F.col("r").isNotNull(), F.coalesce(header["_status"] == "deleted", F.lit(False))).alias("deleted"),
        F.when(F.col("error_code").isNull(), F.col("list_size")).alias("list_size"),
        F.when(F.col("error_code").isNull(), F.col("token")).alias("token"),
        "error_code",
        F.when(F.col("r").isNotNull(), F.to_xml(F.col("r"), {"rowTag": "record", "indent": ""})).alias("record_xml"),
        F.when(F.col("r").isNotNull(), header["_status"] == "deleted").alias("_del"),
        F.col("r.metadata").alias("_meta"),
    )
    payload = marc_of(F.col("_meta"))
    deleted_or_ok = F.coalesce(F.col("_del"), F.lit(False)) | (
        payload.isNotNull() & payload["_corrupt_record"].isNull())
    out = out.withColumn("parse_ok", F.when(F.col("error_code").isNull(), deleted_or_ok)).drop("_del", "_meta")
    return out.drop("page_hash")


def page_facts(pages: DataFrame) -> DataFrame:
    """Per distinct page: malformed and error flags, its record counts and its unreadable records.

    The counts are computed narrowly from each page's own parse; only these
    light rows are deduplicated.  ``rejects`` lists position and identifier
    of live records without a readable payload.
    """
    parsed = parse_pages(pages)
    p = F.col("p")
    malformed, error = page_status(p)
    recs = F.coalesce(F.when(error.isNull(), p["ListRecords"]["record"]), F.array())
    is_del = lambda r: F.coalesce(r["header"]["_status"] == "deleted", F.lit(False))
    bad = lambda r: ~is_del(r) & r["metadata"]["record"].isNull() & (
        (F.coalesce(F.trim(r["metadata"]["_VALUE"]), F.lit("")) == "")
        | F.from_xml(F.trim(r["metadata"]["_VALUE"]), schemas.MARC_RECORD, XML_OPTIONS)["_corrupt_record"].isNotNull())
    rejects = F.filter(F.transform(recs, lambda r, i: F.when(bad(r), F.struct(
        i.alias("pos"), r["header"]["identifier"].alias("record_id")))), lambda r: r.isNotNull())
    stamps = F.transform(recs, lambda r: parse_datestamp(r["header"]["datestamp"]))
    facts = parsed.select(
        *PAGE_KEY,
        malformed.alias("malformed"),
        error.alias("error_code"),
        (error.isNotNull() & ~malformed).alias("is_error"),
        F.when(malformed, F.lit(0)).otherwise(F.size(recs)).alias("n_records"),
        F.when(malformed, F.lit(0)).otherwise(F.size(F.filter(recs, is_del))).alias("n_deleted"),
        F.when(malformed, F.lit(0)).otherwise(F.size(rejects)).alias("n_rejected"),
        rejects.alias("rejects"),
        F.when(~malformed, F.array_max(stamps)).alias("high_water"),
    )
    return facts.dropDuplicates(PAGE_KEY)
