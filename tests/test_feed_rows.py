"""Feed parsing on small made-up pages with odd rows: escapes, prefixes, errors, truncation, duplicates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from unioncat.operators import store
from unioncat.sources import feed

HEAD = '<?xml version="1.0" encoding="UTF-8"?><OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/">' \
       '<responseDate>2024-01-02T00:00:00Z</responseDate>'


def rec(rid, ds, marc=None, deleted=False):
    status = ' status="deleted"' if deleted else ""
    meta = "" if deleted else f"<metadata>{marc}</metadata>"
    return f"<record><header{status}><identifier>{rid}</identifier><datestamp>{ds}</datestamp></header>{meta}</record>"


def marc(title, prefix="marc:", isbn=None):
    p = prefix
    ns = ' xmlns:marc="http://www.loc.gov/MARC21/slim"' if p else ' xmlns="http://www.loc.gov/MARC21/slim"'
    isbn_f = f'<{p}datafield tag="020" ind1=" " ind2=" "><{p}subfield code="a">{isbn}</{p}subfield></{p}datafield>' \
        if isbn else ""
    return (f'<{p}record{ns}><{p}leader>     nam a22</{p}leader>'
            f'<{p}controlfield tag="008">240105s1984    xr            000 0 cze d</{p}controlfield>{isbn_f}'
            f'<{p}datafield tag="245" ind1="1" ind2="0"><{p}subfield code="a">{title}</{p}subfield></{p}datafield>'
            f'</{p}record>')


def escaped(xml):
    return xml.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def page(*records, token=""):
    return HEAD + "<ListRecords>" + "".join(records) + \
        f'<resumptionToken completeListSize="{len(records)}" cursor="0">{token}</resumptionToken></ListRecords></OAI-PMH>'


@pytest.fixture(scope="module")
def pages(spark):
    # All pages are made up for the test.
    w1, w2, w3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    p1 = page(rec("oai:x:1", "2024-01-01T10:00:00Z", marc("Tichá řeka")),
              rec("oai:x:2", "2024-01-01T11:00:00Z", escaped(marc("Escaped &amp; kept", isbn="80-204-0517-8"))),
              rec("oai:x:3", "2024-01-01T12:00:00Z", marc("Default ns", prefix="")), token="t1")
    p2 = page(rec("oai:x:1", "2024-01-01T13:00:00Z", deleted=True),
              rec("oai:x:4", "2024-01-01T09:00:00Z", escaped("<marc:record><broken")))
    p3 = page(rec("oai:x:1", "2024-01-01T12:30:00Z", marc("Late old version")))
    err = HEAD + '<error code="badResumptionToken">bad</error></OAI-PMH>'
    trunc = p1[:400]
    rows = [("S", "S/a.xml", w1, 0, p1), ("S", "S/a.xml", w1, 0, p1), ("S", "S/b.xml", w2, 0, p2),
            ("S", "S/c.xml", w3, 1, p3), ("S", "S/e.xml", w2, 2, err), ("S", "S/t.xml", w2, 3, trunc)]
    return spark.createDataFrame(rows, "source string, path string, window_start timestamp, page_no int, xml string")


def test_split_rows(pages):
    rows = feed.split_rows(pages).collect()
    by = {(r["path"], r["pos"]): r for r in rows}
    assert len(rows) == 8
    assert by[("S/e.xml", -1)]["error_code"] == "badResumptionToken"
    assert by[("S/t.xml", -1)]["error_code"] == "malformed"
    assert by[("S/a.xml", 0)]["token"] == "t1" and by[("S/b.xml", 0)]["token"] == ""
    assert by[("S/a.xml", 1)]["parse_ok"] and not by[("S/b.xml", 1)]["parse_ok"]
    assert by[("S/b.xml", 0)]["deleted"] and by[("S/b.xml", 0)]["parse_ok"]


def test_store_keeps_tombstone_and_skips_rejects(pages):
    got = {r["record_id"]: r for r in store.harvest_records(pages).collect()}
    assert set(got) == {"oai:x:1", "oai:x:2", "oai:x:3"}
    assert got["oai:x:1"]["deleted"] and got["oai:x:1"]["match_key"] is None
    assert got["oai:x:2"]["key_type"] == "isbn" and got["oai:x:3"]["key_type"] == "fields"
    assert got["oai:x:2"]["is_national"] is True
    full = {r["record_id"]: r for r in store.full_harvest(pages).collect()}
    assert set(full) == {"oai:x:1", "oai:x:2", "oai:x:3"}
    assert full["oai:x:1"]["datestamp"] == dt.datetime(2024, 1, 1, 12, 30)


def test_escaped_payload_is_unescaped_once(pages):
    fields = store.live(store.record_store(pages, ["f245a"])).where("record_id = 'oai:x:2'").first()
    assert fields["f245a"] == "Escaped & kept"


def test_record_text_keeps_what_stands_beside_the_record(spark):
    """A made-up record with an element after its metadata."""
    xml = ("<OAI-PMH><ListRecords><record><header><identifier>a</identifier></header><metadata/>"
           "<about><rights>free to use</rights></about></record></ListRecords></OAI-PMH>")
    pages = spark.createDataFrame([("s", "p", 0, xml)], "source string, path string, page_no int, xml string")
    row = feed.split_pages(pages.withColumn("window_start", F.lit("2030-01-01").cast("timestamp"))).first()
    assert row["record_id"] == "a" and "free to use" in row["record_xml"]
