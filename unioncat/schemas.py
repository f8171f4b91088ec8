"""Declared schemas for every input and output table.

Nothing is inferred from data: XML inference would turn tag ``020`` into a
number, and CSV inference would trim or retype match fields.
"""

from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, D = T.TimestampType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_PAGES = _schema(("source", S), ("path", S), ("window_start", TS), ("page_no", I), ("xml", S))
FEEDS = _schema(("source", S), ("base_url", S), ("set_spec", S), ("metadata_prefix", S),
                ("identifier_prefix", S), ("unit", S), ("last_run", TS))
HOLDINGS = _schema(("record_id", S), ("copy_id", S), ("shelfmark", S), ("status", S))
TITLE_LISTS = _schema(("list_id", L), ("library_id", L), ("uploaded_at", TS), ("file_name", S), ("body", S))
OFFERS = _schema(("offer_id", L), ("name", S), ("library_id", L), ("offer_date", D),
                 ("closed", B), ("archived", B))
OFFER_ITEMS = _schema(("item_id", L), ("offer_id", L), ("match_key", S), ("record_id", S), ("copy_id", S),
                      ("library_id", L), ("receiver_id", L), ("received_at", TS), ("fields", S))
DEMANDS = _schema(("demand_id", L), ("library_id", L), ("match_key", S), ("record_id", S),
                  ("copy_id", S), ("fields", S))
VOTES = _schema(("vote_id", L), ("item_id", L), ("library_id", L), ("wants", B))
LIBRARIES = _schema(("library_id", L), ("code", S), ("name", S), ("priority", I), ("phone", S), ("email", S),
                    ("sigla", S), ("address", S), ("updated_on", D))
ROLES = _schema(("code", S), ("role", S))
PREFIXES = _schema(("prefix", S))
TRANSLATIONS = _schema(("locale", S), ("key", S), ("label", S))

EXCHANGE_EDITS = _schema(("edit_no", L), ("action", S), ("offer_id", L), ("demand_id", L), ("vote_id", L))
LIBRARY_EDITS = _schema(("edit_no", L), ("code", S), ("name", S), ("priority", I), ("phone", S), ("email", S), ("sigla", S),
                        ("address", S))

TABLES = {
    "feed_pages": FEED_PAGES, "incoming_pages": FEED_PAGES, "feeds": FEEDS, "holdings": HOLDINGS, "title_lists": TITLE_LISTS,
    "offers": OFFERS, "offer_items": OFFER_ITEMS, "demands": DEMANDS, "votes": VOTES,
    "libraries": LIBRARIES, "roles": ROLES, "prefixes": PREFIXES, "translations": TRANSLATIONS,
    "exchange_edits": EXCHANGE_EDITS, "library_edits": LIBRARY_EDITS,
}

# MARC 21 slim record as ``from_xml`` sees it: attributes are ``_name`` and
# element text is ``_VALUE``.  Arrays keep repeats and document order.
CONTROLFIELDS = "array<struct<_tag:string,_VALUE:string>>"
DATAFIELDS = ("array<struct<_tag:string,_ind1:string,_ind2:string,"
              "subfield:array<struct<_code:string,_VALUE:string>>>>")
MARC_FIELDS = f"struct<leader:string,controlfield:{CONTROLFIELDS},datafield:{DATAFIELDS}>"
MARC_RECORD = f"struct<leader:string,controlfield:{CONTROLFIELDS},datafield:{DATAFIELDS},_corrupt_record:string>"

# One OAI-PMH ListRecords response.  ``metadata._VALUE`` receives a payload
# that was sent as entity-escaped text instead of elements.
OAI_PAGE = (
    "struct<responseDate:string,"
    "error:struct<_code:string,_VALUE:string>,"
    "ListRecords:struct<"
    "record:array<struct<"
    "header:struct<_status:string,identifier:string,datestamp:string,setSpec:array<string>>,"
    "metadata:struct<record:" + MARC_FIELDS + ",_VALUE:string>,about:array<string>>>,"
    "resumptionToken:struct<_VALUE:string,_completeListSize:string,_cursor:string>>,"
    "_corrupt_record:string>"
)

OFFER_DETAIL = T.StructType([
    T.StructField("item_id", L), T.StructField("offer_id", L), T.StructField("offer_date", D),
    T.StructField("library_id", L), T.StructField("receiver_id", L), T.StructField("record_id", S),
    T.StructField("copy_id", S), T.StructField("fields", S),
])
DEMAND_DETAIL = T.StructType([
    T.StructField("demand_id", L), T.StructField("library", S),
    T.StructField("record_id", S), T.StructField("copy_id", S),
])
