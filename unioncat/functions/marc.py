"""Read values out of a parsed MARC record column.

A parsed record is the struct ``schemas.MARC_RECORD``.  A field value is the
text of every matching subfield in document order joined with ``" - "``; a
missing field is ``""``.  Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JOIN = " - "

# The match-relevant data fields, as (column name, tag, subfield code).
MATCH_SUBFIELDS = [
    ("f020a", "020", "a"), ("f022a", "022", "a"), ("f015a", "015", "a"),
    ("f041a", "041", "a"), ("f041h", "041", "h"), ("f044a", "044", "a"),
    ("f100a", "100", "a"), ("f110a", "110", "a"), ("f111a", "111", "a"),
    ("f245a", "245", "a"), ("f245b", "245", "b"), ("f245c", "245", "c"),
    ("f245n", "245", "n"), ("f245p", "245", "p"), ("f250a", "250", "a"),
    ("f260a", "260", "a"), ("f260b", "260", "b"), ("f260c", "260", "c"),
]

FIELD_COLUMNS = [
    "f020a", "f022a", "f015a", "f041a", "f041h", "f044a", "f100a", "ind1_100", "f110a", "f111a",
    "f245a", "f245b", "f245c", "f245n", "f245p", "f250a", "f260a", "f260b", "f260c", "c008",
]


def subfield_values(marc: Column, tag: str, code: str) -> Column:
    """All values of ``tag$code`` in document order (empty elements carry no text)."""
    fields = F.filter(marc["datafield"], lambda d: d["_tag"] == F.lit(tag))
    return F.flatten(F.transform(
        fields,
        lambda d: F.transform(F.filter(d["subfield"], lambda s: s["_code"] == F.lit(code)), lambda s: s["_VALUE"]),
    ))


def field_texts(marc: Column, tags: tuple[str, ...]) -> Column:
    """The values of all subfields of the fields ``tags``."""
    fields = F.filter(marc["datafield"], lambda d: d["_tag"].isin(*tags))
    return F.flatten(F.transform(fields, lambda d: F.transform(d["subfield"], lambda s: s["_VALUE"])))


def field_value(marc: Column, tag: str, code: str) -> Column:
    return F.coalesce(F.array_join(subfield_values(marc, tag, code), JOIN), F.lit(""))


def indicator1(marc: Column, tag: str) -> Column:
    fields = F.filter(marc["datafield"], lambda d: d["_tag"] == F.lit(tag))
    return F.coalesce(F.array_join(F.transform(fields, lambda d: d["_ind1"]), JOIN), F.lit(""))


def control_field(marc: Column, tag: str) -> Column:
    """The first control field ``tag``, untrimmed; ``""`` when absent."""
    first = F.get(F.filter(marc["controlfield"], lambda c: c["_tag"] == F.lit(tag)), 0)
    return F.coalesce(first["_VALUE"], F.lit(""))


def match_fields(marc: Column) -> list[Column]:
    """The wide string columns of ``FIELD_COLUMNS`` for one parsed record."""
    cols = {name: field_value(marc, tag, code) for name, tag, code in MATCH_SUBFIELDS}
    cols["ind1_100"] = indicator1(marc, "100")
    cols["c008"] = control_field(marc, "008")
    return [cols[n].alias(n) for n in FIELD_COLUMNS]
