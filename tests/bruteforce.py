"""A slow, independent reading of harvested pages in plain Python, used as a test oracle.

It parses every page with ElementTree on the driver, so it is only for the
small test tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

CZ_FROM, CZ_TO = "áàčďěéíľňóřšťůúýž", "aacdeeilnorstuuyz"
FOLD = str.maketrans(CZ_FROM, CZ_TO)


def local(tag):
    return tag.rsplit("}", 1)[-1]


def H(*values):
    s = "".join(v for v in values if v is not None).replace(" ", "").lower().translate(FOLD)
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def isbn_ok(raw):
    s = raw.replace("-", "").replace(" ", "").upper()
    a = s[:13]
    if re.fullmatch(r"97[89][0-9]{10}", a) and sum(int(c) * (1 if i % 2 == 0 else 3) for i, c in enumerate(a)) % 10 == 0:
        return True
    b = s[:10]
    if re.fullmatch(r"[0-9]{9}[0-9X]", b):
        vals = [10 if c == "X" else int(c) for c in b]
        return sum(v * (10 - i) for i, v in enumerate(vals)) % 11 == 0
    return False


def part(text):
    if re.fullmatch(r"[+-]?[0-9]+", text):
        v = int(text)
        if -2**31 <= v < 2**31:
            return v
    s, total = text.upper(), 0
    pairs = {"CM": 900, "CD": 400, "XC": 90, "XL": 40, "IX": 9, "IV": 4}
    singles = {"M": 1000, "D": 500, "C": 100, "L": 90, "X": 10, "V": 5, "I": 1}
    i = 0
    while i < len(s):
        if s[i:i + 2] in pairs:
            total += pairs[s[i:i + 2]]
            i += 2
        elif s[i] in singles:
            total += singles[s[i]]
            i += 1
        elif s[i] in "[]()":
            i += 1
        else:
            break
    return total


def lead(s):
    m = re.match(r"\d*", s)
    return m.group(0)


def fields(rec):
    def val(tag, code):
        out = []
        for d in rec:
            if local(d.tag) == "datafield" and d.get("tag") == tag:
                for sf in d:
                    if local(sf.tag) == "subfield" and sf.get("code") == code and sf.text is not None:
                        out.append(sf.text)
        return " - ".join(out)
    f = {f"f{t}{c}": val(t, c) for t, c in [("020", "a"), ("022", "a"), ("015", "a"), ("041", "a"), ("041", "h"),
                                             ("044", "a"), ("100", "a"), ("110", "a"), ("111", "a"), ("245", "a"),
                                             ("245", "b"), ("245", "c"), ("245", "n"), ("245", "p"), ("250", "a"),
                                             ("260", "a"), ("260", "b"), ("260", "c")]}
    f["ind1_100"] = " - ".join(d.get("ind1") for d in rec if local(d.tag) == "datafield" and d.get("tag") == "100")
    c008 = [c.text or "" for c in rec if local(c.tag) == "controlfield" and c.get("tag") == "008"]
    f["c008"] = c008[0] if c008 else ""
    return f


def author(f):
    a = f["f100a"]
    if f["ind1_100"] == "1" and "," in a:
        head, tail = a.split(",", 1)
        a = tail + head
    return f["f245c"] if a == "" else a


def key(f):
    if isbn_ok(f["f020a"]):
        return H(f["f020a"]), "isbn"
    if isbn_ok(f["f022a"]):
        return H(f["f022a"]), "issn"
    if f["f015a"] != "":
        return H(f["f015a"]), "ccnb"
    return H(f["f245a"], f["f245b"], str(part(f["f245n"])), f["f245p"], lead(f["f250a"]), author(f),
             f["f110a"], f["f111a"], f["f260a"], f["f260b"], lead(f["f260c"])), "fields"


def jtrim(s):
    return s.strip("".join(chr(i) for i in range(33)))


def national(f):
    c = f["c008"]
    return ((len(c) > 17 and jtrim(c[15:17]).lower() == "xr") or (len(c) > 37 and jtrim(c[35:38]).lower() == "cze")
            or jtrim(f["f044a"]).lower() == "xr" or jtrim(f["f041a"]).lower() == "cze"
            or jtrim(f["f041h"]).lower() == "cze")


def year008(c):
    s = c[7:11]
    if re.fullmatch(r"[+-]?[0-9]+", s) and 1000 <= int(s) <= 2049:
        return int(s)
    return 0


def deliveries(root):
    """Every record delivery of every page row: (source, window_start, page_no, pos, id, ds, deleted, fields)."""
    t = pq.read_table(f"{root}/feed_pages.parquet").to_pylist()
    out = []
    for row in t:
        try:
            doc = ET.fromstring(row["xml"])
        except ET.ParseError:
            continue
        lr = [e for e in doc if local(e.tag) == "ListRecords"]
        if not lr or any(local(e.tag) == "error" for e in doc):
            continue
        recs = [e for e in lr[0] if local(e.tag) == "record"]
        for pos, r in enumerate(recs):
            header = [e for e in r if local(e.tag) == "header"][0]
            rid = [e for e in header if local(e.tag) == "identifier"][0].text
            ds = [e for e in header if local(e.tag) == "datestamp"][0].text
            deleted = header.get("status") == "deleted"
            f = None
            if not deleted:
                meta = [e for e in r if local(e.tag) == "metadata"]
                kids = list(meta[0]) if meta else []
                if kids:
                    marc = kids[0]
                else:
                    marc = ET.fromstring((meta[0].text or "").strip())
                f = fields(marc)
            stamp = dt.datetime.strptime(ds, "%Y-%m-%dT%H:%M:%SZ")
            out.append(dict(source=row["source"], path=row["path"], window_start=row["window_start"],
                            page_no=row["page_no"], xml=row["xml"], pos=pos, record_id=rid, datestamp=stamp, deleted=deleted, f=f))
    return out


def store(root, full=False):
    best = {}
    for d in deliveries(root):
        if full and d["deleted"]:
            continue
        order = (d["datestamp"], d["window_start"], d["page_no"], d["pos"], d["path"], d["source"])
        if d["record_id"] not in best or order > best[d["record_id"]][0]:
            best[d["record_id"]] = (order, d)
    out = {}
    for rid, (_, d) in best.items():
        row = dict(source=d["source"], datestamp=d["datestamp"], deleted=d["deleted"], match_key=None,
                   key_type=None, is_national=None, window_start=d["window_start"])
        if not d["deleted"]:
            row["match_key"], row["key_type"] = key(d["f"])
            row["is_national"] = national(d["f"])
            row["title"] = d["f"]["f245a"] + d["f"]["f245b"]
            row["year"] = year008(d["f"]["c008"])
            row["f"] = d["f"]
        out[rid] = row
    return out
