"""Czech filing order: a sort key per title and the variant fingerprint built on it.

The key maps each character once: punctuation is deleted or blanked,
letters are folded to unaccented capitals, Č Ř Š Ž stay letters of their own
(written ``C|`` ``R|`` ``S|`` ``Z|``), and ``CH`` -- which files after ``H``
in Czech -- becomes ``H|``.  The fold table for accented Latin letters is
generated from Unicode decompositions rather than listed by hand.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from the key.
DELETED = "!\"'<>?[]^`"
# Characters turned into a space: punctuation, braces, the multiplication
# sign and the no-break space.
BLANKED = "()*,-./:;=\\_{|}~\u00d7\u00a0"
# Czech letters that keep their own place after the plain letter.
CZECH_OWN = {"Č": "C|", "č": "C|", "Ř": "R|", "ř": "R|", "Š": "S|", "š": "S|", "Ž": "Z|", "ž": "Z|"}
# Letters Unicode does not decompose, in either case.
SPELLED = {"Æ": "AE", "æ": "AE", "Œ": "OE", "œ": "OE", "Þ": "TH", "þ": "TH", "ß": "SS", "Ĳ": "IJ", "ĳ": "IJ"}
SINGLE = {"Ð": "D", "ð": "D", "Đ": "D", "đ": "D", "Ø": "O", "ø": "O", "Ħ": "H", "ħ": "H", "ı": "I",
          "ĸ": "K", "Ł": "L", "ł": "L", "Ŋ": "N", "ŋ": "N", "Ŧ": "T", "ŧ": "T"}

# The same with an accent.
SPELLED |= {"Ǽ": "AE", "ǽ": "AE", "Ǣ": "AE", "ǣ": "AE"}

# Latin blocks scanned for letters that decompose to a plain letter plus marks.
_LATIN_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _accent_fold() -> dict[str, str]:
    table = {}
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in CZECH_OWN or ch in SPELLED or ch in SINGLE:
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            base = SINGLE.get(base, base)
            if base != ch and "a" <= base.lower() <= "z" and base.isascii():
                table[ch] = base.upper()
    return table


def _one_to_one() -> tuple[str, str]:
    pairs = {chr(c): chr(c).upper() for c in range(ord("a"), ord("z") + 1)}
    pairs.update(_accent_fold())
    pairs.update(SINGLE)
    pairs.update({c: " " for c in BLANKED})
    src = "".join(pairs)
    dst = "".join(pairs[c] for c in src)
    return src + DELETED, dst


_SRC, _DST = _one_to_one()


def filing_key(title: Column) -> Column:
    """The Czech filing key of a title."""
    s = F.translate(title, _SRC, _DST)
    for ch, out in {**CZECH_OWN, **SPELLED}.items():
        s = F.replace(s, F.lit(ch), F.lit(out))
    return F.trim(F.replace(s, F.lit("CH"), F.lit("H|")))


def variant_fingerprint(title: Column) -> Column:
    """MD5 of the lowercased filing key without bars and spaces (``chata`` = ``hata``)."""
    return F.md5(F.translate(F.lower(filing_key(title)), "| ", ""))


def words(text: Column) -> Column:
    """The distinct words of a text's filing key: case, punctuation and order do not matter."""
    return F.array_distinct(F.filter(F.split(filing_key(text), " "), lambda w: w != ""))
