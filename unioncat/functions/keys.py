"""Match keys: fingerprints, identifier checks, part numbers and the key cascade.

Two rule sets exist.  ``compat`` reproduces the keys already stored in the
exchange tables, value quirks included (raw ISBN hashed, ISSN checked as an
ISBN, ``L`` read as 90, fields hashed without delimiter).  ``clean`` fixes
those quirks; moving a store from one to the other is a rekey.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Czech accented letters folded by the fingerprint, and their plain forms.
CZECH_ACCENTED = "áàčďěéíľňóřšťůúýž"
CZECH_PLAIN = "aacdeeilnorstuuyz"

# Characters Java's String.trim removes: every code point up to U+0020.
JAVA_WHITESPACE = "".join(chr(i) for i in range(0x21))

# Separator for clean keys: a control character XML text cannot carry.
CLEAN_DELIMITER = "\u001f"


def java_trim(c: Column) -> Column:
    return F.btrim(c, F.lit(JAVA_WHITESPACE))


def fold(c: Column) -> Column:
    """Remove U+0020 only, lowercase, and fold the Czech accents."""
    return F.translate(F.lower(F.regexp_replace(c, " ", "")), CZECH_ACCENTED, CZECH_PLAIN)


def fingerprint(*cols: Column, delimiter: str = "") -> Column:
    """H(values): nulls skipped, values concatenated, folded, lowercase hex MD5."""
    return F.md5(fold(F.concat_ws(delimiter, *cols)))


def _digit(s: Column, pos: int) -> Column:
    ch = F.substring(s, pos, 1)
    return F.when(ch == "X", F.lit(10)).otherwise(F.ascii(ch) - 48)


def _isbn13_ok(s13: Column) -> Column:
    total = reduce(lambda a, b: a + b, [_digit(s13, i) * (1 if i % 2 else 3) for i in range(1, 14)])
    return s13.rlike("^97[89][0-9]{10}$") & ((total % 10) == 0)


def _isbn10_ok(s10: Column) -> Column:
    total = reduce(lambda a, b: a + b, [_digit(s10, i) * (11 - i) for i in range(1, 11)])
    return s10.rlike("^[0-9]{9}[0-9X]$") & ((total % 11) == 0)


def isbn_cleaned(raw: Column) -> Column:
    """Hyphens and spaces removed, upper case: the lenient form."""
    return F.upper(F.translate(raw, "- ", ""))


def isbn_status(raw: Column, strict: bool = False) -> Column:
    """``valid13``, ``valid10``, ``invalid`` or ``missing`` for one ISBN value.

    Lenient (default): clean the value and test its first 13, else first 10
    characters.  Strict: test the raw text as a whole.  A leading ``ISBN ``
    makes a value invalid.
    """
    if strict:
        ok13 = (F.length(raw) == 13) & _isbn13_ok(raw)
        ok10 = (F.length(raw) == 10) & _isbn10_ok(raw)
    else:
        s = isbn_cleaned(raw)
        ok13 = _isbn13_ok(F.substring(s, 1, 13))
        ok10 = _isbn10_ok(F.substring(s, 1, 10))
    return (F.when(F.coalesce(raw, F.lit("")) == "", F.lit("missing"))
            .when(ok13, F.lit("valid13")).when(ok10, F.lit("valid10")).otherwise(F.lit("invalid")))


def isbn_ok(raw: Column) -> Column:
    """The lenient ISBN test as a boolean (false for ``""``)."""
    s = isbn_cleaned(raw)
    return F.coalesce(_isbn13_ok(F.substring(s, 1, 13)) | _isbn10_ok(F.substring(s, 1, 10)), F.lit(False))


def isbn13(raw: Column) -> Column:
    """The bare ISBN-13 of a lenient-valid value (ISBN-10 converted to 978); null otherwise."""
    s = isbn_cleaned(raw)
    s13, s10 = F.substring(s, 1, 13), F.substring(s, 1, 10)
    body = F.concat(F.lit("978"), F.substring(s10, 1, 9))
    total = reduce(lambda a, b: a + b, [_digit(body, i) * (1 if i % 2 else 3) for i in range(1, 13)])
    converted = F.concat(body, ((F.lit(10) - total % 10) % 10).cast("string"))
    return F.when(_isbn13_ok(s13), s13).when(_isbn10_ok(s10), converted)


def issn_valid(raw: Column) -> Column:
    """The 8-character ISSN when its check digit is right, else null."""
    s = F.substring(isbn_cleaned(raw), 1, 8)
    total = reduce(lambda a, b: a + b, [_digit(s, i) * (9 - i) for i in range(1, 8)])
    check = (F.lit(11) - total % 11) % 11
    ok = s.rlike("^[0-9]{7}[0-9X]$") & (_digit(s, 8) == check)
    return F.when(ok, s)


def leading_digits(c: Column) -> Column:
    """The run of decimal digits at the very start, ``""`` if none."""
    return F.regexp_extract(F.coalesce(c, F.lit("")), r"^\p{Nd}*", 0)


# Roman numeral tokens, pairs first; brackets and parentheses are skipped one
# character at a time, so a pair never spans them.
_ROMAN_TOKENS = r"CM|CD|XC|XL|IX|IV|M|D|C|L|X|V|I|[\[\]()]"
# Token values under compat rules; a lone L counts 90.
ROMAN_COMPAT = {"CM": 900, "CD": 400, "XC": 90, "XL": 40, "IX": 9, "IV": 4,
                "M": 1000, "D": 500, "C": 100, "L": 90, "X": 10, "V": 5, "I": 1}
ROMAN_CLEAN = dict(ROMAN_COMPAT, L=50)


def _roman_sum(tokens: Column, values: dict[str, int]) -> Column:
    def value(t):
        expr = F.lit(0)
        for tok, v in values.items():
            expr = F.when(t == tok, F.lit(v)).otherwise(expr)
        return expr.cast("bigint")
    return F.aggregate(tokens, F.lit(0).cast("bigint"), lambda acc, t: acc + value(t))


def _wrap_int(x: Column) -> Column:
    """Two's-complement 32-bit wrap, as Java int arithmetic does."""
    return (F.pmod(x + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")


def part_number(c: Column) -> Column:
    """Part number under compat rules: an int literal, else a left-to-right numeral sum."""
    s = F.coalesce(c, F.lit(""))
    as_int = F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("int"))
    prefix = F.regexp_extract(F.upper(s), r"^[MDCLXVI\[\]()]*", 0)
    tokens = F.regexp_extract_all(prefix, F.lit("(" + _ROMAN_TOKENS + ")"), 1)
    return F.coalesce(as_int, _wrap_int(_roman_sum(tokens, ROMAN_COMPAT)))


def part_number_clean(c: Column) -> Column:
    """Part number under clean rules: first digit run, else first whole-word numeral, else ``""``."""
    s = F.coalesce(c, F.lit(""))
    digits = F.regexp_extract(s, r"(\p{Nd}+)", 1)
    word = F.regexp_extract(F.upper(s), r"(?<![\p{L}\p{N}])([MDCLXVI]+)(?![\p{L}\p{N}])", 1)
    tokens = F.regexp_extract_all(word, F.lit("(CM|CD|XC|XL|IX|IV|M|D|C|L|X|V|I)"), 1)
    roman = _roman_sum(tokens, ROMAN_CLEAN).cast("string")
    return (F.when(digits != "", F.regexp_replace(digits, "^0+(?=.)", ""))
            .when(word != "", roman).otherwise(F.lit("")))


def natural_author(f100a: Column, ind1_100: Column, f245c: Column) -> Column:
    """Author in natural order.

    With first indicator ``1`` and a comma, the text after the first comma
    comes first, then the text before it; an empty result falls back to the
    statement of responsibility (245$c).
    """
    comma = F.instr(f100a, ",")
    tail = F.substring(f100a, comma + 1, F.lit(1 << 30))
    head = F.substring_index(f100a, ",", 1)
    reordered = F.when((ind1_100 == "1") & (comma > 0), F.concat(tail, head)).otherwise(f100a)
    return F.when(reordered == "", f245c).otherwise(reordered)


def national_flag(c008: Column, f044a: Column, f041a: Column, f041h: Column,
                  country: str = "xr", language: str = "cze", per_value: bool = False) -> Column:
    """Published in ``country``, written in ``language`` or translated from it.

    Values are compared after Java-style trimming, ignoring case.  By default
    a repeated field is compared as its joined value (``cze - eng`` does not
    qualify); ``per_value`` tests each value instead.
    """
    def eq(c, v):
        return F.lower(java_trim(c)) == F.lit(v.lower())

    def any_eq(c, v):
        if not per_value:
            return eq(c, v)
        return F.exists(F.split(c, " - "), lambda x: eq(x, v))

    cond = ((F.length(c008) > 17) & eq(F.substring(c008, 16, 2), country)) \
        | ((F.length(c008) > 37) & eq(F.substring(c008, 36, 3), language)) \
        | any_eq(f044a, country) | any_eq(f041a, language) | any_eq(f041h, language)
    return F.coalesce(cond, F.lit(False))
