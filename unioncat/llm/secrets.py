"""Secrets in texts: fixed patterns, and random-looking strings told from ordinary words by two Markov models.

``PATTERNS`` find passwords and keys that are written in a known way. Other secrets have no fixed form, but their
characters follow each other at random. Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples; a candidate is a secret when the first model explains it better. Both models are small tables of character pairs, so only pair counts reach the driver.

Spans are in code points, with the end exclusive. A null text counts as empty and has no span; so has an empty table.
Repeated rows are scanned on their own, and other columns play no part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind of secret: pattern, group that holds the value, and the least length of that value.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}

#: What the models judge: unbroken strings that could be a key.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: What the ordinary identifiers of the training sample look like.
ORDINARY = r"[A-Za-z_-]{14,}"

#: Training takes this many different strings of either label at most: those with the smallest hashes, in all documents.
SAMPLE = 20_000

#: Log-likelihood ratio per character pair above which a candidate counts as a secret.
THRESHOLD = 0.0

FIRST, LAST = 33, 126
SIZE = LAST - FIRST + 1


def spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """``array<struct<start, end>>`` of all matches, left to right, whose value has ``least`` characters or more."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        found = F.concat(seen["found"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, found).otherwise(seen["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, add)["found"]).otherwise(none)


def _long(values: Column, least: int) -> Column:
    return F.filter(values, lambda v: F.length(v) >= least)


def labelled_strings(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """Training rows ``value, secret``: keys that the patterns find, and long ordinary words.

    A string counts once however often it occurs, so that one copied many times cannot fill the sample.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keys = [_long(F.regexp_extract_all(body, F.lit(p), F.lit(group)), least) for p, group, least in PATTERNS.values()]
    words = F.regexp_extract_all(body, F.lit(ORDINARY), F.lit(0))

    def taken(values: Column, secret: bool) -> DataFrame:
        strings = docs.select(F.explode(values).alias("value")).distinct()
        return strings.orderBy(F.xxhash64("value"), "value").limit(sample).withColumn("secret", F.lit(secret))

    return taken(F.concat(*keys), True).unionByName(taken(words, False))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every pair of printable characters, from rows ``value, secret``."""
    steps = F.when(F.length("value") > 1, F.sequence(F.lit(1), F.length("value") - 1))
    pairs = samples.select("secret", "value", F.explode(steps).alias("at")).select("secret", F.expr("substr(value, at, 2)").alias("pair"))
    counts = pairs.groupBy("secret", "pair").count().where(F.col("pair").rlike("^[!-~]{2}$")).collect()
    tables = {True: [1] * SIZE**2, False: [1] * SIZE**2}
    for row in counts:
        tables[row["secret"]][(ord(row["pair"][0]) - FIRST) * SIZE + ord(row["pair"][1]) - FIRST] += row["count"]
    after = {k: [sum(t[i * SIZE : (i + 1) * SIZE]) for i in range(SIZE)] for k, t in tables.items()}
    return [
        math.log(tables[True][i] / after[True][i // SIZE]) - math.log(tables[False][i] / after[False][i // SIZE])
        for i in range(SIZE**2)
    ]


def randomness(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of a string of printable characters."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    code = lambda at: F.ascii(F.substr(value, at, F.lit(1))) - FIRST
    ratio = lambda total, at: total + F.get(ratios, code(at) * SIZE + code(at + 1))
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), ratio) / (F.length(value) - 1)


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", id: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and, for each kind of ``PATTERNS`` and ``random``, an array of its spans."""
    rows = docs.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    found = rows.select("doc_id", "body", *(spans(F.col("body"), *rule).alias(kind) for kind, rule in PATTERNS.items()))
    known = F.concat(*PATTERNS)
    new = F.filter(
        spans(F.col("body"), CANDIDATE, 0, 20),
        lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        & (randomness(F.substr("body", s["start"] + 1, s["end"] - s["start"]), model) > threshold),
    )
    return found.select("doc_id", *PATTERNS, new.alias("random"))


def listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of ``kinds``, joined by commas."""
    def ranked(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))

    names = F.array(*map(F.lit, kinds))
    written = lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(F.concat(*(ranked(n, k) for n, k in enumerate(kinds)))), written), ",")
