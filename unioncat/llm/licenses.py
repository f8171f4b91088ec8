"""Licence texts inside documents, found by diagonal voting against templates.

1. Every run of ``GRAM`` words of a document is hashed and joined with the same runs of the templates.
2. A hit at word *i* of the document and word *j* of the template votes for the diagonal *i - j*. Hits of one copy of the
   template fall on one diagonal; words put in or left out move the rest to a neighbour.
3. Diagonals at most ``DRIFT`` apart are merged. The span of a merged diagonal is verified: it must hold ``COVER`` of the
   template's runs, in a stretch not much longer than the template.

Short names hold too few words for that, and one word tells CC BY-NC from CC BY-ND. All runs of a name (``NAMES``) must be there.

Names of licences in running text are found as well, as consecutive words (``PHRASES``).

A null text has no words. Rows that repeat an id are judged by their own text, and other columns play no part.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Licence named by consecutive words.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Texts by which authors put their work under a licence. The notices of LGPL and AGPL are those of the GPL but for the name.
TEMPLATES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
}


def _under(name: str) -> list[str]:
    """Sentences that put a work under a licence whose name is too short to stand alone."""
    verbs = ("licensed", "released", "distributed", "available", "published", "provided")
    return [f"{verb} under {article} {name}" for verb in verbs for article in ("", "a", "the")]


def _creative_commons(kind: str) -> list[str]:
    """Names of one Creative Commons licence, each up to the word that ends it: CC BY is no part of CC BY-SA."""
    spelt = {
        "nc": ("NonCommercial", "Non-Commercial"),
        "sa": ("ShareAlike", "Share Alike"),
        "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivs", "No Derivative Works"),
    }
    versions = ("1.0", "2.0", "2.5", "3.0", "4.0")
    full = [" ".join(("Creative Commons Attribution", *parts)) for parts in product(*(spelt[p] for p in kind.split("-")[1:]))]
    return [
        *(f"{name} {end}" for name in full for end in (*versions, "International", "Unported", "License", "Licence")),
        *(f"{start}{kind} {version}" for start in ("CC ", "creativecommons.org/licenses/") for version in versions),
        *(_under("CC BY License") if kind == "by" else [f"CC {kind} License"]),
    ]


#: Names that stand for a licence wherever they occur, of ``GRAM`` words or more.
NAMES = {
    "mit": ["SPDX-License-Identifier: MIT"],
    "apache": ["SPDX-License-Identifier: Apache"],
    "gpl": ["SPDX-License-Identifier: GPL"],
    "gpl-3": [
        "GNU General Public License, version 3", "GNU General Public License v3", "version 3 of the GNU General Public License",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "SPDX-License-Identifier: LGPL"],
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "bsd": [
        "BSD 2-Clause License", "BSD 3-Clause License", "2-Clause BSD License", "3-Clause BSD License",
        "SPDX-License-Identifier: BSD", *_under("BSD License"),
    ],
    "isc": ["SPDX-License-Identifier: ISC", *_under("ISC License")],
    "mpl": ["Mozilla Public License Version", "Mozilla Public License 2.0", "SPDX-License-Identifier: MPL", *_under("Mozilla Public License")],
    "unlicense": ["SPDX-License-Identifier: Unlicense", *_under("Unlicense")],
    "cc0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero", "SPDX-License-Identifier: CC0", *_under("CC0")],
    **{f"cc-{kind}": _creative_commons(kind) for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")},
}

GRAM = 4
DRIFT = 3
COVER = 0.6

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Letters and digits, A-Z in lower case; every character outside ASCII counts as a letter."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORDS), F.lit(0))


def grams(words: Column, size: int = GRAM) -> Column:
    """Hashes of all runs of ``size`` words, by their first word."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<bigint>"))


def places(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which the phrase's words stand consecutively."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        same = F.lit(True)
        for n, part in enumerate(parts):
            same = same & (F.get(words, i + n) == part)
        return F.coalesce(same, F.lit(False))

    found = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    return F.when(F.array_contains(words, parts[0]), found).otherwise(F.array().cast("array<int>"))


def template_grams(spark: SparkSession, templates: dict[str, str], names: dict[str, list[str]]) -> DataFrame:
    """``licence, template, cover, template_grams, template_place, gram``: a row for every run of every template and name."""
    texts = [(k, v, COVER) for k, v in templates.items()] + [(k, v, 1.0) for k, all_names in names.items() for v in all_names]
    rows = F.array(*(F.struct(F.lit(k).alias("licence"), F.lit(v).alias("text"), F.lit(c).alias("cover")) for k, v, c in texts))
    listed = spark.range(1).select(F.posexplode(rows).alias("template", "row")).select("template", "row.*")
    runs = listed.select("licence", "template", "cover", grams(words(F.col("text"))).alias("runs"))
    return runs.select(
        "licence", "template", "cover", F.size("runs").alias("template_grams"), F.posexplode("runs").alias("template_place", "gram")
    )


def find_licences(
    docs: DataFrame, text: str = "text", id: str = "doc_id", templates: dict[str, str] = TEMPLATES, names: dict[str, list[str]] = NAMES
) -> DataFrame:
    """One row per document: ``doc_id, n_words``, places of each phrase, and ``spans`` of templates and names.

    ``spans`` holds ``licence, first_word, last_word, score``; the score is the part of the template that is there. A name
    inside a notice has a span of its own.
    """
    named = {f"{k}_places": places(F.col("words"), v) for k, v in PHRASES.items()}
    worded = docs.select(
        F.concat_ws(":", F.xxhash64(text), F.col(id).cast("string")).alias("row_key"),
        F.col(id).alias("doc_id"),
        words(F.col(text)).alias("words"),
    )
    facts = worded.select("row_key", "doc_id", F.size("words").alias("n_words"), *(v.alias(k) for k, v in named.items()))
    # Only key and hash go with every run: whatever stands beside an explode is computed or copied for each of its rows.
    # The outer form keeps the optimizer from filtering by the size of the list, which would split the text again for each run.
    runs = worded.select("row_key", grams(F.col("words")).alias("runs")).select("row_key", F.posexplode_outer("runs").alias("place", "gram"))
    hits = runs.join(F.broadcast(template_grams(docs.sparkSession, templates, names)), "gram").drop("gram")
    return facts.join(_verified(hits), "row_key", "left").select(
        "doc_id", "n_words", *named, F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


SPANS = "array<struct<licence:string,first_word:int,last_word:int,score:double>>"


def _verified(hits: DataFrame) -> DataFrame:
    found = ["row_key", "licence", "template", "cover", "template_grams"]
    votes = hits.groupBy(*found, (F.col("place") - F.col("template_place")).alias("diagonal")).agg(
        F.count_distinct("place").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    along = Window.partitionBy("row_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    merged = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("band", F.sum("apart").over(along))
        .groupBy(*found, "band")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    score = F.least(F.lit(1.0), F.col("votes") / F.col("template_grams"))
    return (
        merged.withColumn("score", score)
        .where((F.col("score") >= F.col("cover")) & (F.col("last") - F.col("first") <= 1.5 * F.col("template_grams")))
        .groupBy("row_key")
        .agg(
            F.collect_list(
                F.struct(
                    "licence",
                    F.col("first").alias("first_word"),
                    (F.col("last") + GRAM - 1).alias("last_word"),
                    "score",
                )
            ).alias("spans")
        )
    )
