import re

from unioncat.llm import licenses


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_phrases(make_docs, odd_rows, small_documents):
    rows = odd_rows + small_documents + [
        (1, "MIT License, mit-license mit license. General Public License"), (2, "mit mit license"), (3, "ApachÉ license Apache\nLICENSE"),
    ]
    got = licenses.find_licences(make_docs(rows)).select("doc_id", "n_words", *(f"{k}_places" for k in licenses.PHRASES)).collect()
    want = []
    for i, text, *_ in rows:
        words = plain_words(text)
        at = [[n for n in range(len(words)) if words[n : n + len(p.split())] == p.split()] for p in licenses.PHRASES.values()]
        want.append((i, len(words), *at))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_templates_with_edits(make_docs):
    mit = licenses.TEMPLATES["mit"].split()
    edited = mit[:20] + ["really"] + mit[20:35] + mit[37:]
    rows = [
        (1, "Copyright someone. " + " ".join(edited) + " more text"), (2, " ".join(mit[:18])), (3, " ".join(reversed(mit))),
        (4, " ".join(mit) + " and more " + " ".join(mit)), (5, "the software may be used by any person"), (5, " ".join(mit)), (5, " ".join(mit)),
    ]
    found = licenses.find_licences(make_docs(rows)).select("doc_id", "spans").collect()
    spans = sorted((r["doc_id"], [(s["licence"], s["first_word"]) for s in sorted(r["spans"])]) for r in found)
    assert spans == [
        (1, [("mit", 2)]), (2, []), (3, []), (4, [("mit", 0), ("mit", len(plain_words(licenses.TEMPLATES["mit"])) + 2)]),
        (5, []), (5, [("mit", 0)]), (5, [("mit", 0)]),
    ]
    assert all(0.6 <= s["score"] <= 1 for r in found for s in r["spans"])


def test_common_licences(make_docs):
    gpl = licenses.TEMPLATES["gpl"]
    texts = {
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.": {"bsd"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.": {"isc"},
        "The plug-in is subject to the Mozilla Public License Version 1.1": {"mpl"},
        "This code is released under the Unlicense.": {"unlicense"},
        gpl: {"gpl"},
        gpl.replace("GNU General", "GNU Lesser General"): {"gpl", "lgpl"},
        gpl.replace("GNU General", "GNU Affero General"): {"gpl", "agpl"},
        "This work is licensed under the GNU Lesser General Public License, version 3.": {"lgpl"},
        "Photo: someone, CC-BY-SA-3.0, cropped": {"cc-by-sa"},
        "Licensed under CC BY-SA 4.0": {"cc-by-sa"},
        "an open access article published under a CC BY license": {"cc-by"},
        "under a Creative Commons Attribution 4.0 International License": {"cc-by"},
        "the Creative Commons Attribution-NonCommercial-ShareAlike License": {"cc-by-nc-sa"},
        "the Creative Commons Attribution-Non-Commercial-No Derivative Works 3.0 Unported License": {"cc-by-nc-nd"},
        "see https://creativecommons.org/licenses/by-nd/4.0/": {"cc-by-nd"},
        "Creative Commons has an attribution for all, and the BSD users share alike": set(),
    }
    found = licenses.find_licences(make_docs(list(enumerate(texts)))).select("doc_id", "spans.licence").collect()
    assert {r["doc_id"]: set(r["licence"]) for r in found} == dict(enumerate(texts.values()))
