import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from unioncat.llm.suffix_dedup import find_repeated_bytes, text_windows


def plain(rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for (i, *_), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((i, len(t), sum(gone), hashlib.sha256(kept).hexdigest(), spans))
    return sorted(map(str, out))


def found(docs, **options):
    return sorted(str((*tuple(r)[:-1], len(r["repeats"]))) for r in find_repeated_bytes(docs, **options).collect())


@pytest.fixture(scope="module")
def strings():
    """Made-up texts with strings in common, repeated inside a text, overlapping themselves, and ending at text ends."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [text(n) for n in (30, 31, 29, 80, 45)]
    rows = [(i, text(rng.randrange(40)) + rng.choice(shared) + text(rng.randrange(3)) + rng.choice(shared)) for i in range(60)]
    return rows + [(100, "ab" * 40), (101, "z" * 31), (102, "y" * 30), (103, shared[3]), (104, shared[3]), (104, shared[3])]


@pytest.mark.parametrize("seed", [3, 12, 30])
def test_matches_plain_reading(make_docs, odd_rows, strings, seed):
    rows = odd_rows[:-5] + strings
    assert found(make_docs(rows), length=30, seed=seed) == plain(rows, 30)


def test_documents(make_docs, small_documents):
    assert found(make_docs(small_documents)) == plain(small_documents, 400)
    assert found(make_docs([])) == []


def test_memory_does_not_grow_with_the_batch():
    """Arrow hands a task thousands of texts at once; their windows are held for a small part of them at a time."""
    rng = random.Random(5)
    batch = pa.record_batch({"text": [rng.randbytes(1500).hex() for _ in range(2000)]})
    n_windows = 0
    tracemalloc.start()
    try:
        for _, _, _, found in text_windows(batch, 400, 64):
            n_windows += len(found.start)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_windows == 2000 * (3000 - 400 + 1)
    assert peak < 100 << 20
