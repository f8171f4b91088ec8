import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from unioncat.llm import sentencepiece
from unioncat.llm.spans import mix


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip(make_docs, odd_rows, small_documents, model):
    for rows in (odd_rows, small_documents, []):
        encoded = sentencepiece.encode(make_docs(rows), model, into="words")
        assert encoded.columns[-1] == "words" and sorted(encoded.columns) == sorted(make_docs(rows).columns)
        back = sentencepiece.decode(encoded, model, "words").select("doc_id", "text", "decoded").collect()
        assert Counter((r[0], r[1]) for r in back) == Counter((i, t) for i, t, *_ in rows)
        assert all(r["text"] == r["decoded"] for r in back)


def test_same_pieces_in_any_order(make_docs, small_documents, model):
    docs = make_docs(small_documents)
    first = {r["doc_id"]: r["pieces"] for r in sentencepiece.encode(docs, model).collect()}
    again = {r["doc_id"]: r["pieces"] for r in sentencepiece.encode(docs.orderBy("text").repartition(7), model).collect()}
    other = {r["doc_id"]: r["pieces"] for r in sentencepiece.encode(docs, model, seed=1, sharpness=0.5).collect()}
    assert first == again and first != other


def test_samples_follow_the_lattice(model):
    """Shares of all segmentations of a short word, against their probabilities from listing every one of them."""
    pieces = sentencepiece.load_pieces(model)
    weight = {t: w for t, w in zip(pieces.text, pieces.weight, strict=True) if len(t) > 1 or t.isalpha() or t == b" "}

    def ways(rest):
        if not rest:
            return {(): 1.0}
        found = {}
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                found |= {(rest[:n], *tail): np.exp(weight[rest[:n]]) * p for tail, p in ways(rest[n:]).items()}
        return found

    want = ways(b" there")
    column, keys = pa.array(["there"] * 40_000), mix(np.arange(40_000, dtype=np.uint64))
    got = Counter(tuple(pieces.text[i] for i in ids) for ids in sentencepiece.encode_batch(pieces, column, keys, 1.0).to_pylist())
    for way, p in want.items():
        assert got[way] / 40_000 == pytest.approx(p / sum(want.values()), abs=0.01)


def test_long_word_is_cut_at_a_character(model, monkeypatch):
    monkeypatch.setattr(sentencepiece, "LONGEST", 64)
    pieces, text = sentencepiece.load_pieces(model), pa.array(["é漢x" * 100, None, "a b"])
    encoded = sentencepiece.encode_batch(pieces, text, np.arange(3, dtype=np.uint64), 2.0)
    assert sentencepiece.decode_batch(pieces, encoded).equals(text)
