import os

import pytest

from unioncat.llm import token_counts


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_same_counts_as_the_library(make_docs, odd_rows, small_documents, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    rows = odd_rows + small_documents + [(90, "a<|endoftext|>b <|startoftext|>"), (91, "I'll o'CLOCK é İ Σας 12345 !!!??"), (92, "   ")]
    tokenizer = token_counts.load_tokenizer(path)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    for frequent in (5, token_counts.FREQUENT):
        got = token_counts.count_tokens(make_docs(rows), path, frequent=frequent).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert token_counts.count_tokens(make_docs([]), path).count() == 0


def test_tokenizer_that_keeps_spaces_is_refused(folder):
    with pytest.raises(ValueError, match="white space"):
        token_counts.load_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
