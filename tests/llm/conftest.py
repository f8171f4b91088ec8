import pytest
from pyspark.sql import functions as F

#: Names that the operators use themselves; every test table has them as extra columns.
CLASHING = ["key", "body", "place", "slot", "bucket", "words", "label", "kept", "size", "n_words", "row_key", "_row_key", "hash", "times", "_times",
            "_sha", "_place", "_id", "piece_key", "_piece_key"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table, with extra columns, from rows of (doc_id, text) or (doc_id, text, source)."""

    def make(rows):
        full = [(*r, None)[:3] for r in rows]
        df = spark.createDataFrame(full, "doc_id long, text string, source string").repartition(3)
        return df.withColumns({c: F.lit("other") for c in CLASHING})

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows with null and repeated ids, null, blank and long texts, and repeated rows."""
    return [
        (1, None), (2, ""), (3, "   "), (4, "a"), (5, "A  a"), (6, "A a"), (6, "A a"), (7, "A\ta"), (None, "A a"),
        (None, None), (8, "é ▁ 漢字 \x00   x"), (9, "é ▁ 漢字 \x00   x "), (10, "word " * 30_000), (11, "x" * 70_000),
        (12, "one\n\none\r\none"), (12, "other text for the same id"), (-5, "A a"),
    ]


@pytest.fixture(scope="session")
def small_documents(spark, data_dir):
    """All documents of the smallest test folder, as rows of (doc_id, text, source)."""
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    return [tuple(r) for r in table.select("doc_id", "text", "source").collect()]
