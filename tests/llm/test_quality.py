import re
from collections import Counter

from unioncat.llm.quality import FIGURES, clean_documents, line_figures

WORD = "[^\x20\x09-\x0d]+"
PROSE = "The harbour was quiet that morning, and nobody in the town had heard the news. "


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = Counter(line for line in text.split("\n") if re.search(WORD, line))
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed


def test_figures(make_docs, odd_rows, small_documents):
    rows = odd_rows + small_documents + [(70, "a b c d e f g h " * 2 + "\n\n x\nx\n x"), (71, PROSE * 3), (72, " ".join(map(str, range(100))) + " 0 1 2 3 4 5 6 7")]
    got = line_figures(make_docs(rows)).collect()
    assert sorted(str(tuple(r)[:-1]) for r in got) == sorted(str((i, *plain(t))) for i, t, *_ in rows)
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert line_figures(make_docs([])).columns == ["doc_id", *FIGURES]


def test_lines_with_equal_hashes_are_told_apart(make_docs):
    """Lines of two letters in the order of the Thue-Morse sequence and in the opposite one, which rolling hashes mix up."""
    ones = [bin(i).count("1") % 2 for i in range(2048)]
    line, other = ("".join("ab"[i ^ flip] for i in ones) for flip in (0, 1))
    got = {r["doc_id"]: r["n_dup_lines"] for r in line_figures(make_docs([(1, f"{line}\n{other}"), (2, f"{line}\n{other}\n{line}")])).collect()}
    assert got == {1: 0, 2: 1}


def test_bad_lines_go_and_bad_documents_too(make_docs):
    clean = f"{PROSE}\nSomething else happened on the second day, which everybody remembered for years."
    menu = "Home | News | Sport | Contact | About | Help | Login"
    rows = [
        (1, clean), (2, f"{menu}\n{clean}\nPlease enable JavaScript to see this page."), (3, "\n".join([menu + str(i) for i in range(5)])),
        (4, "BUY NOW!! CHEAP!! " * 20), (5, None), (6, clean.replace(" ", " ### ")), (7, clean[:-1] + " and it did not end there"),
    ]
    docs = make_docs(rows)
    left = clean_documents(docs)
    assert left.schema == docs.schema
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {1: clean, 2: clean, 7: rows[6][1]}


def test_labelled_documents(spark, data_dir):
    """Held against labels that the rules were not made from one by one."""
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality IS NOT NULL")
    judged = line_figures(spark.read.parquet(f"{root}/documents.parquet")).where("n_words >= 20").join(labels, "doc_id")
    assert judged.where("kept = (quality = 1)").count() / judged.count() > 0.95
