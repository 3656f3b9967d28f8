"""Passage removal against a direct count of windows."""

import hashlib
import random

from pyspark.sql import functions as F

from roadcast.llm.repeats import remove_repeats
from roadcast.llm.queries import repeated_passages


def _words(text):
    return "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ")


def _expected(rows, size):
    first = {}
    split = [(i, [w for w in _words(t) if w]) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - size + 1):
            run = tuple(words[k:k + size])
            first[run] = min(first.get(run, i), i)
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k:k + size])] < i for j in range(size)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def _found(df):
    return sorted((r.doc_id, r.n_words, r.n_removed, " ".join(w for w in _words(r.text) if w)) for r in df.collect())


def test_matches_direct_count(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" if i % 5 == 0 else f"w{i}" for i in range(400)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (12, 13, 14, 30, 80)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(20))] + rng.choice(passages)
        rows.append((i * 7 % 120, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, ""), (201, None), (202, "a\x0bb " * 4000), (203, "a b " * 30), (204, " ".join("xyz") + " ")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert _found(remove_repeats(df)) == _expected(rows, 13)
    assert _found(remove_repeats(df, window=4)) == _expected(rows, 4)


def test_odd_rows_and_columns(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(1, text, "x"), (1, text, "y"), (None, text + " end\n", None), (0, "  short text\n\n", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, N_Words string").withColumn("text_group", F.lit(7))
    got = remove_repeats(df)
    assert got.columns == ["doc_id", "text", "text_group", "n_words", "n_removed"]
    assert {(r.doc_id, r.text, r.n_removed) for r in got.collect()} == {
        (1, text, 0), (None, "end\n", 20), (0, "  short text\n\n", 0)}
    assert remove_repeats(df.limit(0)).count() == 0


def test_corpus_digests(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in _expected(rows, 13)]
    assert sorted(tuple(r) for r in repeated_passages(spark, data_dir).collect()) == want
