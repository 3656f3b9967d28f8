"""Language and toxicity: accuracy on texts held out of training, and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from roadcast.llm.language import codewords, identify_language, train_language
from roadcast.llm.queries import document_languages, document_toxicity
from roadcast.llm.toxicity import score_toxicity, train_toxicity

ODD = [(1, None), (2, ""), (3, " 12 %\n"), (4, "é" * 300_000), (5, "a")]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = (document_languages(spark, folder).where("held_out").join(docs, "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = (document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
             .agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0])
    assert right > 0.95


def test_odd_texts_and_empty_training(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("Lang_Pred", F.lit(1))
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    assert {r.lang_pred for r in identify_language(docs, train_language(nothing)).collect()} == {"und"}
    known = spark.createDataFrame([(k, t, t[:1]) for k, t in enumerate(["aa bb", "zz yy"] * 20)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, train_language(known)).collect()}
    assert [found[k] for k in (1, 2, 3)] == ["und"] * 3 and found[5] == "a"
    scores = [r.toxicity for r in score_toxicity(docs, train_toxicity(docs, nothing)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)


def test_rare_toxic_texts_and_a_huge_one_are_learned(spark):
    """The texts are made up: 1% toxic ones that come last by the hash of their ids, and a huge one that comes first."""
    ids = [r.id for r in spark.range(2000).orderBy(F.xxhash64("id")).collect()]
    rare = spark.createDataFrame([(k, int(n >= 1980)) for n, k in enumerate(ids)], "doc_id long, toxic int")
    varied = F.concat_ws(" ", *[F.substring(F.md5(F.concat("doc_id", F.lit(f" {k}"))), 1, 6) for k in range(30)], F.lit("some words "))
    text = F.concat(F.repeat(varied, 25), F.when(F.col("toxic") == 1, "vile").otherwise("kind"))
    rare_docs = rare.select("doc_id", text.alias("text"))
    few = rare.where(F.col("doc_id").isin(ids[:1] + ids[1900:]))
    huge = F.when(F.col("doc_id") == ids[0], F.repeat(F.lit("plain "), 1_500_000)).otherwise(F.col("text"))
    asked = spark.createDataFrame([(1, "some vile words"), (2, "some kind words")], "doc_id long, text string")
    for docs, labels in ((rare_docs, rare), (rare_docs.withColumn("text", huge), few)):
        scores = {r.doc_id: r.toxicity for r in score_toxicity(asked, train_toxicity(docs, labels)).collect()}
        assert scores[1] > 0.5 > scores[2]


def test_rare_language_and_a_huge_text_are_learned(spark):
    """The texts are made up: a rare language that comes last by the hash of its ids, and a huge text that comes first."""
    order = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    ids = [r.id for r in spark.range(1000).orderBy(order, "id").collect()]
    lang = F.when(F.col("doc_id").isin(ids[-5:]), "rare").when(F.col("doc_id") % 2 == 0, "even").otherwise("odd")
    word = F.create_map(*[F.lit(x) for x in ("rare", "zyx wvu ", "even", "abc bca ", "odd", "mno nom ")])
    docs = spark.createDataFrame([(k,) for k in ids], "doc_id long").withColumn("lang", lang)
    many = docs.withColumn("text", F.repeat(word[F.col("lang")], 2500))
    huge = docs.where(F.col("doc_id").isin(ids[:1] + ids[-50:])).withColumn(
        "text", F.repeat(word[F.col("lang")], F.when(F.col("doc_id") == ids[0], 2_200_000).otherwise(20)))
    asked = spark.createDataFrame([("rare", "zyx wvu"), ("even", "abc bca"), ("odd", "mno nom")], "lang string, text string")
    for known in (many, huge):
        assert all(r.lang == r.lang_pred for r in identify_language(asked, train_language(known)).collect())


def test_codewords_differ():
    for n in (2, 4, 7, 30):
        code = codewords(n)
        assert len(np.unique(code, axis=0)) == n
