"""The corpus pipeline on the smallest tables."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_repeats, drop_toxic


def test_each_stage_takes_what_the_last_one_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= n, name
        n = docs.count()
    assert STAGES[-1][1](spark, docs, data_dir).select("doc_id").distinct().count() == n


def test_columns_named_like_intermediate_results_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "*", *[(F.col("doc_id") + k).alias(c) for k, c in enumerate(("toxicity", "n_words", "N_REMOVED"))])
    odd = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(None).cast("string")})
    for stage in (drop_toxic, cut_repeats):
        kept = stage(spark, docs.unionByName(odd), data_dir)
        assert kept.columns == docs.columns
        same = kept.where("doc_id >= 0 and toxicity = doc_id and n_words = doc_id + 1 and n_removed = doc_id + 2")
        assert 0 < same.count() == kept.where("doc_id >= 0").count()
        assert kept.where("doc_id = -1 and text is null").count() == 1
        assert stage(spark, docs.limit(0), data_dir).count() == 0
