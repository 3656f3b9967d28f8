"""From a raw corpus to packed training sequences, in five stages.

Each stage takes what the one before kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.columns import free_name
from roadcast.llm.decontaminate import drop_contaminated
from roadcast.llm.near_dups import drop_near_duplicates
from roadcast.llm.packing import pack_documents
from roadcast.llm.repeats import remove_repeats
from roadcast.llm.toxicity import score_toxicity, train_toxicity
from roadcast.session import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a model trained on the labelled ones finds toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, name=score).where(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have; a document of which nothing is left goes."""
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    # columns of the table that are named like the counts wait under other names
    names = {c: free_name(docs, f"{c}_kept") if c.lower() in ("n_words", "n_removed") else c for c in docs.columns}
    left = remove_repeats(docs.withColumnsRenamed(names)).where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", length).select([F.col(f"`{now}`").alias(c) for c, now in names.items()])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_copies), ("repeats", cut_repeats),
          ("decontamination", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
