"""The operators applied to the corpus tables of a folder, with results small enough to compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.collocations import find_collocations
from roadcast.llm.decontaminate import contained_items
from roadcast.llm.language import identify_language, train_language
from roadcast.llm.near_dups import near_duplicates
from roadcast.llm.packing import pack_documents
from roadcast.llm.personal_data import ALWAYS, find_personal_data, span_list
from roadcast.llm.ranked_search import rank_documents
from roadcast.llm.repeats import remove_repeats
from roadcast.llm.token_files import read_token_files, write_token_files
from roadcast.llm.tokens import with_running_total
from roadcast.llm.toxicity import score_toxicity, train_toxicity
from roadcast.llm.vptree import nearest_neighbours
from roadcast.session import read_table, run_dir, stored

WHITE_SPACE = "[ \\t-\\r]+"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how much of it earlier documents already have, and a digest of the words left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's shingles they have."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).withColumn(
        "containment", F.col("n_common") / F.col("n_shingles"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, factor=1.25)


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place and checksum."""
    path = run_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    # stored without the ids, so that the files are decoded once
    found = stored(read_token_files(spark, path).select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "tokens")
    return with_running_total(found, ["doc_id"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def _held_out(parts: int, part: int) -> Column:
    """A fixed share of the documents, by a checksum of their ids, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(3, 1)
    found = identify_language(docs.drop("lang"), train_language(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_ambiguous").alias("ambiguous"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model, name="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data found in every document: counts of the main kinds, a digest of their places, and all places."""
    docs = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    main = F.filter("personal_data", lambda s: s["kind"].isin(*ALWAYS))
    kinds = F.transform("main", lambda s: s["kind"])
    counts = [(F.size("main") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ALWAYS]
    return docs.withColumn("main", main).select(
        "doc_id", *counts, F.sha2(span_list(F.col("main")), 256).alias("base_sha256"),
        span_list(F.col("personal_data")).alias("spans"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    return find_collocations(read_table(spark, data_dir, "documents").select("text", "lang"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
