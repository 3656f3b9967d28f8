"""Token ids of a corpus in compressed, checksummed files, in document order.

A token file is a table of segments, written by Spark so that a failed task leaves nothing half done. Each
row holds consecutive whole documents: their ids and token counts, and the tokens as blocks of the range
coder. Rows are independent of each other, so files are read in parallel and from any storage Spark knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.llm.id_coder import decode_ids, encode_ids
from roadcast.llm.memory import release_memory
from roadcast.llm.tokens import encoder, tokenizer_path
from roadcast.llm.words import slice_binary, slices
from roadcast.session import ship_package

SEGMENT_IDS = 4 << 20
_SEGMENT = "docs binary, counts binary, coded binary"


def _segment(docs: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    release_memory()  # what tokenising has freed, before the coder needs its own
    places = np.array([-(1 << 63) if d is None else d for d in docs], "<i8")
    counts = np.array([len(x) // 4 for x in ids], "<i8")
    coded = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
    return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (places.tobytes(), counts.tobytes(), coded)],
                                      ["docs", "counts", "coded"])


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, add ``end_id`` and write all tokens to a new folder in ascending id order.

    Null and empty texts have the end token alone. Rows with equal ids stand next to each other, rows with a
    null id come first. An empty table gives a folder without segments. ``tokenizer`` is a tokenizers file,
    by default the one in TOKENIZER_DIR, of at most 262,144 ids.
    """
    ship_package(docs.sparkSession)
    tokenizer, end = tokenizer_path(tokenizer), np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, ids, size = [], [], 0
        for batch in batches:
            for low, high in slices(batch.column(1), 4 << 20):
                part = batch.slice(low, high - low)
                waiting += part.column(0).to_pylist()
                new = [x + end for x in encoder(tokenizer).encode(part.column(1).to_pylist())]
                ids, size = ids + new, size + sum(map(len, new))
                if size >= 4 * SEGMENT_IDS:
                    yield _segment(waiting, ids)
                    waiting, ids, size = [], [], 0
        if waiting:
            yield _segment(waiting, ids)

    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc"), F.col(f"`{text_column}`").alias("text"))
    texts.repartitionByRange("doc").sortWithinPartitions("doc", "text").mapInArrow(run, _SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``n_tokens`` and ``ids`` as little-endian 32-bit integers.

    Fails if a block doesn't match its checksum.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, counts, coded in zip(*(c.to_pylist() for c in batch.columns)):
                docs, counts, ids = np.frombuffer(docs, "<i8"), np.frombuffer(counts, "<i8"), decode_ids(coded)
                ends = np.concatenate(([0], np.cumsum(counts)))
                for low in range(0, len(docs), 1000):
                    part = slice(low, low + 1000)
                    cuts = ends[low:low + 1001]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[part], mask=docs[part] == -(1 << 63)), pa.array(counts[part]),
                         slice_binary(ids[cuts[0]:cuts[-1]], cuts - cuts[0])], ["doc_id", "n_tokens", "ids"])
    return (spark.read.schema(_SEGMENT).parquet(path)
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary"))
