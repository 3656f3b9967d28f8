"""The best documents for each of many short texts, by words in common weighted by rarity.

The index is partitioned by term, and every term has one owner. Owners hold terms of different document frequency and
work in turn, the rarest terms first. Bundles of items travel from owner to owner; each adds its terms' share to the
scores that a bundle carries for a group of documents. On the way a bundle drops the documents that the remaining terms
cannot lift into the group's best, so little is carried once the common words are reached, and the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.hash_filter import HashFilter, hash_filter
from roadcast.llm.words import slices, split_words, text_bytes, word_hashes
from roadcast.session import ship_package, stored

# An owner's terms are in more than this share of the documents, and at most in the next one's.
OWNERS = (0.0, 0.01, 0.1, 0.4)
BUNDLE_ITEMS = 256
_GROUP_BYTES = 32 << 20
_GROUP_TEXTS = 1 << 16
# terms are runs of letters, digits and any characters beyond ASCII; A-Z count as a-z
_TERM = np.full(256, 32, np.uint8)
_TERM[48:58] = np.arange(48, 58)
_TERM[97:123] = np.arange(97, 123)
_TERM[65:91] = np.arange(97, 123)
_TERM[128:] = np.arange(128, 256)
# no term adds more than its weight times this
_MOST = 1_000_000


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and how many each text has."""
    data, bounds = text_bytes(texts)
    data = _TERM[data]
    words = split_words(data, bounds)
    return word_hashes(data, words), words.per_text


def _counted(owner: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's distinct terms, sorted by term and owner, and how often it has them."""
    order = np.lexsort((owner, terms))
    owner, terms = owner[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], terms[first], np.diff(np.append(first, len(terms)))


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """The terms of each item with their number of occurrences."""
    kind = items.schema[item].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, n = _terms(batch.column(1))
            owner, terms, repeats = _counted(np.repeat(np.arange(len(n)), n), terms)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(terms.view(np.int64)),
                                              pa.array(repeats)], ["item", "term", "repeats"])

    found = items.select(F.col(f"`{item}`"), F.col(f"`{text}`")).mapInArrow(run, f"item {kind}, term long, repeats long")
    return found.groupBy("item", "term").agg(F.sum("repeats").alias("repeats"))


def _index(docs: DataFrame, wanted: HashFilter) -> DataFrame:
    """For each group of documents, where the wanted terms occur, and one row without term about the group.

    ``places`` number a group's documents in order of their ids; in the row without term ``ids`` lists these. A group
    is some 32 MB of text or 65,536 texts.
    """

    def rows(held: list[tuple], group: int) -> pa.RecordBatch:
        ids = pa.concat_arrays([h[0] for h in held])
        n = np.concatenate([h[1] for h in held])
        order = pc.sort_indices(ids).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        base = np.cumsum([0] + [len(h[1]) for h in held])
        doc = np.concatenate([h[2] + b for h, b in zip(held, base)])
        terms, counts = (np.concatenate([h[k] for h in held]) for k in (3, 4))
        order_terms = np.lexsort((place[doc], terms))
        doc, terms, counts = doc[order_terms], terms[order_terms], counts[order_terms]
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, np.int64)
        cuts = np.append(first, len(terms))
        # the last row is the one about the group
        size = len(first)
        lists = [_lists(v, np.append(cuts, len(terms)), pa.int32()) for v in (place[doc], counts, n[doc])]
        numbers = pa.ListArray.from_arrays(pa.array(np.append(np.zeros(size + 1), len(ids)), pa.int32()),
                                           ids.take(pa.array(order)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.diff(cuts), (n > 0).sum())), pa.array(np.append(np.zeros(size), n.sum()), pa.int64()),
             pa.array(np.full(size + 1, group)), pa.array([*terms[first].view(np.int64).tolist(), None], pa.int64()),
             *lists, numbers], ["documents", "words", "group", "term", "places", "counts", "sizes", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        held, n_bytes, n_texts = [], 0, 0
        for batch in batches:
            for low, high in slices(batch.column(1)):
                texts = batch.column(1)[low:high]
                terms, n = _terms(texts)
                owner = np.repeat(np.arange(len(n)), n)
                passed = wanted(terms)
                held.append((batch.column(0)[low:high], n, *_counted(owner[passed], terms[passed])))
                n_bytes += texts.nbytes
                n_texts += len(texts)
                if n_bytes > _GROUP_BYTES or n_texts > _GROUP_TEXTS:
                    yield rows(held, group)
                    held, n_bytes, n_texts, group = [], 0, 0, group + 1
        if held:
            yield rows(held, group)

    return docs.mapInArrow(run, "documents long, words long, group long, term long, places array<int>, "
                                "counts array<int>, sizes array<int>, ids array<long>")


def _numbers(column: pa.ChunkedArray, row: int) -> np.ndarray:
    return column[row].values.to_numpy(zero_copy_only=False)


def _add_terms(n_documents: int, n_terms: int, top: int):
    """An owner's work on one bundle and one group of documents: add its terms' scores to those that the bundle carries."""

    def run(carried: pa.Table, postings: pa.Table) -> pa.Table:
        places = {item: (_numbers(carried["places"], k), _numbers(carried["scores"], k))
                  for k, item in enumerate(carried["item"].to_pylist())}
        size = 1 + max([int(p[-1]) for p, _ in places.values() if len(p)]
                       + [int(_numbers(postings["places"], k)[-1]) for k in range(len(postings))], default=0)
        shares = []
        wanted: dict = {}
        rests: dict = {}
        for k, weight in enumerate(postings["weight"].to_pylist()):
            counts = _numbers(postings["counts"], k).astype(np.int64)
            lengths = _numbers(postings["sizes"], k).astype(np.int64)
            m = 100 - 75 + (75 * lengths * n_documents) // n_terms
            shares.append(weight * ((1_000_000_000 * counts) // (1000 * counts + 8 * m)))
            for member in postings["items"][k].as_py():
                wanted.setdefault(member["item"], []).append((k, member["repeats"]))
                rests[member["item"]] = member["rest"]
        for item, terms in wanted.items():
            scores = np.zeros(size, np.int64)
            if item in places:
                scores[places[item][0]] = places[item][1]
            for k, repeats in terms:
                scores[_numbers(postings["places"], k)] += shares[k] * repeats
            kept = np.flatnonzero(scores)
            if len(kept) > top:
                least = np.partition(scores[kept], len(kept) - top)[len(kept) - top]
                kept = kept[scores[kept] + rests[item] >= least]
            if len(kept) > top and not rests[item]:
                kept = np.sort(kept[np.argsort(-scores[kept], kind="stable")[:top]])
            places[item] = kept, scores[kept]
        names = ["group", "bundle"]
        key = [(carried if len(carried) else postings)[name][0].as_py() for name in names]
        cuts = np.cumsum([0] + [len(p) for p, _ in places.values()])
        lists = [_lists(np.concatenate([v[k] for v in places.values()]), cuts, kind)
                 for k, kind in enumerate((pa.int32(), pa.int64()))]
        return pa.table([pa.array([key[0]] * len(places), pa.int64()), pa.array([key[1]] * len(places), pa.int32()),
                         pa.array(list(places), carried.schema.field("item").type), *lists],
                        [*names, "item", "places", "scores"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents of each item: ``item_id, rank, doc_id, score``, the highest score first, then the least id.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z. A document with ``n`` terms that holds
    a term ``tf`` times scores ``w * (10^9 tf div (1000 tf + 8 m))`` for each time that the item has it, where ``w`` is
    ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for a term in ``df`` of ``N`` documents, and ``m`` is 25 and 75 times ``n``
    by the mean number of terms, rounded down. Only scores above 0 count. Ids are whole numbers.

    Null and empty texts have no terms. Items without any term in common with a document have no rows. Rows that share
    an item id count as one item with all their terms; rows that share a document id are ranked each on its own. A
    document without an id ranks behind others of its score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = items.schema[item_id].dataType.simpleString()
    terms = stored(_item_terms(items, item_id, item_text), "item_terms")
    index = stored(_index(docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")), hash_filter(terms, "term")),
                   "postings")
    groups = index.where("term is null")
    n_documents, n_terms = groups.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    n_bundles = 1 + terms.select("item").distinct().count() // BUNDLE_ITEMS

    frequency = F.col("df") / max(n_documents, 1)
    owner = sum((F.when(frequency > share, 1).otherwise(0) for share in OWNERS[1:]), F.lit(0))
    found = index.where("term is not null").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * F.col("df") + 1)))
    later = Window.partitionBy("item").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    asked = (terms.join(found, "term").withColumn("weight", weight).withColumn("owner", owner)
             .withColumn("rest", F.coalesce(F.sum(F.col("weight") * F.col("repeats") * _MOST).over(later), F.lit(0)))
             .withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(n_bundles)).cast("int"))
             .groupBy("owner", "bundle", "term", "weight")
             .agg(F.collect_list(F.struct("item", "repeats", "rest")).alias("items")))
    asked = stored(asked, "asked_terms")

    carried = spark.createDataFrame([], f"group long, bundle int, item {kind}, places array<int>, scores array<long>")
    for number in range(len(OWNERS)):
        owned = index.join(asked.where(F.col("owner") == number), "term").select(
            "group", "bundle", "weight", "items", "places", "counts", "sizes")
        carried = carried.groupBy("group", "bundle").cogroup(owned.groupBy("group", "bundle")).applyInArrow(
            _add_terms(n_documents, n_terms, top), carried.schema)
    ranked = carried.select("group", "item", F.inline(F.arrays_zip(F.col("places").alias("place"),
                                                                   F.col("scores").alias("score"))))
    ranked = ranked.join(groups.select("group", "ids"), "group").select(
        "group", "place", F.col("item").alias("item_id"), F.get("ids", F.col("place")).alias("doc_id"), "score")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last(), "group", "place")
    return (ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))
