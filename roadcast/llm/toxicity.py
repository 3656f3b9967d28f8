"""Toxicity of texts from bags of subword embeddings.

A word is the average of the vectors of its character runs, and a linear softmax over that average tells
toxic from clean. Vectors and softmax are trained together in numpy. Misspelt and inflected words share
most runs with words seen in training, so they get similar scores. A text is as toxic as its worst word.
Labels belong to texts, not words: training repeatedly picks the words of toxic texts that look most toxic
and sets them against all words of clean texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.columns import schema_with, without
from roadcast.llm.memory import release_memory, releasing
from roadcast.llm.ngrams import pad_texts, run_hashes
from roadcast.llm.samples import balanced_sample
from roadcast.llm.words import slices, split_words, text_bytes
from roadcast.session import ship_package

SAMPLE_A_LABEL = 2000
SAMPLE_BYTES = 8 << 20
SIZES = range(3, 6)
BITS = 17
DIMENSIONS = 8


def _word_runs(data: np.ndarray, bounds: np.ndarray):
    """Words of padded texts and, for each size, which places start a run inside a word and its two edges."""
    padded, starts = pad_texts(data, bounds, 1)
    words = split_words(padded, np.append(starts - 1, len(padded)))
    after = np.zeros(len(padded), np.int64)
    if len(words.start):
        first = words.start - 1
        after[first[0]:] = np.repeat(words.end + 1, np.diff(np.append(first, len(padded))))
    return padded, words, after


@dataclass
class ToxicityModel:
    """One weight for each bucket of character runs (its vector times the softmax), and the text's calibration."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def worst_word(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The highest word score of each text; minus infinity without words."""
        padded, words, after = _word_runs(data, bounds)
        worst = np.full(len(bounds) - 1, -np.inf)
        if not len(words.start):
            return worst
        total, count = np.zeros(len(padded), np.float32), np.zeros(len(padded), np.float32)
        places = np.arange(len(padded))
        for size, buckets in run_hashes(padded, SIZES, BITS):
            inside = places[:len(buckets)] + size <= after[:len(buckets)]
            total[:len(buckets)] += self.weights[buckets] * inside
            count[:len(buckets)] += inside
        first = words.start - 1
        scores = np.add.reduceat(total, first) / np.maximum(np.add.reduceat(count, first), 1) + self.bias
        full = np.flatnonzero(words.per_text)
        worst[full] = np.maximum.reduceat(scores, words.first[:-1][full])
        return worst

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text to be toxic."""
        worst = np.clip(self.worst_word(*text_bytes(texts)), -1e3, 1e3)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -50, 50)))


def _train_words(owner: np.ndarray, bucket: np.ndarray, toxic: np.ndarray, clean: np.ndarray,
                 vectors: np.ndarray, softmax: np.ndarray, epochs: int) -> None:
    """Fit vectors and softmax (both changed in place) to words with counts of toxic and clean uses."""
    used = np.flatnonzero(toxic + clean)
    count = np.bincount(owner, minlength=len(toxic))
    first = np.concatenate(([0], np.cumsum(count)))
    order = np.random.default_rng(7).permutation(used)
    steps = np.full(len(vectors), 1e-6, np.float32)
    softmax_steps = np.full(softmax.shape, 1e-6, np.float32)
    for _ in range(epochs):
        for low in range(0, len(order), 4096):
            batch = order[low:low + 4096]
            n = count[batch]
            ends = np.cumsum(n)
            ids = bucket[np.repeat(first[batch] - ends + n, n) + np.arange(ends[-1])]
            mean = np.add.reduceat(vectors[ids], ends - n) / n[:, None]
            scores = mean @ softmax[:-1] + softmax[-1]
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            use = np.stack([clean[batch], toxic[batch]], 1)
            error = (chance * use.sum(1, keepdims=True) - use) / use.mean()
            gradient = np.vstack([mean.T @ error, error.sum(0)]) / len(batch)
            pull = np.repeat(error @ softmax[:-1].T / n[:, None], n, 0).astype(np.float32)
            sort = np.argsort(ids, kind="stable")
            new = np.flatnonzero(np.append(True, np.diff(ids[sort])))
            moved, change = ids[sort][new], np.add.reduceat(pull[sort], new)
            steps[moved] += (change ** 2).mean(1)
            vectors[moved] -= 0.3 * change / np.sqrt(steps[moved])[:, None]
            softmax_steps += gradient ** 2
            softmax -= 0.1 * gradient / np.sqrt(softmax_steps)


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from scores to labels."""
    centre, spread = scores.mean(), scores.std() + 1e-6
    x = (scores - centre) / spread
    slope, offset = 1.0, 0.0
    for _ in range(500):
        error = (1 / (1 + np.exp(-(slope * x + offset))) - labels) / len(labels)
        slope, offset = max(1e-3, slope - 4 * (error * x).sum()), offset - 4 * error.sum()
    return slope / spread, offset - slope * centre / spread


def fit_toxicity(texts: pa.Array, labels: np.ndarray, rounds: int = 3) -> ToxicityModel:
    """Train on whole texts with labels 0 and 1; every fifth one only serves to calibrate the scores."""
    data, bounds = text_bytes(texts)
    words = split_words(data, bounds)
    raw = data.tobytes().lower()
    known: dict[bytes, int] = {}
    word = np.empty(len(words.start), np.int64)
    for low in range(0, len(word), 1 << 16):
        part = slice(low, low + (1 << 16))
        word[part] = [known.setdefault(raw[a:b], len(known))
                      for a, b in zip(words.start[part].tolist(), words.end[part].tolist())]
    text = np.repeat(np.arange(len(labels)), words.per_text)
    once = np.unique(text * len(known) + word) if known else np.zeros(0, np.int64)
    text, word = once // max(1, len(known)), once % max(1, len(known))
    if not len(once) or len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0, -1.0 if not labels.any() else 1.0)
    padded, spelt, after = _word_runs(*text_bytes(pa.array(known, pa.binary())))
    place = np.repeat(np.arange(len(known), dtype=np.int32), np.diff(np.append(spelt.start - 1, len(padded))))
    owners, buckets = [], []
    for size, found in run_hashes(padded, SIZES, BITS):
        inside = np.flatnonzero(np.arange(len(found)) + size <= after[:len(found)])
        owners.append(place[inside])
        buckets.append(found[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable").astype(np.int32)
    owner, bucket = owner[order], np.concatenate(buckets)[order]
    del owners, buckets, order, padded, place
    learned = text % 5 > 0
    text, word = text[learned], word[learned]
    is_toxic = labels[text] == 1
    clean = np.bincount(word[~is_toxic], minlength=len(known)).astype(np.float32)
    toxic = np.bincount(word[is_toxic], minlength=len(known)).astype(np.float32)
    runs = np.bincount(owner, minlength=len(known))
    toxic[runs == 0] = clean[runs == 0] = 0
    rng = np.random.default_rng(1)
    vectors = np.zeros((1 << BITS, DIMENSIONS), np.float32)  # runs that no text taught stay neutral
    softmax = rng.normal(0, 0.5, (DIMENSIONS + 1, 2)).astype(np.float32)
    for k in range(rounds):
        _train_words(owner, bucket, toxic, clean, vectors, softmax, 3)
        weights = vectors @ (softmax[:-1, 1] - softmax[:-1, 0])
        scores = np.bincount(owner, weights[bucket], len(known)) / np.maximum(runs, 1)
        if k + 1 < rounds:
            # in each toxic text, only words near its worst one go on counting as toxic
            value = np.where(is_toxic, scores[word], -np.inf)
            worst = np.maximum.reduceat(value, np.flatnonzero(np.append(True, np.diff(text))))
            worst = np.repeat(worst, np.diff(np.append(np.flatnonzero(np.append(True, np.diff(text))), len(text))))
            chosen = is_toxic & (value >= worst - 0.5)
            toxic = np.bincount(word[chosen], minlength=len(known)).astype(np.float32)
    del owner, bucket
    model = ToxicityModel(weights.astype(np.float32), float(softmax[-1, 1] - softmax[-1, 0]), 1.0, 0.0)
    worst = np.concatenate([model.worst_word(*text_bytes(texts.slice(a, b - a))) for a, b in slices(texts, 1 << 20)])
    seen = np.isfinite(worst) & (np.arange(len(labels)) % 5 == 0)
    if len(set(labels[seen].tolist())) < 2:
        seen = np.isfinite(worst)
    model.slope, model.offset = _calibrate(worst[seen], labels[seen])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> ToxicityModel:
    """Fit a model on a bounded sample: up to 2,000 texts of each label, chosen by a hash of their ids.

    One task trains on the sample, which holds about 8 MB. Both labels have an equal part of it, and texts above
    64 KB are only used where shorter ones leave room. Rows without id, text or label aren't used.
    """
    labelled = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").alias("label"))
    labelled = labelled.where("id is not null and label in (0, 1)")
    chosen = None
    for label in (0, 1):
        part = labelled.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_A_LABEL)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sample = balanced_sample(texts.where("text is not null").join(F.broadcast(chosen), "id"), SAMPLE_A_LABEL, SAMPLE_BYTES)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("label", "ascending")])
        model = fit_toxicity(table["text"].combine_chunks(), table["label"].cast(pa.int64()).to_numpy())
        del table
        release_memory()
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    ship_package(docs.sparkSession)
    found = sample.groupBy(F.lit("sample")).applyInArrow(fit, "model binary").first()
    return pickle.loads(found.model) if found else fit_toxicity(pa.array([], pa.string()), np.zeros(0, np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """Add each text's chance to be toxic, from the whole text; an existing column of that name is replaced.

    Null, empty and blank texts get the lowest score, rows and other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    docs = without(docs, name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column))
            for low, high in slices(texts, 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(low, high - low).columns, pa.array(shared.value.score(texts.slice(low, high - low)))],
                    [*batch.schema.names, name])
    return docs.mapInArrow(releasing(run), schema_with(docs, **{name: "double"}))
