"""Language of texts by error-correcting output codes over character runs.

Every language has a codeword of bits. One binary linear classifier for each bit looks at the frequencies
of a text's short character runs; the text gets the language whose codeword is nearest to what the
classifiers say, each weighted by how sure it is. A few wrong bits don't change the answer, and a close
second codeword marks a text as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.columns import schema_with, without
from roadcast.llm.ngrams import pad_texts, run_hashes
from roadcast.llm.samples import balanced_sample
from roadcast.llm.words import slices, text_bytes
from roadcast.session import ship_package

BATCH_TEXTS = 512
SAMPLE_TEXTS = 20_000
SAMPLE_A_LANGUAGE = 1000
SAMPLE_BYTES = 16 << 20
SIZES = range(1, 4)
BITS = 11
AMBIGUOUS_MARGIN = 0.1
UNKNOWN = "und"


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` classes, rows far apart from each other.

    For up to seven classes, every way to split them in two; for more, random splits (the best of several
    draws), whose number grows with the logarithm of ``n``.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    rng, best = np.random.default_rng(n), (-1, None)
    for _ in range(50):
        code = rng.choice([-1.0, 1.0], (n, math.ceil(10 * math.log2(n))))
        apart = (code @ code.T - 2 * code.shape[1] * np.eye(n)).max()
        if best[1] is None or apart < best[0]:
            best = apart, code
    return best[1]


def run_frequencies(texts: pa.Array) -> np.ndarray:
    """For each text, the square roots of the frequencies of its hashed character runs, as a unit vector."""
    data, bounds = text_bytes(texts)
    padded, starts = pad_texts(data, bounds, SIZES.stop - 2)
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(padded)))) << BITS
    total = np.zeros(len(starts) << BITS, np.int64)
    for _, buckets in run_hashes(padded[starts[0]:] if len(starts) else padded, SIZES, BITS):
        total += np.bincount(row[:len(buckets)] + buckets, minlength=len(total))
    found = np.sqrt(total.reshape(len(starts), -1).astype(np.float32))
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Language, score and whether the second-nearest codeword is about as near."""
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        if not self.languages:
            return pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts)), np.zeros(len(texts), bool)
        margins = run_frequencies(texts) @ self.weights + self.bias
        # logistic loss of each codeword, bits weighted by the classifiers' margins
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).mean(2)
        chance = np.exp(self.code.shape[1] * (loss.min(1, keepdims=True) - loss))
        chance /= chance.sum(1, keepdims=True)
        best = loss.argmin(1)
        top = np.sort(loss, 1)
        close = top[:, 1] - top[:, 0] < AMBIGUOUS_MARGIN if loss.shape[1] > 1 else np.zeros(len(texts), bool)
        found = pc.if_else(known, pa.array(self.languages).take(pa.array(best)), UNKNOWN)
        has = known.to_numpy(zero_copy_only=False)
        return found, np.where(has, chance[np.arange(len(best)), best], 0.0), close & has


def fit_language(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Train one logistic classifier for each bit of the code, all at once."""
    names = sorted(set(languages))
    code = codewords(len(names))
    if not names:
        return LanguageModel([], code, np.zeros((1 << BITS, 0)), np.zeros(0))
    features = np.concatenate([run_frequencies(texts.slice(a, b - a)) for a, b in slices(texts, 1 << 20, BATCH_TEXTS)])
    place = {name: k for k, name in enumerate(names)}
    target = code[[place[x] for x in languages]]
    weights, bias = np.zeros((1 << BITS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    share = 1 / np.bincount([place[x] for x in languages])[[place[x] for x in languages]] / len(names)
    speed, speed_bias = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(300):
        pull = (-target / (1 + np.exp(target * (features @ weights + bias))) * share[:, None]).astype(np.float32)
        speed = 0.9 * speed - 20 * (features.T @ pull + 1e-5 * weights)
        speed_bias = 0.9 * speed_bias - pull.sum(0)
        weights, bias = weights + speed, bias + speed_bias
    return LanguageModel(names, code, weights, bias)


def train_language(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                   id_column: str = "doc_id") -> LanguageModel:
    """Fit a model on a bounded sample: up to 1,000 texts of each language, chosen by a hash of their ids.

    With more than 20 languages, they share 20,000 texts, for each takes 8 KB of memory while the model is fitted.
    The sample holds about 16 MB, of which all languages have an equal part; texts above 64 KB are only used where
    shorter ones leave room. Rows without a text or language aren't used.
    """
    labelled = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                           F.col(f"`{language_column}`").alias("label")).where("text is not null and label is not null")
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return fit_language(pa.array([], pa.large_string()), [])
    wanted = max(min(SAMPLE_A_LANGUAGE, SAMPLE_TEXTS // len(counts)), 1)
    # a hash range that holds about twice the wanted number
    share = F.create_map(*[x for k, n in counts.items()
                           for x in (F.lit(k), F.lit(min(1.0, (2 * wanted + 50) / n)))])
    near = labelled.where((F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)) < share[F.col("label")])
    rows = balanced_sample(near, wanted, SAMPLE_BYTES).orderBy("label", "place").collect()
    return fit_language(pa.array([r.text for r in rows], pa.large_string()), [r.label for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous`` to each row, from the whole text.

    Null texts and texts without a letter are ``und`` with score 0. Existing columns of these names are
    replaced; rows and other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    names = ["lang_pred", "lang_score", "lang_ambiguous"]
    docs = without(docs, *names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_column))
            for low, high in slices(texts, 1 << 20, BATCH_TEXTS):
                found, score, close = shared.value.predict(texts.slice(low, high - low))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(low, high - low).columns, found, pa.array(score, pa.float64()), pa.array(close)],
                    [*batch.schema.names, *names])
    return docs.mapInArrow(run, schema_with(docs, lang_pred="string", lang_score="double", lang_ambiguous="boolean"))
