"""Token ids of texts with a tokenizers file, in bulk, and running totals over ordered tables."""

from __future__ import annotations

import os
import re
import string
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.words import text_bytes
from roadcast.session import stored

TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_WORDS = 600_000
JOINED_PIECES = 200
# cuts that a byte-level tokenizer's own splitting also makes, whatever stands around them
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_ASCII_SEPARATORS = "\x1c\x1d\x1e\x1f"
_encoders: dict[str, PieceEncoder] = {}


def tokenizer_path(path: str | None = None) -> str:
    """The given file, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _unusual() -> frozenset[str]:
    """Characters that Python and tokenizers may class differently: odd numbers, separators, new characters."""
    return frozenset(chr(c) for c in range(sys.maxunicode + 1)
                     if unicodedata.category(chr(c)) in ("No", "Nl", "Cn")).union(_ASCII_SEPARATORS)


def _byte_table(found: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is among the given ones."""
    return np.isin(np.arange(256), np.frombuffer(found, np.uint8))


_LETTER = _byte_table(string.ascii_letters.encode())
# a space before one of these starts a new piece; other bytes can belong to white space
_AFTER_SPACE = _byte_table(bytes(range(33, 127)) + bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5)))
# no UTF-8 text holds this byte, so no merge does
_BORDER = b"\xff"


def _byte_characters() -> np.ndarray:
    """The characters by which byte-level vocabularies write the 256 bytes."""
    shown = _byte_table(bytes([*range(33, 127), *range(161, 173), *range(174, 256)]))
    return np.where(shown, np.arange(256), 255 + np.cumsum(~shown)).astype("<u2")


def _word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words start in joined UTF-8 texts, and the end; every start is also one of the tokenizer's own cuts."""
    start = np.zeros(len(data) + 1, bool)
    letter = _LETTER[data]
    start[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 128)
    start[:-2] |= (data[:-1] == 32) & _AFTER_SPACE[data[1:]]
    start[ends] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes texts word by word and remembers words, which repeat far more often than texts do.

    The ids equal those of encoding each text whole, which is done where a tokenizer isn't plainly byte-level.
    At most ``KEPT_WORDS`` words are remembered, or those of one call.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.unusual = _unusual()
        usual = "".join(re.escape(chr(c)) for c in range(1 << 16) if chr(c) not in self.unusual)
        self.maybe_unusual = re.compile(f"[^{usual}]")  # also finds every character beyond 16 bits
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.characters = _byte_characters()
        model, splitting = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.merges = Tokenizer(model)  # without splitting, which is done here
        border = chr(self.characters[_BORDER[0]])
        self.border = self.merges.token_to_id(border)
        self.plain = (isinstance(model, models.BPE) and not model.dropout and not model.ignore_merges
                      and not model.continuing_subword_prefix and not model.end_of_word_suffix
                      and isinstance(splitting, pre_tokenizers.ByteLevel) and splitting.use_regex
                      and not splitting.add_prefix_space and self.tokenizer.normalizer is None
                      and [t for t in self.merges.get_vocab() if border in t] == [border])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word. Many pieces are merged in one call, with borders between them."""
        pieces, last = [], []
        for word in words:
            if word[1:].isalpha() and (word[0] == 32 or word[:1].isalpha()):
                pieces.append(word)
            else:
                pieces += [p.encode() for p in _PIECES.findall(word.decode())]
            last.append(len(pieces))
        found = []
        for low in range(0, len(pieces), JOINED_PIECES):
            joined = np.frombuffer(_BORDER.join(pieces[low:low + JOINED_PIECES]) + _BORDER, np.uint8)
            text = self.characters[joined].tobytes().decode("utf-16-le")
            found.append(np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate(found)
        borders = np.flatnonzero(ids == self.border)
        ends = (4 * (borders - np.arange(len(borders)))[np.array(last) - 1]).tolist()
        return map(ids[ids != self.border].tobytes().__getitem__, map(slice, [0, *ends], ends))

    def _encode_by_words(self, texts: list[str]) -> Iterator[bytes]:
        data, ends = text_bytes(pa.array(texts, pa.large_string()))
        starts = _word_starts(data, ends)
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1,
                                      [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = distinct
        if new:
            self.known.update(zip(new, self._encode_words(new)))
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        data, bounds = text_bytes(ids)
        cuts = bounds[np.searchsorted(starts, ends)].tolist()
        return map(data.tobytes().__getitem__, map(slice, cuts, cuts[1:]))

    def _has_unusual(self, text: str) -> bool:
        if text.isascii():
            return any(c in text for c in _ASCII_SEPARATORS)
        return bool(self.maybe_unusual.search(text)) and not self.unusual.isdisjoint(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; null is empty."""
        out: list[bytes] = [b""] * len(texts)
        whole, split = [], []
        for k, text in enumerate(texts):
            if text:
                by_words = self.plain and not self._has_unusual(text) and not any(s in text for s in self.special)
                (split if by_words else whole).append(k)
        for places, encode in ((whole, self._encode), (split, self._encode_by_words)):
            if places:
                for k, ids in zip(places, encode([texts[k] for k in places])):
                    out[k] = ids
        return out


def encoder(path: str) -> PieceEncoder:
    """This Python process's encoder for a file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def with_running_total(df: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows that come before each one in the given order.

    Rows are sorted into ranges and stored; only one sum for each range meets in one place. The order must
    tell rows apart, else the places of equal rows are arbitrary.
    """
    part = "range_number"
    ranges = stored(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    offsets = (ranges.groupBy(part).agg(F.sum(amount).alias("range_sum"))
               .withColumn("range_start", F.sum("range_sum").over(Window.orderBy(part).rowsBetween(
                   Window.unboundedPreceding, -1))).drop("range_sum"))
    within = F.sum(amount).over(Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn(name, within).join(F.broadcast(offsets), part)
            .withColumn(name, F.coalesce(name, F.lit(0)) + F.coalesce("range_start", F.lit(0)))
            .drop(part, "range_start"))
