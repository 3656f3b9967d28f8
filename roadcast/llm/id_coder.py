"""Lossless compression of token ids by context mixing and range coding, many blocks at a time.

Ids are cut into blocks that are coded apart, each with a checksum. All blocks of a call advance together, one id
each per step, so a step is a few array operations whatever the number of blocks.

For each id the coder's range is divided among three predictions. The id that most often follows the two previous
ids gets a share as large as the part of cases in which it does, the id that most often follows the previous one gets
a share of the rest, and all ids share what remains by their frequencies (order 0). What the predictions need is
learned from all ids of a call and stands once before the blocks, so that short blocks are predicted as well as long ones.

The range is kept in whole numbers below 2**53, which floating point holds exactly and handles faster than integers.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
_ID_BITS = 18
LARGEST_ID = (1 << _ID_BITS) - 1
_PAIRS = 1 << 16
# A guess is kept if it was right so often; rarer ones take more room than they save.
_LEAST_HITS = 6
_SHARES = 32
_FREQUENCY_TOTAL = 1 << 19
_WORD = float(1 << 16)
_TOP = float(1 << 48)
_LEAST = _TOP / _WORD


def _pair(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The place of two ids in the table of guesses after pairs."""
    return last * 0x9E3B + before & _PAIRS - 1


def _guesses(places: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """For each place the id that came most often and the part of cases in which it did, in one number; or 0."""
    runs = places << _ID_BITS
    runs |= ids
    runs.sort()
    first = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))
    hits = np.diff(first, append=len(runs))
    often = hits >= _LEAST_HITS
    runs, hits = runs[first[often]], hits[often]
    order = np.argsort(hits, kind="stable")
    runs, hits = runs[order], hits[order]
    place = runs >> _ID_BITS
    share = np.minimum(hits * _SHARES // np.bincount(places, minlength=size)[place], _SHARES - 1)
    found = np.zeros(size, np.int64)
    found[place] = np.where(share > 0, (runs & LARGEST_ID) * _SHARES + share, 0)  # the last and largest stays
    return found


def _learn(table: np.ndarray) -> np.ndarray:
    """What the predictions need: frequencies, guesses after one id and guesses after two, one after the other."""
    ids, size = table.ravel(), int(table.max()) + 1
    last = np.zeros_like(table)
    last[:, 1:] = table[:, :-1]
    before = np.zeros_like(table)
    before[:, 2:] = table[:, :-2]
    places, last = _pair(before, last).ravel(), last.ravel()
    del before  # as large as all ids
    after_two = _guesses(places, ids, _PAIRS)
    left = np.where(after_two > 0, after_two // _SHARES, -1).take(places) != ids
    last, rest = last[left], ids[left]
    after_one = _guesses(last, rest, size) if len(rest) else np.zeros(size, np.int64)
    count = np.bincount(rest, minlength=size) * _FREQUENCY_TOTAL // max(len(rest), 1)
    return np.concatenate((np.maximum(count, np.bincount(ids) > 0), after_one, after_two))


class _Model:
    """The three predictions, and the place of each block's next id in the range that they divide."""

    def __init__(self, blocks: int, learned: np.ndarray):
        frequencies, after_one, after_two = np.split(learned, [(len(learned) - _PAIRS) // 2, len(learned) - _PAIRS])
        self.slots = np.repeat(np.arange(len(frequencies)), frequencies)
        self.widths = frequencies.astype(np.float64)
        self.starts = np.cumsum(self.widths) - self.widths
        self.guess = [np.where(t > 0, t // _SHARES, -1) for t in (after_two, after_one)]
        self.share = [t % _SHARES / _SHARES for t in (after_two, after_one)]
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def divide(self, size: np.ndarray) -> None:
        """Divide the blocks' ranges among the predictions for their next ids."""
        pair = _pair(self.before, self.last)
        self.seen = self.guess[0].take(pair), self.guess[1].take(self.last)
        self.border1 = np.floor(size * self.share[0].take(pair))
        self.border2 = self.border1 + np.floor((size - self.border1) * self.share[1].take(self.last))
        self.unit = np.floor((size - self.border2) / len(self.slots))

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose part of the range holds a value."""
        # damaged input can lead anywhere; the checksum tells
        slot = np.clip((value - self.border2) / self.unit, 0, len(self.slots) - 1).astype(np.int64)
        return np.where(value < self.border1, self.seen[0],
                        np.where(value < self.border2, self.seen[1], self.slots.take(slot)))

    def take(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the part of the range that stands for the next ids, which then become the last ones."""
        one, two = self.seen[0] == ids, self.seen[1] == ids
        start = np.where(one, 0, np.where(two, self.border1, self.border2 + self.unit * self.starts.take(ids)))
        size = np.where(one, self.border1, np.where(two, self.border2 - self.border1, self.unit * self.widths.take(ids)))
        self.before, self.last = self.last, ids
        return start, size


def _shape(n: int) -> tuple[int, int]:
    """Number of blocks and ids in each but the last."""
    return -(-n // BLOCK_IDS), min(n, BLOCK_IDS)


def encode_ids(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to ``LARGEST_ID``; raises ValueError for others."""
    ids = np.asarray(ids).astype("<u4")
    if len(ids) and ids.max() > LARGEST_ID:
        raise ValueError(f"ids must not exceed {LARGEST_ID}")
    blocks, steps = _shape(len(ids))
    if not blocks:
        return bytes(8)
    table = np.full(blocks * steps, ids[-1], np.int64)
    table[:len(ids)] = ids
    table = table.reshape(blocks, steps)
    learned = _learn(table)
    owner_type = np.min_scalar_type(blocks)  # sorting is fastest on short integers
    model = _Model(blocks, learned)
    low, size = np.zeros(blocks), np.full(blocks, _TOP)
    words, owners = [], []

    def emit(which: np.ndarray) -> None:
        """Write out the leading word of some blocks; a carry stands above its 16 bits."""
        part = low.take(which)
        word = np.floor(part / _LEAST)
        words.append(word.astype(np.uint32))
        owners.append(which.astype(owner_type))
        low[which] = (part - word * _LEAST) * _WORD
        size[which] = size.take(which) * _WORD

    for ids_now in np.ascontiguousarray(table.T):
        model.divide(size)
        start, size = model.take(ids_now)
        low += start
        while len(short := np.flatnonzero(size < _LEAST)):
            emit(short)
    for _ in range(3):
        emit(np.arange(blocks))
    owner = np.concatenate(owners)
    sizes = np.bincount(owner, minlength=blocks)
    words = np.concatenate(words)[np.argsort(owner, kind="stable")]
    while (carry := words >> 16).any():
        words &= 0xFFFF
        words[:-1] += carry[1:]
    sums = np.array([zlib.crc32(ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS]) for k in range(blocks)], "<u4")
    known = zlib.compress(learned.astype("<u4").tobytes())
    head = np.array([len(ids), len(known)], "<u8")
    return b"".join((head.tobytes(), known, sizes.astype("<u4").tobytes(), sums.tobytes(), words.astype("<u2").tobytes()))


def decode_ids(coded: bytes) -> np.ndarray:
    """Restore the ids; raises ValueError if what was learned or a block doesn't match its checksum."""
    n = int(np.frombuffer(coded, "<u8", 1)[0])
    blocks, steps = _shape(n)
    if not blocks:
        return np.zeros(0, "<u4")
    start = 16 + int(np.frombuffer(coded, "<u8", 1, 8)[0])
    try:
        learned = np.frombuffer(zlib.decompress(coded[16:start]), "<u4").astype(np.int64)
    except zlib.error as error:
        raise ValueError("the table of predictions is damaged") from error
    sizes = np.frombuffer(coded, "<u4", blocks, start).astype(np.int64)
    sums = np.frombuffer(coded, "<u4", blocks, start + 4 * blocks)
    words = np.frombuffer(coded, "<u2", -1, start + 8 * blocks).astype(np.float64)
    at = np.cumsum(sizes) - sizes
    # how far each block's coded number lies above the start of its range
    value, size = np.zeros(blocks), np.full(blocks, _TOP)
    for _ in range(3):
        value = value * _WORD + words[at]
        at += 1
    model = _Model(blocks, learned)
    table = np.zeros((steps, blocks), np.int64)
    for k in range(steps):
        model.divide(size)
        table[k] = model.find(value)
        start, size = model.take(table[k])
        value = np.minimum(value - start, size - 1)  # only damaged input leaves the range
        while len(short := np.flatnonzero(size < _LEAST)):
            value[short] = value[short] * _WORD + words[np.minimum(at[short], len(words) - 1)]
            at[short] += 1
            size[short] *= _WORD
    ids = table.T.ravel()[:n].astype("<u4")
    for k in range(blocks):
        if zlib.crc32(ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS]) != sums[k]:
            raise ValueError(f"block {k} is damaged")
    return ids
