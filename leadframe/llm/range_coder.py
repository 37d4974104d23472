"""Adaptive range coder for token ids, all blocks of a run coded side by side in numpy.

The ids are cut into blocks of equal length. Each block starts with an empty model and
has a checksum of its own, so it can be read without the others. One step codes the next
id of every block at once.

The model mixes four predictions: the id that last followed the two ids before (order 2),
the id that last followed the one before (order 1), any of the ids seen lately, each as
likely (order 0), and any id at all. Their weights are counts of how often each was the
first to be right, kept apart by which one was right the time before.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 4096
# Short runs get shorter blocks, so that there are enough of them to code side by side.
LEAST_BLOCKS, LEAST_BLOCK_IDS = 1024, 256

# Interval bounds have two words of 31 bits, so that they fit signed integers.
_WORD = 31
_LOW_WORD = (1 << _WORD) - 1
_ALL = (1 << 2 * _WORD) - 1
_CONTEXTS = 1024  # entries for order 1 and for order 2, per block
_RECENT = 512  # entries for order 0, per block
_GAIN, _MOST = 24, 3900  # added to the weight that was right; weights are halved beyond this sum
# Weights are kept as running sums from 0, five fields of 12 bits in one integer:
# prediction k has the interval from field k to field k + 1.
_FIELD, _FIELD_MASK = 12, 4095
# The first prediction that is right, by which of order 2, 1 and 0 are (4, 2, 1).
_FIRST_RIGHT = np.array([3, 2, 1, 1, 0, 0, 0, 0])


@dataclass
class Coded:
    """A run of ids: how many, the block length, and per block its checksum, number of words and words."""

    n_ids: int
    block_ids: int
    id_bits: int
    checksums: np.ndarray
    sizes: np.ndarray
    words: np.ndarray


def _at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Entries of a table; places are always inside it, so numpy needn't check them first."""
    return table.take(places, mode="clip")


def _divide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Quotients of integers that are not negative; numpy is faster at them without signs."""
    return (a.view(np.uint64) // b.view(np.uint64)).view(np.int64)


def _pack(sums: list):
    return sum(value << k * _FIELD for k, value in enumerate(sums))


class _Model:
    """The predictions of all blocks; encoder and decoder keep equal ones."""

    def __init__(self, blocks: int, id_bits: int):
        kind = np.uint16 if id_bits <= 16 else np.uint32
        lanes = np.arange(blocks)
        self.id_bits, self.kind = id_bits, kind
        self.order2, self.order1 = np.zeros(blocks * _CONTEXTS, kind), np.zeros(blocks * _CONTEXTS, kind)
        self.order0 = np.zeros(blocks * _RECENT, kind)
        self.lane_context, self.lane_recent, self.lane_weights = lanes * _CONTEXTS, lanes * _RECENT, lanes * 4
        self.weights = np.full(blocks * 4, _pack([0, 8, 12, 20, 24]))
        self.gains = np.array([_pack([_GAIN * (border > k) for border in range(5)]) for k in range(4)])
        # A prediction shares its interval: order 2 and 1 have one id, order 0 has _RECENT, the last has all.
        self.share_bits = np.array([id_bits, id_bits, id_bits - _RECENT.bit_length() + 1, 0])
        self.share_mask = np.array([0, 0, _RECENT - 1, (1 << id_bits) - 1])
        self.last = np.zeros(blocks, np.int64)
        self.at1, self.at2, self.at_weights = self.lane_context, self.lane_context, self.lane_weights

    def predict(self) -> None:
        """Look up the ids of order 2 and 1, and the weights of the predictions."""
        self.next2, self.next1 = _at(self.order2, self.at2), _at(self.order1, self.at1)
        self.sums = _at(self.weights, self.at_weights)
        self.total = self.sums >> 4 * _FIELD

    def interval(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of the prediction's interval, and the size of one id's share of it."""
        fields = self.sums >> which * _FIELD
        start = fields & _FIELD_MASK
        return start << self.id_bits, ((fields >> _FIELD & _FIELD_MASK) - start) << _at(self.share_bits, which)

    def learn(self, ids: np.ndarray, which: np.ndarray) -> None:
        """Take in the next id of every block and the prediction that was right."""
        entries = ids.astype(self.kind)
        self.order2[self.at2] = entries
        self.order1[self.at1] = entries
        self.order0[self.lane_recent + (ids & (_RECENT - 1))] = entries
        sums = self.sums + _at(self.gains, which)
        if self.total.max() > _MOST - _GAIN:
            full = np.flatnonzero(self.total > _MOST - _GAIN)
            sums[full] = _pack([(sums[full] >> k * _FIELD & _FIELD_MASK) // 2 + k for k in range(5)])
        self.weights[self.at_weights] = sums
        self.at_weights = self.lane_weights + which
        self.at1 = self.lane_context + (ids & (_CONTEXTS - 1))
        self.at2 = self.lane_context + ((ids * 0x9E37 + self.last * 0x3C6F) >> 3 & (_CONTEXTS - 1))
        self.last = ids


def _narrow(low, unit, start, size):
    """The interval of one id, and which blocks now have a word that no later id can change."""
    low = low + unit * start
    span = unit * size
    settled = (low ^ (low + span)) <= _LOW_WORD
    short = span <= _LOW_WORD
    cut = np.flatnonzero(short & ~settled)
    if len(cut):  # give up what lies beyond the next word's border
        span[cut] = -low[cut] & _LOW_WORD
    return low, span, settled | short


def encode(ids: np.ndarray, id_bits: int = 16) -> Coded:
    """Code ids below 2 ** id_bits; ``id_bits`` is from 10 to 18."""
    n = len(ids)
    if not n:
        return Coded(0, 1, id_bits, *(np.zeros(0, np.uint32) for _ in range(3)))
    length = min(BLOCK_IDS, max(LEAST_BLOCK_IDS, -(-n // LEAST_BLOCKS)))
    blocks = -(-n // length)
    padded = np.concatenate([ids, np.full(blocks * length - n, ids[-1], ids.dtype)]).astype("<u4").reshape(blocks, length)
    checksums = np.array([zlib.crc32(b) for b in padded], np.uint32)
    steps = np.ascontiguousarray(padded.T)

    model = _Model(blocks, id_bits)
    low, span = np.zeros(blocks, np.int64), np.full(blocks, _ALL)
    out, begin = np.zeros(blocks * (length + 2), np.uint32), np.arange(blocks) * (length + 2)
    position = begin
    for row in steps:
        now, entry = row.astype(np.int64), row.astype(model.kind)
        model.predict()
        recent = _at(model.order0, model.lane_recent + (now & (_RECENT - 1)))
        right2, right1, right0 = ((found == entry).view(np.uint8) for found in (model.next2, model.next1, recent))
        which = _at(_FIRST_RIGHT, right2 << 2 | right1 << 1 | right0)
        start, size = model.interval(which)
        start += (now & _at(model.share_mask, which)) * size
        low, span, ready = _narrow(low, _divide(span, model.total << id_bits), start, size)
        out[position] = low >> _WORD  # stays only where a word is ready
        position = position + ready
        shift = ready * _WORD
        low, span = (low << shift) & _ALL, span << shift
        model.learn(now, which)
    out[position], out[position + 1] = low >> _WORD, low & _LOW_WORD
    sizes = position + 2 - begin
    keep = np.arange(length + 2) < sizes[:, None]
    return Coded(n, length, id_bits, checksums, sizes.astype(np.uint32), out.reshape(blocks, length + 2)[keep])


def decode(coded: Coded) -> np.ndarray:
    """The ids again; raises ValueError when a block doesn't match its checksum."""
    if not coded.n_ids:
        return np.zeros(0, "<u4")
    blocks = len(coded.sizes)
    words = np.concatenate([coded.words, np.zeros(coded.block_ids, np.uint32)]).astype(np.int64)
    position = np.cumsum(coded.sizes, dtype=np.int64) - coded.sizes
    model, lanes = _Model(blocks, coded.id_bits), np.arange(blocks)
    low, span = np.zeros(blocks, np.int64), np.full(blocks, _ALL)
    code = words[position] << _WORD | words[position + 1]
    position = position + 2
    steps = np.zeros((coded.block_ids, blocks), "<u4")
    for row in steps:
        model.predict()
        unit = _divide(span, model.total << coded.id_bits)
        value = _divide(code - low, unit)
        top = value >> coded.id_bits
        past1, past2, past3 = ((top >= (model.sums >> k * _FIELD & _FIELD_MASK)).view(np.uint8) for k in (1, 2, 3))
        which = (past1 + past2 + past3).astype(np.int64)
        start, size = model.interval(which)
        share = ((value - start) / size).astype(np.int64) & _at(model.share_mask, which)
        recent = _at(model.order0, model.lane_recent + (share & (_RECENT - 1)))
        found = np.concatenate([model.next2, model.next1, recent, share.astype(model.kind)])
        now = _at(found, which * blocks + lanes).astype(np.int64)
        low, span, ready = _narrow(low, unit, start + share * size, size)
        shift = ready * _WORD
        low, span = (low << shift) & _ALL, span << shift
        code = np.where(ready, (code << _WORD) & _ALL | words.take(position, mode="clip"), code)
        position = position + ready
        row[:] = now
        model.learn(now, which)
    ids = np.ascontiguousarray(steps.T)
    wrong = [i for i, block in enumerate(ids) if zlib.crc32(block) != coded.checksums[i]]
    if wrong:
        raise ValueError(f"blocks {wrong[:5]} don't match their checksums")
    return ids.reshape(-1)[: coded.n_ids]
