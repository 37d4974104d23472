"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

No token spans the place where white space follows a non-blank, or a punctuation
mark a letter, so a text can be cut there and its pieces encoded on their own. Each distinct piece goes through
the library once per worker; the rest is numpy look-ups by the pieces' hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from leadframe.llm.words import WHITE_SPACE, RangeHashes, text_slices

ID_TYPE = np.dtype("<u4")
# Distinct pieces a Python worker remembers, about 35 bytes each.
MEMO_PIECES = 1_500_000
SLICE_BYTES = 1 << 19
# Texts given to the library at once: its results take far more memory than the ids in them.
CALL_TEXTS = 2_000
# A text of its own per piece costs the library about as much as the piece's ids. Where a vocabulary
# drops white space, this many pieces go as one text, with a mark between them that has an id of its own.
JOINED_PIECES = 64
MARK = " \x01 "

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.isin(np.arange(256), list(b".,;:!?"))


def read_vocabulary(file: str, folder: str | None = None) -> str:
    """The vocabulary as text, read where the job starts and sent to the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


class Encoder:
    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        mark, word, both = (self._encode_all([t])[0].tolist() for t in (MARK, "a", f"a{MARK} a"))
        self._mark = mark[0] if len(mark) == 1 and both == word + mark + word else None
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # hashes of the known pieces, ascending
        self._at = np.zeros(0, np.int64)  # where a piece's ids start in _ids
        self._sizes = np.zeros(0, np.int32)  # how many they are; -1: the piece can't be encoded on its own
        self._ids = np.zeros(0, ID_TYPE)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, row ends) for one slice of consecutive rows after another; a null text is empty.

        Row i of a slice has the ids from row end i - 1 (0 for the first) up to row end i.
        """
        for _, data, rows in text_slices(texts, SLICE_BYTES):
            starts, ends, row_pieces = _pieces(data, rows)
            keys, which = np.unique(RangeHashes(data)(starts, ends), return_inverse=True)
            at, sizes = self._look_up(keys, which, data, starts, ends)
            sizes = sizes[which]
            if (sizes < 0).any():
                yield self._whole(data, rows)
                continue
            done = np.concatenate([[0], np.cumsum(sizes)])
            yield self._ids[np.repeat(at[which] - done[:-1], sizes) + np.arange(done[-1])], done[row_pieces[1:]]

    def _look_up(self, keys, which, data, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        if len(self._keys) > MEMO_PIECES:
            self._forget()
        found = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = found < len(self._keys)
        known[inside] = self._keys[found[inside]] == keys[inside]
        if not known.all():
            example = np.zeros(len(keys), np.int64)
            example[which] = np.arange(len(which))
            new = np.flatnonzero(~known)
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())]
            ids, lengths = self._encode_pieces(pieces)
            # White space beyond ASCII at a piece's end belongs to the white space that follows.
            sizes = np.array([-1 if p[-1].isspace() and p[-1] not in " \t\n\v\f\r" else n for p, n in zip(pieces, lengths.tolist())], np.int32)
            at = len(self._ids) + np.cumsum(lengths) - lengths
            self._ids = np.concatenate([self._ids, ids])
            place = found[new]
            self._keys = np.insert(self._keys, place, keys[new])
            self._at = np.insert(self._at, place, at)
            self._sizes = np.insert(self._sizes, place, sizes)
            found = np.searchsorted(self._keys, keys)
        return self._at[found], self._sizes[found]

    def _whole(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every text of the slice in one piece, for the rare slices with other white space at a cut."""
        texts = [data[a : b - 1].tobytes().decode() for a, b in zip(rows[:-1], rows[1:])]
        ids, lengths = self._encode_all(texts)
        return ids, np.cumsum(lengths)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode_all``, with many pieces in one text where the vocabulary allows it."""
        if self._mark is None:
            return self._encode_all(pieces)
        found = []
        for i in range(0, len(pieces), CALL_TEXTS):
            some = pieces[i : i + CALL_TEXTS]
            ids, _ = self._encode_all([MARK.join([*some[k : k + JOINED_PIECES], ""]) for k in range(0, len(some), JOINED_PIECES)])
            marks = np.flatnonzero(ids == self._mark)
            if len(marks) == len(some):
                found.append((np.delete(ids, marks), np.diff(marks, prepend=-1) - 1))
            else:  # a piece holds the mark itself
                found.append(self._encode_all(some))
        ids, lengths = zip(*found)
        return np.concatenate(ids), np.concatenate(lengths)

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        ids, lengths = [], []
        for i in range(0, len(texts), CALL_TEXTS):
            found = [x.ids for x in self._tokenizer.encode_batch_fast(texts[i : i + CALL_TEXTS], add_special_tokens=False)]
            lengths += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), ID_TYPE))
        return np.concatenate(ids), np.array(lengths)


def _pieces(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces, and the first piece of each row."""
    blank = WHITE_SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = blank[1:] & ~blank[:-1] | _MARK[data[1:]] & _LETTER[data[:-1]]
    cut[rows[:-1]] = True
    cut[rows[1:] - 1] = False  # the blank that parts two rows
    starts = np.flatnonzero(cut)
    row_pieces = np.searchsorted(starts, rows)
    ends = np.append(starts[1:], len(data))
    filled = row_pieces[1:] > row_pieces[:-1]
    ends[row_pieces[1:][filled] - 1] = rows[1:][filled] - 1
    return starts, ends, row_pieces


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(vocabulary)
