"""Byte-level BPE encoding and decoding by a file of ranked byte strings.

A text is cut into pre-tokens by the vocabulary's split pattern. Two tiers turn a
pre-token into ids: a minimal perfect hash finds those that are vocabulary entries
as they stand; the others start as single bytes in a linked list, and a heap gives
the neighbours to merge next, lowest rank first and leftmost among equals.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct pre-tokens a Python worker remembers.
MEMO_PRETOKENS = 500_000


def read_ranks(file: str, folder: str | None = None) -> bytes:
    """A rank file's content, read where the job starts and sent to the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


class PerfectHash:
    """Every key has its own slot of 0..n-1 (hash and displace), so a look-up reads one slot.

    Keys are dealt into buckets. The largest buckets first look for a displacement that
    sends all their keys to free slots; buckets of one key take the free slots that are left.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 3)
        self.shifts = [0] * self.buckets
        self.slots: list[bytes | None] = [None] * self.size
        by_bucket: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            bucket, code = self._hashes(key)
            by_bucket.setdefault(bucket, []).append((code, key))
        free = np.ones(self.size, bool)
        shifts = np.arange(512, dtype=np.uint64)
        singles = []
        for bucket, members in sorted(by_bucket.items(), key=lambda kv: -len(kv[1])):
            if len(members) == 1:
                singles.append((bucket, members[0][1]))
                continue
            codes = np.array([code for code, _ in members], np.uint64)[:, None]
            tried, chosen = 0, None
            while chosen is None:
                places = self._places(codes, shifts + np.uint64(tried))
                for column in np.flatnonzero(free[places].all(axis=0)).tolist():
                    if len(set(places[:, column].tolist())) == len(members):
                        chosen = places[:, column]
                        self.shifts[bucket] = tried + column
                        break
                tried += len(shifts)
            free[chosen] = False
            for place, (_, key) in zip(chosen.tolist(), members):
                self.slots[place] = key
        for (bucket, key), place in zip(singles, np.flatnonzero(free).tolist()):
            self.shifts[bucket] = -place - 1
            self.slots[place] = key

    def _hashes(self, key: bytes) -> tuple[int, int]:
        h = xxhash.xxh3_128_intdigest(key)
        return (h >> 64) % self.buckets, h & 0xFFFFFFFFFFFFFFFF

    def _places(self, codes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return ((codes * (shifts * np.uint64(2) + np.uint64(1))) >> np.uint64(32)) % np.uint64(self.size)

    def slot(self, key: bytes) -> int | None:
        """The key's slot, or None for bytes that are no key."""
        if not self.size:
            return None
        bucket, code = self._hashes(key)
        shift = self.shifts[bucket]
        place = -shift - 1 if shift < 0 else (code * (2 * shift + 1) >> 32 & 0xFFFFFFFF) % self.size
        return place if self.slots[place] == key else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token that is no vocabulary entry."""
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = []

    def offer(i: int) -> None:
        j = end[i]
        if j < n and (rank := ranks.get(piece[i : end[j]])) is not None:
            heapq.heappush(heap, (rank, i, j, end[j]))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, j, k = heapq.heappop(heap)
        if end[i] != j or end[j] != k:
            continue  # one of the two parts has been merged since
        end[i], end[j] = k, 0
        if k < n:
            before[k] = i
        offer(i)
        if i:
            offer(before[i])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class ByteBPE:
    """Encoder and decoder for one rank file: a base64 byte string and its rank on each line."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, rank_file.splitlines())}
        self.bytes_of = {rank: entry for entry, rank in self.ranks.items()}
        self._split = regex.compile(pattern).findall
        self._whole = PerfectHash(list(self.ranks))
        self._slot_ranks = [self.ranks[entry] for entry in self._whole.slots]
        self._memo: dict[str, tuple[int, ...]] = {}

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode()
        slot = self._whole.slot(raw)
        return (self._slot_ranks[slot],) if slot is not None else tuple(merge_bytes(raw, self.ranks))

    def encode(self, text: str) -> list[int]:
        pieces = self._split(text)
        memo = self._memo
        try:
            return list(chain.from_iterable(map(memo.__getitem__, pieces)))
        except KeyError:
            if len(memo) > MEMO_PRETOKENS:
                memo.clear()
            for piece in pieces:
                if piece not in memo:
                    memo[piece] = self.encode_piece(piece)
            return list(chain.from_iterable(map(memo.__getitem__, pieces)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> ByteBPE:
    """The worker's codec, kept from task to task."""
    return ByteBPE(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, ids: the ids of every whole text; a null or empty text has none.

    ``docs`` has doc_id and text; other columns are ignored. Rows are encoded one by
    one, repeated rows as often as they occur; an empty table gives no rows.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: codec(rank_file).encode(t or ""))

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, content: the bytes that the ids of every row stand for; null ids give null."""

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else codec(rank_file).decode(i))

    return encoded.select("doc_id", decode("ids").alias("content"))


def round_trip_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: a fingerprint of each text's ids and of what they decode to.

    The ids stay inside the task; rows behave as in :func:`encode_documents`.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(rank_file)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                ids = bpe.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInPandas(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_job(spark: SparkSession, root: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Every document encoded and decoded, as fingerprints."""
    return round_trip_digests(read_table(spark, root, "documents"), read_ranks(ranks))
