"""Encoding, token files, packing and token counts against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from leadframe.llm import byte_bpe, packing, range_coder, token_counts, token_files, tokens
from tests.llm.conftest import TEXTS


def library_ids(file: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.encode_special_tokens = True
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in TEXTS.items()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(docs, no_docs):
    raw = byte_bpe.read_ranks("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, raw)
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(TEXTS[row.doc_id] or "")
    for row in byte_bpe.decode_documents(encoded, raw).collect():
        assert bytes(row.content) == (TEXTS[row.doc_id] or "").encode()
    for row in byte_bpe.round_trip_digests(docs, raw).collect():
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[row.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.round_trip_digests(no_docs, raw).count() == 0


def test_perfect_hash_gives_every_key_a_slot_of_its_own():
    keys = [f"key{i}".encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slot(k) for k in keys) == list(range(5000))
    assert table.slot(b"other") is None
    assert byte_bpe.PerfectHash([]).slot(b"") is None


@pytest.mark.parametrize("ids", [[], [7], [65535] * 10, list(range(3000)) * 3, np.random.default_rng(1).integers(0, 65536, 20_000)])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, "<u4")
    coded = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(coded), ids)
    if len(ids):
        coded.checksums[0] ^= 1
        with pytest.raises(ValueError, match="checksums"):
            range_coder.decode(coded)


def test_range_coder_learns_long_cycles():
    """Ids that return after 700 others cost little, as a block is long enough to learn them and to use what it learned."""
    coded = range_coder.encode(np.tile(np.arange(700, dtype="<u4"), 6000))
    assert coded.words.size * 32 < 5 * coded.n_ids


def test_token_files_hold_all_ids_in_document_order(spark, docs, no_docs, tmp_path):
    vocabulary = tokens.read_vocabulary("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary)
    expected, start = {}, 0
    for doc_id, ids in sorted(library_ids("word_bpe_49k.json").items()):
        expected[doc_id] = (start, len(ids) + 1, crc(ids + [token_files.END_ID]))
        start += len(ids) + 1
    read = token_files.read_token_files(spark, str(tmp_path / "files")).collect()
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(bytes(r.ids))) for r in read} == expected
    token_files.write_token_files(no_docs, str(tmp_path / "none"), vocabulary)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_encoder_joins_pieces_where_white_space_is_dropped():
    """Thousands of new words go to the library as few texts, and every text gets its own ids."""
    encoder, given = tokens.Encoder(tokens.read_vocabulary("word_bpe_49k.json")), []
    library = encoder._tokenizer
    encoder._tokenizer = Mock(encode_batch_fast=lambda texts, **kw: given.append(len(texts)) or library.encode_batch_fast(texts, **kw))

    def check(texts: list[str]) -> None:
        found = [ids[a:b].tolist() for ids, ends in encoder.encode(pa.array(texts)) for a, b in zip([0, *ends[:-1]], ends)]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]

    check([f"Word{i} it's, and{i * 7}" for i in range(3_000)])
    assert sum(given) < 1_000
    # Made up for the test: texts that hold the character put between joined pieces.
    check(["a \x01 b", "\x01", "c\x01d !\x01", "\u0301e  \n", "", "last"])


def test_packing_lays_out_every_id_once_without_gaps(docs, no_docs):
    vocabulary = tokens.read_vocabulary("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, vocabulary).toPandas().sort_values(["doc_id", "start"])
    expected = {k: ids + [packing.END_ID] for k, ids in library_ids("byte_bpe_50k.json").items()}
    assert {k: np.frombuffer(b"".join(g["ids"]), "<u4").tolist() for k, g in pieces.groupby("doc_id")} == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= packing.WINDOW
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_packing_holds_few_results_at_once(spark, monkeypatch):
    """A worker hands on its pieces while it closes a pool, and takes few of the library's bulky results at a time."""
    vocabulary, table, calls = tokens.read_vocabulary("byte_bpe_50k.json"), Mock(), []
    packing.pack_documents(table, vocabulary)
    pack = table.select.return_value.mapInArrow.call_args.args[0]
    monkeypatch.setattr(packing, "TaskContext", Mock(**{"get.return_value.partitionId.return_value": 0}))
    encoder = tokens.Encoder(vocabulary)
    library = encoder._tokenizer
    encoder._tokenizer = Mock(encode_batch_fast=lambda texts, **kw: calls.append(len(texts)) or library.encode_batch_fast(texts, **kw))
    monkeypatch.setattr(packing, "encoder", lambda _: encoder)
    texts = [f"word{i} and{i * 7}" for i in range(6_000)]
    sizes = [b.num_rows for b in pack(iter([pa.record_batch([pa.array(range(6_000)), pa.array(texts)], ["doc_id", "text"])]))]
    assert sum(sizes) >= 6_000 and max(sizes) < 2_500
    assert sum(calls) >= 6_000 and max(calls) <= 2_500


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    lengths = np.random.default_rng(2).integers(1, 101, 2000).tolist()
    windows = packing.best_fit_decreasing(lengths, 100)
    assert sorted(i for w in windows for i in w) == list(range(2000))
    assert all(sum(lengths[i] for i in w) <= 100 for w in windows)
    assert len(windows) * 100 <= 1.02 * sum(lengths)
    assert packing.sequence_lengths(700, 1024) == [512, 128, 32, 16, 8, 4]


def test_token_counts_for_every_limit(docs, no_docs):
    vocabulary = tokens.read_vocabulary("byte_bpe_50k.json")
    lengths = np.array([len(ids) for ids in library_ids("byte_bpe_50k.json").values()])
    rows = token_counts.context_limits(token_counts.length_histogram(docs, vocabulary)).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        assert (r.documents, r.documents_over) == ((lengths == r.n_tokens).sum(), (lengths > r.n_tokens).sum())
        assert r.tokens_over == lengths[lengths > r.n_tokens].sum()
        assert r.tokens_kept == np.minimum(lengths, r.n_tokens).sum()
        assert r.rank == pytest.approx((lengths <= r.n_tokens).mean())
    assert token_counts.context_limits(token_counts.length_histogram(no_docs, vocabulary)).count() == 0
