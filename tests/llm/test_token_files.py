"""Round-trip tests for token shards against direct tokenizer output."""

from __future__ import annotations

import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mealclock.llm import piece_cache, queries
from mealclock.llm.texts import Texts
from mealclock.llm.token_files import TextEncoder, read_token_files, write_token_files
from mealclock.llm.token_shard import ShardLayout, ShardReader, ShardWriter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
    sample,
)


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder.load(
        queries.resolve_vocabulary_path(queries.WORD_VOCABULARY), 1, by_word=True
    )


def expected(encoder: TextEncoder, rows: list[tuple]) -> list[tuple]:
    """Encode each text as a whole and return ``doc_id``, ``start``, ``n_tokens`` and packed token IDs."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    token_ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids_per_doc), initial=0)
    return [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(rows, offsets, token_ids_per_doc)
    ]


@pytest.mark.parametrize(("planes", "by_word"), [("byte", True), ("bit", False)])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, encoder, tmp_path, planes, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 60) for n in range(30)),
        random_text(0, 30_000),
    ]
    rows = [
        *zip(range(20, -99, -1), texts),
        (None, "last"),
        (5, "tie"),
        (5, "tie"),
        (5, "a tie"),
    ]
    layout = ShardLayout(encoder.id_bits, planes, block_ids=1000)
    path = f"{tmp_path}/tokens"
    encoder = replace(encoder, by_word=by_word)
    write_token_files(documents(spark, rows), path, encoder, layout, shard_bytes=40_000)
    assert len(list(tmp_path.glob("tokens/*.bin"))) > 2

    # Simulate a partial shard left behind by a failed task.
    (tmp_path / "tokens" / "ids-0000000-lost.bin").write_bytes(b"half a shard")
    assert collect_sorted(read_token_files(spark, path)) == sort_rows(
        expected(encoder, rows)
    )


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, encoder, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark, [(1, "late")]), str(tmp_path), encoder)


def test_chunk_index_supports_random_access_reads():
    token_ids = np.arange(1000, dtype=np.uint32) * 131
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, ShardLayout(17, block_ids=100))
    writer.append(pa.array([7, 8]), token_ids[:250], np.array([0, 1, 250]))
    writer.append(pa.array([9]), token_ids[250:], np.array([0, 750]))
    with pytest.raises(ValueError, match="17 bits"):
        writer.append(pa.array([10]), np.uint32([2**17]), np.array([0, 1]))
    writer.finish()
    # The first block is corrupted on purpose; reading other blocks must not touch it.
    data = bytes(20) + sink.getvalue().to_pybytes()[20:]
    reader = ShardReader(pa.BufferReader(data))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [7, 8, 9],
        [0, 1, 250, 1000],
    )
    for start, stop in [(100, 200), (199, 501), (999, 1000), (300, 300)]:
        np.testing.assert_array_equal(reader.ids(start, stop), token_ids[start:stop])
    with pytest.raises(ValueError, match="cut short"):
        ShardReader(pa.BufferReader(data[:-3]))


@pytest.mark.parametrize("n_slots", [1, 16, 4096])
def test_piece_cache_handles_slot_collisions_and_oversized_pieces(
    encoder, monkeypatch, n_slots
):
    monkeypatch.setattr(piece_cache, "N_SLOTS", n_slots)
    encode = encoder.start()
    similar_texts = [
        *("a" * n for n in range(14, 19)),
        "a",
        "a\x00",
        "a\x01 \x01",
        "1234567",
        "12345678",
    ]
    for text in [
        *(random_text(n, 80) for n in range(6)),
        *similar_texts,
        *similar_texts,
        "a",
        "a",
        "",
    ]:
        assert (
            encode(Texts.of([text]))[0].tobytes()
            == expected(encoder, [(0, text)])[0][3]
        )


def test_sample_checksums_match_tokenizer_output(spark, sample_dir, encoder):
    rows = [(row["doc_id"], row["text"]) for row in sample(sample_dir, "documents")]
    checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected(encoder, rows)]
    assert collect_sorted(queries.token_files(spark, sample_dir)) == sort_rows(
        checksums
    )
