"""Byte-level byte-pair encoding (BPE) and decoding, based on a table of merge ranks.

A regex pre-tokenises each text into pieces. Within a piece, the adjacent pair with the lowest rank
is merged repeatedly, leftmost first. A segment tree over the piece's byte positions keeps that pair
at its root, and each merge updates three leaves, so a piece of ``n`` bytes takes ``O(n log n)``
time. Merging is vectorised across pieces of similar length, with one tree per row.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mealclock.llm.documents import ID_ONLY, annotate
from mealclock.llm.piece_cache import TOKENISED_BYTES, PieceCache, to_id_lists
from mealclock.llm.split_pattern import SplitPattern, build_split_pattern
from mealclock.llm.texts import Texts, binary_array, sizes_to_bounds

# Pre-tokenisation regex used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for an empty position (e.g. after a merge) and for the rank of an unmergeable pair.
_NO_MERGE = 2**31 - 1
# With this many unfinished pieces or fewer, a per-piece loop is faster than a vectorised step.
_SMALL_BATCH_PIECES = 12
# Texts that exceed the slice size are encoded in batches of this many pieces.
_PIECES_PER_BATCH = 100_000


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary. ``tokens[rank]`` holds a token's bytes, and its rank is also its id.

    ``pairs`` holds the sorted, packed id pairs that concatenate to a token, and ``merged`` holds
    the corresponding token ids.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    pattern: str

    @classmethod
    def load(
        cls, rank_file: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairEncoding:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairEncoding:
        """Build an encoding from ``ranks``, which must include all 256 single-byte tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # Append a sentinel that sorts last, so searchsorted always returns a valid index.
        pairs, merged = np.array(
            [*merges, (_NO_MERGE << 32 | _NO_MERGE, _NO_MERGE)]
        ).T.copy()
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(tokens, byte_ids, pairs, merged, pattern)

    def encode(
        self, docs: DataFrame, keep: Sequence[str] = ID_ONLY, *, decode: bool = False
    ) -> DataFrame:
        """Tokenise each full text, returning the ``keep`` columns, ``n_tokens`` and ``token_ids``.

        Ids are packed as little-endian uint32. If ``decode`` is set, the same scan also decodes
        them into the binary column ``decoded``. There are no special tokens.

        NULL or empty texts produce no ids, duplicate rows are each encoded, and empty input gives
        empty output. Output columns replace ``keep`` columns of the same name. A very long text
        needs about 10x its size in memory, and a single very long piece over 100x.
        """
        cache = PieceCache(self.encode_pieces)
        pattern = build_split_pattern(self.pattern)

        def encode_texts(texts: Texts) -> list:
            is_long = len(texts.data) > TOKENISED_BYTES
            ids, bounds = (_encode_single_text if is_long else _encode_batch)(
                texts, pattern, cache
            )
            columns = [
                np.diff(bounds),
                binary_array(ids.astype("<u4", copy=False), 4 * bounds),
            ]
            return [*columns, self._bytes_of(ids, bounds)] if decode else columns

        output_ddl = "n_tokens long, token_ids binary" + ", decoded binary" * decode
        return annotate(docs, encode_texts, output_ddl, keep, max_bytes=TOKENISED_BYTES)

    def decode(self, encoded_df: DataFrame, keep: Sequence[str] = ID_ONLY) -> DataFrame:
        """Decode ``token_ids``, returning the ``keep`` columns and the binary column ``decoded``.

        NULL is treated as an empty sequence. An out-of-vocabulary id raises an error.
        """

        def decode_ids(packed_ids: Texts) -> list[pa.Array]:
            return [
                self._bytes_of(
                    np.frombuffer(packed_ids.data, "<u4"), packed_ids.offsets // 4
                )
            ]

        return annotate(
            encoded_df, decode_ids, "decoded binary", keep, source="token_ids"
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        texts = Texts.of(pieces)
        ids = self.byte_ids[np.frombuffer(texts.data, np.uint8)]
        starts = texts.offsets[:-1]
        lengths = np.diff(texts.offsets)
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_MERGE).to_numpy()
        _, heights = np.frexp(lengths)
        for height in np.unique(heights).tolist():
            rows = np.flatnonzero(heights == height)
            valid_mask = np.arange(2**height) < lengths[rows, None]
            byte_offsets = (starts[rows, None] + np.arange(2**height))[valid_mask]
            padded_ids = np.full(valid_mask.shape, _NO_MERGE)
            padded_ids[valid_mask] = ids[byte_offsets]
            is_token = vocab_ids[rows] != _NO_MERGE
            padded_ids[is_token] = _NO_MERGE
            padded_ids[is_token, 0] = vocab_ids[rows[is_token]]
            self._merge(padded_ids)
            ids[byte_offsets] = padded_ids[valid_mask]
        token_positions = np.flatnonzero(ids != _NO_MERGE)
        return to_id_lists(
            ids[token_positions], token_positions.searchsorted(texts.offsets)
        )

    def _merge(self, ids: np.ndarray) -> None:
        """Apply BPE merges to each row of ``ids`` in place.

        The width must be a power of two, and the last column must be padding. Leaf ``width + i``
        of a row's tree stores ``rank * width + i`` for the pair starting at position ``i``, so the
        minimum is the lowest-ranked pair, with ties going to the leftmost.
        """
        n_rows, width = ids.shape
        rows, positions = np.arange(n_rows), np.arange(width)
        tree = np.zeros((n_rows, 2 * width), np.int64)
        tree[:, width:] = self._rank(ids, np.roll(ids, -1, axis=1)) * width + positions
        for level_start in (width >> level for level in range(1, width.bit_length())):
            children = tree[:, 2 * level_start : 4 * level_start]
            tree[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        next_pos = np.tile(np.roll(positions, -1), (n_rows, 1))
        prev_pos = np.tile(np.roll(positions, 1), (n_rows, 1))

        nodes = tree.ravel()
        levels = np.arange(width.bit_length())[:, None]

        def update_leaf(
            rows: np.ndarray, position: np.ndarray, rank: np.ndarray | int
        ) -> None:
            """Set one leaf per row and recompute the minima along its path to the root."""
            row_offsets = rows * 2 * width
            path = (width + position) >> levels
            siblings = nodes[row_offsets + (path[:-1] ^ 1)]
            values = np.concatenate([[rank * width + position], siblings])
            nodes[row_offsets + path] = np.minimum.accumulate(values)

        while (
            rows := rows[tree[rows, 1] < _NO_MERGE * width]
        ).size > _SMALL_BATCH_PIECES:
            token, left = divmod(tree[rows, 1], width)
            before = prev_pos[rows, left]
            right = next_pos[rows, left]
            after = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = token, _NO_MERGE
            next_pos[rows, left], prev_pos[rows, after] = after, left
            update_leaf(rows, right, _NO_MERGE)
            update_leaf(rows, before, self._rank(ids[rows, before], token))
            update_leaf(rows, left, self._rank(token, ids[rows, after]))
        for row in rows:
            self._finish(
                *(memoryview(array[row]) for array in (ids, tree, next_pos, prev_pos))
            )

    def _finish(
        self,
        ids: memoryview,
        tree: memoryview,
        next_pos: memoryview,
        prev_pos: memoryview,
    ) -> None:
        """Finish one row of :meth:`_merge` in a scalar loop, e.g. for a very long piece."""
        width = len(ids)
        get_rank = self._ranks_by_pair.get

        def update_leaf(position: int, rank: int) -> None:
            node = width + position
            min_value = rank * width + position
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        while tree[1] < _NO_MERGE * width:
            token, left = divmod(tree[1], width)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            ids[left], ids[right] = token, _NO_MERGE
            next_pos[left], prev_pos[after] = after, left
            update_leaf(right, _NO_MERGE)
            update_leaf(before, get_rank(ids[before] << 32 | token, _NO_MERGE))
            update_leaf(left, get_rank(token << 32 | ids[after], _NO_MERGE))

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        index = self.pairs.searchsorted(pair)
        return np.where(self.pairs[index] == pair, self.merged[index], _NO_MERGE)

    def _bytes_of(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary")
        token_bytes = Texts.of(tokens)
        return binary_array(token_bytes.data, token_bytes.offsets[bounds])


def _encode_batch(
    texts: Texts, pattern: SplitPattern, cache: PieceCache
) -> tuple[np.ndarray, ...]:
    """Encode a batch of texts, returning the concatenated token ids and per-text offsets."""
    pieces_by_text = [pattern.for_text(text).findall(text) for text in texts.decoded()]
    pieces = pa.array(list(chain.from_iterable(pieces_by_text)), pa.large_binary())
    return cache.encode(pieces, sizes_to_bounds([len(part) for part in pieces_by_text]))


def _encode_single_text(
    texts: Texts, pattern: SplitPattern, cache: PieceCache
) -> tuple[np.ndarray, ...]:
    """Encode one text like :func:`_encode_batch`, streaming its pieces to limit memory use."""
    (text,), id_chunks = texts.decoded(), [np.zeros(0, np.uint32)]
    matches = pattern.for_text(text).finditer(text)
    while pieces := [match[0] for match in islice(matches, _PIECES_PER_BATCH)]:
        id_chunks.append(
            cache.encode(pa.array(pieces, pa.large_binary()), sizes_to_bounds([]))[0]
        )
    return np.concatenate(id_chunks), sizes_to_bounds([sum(map(len, id_chunks))])
