"""Tokenise a corpus into binary shards for training, and read the shards back.

Documents are range-partitioned by ``doc_id``, and each task streams its partition into one file
(see :mod:`mealclock.llm.token_shard`). Every task attempt writes to a unique file name, and only
the files that Spark commits to the Parquet manifest ``shards`` are read. A lost executor therefore
leaves at most an orphaned file.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mealclock.llm.documents import (
    SLICE_BYTES,
    arrow_schema,
    resolve_file_system,
    slice_batches,
)
from mealclock.llm.piece_cache import TOKENISED_BYTES, PieceCache, to_id_lists
from mealclock.llm.texts import Texts, binary_array, sizes_to_bounds, distinct
from mealclock.llm.token_shard import ShardLayout, ShardReader, ShardWriter

SHARD_BYTES = 128 * 1024 * 1024

_SHARDS_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_WORDS_PER_CALL = 1024
# A sentinel that rarely occurs in text, so its token id can mark the end of each word.
_WORD_SEPARATOR = "\x01"
_IDS_PER_BATCH = 2**21


@dataclass(frozen=True)
class TextEncoder:
    """A serialised tokenizer from the ``tokenizers`` library and its end-of-document token id.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and never merges across it.
    Each distinct word is then tokenised once, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, tokenizer_file: str | Path, end_id: int, by_word: bool = False
    ) -> TextEncoder:
        """Load a tokenizer from a JSON file. Executors do not need access to the file."""
        return cls(Path(tokenizer_file).read_text(encoding="utf-8"), end_id, by_word)

    @property
    def id_bits(self) -> int:
        """The bit width of the largest token id."""
        return max(1, self.end_id, *self._tokenizer().get_vocab().values()).bit_length()

    def start(self) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts as a flat token id array and per-text offsets."""
        # Each task has one core, so extra threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer()

        def tokenise_words(words: pa.Array) -> pa.LargeListArray:
            starts = range(0, len(words), _WORDS_PER_CALL)
            chunks = (
                Texts.of(words[start : start + _WORDS_PER_CALL]) for start in starts
            )
            return pa.concat_arrays(
                [_encode_words(tokenizer, chunk) for chunk in chunks]
            )

        cache = PieceCache(tokenise_words)

        def encode(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
            if self.by_word:
                words = texts.words()
                ids, bounds = cache.encode(words.to_arrow(), words.bounds)
            else:
                seqs = [
                    tokenizer.encode(t, add_special_tokens=False).ids
                    for t in texts.decoded()
                ]
                ids = np.fromiter(chain.from_iterable(seqs), np.uint32)
                bounds = sizes_to_bounds([len(seq) for seq in seqs])
            return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(
                len(bounds)
            )

        return encode

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    layout: ShardLayout | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write each text's untruncated token ids to the new directory ``path``, sorted by ``doc_id``.

    Each shard holds up to ``shard_bytes`` of text. ``path`` must be accessible to both Spark and
    PyArrow on every executor. A NULL or empty text is encoded as just the end-of-document token.
    Rows with a NULL ``doc_id`` sort last, ties are ordered by text, and duplicate rows are kept.
    Empty input produces no shards. Other columns of ``docs`` are not read.
    """
    layout = layout or ShardLayout(encoder.id_bits)
    schema = arrow_schema(_SHARDS_SCHEMA)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slice_batches(batches, TOKENISED_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encode = encoder.start()
        file_name = f"ids-{shard_id:07d}-{uuid.uuid4().hex}.bin"
        fs, directory = resolve_file_system(path)
        with fs.open_output_stream(f"{directory}/{file_name}") as stream:
            writer = ShardWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                # Copy the ids: a zero-copy slice would keep the batch and its texts in memory.
                doc_ids = pa.concat_arrays([chunk["doc_id"]])
                writer.append(doc_ids, *encode(Texts.of(chunk["text"])))
            n_tokens = writer.finish()["n_tokens"].to_numpy()
        yield pa.record_batch(
            [[shard_id], [file_name], [len(n_tokens)], [n_tokens.sum()]], schema
        )

    text_df = docs.select(F.col("doc_id").cast("long"), "text")
    n_bytes = (
        text_df.selectExpr("sum(coalesce(octet_length(text), 0) + 16)").first()[0] or 1
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    min_shards = math.ceil(n_bytes / shard_bytes)
    # Round up to a multiple of the core count so that no core is idle in the last wave of tasks.
    n_shards = max(
        min_shards, min(math.ceil(min_shards / cores) * cores, n_bytes // SLICE_BYTES)
    )
    # A text prefix lets a skewed doc_id span partitions while keeping the range bounds small.
    keys = (F.asc_nulls_last("doc_id"), F.substring("text", 1, 64))
    sorted_df = text_df.repartitionByRange(n_shards, *keys).sortWithinPartitions(
        keys[0], "text"
    )
    sorted_df.mapInArrow(write_shard, _SHARDS_SCHEMA).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document in ``path``.

    ``start`` is the document's token offset in the corpus. The token ids, including the
    end-of-document token, are packed as little-endian unsigned 32-bit integers.
    """
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = resolve_file_system(path)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{directory}/{shard['file']}") as file:
                for columns in _documents(ShardReader(file), shard["start"]):
                    yield pa.record_batch(columns, schema)

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    # The unpartitioned window is cheap: it has one row per file, not per document.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    offsets_df = shards.select("file", start.alias("start")).repartition(
        max(1, shards.count())
    )
    return offsets_df.mapInArrow(read_shards, _DOCUMENTS_SCHEMA)


def _encode_words(tokenizer: Tokenizer, words: Texts) -> pa.LargeListArray:
    """Return each word's token ids. One delimited string takes a third less time than a list."""
    text = f" {_WORD_SEPARATOR} ".encode().join([*words, b""]).decode(errors="replace")
    sep, encoding = tokenizer.encode_batch_fast(
        [_WORD_SEPARATOR, text], add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.uint32)
    ends = np.flatnonzero(np.isin(ids, sep.ids))
    if len(sep.ids) == 1 and len(ends) == len(words):
        return to_id_lists(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
    fallback = tokenizer.encode(
        words.decoded(), is_pretokenized=True, add_special_tokens=False
    )
    return to_id_lists(
        fallback.ids, np.searchsorted(fallback.word_ids, np.arange(len(words) + 1))
    )


def _documents(reader: ShardReader, shard_offset: int) -> Iterator[list]:
    """Yield a shard's documents as column batches of bounded size."""
    split_points = np.append(
        np.arange(0, reader.bounds[-1], _IDS_PER_BATCH), reader.bounds[-1]
    )
    for start, end in pairwise(distinct(reader.bounds.searchsorted(split_points))):
        bounds = reader.bounds[start : end + 1]
        packed_ids = binary_array(
            reader.ids(bounds[0], bounds[-1]), 4 * (bounds - bounds[0])
        )
        yield [
            reader.doc_ids[start:end],
            shard_offset + bounds[:-1],
            np.diff(bounds),
            packed_ids,
        ]
