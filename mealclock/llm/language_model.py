"""Text scoring with an n-gram language model of the corpus, built as a weighted backoff automaton.

The model is unpruned, so it is as large as the corpus and does not fit on a single machine.
Instead, each block of documents receives only the states and arcs that it can reach:

1. Each block sends its distinct n-grams and their training counts to the *owner* (reducer) of each
   hash. An n-gram is sent once per block, regardless of its frequency.
2. Owners sum the counts and reply to each block with the totals, in request order. For a large
   corpus, requests and replies are routed through relays (:mod:`mealclock.llm.count_exchange`).
3. Each block builds its part of the automaton from the totals and scores its texts left to right.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.llm.automata import ROOT, BackoffAutomaton, encode_arc_keys
from mealclock.llm.count_exchange import (
    REQUEST_SCHEMA,
    CountExchange,
    decode_reply_totals,
)
from mealclock.llm.documents import annotate, arrow_schema, slice_batches
from mealclock.llm.texts import Texts, extend_hashes, distinct

# Hash of the end-of-text token, which is also the context of the next text's first word.
_END_TOKEN = 0
# Higher-order n-grams use 56-bit hashes. A rare collision only shifts a probability slightly.
_NGRAM_MASK = np.uint64(2**64 - 2**8)
# Per-row overhead used to size blocks, so that blocks of very short texts also stay small.
_ROW_BYTES = 32
# A task flushes its buffer of distinct words when it reaches this size.
_WORDS_PER_FLUSH = 4_000_000

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


class _CorpusStats(NamedTuple):
    """Total corpus size, plus the token count and vocabulary size of the training texts."""

    n_bytes: int
    n_tokens: int
    n_types: int


class _NGrams(NamedTuple):
    """A block's sorted n-grams of one order. ``hashes[numbers[i]]`` ends at token ``places[i]``."""

    hashes: np.ndarray
    places: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class NGramModel:
    """A language model over n-grams up to length ``order``, with two-stage smoothing.

    Unigrams use add-one smoothing. Given a non-empty context ``h``, a token has probability
    ``(1 - reserve) * count(h, token) / (count(h) + prior)``, and the failure arc passes the
    remaining mass to the next shorter context (Zhai and Lafferty, SIGIR 2002). A block holds about
    ``block_bytes`` of text, and a task needs roughly 20 times that in memory. It sends the n-grams
    of each order to at most ``fan_out`` destinations. Neither setting affects the scores.
    """

    order: int = 3
    prior: float = 10.0
    reserve: float = 0.5
    block_bytes: int = 8 * 1024 * 1024
    fan_out: int = 4096

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0 or not 0 <= self.reserve < 1:
            raise ValueError(
                "order and prior must be positive, and reserve from 0 to below 1"
            )
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    def score(self, docs: DataFrame, trains: Column) -> DataFrame:
        """Train on the rows where ``trains`` is true, then score the full text of every row.

        Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
        Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, and the text's log10 probability under the unigram model (``base_score``)
        and the full model (``score``).

        A NULL or empty text has only the end token. Duplicate rows are each counted and scored.
        Without training rows every score is 0, and empty input produces empty output. Other
        columns of ``docs`` are not read.
        """
        rows = docs.select(
            "doc_id", F.coalesce(trains, F.lit(False)).alias("trains"), "text"
        )
        stats = _compute_corpus_stats(rows)
        n_blocks = max(1, math.ceil(stats.n_bytes / self.block_bytes))
        keyed = rows.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
        )
        # Both uses of blocks below share this shuffle.
        blocks = annotate(
            keyed, _compress, "packed binary", ["block", "doc_id", "trains"]
        )
        blocks = blocks.repartition(n_blocks, "block")
        exchange = CountExchange.among(n_blocks, self.fan_out)
        requests = blocks.groupBy("block").applyInArrow(
            lambda block: self._requests(block, exchange), REQUEST_SCHEMA
        )
        return (
            blocks.groupBy("block")
            .cogroup(exchange.replies(requests).groupBy("sender"))
            .applyInArrow(
                lambda block, replies: self._score_block(block, replies, stats),
                f"{rows.drop('text').schema.toDDL()}, {_SCORES_SCHEMA}",
            )
        )

    def _requests(self, block: pa.Table, exchange: CountExchange) -> pa.Table:
        """Build requests holding the block's n-grams of each order and their training counts."""
        tokens, bounds = _hash_tokens(block)
        is_training = np.repeat(block["trains"].to_numpy(), np.diff(bounds))
        sender, messages = block["block"][0].as_py(), []
        for n, (hashes, positions, indices) in enumerate(
            self._ngrams(tokens, bounds), start=1
        ):
            counts = np.bincount(indices[is_training[positions]], minlength=len(hashes))
            messages += exchange.requests(n, sender, hashes, counts)
        return pa.Table.from_pylist(messages)

    def _score_block(
        self, block: pa.Table, replies: pa.Table, stats: _CorpusStats
    ) -> pa.Table:
        tokens, bounds = _hash_tokens(block)
        orders = range(1, self.order + 1)
        counts = [
            decode_reply_totals(replies.filter(pc.equal(replies["kind"], n)))
            for n in orders
        ]
        unigram_probs = (counts[0] + 1) / (stats.n_tokens + stats.n_types + 1)
        words, automaton = self._automaton(
            self._ngrams(tokens, bounds), counts, unigram_probs
        )
        log_probs = automaton.traverse(words, self.order - 1, end=words[-1])
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "trains": block["trains"],
                "n_tokens": np.diff(bounds),
                "n_known": np.add.reduceat(
                    (counts[0] > 0)[words], bounds[:-1], dtype=np.int64
                ),
                "train_tokens": np.full(block.num_rows, stats.n_tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[words], bounds[:-1]
                ),
                "score": np.add.reduceat(log_probs, bounds[:-1]),
            }
        )

    def _ngrams(self, tokens: np.ndarray, bounds: np.ndarray) -> Iterator[_NGrams]:
        """Yield the n-grams of each order. None starts before the previous text's end token."""
        pos_in_text = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
        rolling_hashes = tokens
        for n in range(1, self.order + 1):
            if n > 1:
                rolling_hashes = (
                    extend_hashes(np.roll(rolling_hashes, 1), tokens) & _NGRAM_MASK
                )
            positions = np.flatnonzero(pos_in_text >= n - 2).astype(np.int32)
            hashes, indices = np.unique(rolling_hashes[positions], return_inverse=True)
            yield _NGrams(hashes, positions, indices.astype(np.int32))

    def _automaton(
        self,
        levels: Iterator[_NGrams],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
    ) -> tuple[np.ndarray, BackoffAutomaton]:
        """Return the block's tokens as word ids, and the backoff automaton for its n-grams.

        N-gram ids start at 1 and run across all orders. Each n-gram seen in training is an arc
        from its context's state to its own state or, at the highest order, to its suffix's state.
        """
        count = np.concatenate([[0], *counts], dtype=np.float64)
        n_states = len(count) - len(counts[-1])
        backoff = 1 - (1 - self.reserve) * count[:n_states] / (
            count[:n_states] + self.prior
        )
        probs = np.ones(len(count))
        context, suffix, word = np.full((3, len(count)), ROOT, np.int32)

        words = next(levels).numbers
        next_id = len(unigram_probs) + 1
        ngram_by_pos = words + 1
        word[ngram_by_pos], probs[1:next_id] = words, unigram_probs
        for hashes, positions, indices in levels:
            ngram = next_id + indices
            level = slice(next_id, next_id + len(hashes))
            context[ngram], suffix[ngram] = (
                ngram_by_pos[positions - 1],
                ngram_by_pos[positions],
            )
            word[ngram], ngram_by_pos[positions] = words[positions], ngram
            probs[level] = (
                (1 - self.reserve) * count[level] / (count[context[level]] + self.prior)
            )
            probs[level] += backoff[context[level]] * probs[suffix[level]]
            next_id = level.stop

        arcs = np.flatnonzero((count > 0) | (context == ROOT))[1:].astype(np.int32)
        arcs = arcs[encode_arc_keys(context[arcs], word[arcs]).argsort()]
        targets = np.where(arcs < n_states, arcs, suffix[arcs])
        targets[word[arcs] == words[-1]] = words[-1] + 1 if self.order > 1 else ROOT
        return words, BackoffAutomaton(
            encode_arc_keys(context[arcs], word[arcs]),
            targets,
            np.log10(probs[arcs]),
            suffix[:n_states],
            np.log10(backoff),
        )


def _compute_corpus_stats(rows: DataFrame) -> _CorpusStats:
    """Compute corpus statistics in one scan, from per-task sums and distinct training words."""
    output_ddl = "n_bytes long, n_tokens long, words array<long>"
    schema = arrow_schema(output_ddl)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_bytes = 0
        n_tokens = 0
        vocab = np.zeros(0, np.int64)
        for batch in slice_batches(batches):
            words = Texts.of(batch["text"].filter(batch["trains"])).lower().words()
            n_bytes += len(Texts.of(batch["text"]).data) + _ROW_BYTES * batch.num_rows
            n_tokens += len(words.starts) + len(words.bounds) - 1
            vocab = distinct(np.concatenate([vocab, words.hashes().view(np.int64)]))
            if len(vocab) >= _WORDS_PER_FLUSH:
                yield pa.record_batch([[0], [0], [vocab]], schema)
                vocab = vocab[:0]
        yield pa.record_batch([[n_bytes], [n_tokens], [vocab]], schema)

    # Exploding repeats each row's sums, so count them only at its first word.
    sums = (
        f"sum(if(place > 0, 0, {name})) AS {name}" for name in ("n_bytes", "n_tokens")
    )
    n_bytes, n_tokens, n_words = (
        rows.drop("doc_id")
        .mapInArrow(summarise_partition, output_ddl)
        .selectExpr("n_bytes", "n_tokens", "posexplode_outer(words) AS (place, word)")
        .groupBy("word")
        .agg(*map(F.expr, sums))
        .selectExpr("sum(n_bytes)", "sum(n_tokens)", "count(word)")
        .first()
    )
    return _CorpusStats(n_bytes or 0, n_tokens or 0, n_words + bool(n_tokens))


def _compress(texts: Texts) -> list[list[bytes]]:
    compressor = zstandard.ZstdCompressor()
    return [[compressor.compress(text) for text in texts.lower()]]


def _hash_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token hashes and the offsets that delimit each text."""
    decompressor = zstandard.ZstdDecompressor()
    words = Texts.of(
        list(map(decompressor.decompress, block["packed"].to_pylist()))
    ).words()
    tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))
