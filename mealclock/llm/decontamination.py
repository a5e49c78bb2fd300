"""Detect and remove benchmark overlap in training documents.

A generalised suffix automaton built from the benchmark items' words scans each document once and
reports the length of the match ending at each word. The automaton is serialised with the tasks, so
documents are not shuffled. A benchmark too large for one automaton is sharded, one scan per shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.llm.automata import UNKNOWN_WORD, SuffixAutomaton
from mealclock.llm.documents import ID_ONLY, annotate, named, row_key
from mealclock.llm.texts import (
    WHITESPACE_AND_PUNCTUATION,
    Texts,
    Words,
    distinct,
    bounds_to_run_ids,
)
from mealclock.operators.lookup import Lookup
from mealclock.runtime import store_columns, unique_column_name

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OVERLAP_RESULT_TYPE = f"struct<n_words: long, spans: {_SPANS_TYPE}, item_ids: array<string>, cut_text: string>"


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark contamination by word n-gram overlap.

    Texts are split on ASCII whitespace and punctuation, and only A-Z is lowercased. An n-gram is
    any ``window`` consecutive words of an item, or the whole item if it is shorter. Document words
    covered by a matching n-gram are *hits*, and a document is *contaminated* if the fraction of
    hits is at least ``max_coverage``. Each benchmark shard holds about ``volume_bytes`` of items,
    and its automaton can be up to 10x that size.
    """

    window: int = 13
    max_coverage: float = 0.05
    volume_bytes: int = 4 * 1024 * 1024

    def inspect(
        self, docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ID_ONLY
    ) -> DataFrame:
        """Check each full text for overlap with ``benchmark`` (``item_id``, ``text``).

        Returns the ``keep`` columns, ``n_words``, ``n_hit``, ``contaminated``, ``spans`` (matched
        word ranges, zero-based and end-exclusive), ``item_ids`` (matched items, as sorted strings)
        and ``cut_text`` (the text with the spans removed, or NULL if there are none).

        NULL or empty texts and items have no words. Items with a NULL id match but are not listed,
        duplicate items are listed once, and all items sharing a matched n-gram are listed.
        Duplicate rows are each checked. Empty ``docs`` gives empty output, and an empty benchmark
        gives no hits. Output columns replace ``keep`` columns of the same name.
        """
        overlap_col = unique_column_name(docs, "found")
        n_hit, contaminated = self._verdict_sql(overlap_col)
        output_exprs = {
            "n_words": f"{overlap_col}.n_words",
            "n_hit": n_hit,
            "contaminated": contaminated,
            **{
                name: f"{overlap_col}.{name}"
                for name in ("spans", "item_ids", "cut_text")
            },
        }
        keep_cols = [name for name in keep if name.lower() not in output_exprs]
        return self._search(docs, benchmark, keep_cols, overlap_col).select(
            *map(named, keep_cols),
            *(F.expr(sql).alias(name) for name, sql in output_exprs.items()),
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated rows and remove matched spans from the remaining texts.

        If present, ``n_chars`` is recomputed for modified texts. Other columns are unchanged.
        See :meth:`inspect` for edge cases.
        """
        overlap_col = unique_column_name(docs, "found")
        _, contaminated = self._verdict_sql(overlap_col)
        clean_df = self._search(docs, benchmark, docs.columns, overlap_col).where(
            f"NOT ({contaminated})"
        )
        cleaned_cols = {
            "text": F.col(f"{overlap_col}.cut_text"),
            "n_chars": F.length(f"{overlap_col}.cut_text"),
        }
        updates = {
            name: F.coalesce(cleaned_cols[name], name)
            for name in cleaned_cols
            if name in docs.columns
        }
        return clean_df.withColumns(updates).drop(overlap_col)

    def _verdict_sql(self, overlap_col: str) -> tuple[str, str]:
        """Build SQL expressions for the matched word count and the contamination predicate."""
        n_hit = f"aggregate({overlap_col}.spans, 0L, (total, span) -> total + span.end - span.start)"
        threshold = Fraction(str(self.max_coverage))
        scaled_min_hits = f"greatest(1, {threshold.numerator} * {overlap_col}.n_words)"
        return n_hit, f"{threshold.denominator} * {n_hit} >= {scaled_min_hits}"

    def _search(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        keep: Sequence[str],
        overlap_col: str,
    ) -> DataFrame:
        """Return the ``keep`` columns, plus the combined hits of all shards in ``overlap_col``."""
        items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
        n_bytes = items.selectExpr(
            "sum(octet_length(concat_ws(' ', item_id, text)))"
        ).first()[0]
        n_shards = math.ceil((n_bytes or 1) / self.volume_bytes)

        def scan_shard(
            df: DataFrame, shard_id: int, keep_cols: Sequence[str], *inputs: str
        ) -> DataFrame:
            shard_df = items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
            )
            index = _BenchmarkIndex.of(shard_df.toArrow(), self.window)
            return annotate(
                df,
                index.findings,
                f"{overlap_col} {_OVERLAP_RESULT_TYPE}",
                keep_cols,
                inputs=inputs,
            )

        if n_shards == 1:
            return scan_shard(docs, 0, keep)
        key_col = unique_column_name(docs, "row_key")
        prior_hits_col = unique_column_name(docs, "earlier")
        keyed_df = docs.withColumn(key_col, row_key())

        def materialise_hits(shard_id: int) -> DataFrame:
            hits_df = scan_shard(keyed_df, shard_id, [key_col]).where(
                f"size({overlap_col}.spans) > 0"
            )
            hits_struct = F.struct(
                f"{overlap_col}.spans", f"{overlap_col}.item_ids"
            ).alias("hits")
            return store_columns(hits_df.select(key_col, hits_struct), "benchmark-hits")

        hits_df = reduce(DataFrame.union, map(materialise_hits, range(1, n_shards)))
        hits_lookup = Lookup(
            hits_df.groupBy(key_col).agg(F.collect_set("hits").alias(prior_hits_col)),
            [key_col],
        )
        return scan_shard(
            hits_lookup.attach(keyed_df, "left", spread_by=None),
            0,
            keep,
            prior_hits_col,
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A suffix automaton index over one benchmark shard.

    An n-gram is identified by its length and automaton state. ``windows[length]`` holds two
    parallel arrays: the states in ascending order, and the indices of the items containing them.
    """

    vocabulary: pa.Array
    automaton: SuffixAutomaton
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkIndex:
        words = _tokenise(Texts.of(items["text"]))
        encoded_words = words.to_arrow().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        automaton = SuffixAutomaton.of(
            item.tolist() for item in np.split(word_ids, words.bounds)
        )
        states, lengths = _match_texts(automaton, word_ids, words.bounds, window)
        item_indices = bounds_to_run_ids(words.bounds)
        ngram_lengths = np.diff(words.bounds).clip(max=window)[item_indices]
        windows = {}
        for length in distinct(ngram_lengths).tolist():
            ends = np.flatnonzero((ngram_lengths == length) & (lengths == length))
            windows[length] = divmod(
                distinct(np.int64(states[ends]) << 32 | item_indices[ends]), 2**32
            )
        return cls(
            encoded_words.dictionary, automaton, windows, items["item_id"].to_pylist()
        )

    def findings(
        self, texts: Texts, prior_hits: pa.Array | None = None
    ) -> list[list[dict]]:
        """Return each text's overlap with this shard, merged with other shards' ``prior_hits``."""
        words = _tokenise(texts)
        starts, ends, items_by_text = self._occurrences(words)
        coverage = np.cumsum(np.bincount(starts, minlength=len(words.starts) + 1))
        coverage = coverage > np.cumsum(np.bincount(ends, minlength=len(coverage)))
        for text_idx, shard_hits in enumerate(
            prior_hits.to_pylist() if prior_hits is not None else ()
        ):
            for hits in shard_hits or ():
                items_by_text.setdefault(text_idx, set()).update(hits["item_ids"])
                for span in hits["spans"]:
                    coverage[words.bounds[text_idx] :][
                        span["start"] : span["end"]
                    ] = True

        word_counts = np.diff(words.bounds).tolist()
        results = [
            {"n_words": n_words, "spans": [], "item_ids": []} for n_words in word_counts
        ]
        for text_idx, item_ids in items_by_text.items():
            word_offset = words.bounds[text_idx]
            edges = np.flatnonzero(
                np.diff(
                    coverage[word_offset:][: word_counts[text_idx]],
                    prepend=False,
                    append=False,
                )
            )
            starts, ends = edges[::2], edges[1::2]
            keep_starts = [texts.offsets[text_idx], *words.ends[word_offset + ends - 1]]
            keep_ends = [
                *words.starts[word_offset + starts],
                texts.offsets[text_idx + 1],
            ]
            clean_bytes = b"".join(
                texts.data[part] for part in map(slice, keep_starts, keep_ends)
            )
            results[text_idx] |= {
                "spans": list(zip(starts.tolist(), ends.tolist(), strict=True)),
                "item_ids": sorted(item_ids - {None}),
                "cut_text": clean_bytes.decode(errors="replace"),
            }
        return [results]

    def _occurrences(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set]]:
        """Return the start and end word offsets of n-gram matches, and the item ids per text."""
        word_ids = (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(UNKNOWN_WORD)
            .to_numpy()
        )
        max_length = max(self.windows, default=1)
        states, lengths = _match_texts(
            self.automaton, word_ids, words.bounds, max_length
        )
        starts = [np.zeros(0, int)]
        ends = [np.zeros(0, int)]
        items_by_text = {}
        for length, (ngram_states, item_indices) in self.windows.items():
            last_word_idx = np.flatnonzero(lengths >= length)
            state = np.int64(self.automaton.shortened(states[last_word_idx], length))
            is_match = ngram_states.searchsorted(state) < ngram_states.searchsorted(
                state, "right"
            )
            last_word_idx = last_word_idx[is_match]
            state = state[is_match]
            starts.append(last_word_idx + 1 - length)
            ends.append(last_word_idx + 1)
            text_indices = words.bounds.searchsorted(last_word_idx, "right") - 1
            text_indices, state = divmod(distinct(text_indices << 32 | state), 2**32)
            item_slices = map(
                slice,
                ngram_states.searchsorted(state),
                ngram_states.searchsorted(state, "right"),
            )
            for text_idx, item_slice in zip(
                text_indices.tolist(), item_slices, strict=True
            ):
                ids = (
                    self.item_ids[item_idx]
                    for item_idx in item_indices[item_slice].tolist()
                )
                items_by_text.setdefault(text_idx, set()).update(ids)
        return np.concatenate(starts), np.concatenate(ends), items_by_text


def _tokenise(texts: Texts) -> Words:
    return texts.lower().words(WHITESPACE_AND_PUNCTUATION)


def _match_texts(
    automaton: SuffixAutomaton,
    word_ids: np.ndarray,
    bounds: np.ndarray,
    max_length: int,
) -> list[np.ndarray]:
    """Run :meth:`SuffixAutomaton.match` on concatenated texts without crossing text boundaries."""
    matches = automaton.match(np.insert(word_ids, bounds, UNKNOWN_WORD), max_length)
    return [np.delete(values, bounds + np.arange(len(bounds))) for values in matches]
