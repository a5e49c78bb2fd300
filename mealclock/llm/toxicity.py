"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., KDD 2013).

Training takes two passes over all labelled texts:

1. Count every feature per label across the corpus. The *candidates* are the features whose
   gradient at the base rate exceeds the L1 penalty (Tibshirani et al., JRSS B 2012).
2. Run the online algorithm on bounded-size shards that contain only the candidates, and average
   the weights (Mann et al., NIPS 2009). Each shard is weighted by its count of the feature, so
   shards that lack a rare feature do not dilute it.

A feature has a high value if it is much more frequent in one class than in the other (Wang and
Manning, ACL 2012), so a rare insult is learned before the frequent words that co-occur with it.
The model is small enough to ship in the task closure, so scoring is one scan without a shuffle.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealclock.llm.documents import ID_ONLY, annotate
from mealclock.llm.feature_counts import summarise_counts
from mealclock.llm.texts import (
    WHITESPACE_AND_PUNCTUATION,
    Texts,
    extend_hashes,
    distinct,
    bounds_to_run_ids,
)
from mealclock.runtime import store_columns

_FILTER_BITS = 22
_CANDIDATES_SCHEMA = "feature long, value double, n_texts long, entry_penalty double"

# A text's active feature indices and its label.
Example = tuple[np.ndarray, int]


@dataclass(frozen=True)
class HashedFeatures:
    """Extracts hashed binary features, each counted at most once per text.

    The features are word n-grams up to length ``max_n``, skip-bigrams with gaps of up to
    ``max_skip`` words, and word prefixes of each length in ``stems``, which let the model
    generalise across inflections. ASCII case and punctuation are ignored.
    """

    max_n: int = 2
    max_skip: int = 2
    stems: tuple[int, ...] = (4, 5, 6)

    def among(self, texts: Texts, vocab: np.ndarray) -> list[np.ndarray]:
        """Return the indices of each text's features in ``vocab``, a sorted array of hashes."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[vocab >> (32 - _FILTER_BITS)] = True
        packed_keys = []
        for text_idx, hashes in self.occurrences(texts):
            hits = np.flatnonzero(prefilter[hashes >> (32 - _FILTER_BITS)])
            packed_keys.append(text_idx[hits] << 32 | hashes[hits])
        text_idx, hashes = divmod(distinct(np.concatenate(packed_keys)), 2**32)
        feature_idx = (
            vocab.searchsorted(hashes).clip(max=len(vocab) - 1).astype(np.int32)
        )
        found = vocab[feature_idx] == hashes
        return np.split(
            feature_idx[found], text_idx[found].searchsorted(np.arange(1, len(texts)))
        )

    def once_per_text(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 32-bit hash of every feature, deduplicated per text."""
        packed_keys = [
            text_idx << 32 | hashes for text_idx, hashes in self.occurrences(texts)
        ]
        packed_keys = distinct(np.concatenate(packed_keys))
        return packed_keys >> 32, packed_keys.astype(np.uint32)

    def occurrences(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and hashes of all occurrences, one feature type at a time."""
        words = texts.lower().words(WHITESPACE_AND_PUNCTUATION)
        text_idx = bounds_to_run_ids(words.bounds)
        unigrams = words.hashes()

        def filter_spans(
            offset: int, hashes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            in_same_text = text_idx[offset:] == text_idx[: len(hashes)]
            return text_idx[offset:][in_same_text], (hashes[in_same_text] >> 32).view(
                np.int64
            )

        ngrams = unigrams
        for offset in range(self.max_n):
            ngrams = (
                extend_hashes(ngrams[:-1], unigrams[offset:]) if offset else unigrams
            )
            yield filter_spans(offset, ngrams)
        for offset in range(2, self.max_skip + 2):
            yield filter_spans(
                offset, extend_hashes(unigrams[:-offset] + offset, unigrams[offset:])
            )
        for length in self.stems:
            yield filter_spans(0, extend_hashes(words.hashes(length), length))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model: sorted feature ``hashes``, non-zero ``weights`` and an intercept."""

    features: HashedFeatures
    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, keep: Sequence[str] = ID_ONLY) -> DataFrame:
        """Return the ``keep`` columns and each row's toxicity probability as ``score``.

        The full text is scored, and non-toxic text around an insult does not dilute it. A NULL or
        empty text is scored by the intercept alone. Duplicate rows are kept, empty input gives
        empty output, and a ``keep`` column named ``score`` is overwritten.
        """
        return annotate(
            docs, lambda texts: [self.probabilities(texts)], "score double", keep
        )

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = [
            self.weights[active].sum()
            for active in self.features.among(texts, self.hashes)
        ]
        return _sigmoid(self.intercept + np.array(margins))


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-proximal learner and its hyperparameters.

    A coordinate whose squared gradients sum to ``n`` has the learning rate
    ``alpha / (beta + sqrt(n))``. Its L1 penalty is ``l1 + l1_growth * sqrt(n)``: the second term
    grows as fast as the random walk of a frequent but uninformative feature (Xiao, JMLR 2010).
    Feature values use a pseudocount of ``smoothing`` texts, split according to the class prior.

    Features that occur in fewer than ``min_texts`` texts across the corpus get no weight. If there
    are more than ``max_weights`` candidates, ``l1`` is raised until they fit, with a warning; each
    weight takes 16 bytes. A task counts features in ``shard_bytes`` of text at a time, which does
    not affect the model, and trains on about ``shard_rows`` examples.
    """

    features: HashedFeatures = HashedFeatures()
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.5
    l1_growth: float = 0.5
    l2: float = 0.0
    smoothing: float = 30.0
    epochs: int = 6
    min_texts: int = 3
    shard_bytes: int = 12 * 1024 * 1024
    shard_rows: int = 30_000
    max_weights: int = 200_000

    def feature_values(self, counts: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
        """Return each feature's squared log ratio of toxic to non-toxic document frequency.

        Of the ``n_texts[label]`` texts with a label, ``counts[label, i]`` contain feature ``i``.
        """
        non_toxic, toxic = (
            counts / n_texts.clip(min=1)[:, None] + self.smoothing / n_texts.sum()
        )
        return np.log(toxic / non_toxic) ** 2

    def entry_penalties(self, counts: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
        """Return the ``l1`` below which each feature gets a weight, given base-rate predictions."""
        errors = (n_texts[1] / n_texts.sum() - np.arange(2))[:, None]
        z = (errors * counts).sum(axis=0)
        n = (errors**2 * counts).sum(axis=0)
        return self.feature_values(counts, n_texts) * (
            np.abs(z) - self.l1_growth * np.sqrt(n)
        )

    def learn(self, examples: Sequence[Example], values: np.ndarray) -> np.ndarray:
        """Run FTRL and return each feature's value times its weight, followed by the intercept."""
        n_features = len(values)
        values = np.append(values, 1.0)
        z = np.zeros(n_features + 1)
        n = np.zeros(n_features + 1)
        examples = [
            (np.append(active, np.int32(n_features)), label)
            for active, label in examples
        ]
        for active, label in examples * self.epochs:
            sqrt_n = np.sqrt(n[active])
            active_values = values[active]
            weights = self._weights(z[active], sqrt_n)
            gradient = (
                _sigmoid((weights * active_values).sum()) - label
            ) * active_values
            n[active] += gradient**2
            z[active] += gradient - weights * (np.sqrt(n[active]) - sqrt_n) / self.alpha
        return values * self._weights(z, np.sqrt(n))

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the closed-form minimiser. The intercept (last coordinate) has no L1 penalty."""
        penalty = self.l1 + self.l1_growth * sqrt_n
        penalty[-1] = 0
        return (z.clip(-penalty, penalty) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


def train(
    examples: DataFrame, label: str = "toxic", learner: Ftrl = Ftrl()
) -> ToxicityModel:
    """Train on the ``text`` of all rows with a non-NULL ``label``. Labels above 0 are toxic.

    Rows are deduplicated by text and label, so a text with both labels counts once for each.
    Sharding and ordering depend only on the data, so the model is independent of the cluster.
    With no examples, every text scores 0.5.
    """
    is_toxic = (F.col(label).cast("double") > 0).cast("int")
    train_df = store_columns(
        examples.select(
            F.coalesce("text", F.lit("")).alias("text"), is_toxic.alias("label")
        )
        .where("label IS NOT NULL")
        .distinct()
        .withColumn("place", F.xxhash64("text", "label")),
        "toxicity-examples",
    )
    n_texts = np.array(
        train_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    if not n_texts.any():
        return ToxicityModel(learner.features, np.zeros(0, np.int64), np.zeros(0), 0.0)
    candidates, learner = _apply_weight_limit(
        _select_candidate_features(train_df, learner, n_texts), learner
    )
    n_shards = math.ceil(n_texts.sum() / learner.shard_rows)
    return _fit_weights(train_df, learner, candidates.sort_by("feature"), n_shards)


def _select_candidate_features(
    train_df: DataFrame, learner: Ftrl, n_texts: np.ndarray
) -> DataFrame:
    """Select the features whose corpus-wide counts pass the frequency and L1 thresholds."""

    def screen(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        is_frequent = counts.sum(axis=0) >= learner.min_texts
        hashes = hashes[is_frequent]
        counts = counts[:, is_frequent]
        penalties = learner.entry_penalties(counts, n_texts)
        columns = (
            hashes,
            learner.feature_values(counts, n_texts),
            counts.sum(axis=0),
            penalties,
        )
        return [column[penalties > learner.l1] for column in columns]

    extractor = learner.features.once_per_text
    return summarise_counts(
        train_df, extractor, screen, _CANDIDATES_SCHEMA, learner.shard_bytes
    )


def _apply_weight_limit(candidates: DataFrame, learner: Ftrl) -> tuple[pa.Table, Ftrl]:
    """Return the candidates and learner, raising ``l1`` only as needed to meet ``max_weights``."""
    top_k = (
        candidates.orderBy(F.desc("entry_penalty"))
        .limit(learner.max_weights + 1)
        .toArrow()
    )
    if top_k.num_rows <= learner.max_weights:
        return top_k, learner
    penalties = top_k["entry_penalty"].to_numpy()
    l1 = float(penalties.min())
    warnings.warn(
        f"Raised l1 from {learner.l1:g} to {l1:g} to fit max_weights={learner.max_weights}",
        stacklevel=3,
    )
    return top_k.filter(penalties > l1), replace(learner, l1=l1)


def _fit_weights(
    train_df: DataFrame, learner: Ftrl, candidates: pa.Table, n_shards: int
) -> ToxicityModel:
    hashes = candidates["feature"].to_numpy()
    values = candidates["value"].to_numpy()
    doc_freq = candidates["n_texts"].to_numpy()

    def index_features(texts: Texts) -> list[list[np.ndarray]]:
        return [learner.features.among(texts, hashes)]

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        indices = shard["active"].to_numpy()
        weights = learner.learn(
            list(zip(indices, shard["label"].to_pylist(), strict=True)), values
        )
        shard_doc_freq = np.bincount(np.concatenate(indices), minlength=len(hashes))
        weights *= np.append(shard_doc_freq / doc_freq, 1 / n_shards)
        return pa.table(
            {"position": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    avg_weights = (
        annotate(train_df, index_features, "active array<int>", ["place", "label"])
        .withColumn("shard", F.pmod("place", F.lit(n_shards)).cast("int"))
        # Hash partitioning would assign several shards to some tasks.
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "position long, weight double")
        .groupBy("position")
        .agg(F.round(F.sum("weight"), 9).alias("weight"))
        .toArrow()
        .sort_by("position")
    )
    feature_idx = avg_weights["position"].to_numpy()
    weights = avg_weights["weight"].to_numpy()
    # The intercept is the coordinate after the last candidate.
    n = feature_idx.searchsorted(len(hashes))
    intercept = float(weights[n:].sum())
    return ToxicityModel(
        learner.features, hashes[feature_idx[:n]], weights[:n], intercept
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
