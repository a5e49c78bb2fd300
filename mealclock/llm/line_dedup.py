"""Remove exact and near-duplicate lines using only DataFrame operations.

Similar lines are found with a segment join (Li, Deng, Wang and Feng, VLDB 2011). Each line is
indexed by ``max_edits + 1`` segments, so at least one appears unedited, near its original position,
in any similar line. Every line probes the index with its substrings at those positions. Candidate
pairs that pass a sketch filter are verified with banded edit distance. Templated lines, which would
all collide, are first re-segmented on the positions where they differ.

The search shuffles line and segment hashes, and shuffles text only for lines that share a segment.
Lines are identified by a 64-bit hash, so among a trillion lines, one in twenty million collides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.llm.documents import row_key, row_sort_key
from mealclock.llm.edit_distance import bounded_edit_distance
from mealclock.llm.line_crowds import split_skewed_postings
from mealclock.operators.components import connected_components
from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize_compacted, sharing_broadcasts, store_columns

# Increase in segment size, in characters, from one line length class to the next.
_SEGMENT_GROWTH = 4
# Number of 64-bit words in a line's sketch.
_SKETCH_WORDS = 2
# Approximate number of broadcast tables that grow with the corpus and may be held at once.
_MAX_LIVE_BROADCASTS = 16


@dataclass(frozen=True)
class LineDeduplicator:
    """Deduplicates equal lines, and lines of ``min_length`` or more characters within ``max_edits``.

    The other settings do not affect the result. Lines that share a segment with more than
    ``crowd_lines`` others are re-segmented or must pass a second filter. The remaining candidates
    are compared in tiles of about ``tile_lines`` by ``tile_lines``.
    """

    max_edits: int = 3
    min_length: int = 32
    crowd_lines: int = 512
    tile_lines: int = 1024

    def __post_init__(self) -> None:
        if self.min_length < self._class_width:
            raise ValueError(
                f"{self.max_edits} edits need a min_length of {self._class_width}"
            )

    @sharing_broadcasts(_MAX_LIVE_BROADCASTS)
    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the first line in the corpus from each connected cluster of duplicates.

        Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``,
        ``n_removed``, ``n_links`` (links from its lines to non-identical lines) and ``removed``,
        which lists each removed zero-based ``line_no`` with the ``kept_doc_id`` and
        ``kept_line_no`` of its cluster's representative.

        Lines are split on line feeds, and blank lines are always kept. NULL text stays NULL and has
        no lines. The first line is the one with the smallest document ID, with NULL IDs last and
        ties broken by a hash of the text. Rows with the same ID and text count as one document and
        get the same result. Empty input yields empty output. Other columns of ``docs`` are not read.
        """
        keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
        occurrences = self._occurrences(keyed_docs)
        lines = _distinct_lines(occurrences)
        clusters = Lookup(
            _cluster_lines(lines, self._links(keyed_docs, lines)), ["line_id"]
        )
        is_duplicate = F.expr("row_key != first.row_key OR line_no != first.line_no")
        removal = F.expr(
            "struct(line_no, first.doc_id AS kept_doc_id, first.line_no AS kept_line_no)"
        )
        changes = (
            clusters.attach(
                occurrences.select("row_key", "line_no", "line_id"), spread_by="row_key"
            )
            .distinct()
            .groupBy("row_key")
            .agg(
                F.sort_array(F.collect_list(F.when(is_duplicate, removal))).alias(
                    "removed"
                ),
                F.sum("n_links").alias("n_links"),
            )
        )
        kept_line_nos_sql = (
            "array_except(sequence(0, size(lines) - 1), removed.line_no)"
        )
        deduped_text_sql = (
            f"array_join(transform({kept_line_nos_sql}, n -> lines[n]), '\\n')"
        )
        # Most documents change, so `changes` is never small relative to the document table.
        return (
            keyed_docs.join(changes, "row_key", "left")
            .withColumns(
                {"lines": _split("text"), "removed": F.coalesce("removed", F.array())}
            )
            .selectExpr(
                "doc_id",
                f"if(size(removed) > 0, {deduped_text_sql}, text) AS text",
                "coalesce(array_size(lines), 0L) AS n_lines",
                "bigint(size(removed)) AS n_removed",
                "coalesce(n_links, 0) AS n_links",
                "removed",
            )
        )

    @sharing_broadcasts(_MAX_LIVE_BROADCASTS)
    def similar_lines(self, docs: DataFrame) -> DataFrame:
        """Return all pairs of distinct similar lines as ``xxhash64`` values ``a`` and ``b``."""
        keyed_docs = docs.select("doc_id", row_key().alias("row_key"), "text")
        return self._links(keyed_docs, _distinct_lines(self._occurrences(keyed_docs)))

    @property
    def _class_width(self) -> int:
        """Width of a length class. Lines with equal ``length // width`` share a segment size."""
        return _SEGMENT_GROWTH * (self.max_edits + 1)

    def _occurrences(self, keyed_docs: DataFrame) -> DataFrame:
        """Return each line's position, ``line_id`` and ``probes``, with its own segments first."""
        lines = _extract_nonblank_lines(keyed_docs).withColumn(
            "length", F.length("line")
        )
        length_class = F.floor(F.col("length") / self._class_width).cast("int")
        min_class = F.floor(
            (F.col("length") - self.max_edits) / self._class_width
        ).cast("int")
        lower_probes = F.when(
            min_class < length_class, self._probes(min_class)
        ).otherwise(F.array())
        probes = F.when(
            F.col("length") >= self.min_length,
            F.concat(self._probes(length_class), lower_probes),
        )
        return store_columns(
            lines.withColumn("probes", probes).drop("line", "length"), "lines"
        )

    def _probes(self, length_class: Column) -> Column:
        """Build keys for substrings of ``line`` that may be segments of a similar line in this class.

        Segment ``i`` only needs to be probed where at most ``i`` edits precede it and at most
        ``max_edits - i`` follow it. The first half of the segments is therefore anchored to the
        start of the line and the second half to its end, so none shifts beyond the smaller bound.
        """
        size, keys = _SEGMENT_GROWTH * length_class, {}
        for segment in range(self.max_edits + 1):
            n_after = self.max_edits - segment
            max_shift = min(segment, n_after)
            start = (
                segment * size
                if segment <= n_after
                else F.col("length") - (n_after + 1) * size
            )
            for shift in range(-max_shift, max_shift + 1):
                substring = F.substring("line", start + shift + 1, size)
                keys[abs(shift), shift, segment] = F.xxhash64(F.lit(segment), substring)
        return F.array(*(keys[sort_key] for sort_key in sorted(keys)))

    def _links(self, keyed_docs: DataFrame, lines: DataFrame) -> DataFrame:
        candidates = self._shared_postings(lines)
        candidate_ids = Lookup(candidates.select("line_id").distinct(), ["line_id"])
        candidate_lines, _ = candidate_ids.split(_extract_nonblank_lines(keyed_docs))
        deduped = candidate_lines.select("line_id", "line").dropDuplicates(["line_id"])
        texts = materialize_compacted(
            candidate_ids.attach(deduped, "left_semi", spread_by=None)
        )
        candidates = split_skewed_postings(
            candidates, texts, self.max_edits, self.crowd_lines
        )
        return materialize_compacted(self._verified(self._refined(candidates, texts)))

    def _shared_postings(self, lines: DataFrame) -> DataFrame:
        """Return postings whose ``key`` is probed by several lines and indexed by at least one."""
        postings = lines.select("line_id", F.posexplode("probes").alias("probe", "key"))
        postings = postings.withColumn(
            "indexed", F.col("probe") <= self.max_edits
        ).drop("probe")
        key_stats = postings.groupBy("key").agg(
            F.count("*").alias("count"), F.bool_or("indexed").alias("is_indexed")
        )
        shared_keys = Lookup(
            key_stats.where("count > 1 AND is_indexed").drop("is_indexed"), ["key"]
        )
        candidates, _ = shared_keys.split(postings)
        return materialize_compacted(
            shared_keys.attach(
                candidates, "left_semi", spread_by="line_id", counts=shared_keys.table
            )
        )

    def _refined(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each line with its sketch and keys, replacing skewed keys with more selective ones.

        Characters are partitioned into ``2 * max_edits + 1`` alphabets. An edit affects at most two,
        so similar lines have the same projection onto at least one, whatever else they share.
        """
        skewed_keys = (
            candidates.groupBy("key").count().where(F.col("count") > self.crowd_lines)
        )
        posting = F.expr("struct(key, indexed, count IS NOT NULL AS crowded)")
        postings_by_line = (
            Lookup(skewed_keys, ["key"])
            .attach(candidates, "left", spread_by="line_id")
            .groupBy("line_id")
            .agg(F.collect_list(posting).alias("postings"))
        )
        n_alphabets = 2 * self.max_edits + 1
        projections = F.expr(
            "transform(array(transform(split(line, ''), letter -> ascii(letter))), codes -> "
            f"transform(sequence(0, {n_alphabets - 1}), alphabet -> "
            f"xxhash64(alphabet, filter(codes, code -> code % {n_alphabets} = alphabet))))[0]"
        )
        refined_keys_sql = (
            "transform(if(p.crowded, readings, array(0L)), r -> xxhash64(p.key, r))"
        )

        def build_keys_sql(postings_sql: str) -> str:
            return f"array_distinct(flatten(transform({postings_sql}, p -> {refined_keys_sql})))"

        return materialize_compacted(
            texts.join(postings_by_line, "line_id")
            .join(_sketches(texts), "line_id")
            .withColumn(
                "readings",
                F.when(F.array_contains("postings.crowded", True), projections),
            )
            .selectExpr(
                *("line_id", "line", "length", "sketch"),
                f"{build_keys_sql('postings')} AS probe_keys",
                f"{build_keys_sql('filter(postings, p -> p.indexed)')} AS index_keys",
            )
        )

    def _verified(self, lines: DataFrame) -> DataFrame:
        """Return verified links ``(a, b)`` between lines that share a key.

        All other pairs are dropped within the join, with the cheap predicates evaluated first. A
        pair that shares several keys is compared only on the smallest.
        """
        sizes = (
            lines.select(F.explode("probe_keys").alias("key")).groupBy("key").count()
        )
        sizes = sizes.select(
            "key", F.ceil(F.col("count") / self.tile_lines).alias("n_tiles")
        )
        tiled_keys = Lookup(sizes.where("n_tiles > 1"), ["key"])

        def build_join_side(
            keys_col: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            postings = lines.selectExpr("*", f"explode({keys_col}) AS key")
            return tiled_keys.attach(postings, "left", spread_by="line_id").selectExpr(
                *("key", "line_id", "line", "length", "sketch", f"{keys_col} AS keys"),
                f"pmod(line_id, coalesce(n_tiles, 1)) AS {salt_col}",
                f"explode(sequence(0, coalesce(n_tiles, 1) - 1)) AS {replica_col}",
            )

        k = self.max_edits
        length_diff = "(b.length - a.length)"
        hamming_terms = (
            f"bit_count(a.sketch[{n}] ^ b.sketch[{n}])" for n in range(_SKETCH_WORDS)
        )
        should_compare = F.expr(
            f"(a.length, a.line_id) < (b.length, b.line_id) AND {length_diff} <= {k} "
            f"AND {' + '.join(hamming_terms)} <= {4 * k} - {length_diff} "
            "AND a.key = array_min(array_intersect(a.keys, b.keys))"
        )
        distance = F.when(
            should_compare, bounded_edit_distance(F.col("a.line"), F.col("b.line"), k)
        )
        join_condition = F.expr(
            "a.key = b.key AND a.tile_row = b.tile_row AND a.tile_column = b.tile_column"
        )
        index = build_join_side("index_keys", "tile_row", "tile_column").alias("a")
        probes = build_join_side("probe_keys", "tile_column", "tile_row").alias("b")
        matches = index.join(
            probes.hint("merge"), join_condition & distance.isNotNull()
        )
        return matches.selectExpr("a.line_id AS a", "b.line_id AS b")


def _split(text_col: str) -> Column:
    return F.split(text_col, "\n")


def _extract_nonblank_lines(keyed_docs: DataFrame) -> DataFrame:
    """Explode documents into one row per non-blank line."""
    lines = keyed_docs.select(
        "doc_id", "row_key", F.posexplode(_split("text")).alias("line_no", "line")
    )
    has_content = F.col("line").rlike(r"\S")
    return lines.where(has_content).withColumn("line_id", F.xxhash64("line"))


def _distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return the ``probes``, ``first`` occurrence and ``is_repeated`` flag of each ``line_id``."""
    counts = occurrences.groupBy("line_id").count()
    repeated_ids = Lookup(counts.where("count > 1").drop("count"), ["line_id"])
    maybe_repeated, singletons = repeated_ids.split(occurrences)
    sort_key = row_sort_key("line_no")
    deduped = maybe_repeated.groupBy("line_id").agg(
        F.first("probes").alias("probes"),
        F.min(sort_key).alias("first"),
        F.expr("count(*) > 1 AS is_repeated"),
    )
    return materialize_compacted(deduped).union(
        singletons.select("line_id", "probes", sort_key, F.lit(False))
    )


def _sketches(texts: DataFrame) -> DataFrame:
    """Compute each line's ``length`` and a ``sketch`` in which each character bigram flips one bit.

    A substitution changes at most four bits, and an insertion or deletion at most three.
    """
    word_exprs = (
        f"bit_xor(if(shiftrightunsigned(bit, 6) % {_SKETCH_WORDS} = {word}, shiftleft(1L, bit), 0))"
        for word in range(_SKETCH_WORDS)
    )
    return (
        texts.selectExpr(
            "line_id", "length(line) AS length", "encode(line, 'UTF-32') AS wide"
        )
        .selectExpr("*", "explode(sequence(1, length(wide) - 7, 4)) AS place")
        .selectExpr("line_id", "length", "hash(substring(wide, place, 8)) AS bit")
        .groupBy("line_id", "length")
        .agg(F.expr(f"array({', '.join(word_exprs)}) AS sketch"))
    )


def _cluster_lines(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster's ``first`` occurrence per repeated or linked line."""
    endpoints = links.select(F.explode(F.array("a", "b")).alias("node"))
    components = connected_components(links, python_workers=False).join(
        endpoints.groupBy("node").agg(F.count("*").alias("n_links")), "node"
    )
    lines = materialize_compacted(
        Lookup(components.withColumnRenamed("node", "line_id"), ["line_id"])
        .attach(lines, "left", spread_by=None)
        .where("is_repeated OR n_links > 0")
        .selectExpr(
            "line_id", "first", "n_links", "coalesce(component, line_id) AS component"
        )
    )
    representatives = Lookup(
        lines.groupBy("component").agg(F.min("first").alias("first")), ["component"]
    )
    return representatives.attach(lines.drop("first"), spread_by="line_id").drop(
        "component"
    )
