"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mealclock.llm import queries
from mealclock.llm.edit_distance import bounded_edit_distance
from mealclock.llm.line_dedup import LineDeduplicator
from mealclock.operators.lookup import Lookup
from mealclock.runtime import BROADCAST_BYTES, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
    sample,
)


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random single-character edits to the text."""
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        replacement = rng.choice(["", "a", "b", "é", "🙂"])
        text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
    return text


def brute_force_similar_pairs(
    spark, lines: set[str], deduplicator: LineDeduplicator
) -> list[tuple]:
    long_lines = [(line,) for line in lines if len(line) >= deduplicator.min_length]
    pairs = create_small_dataframe(spark, long_lines, "a string").crossJoin(
        create_small_dataframe(spark, long_lines, "b string")
    )
    return collect_sorted(
        pairs.where(f"a < b AND levenshtein(a, b) <= {deduplicator.max_edits}")
    )


def brute_force_line_dedup(
    spark, rows: list[tuple], deduplicator: LineDeduplicator
) -> list[tuple]:
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line_no, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r\f\v"):
                first_seen.setdefault(line, (len(first_seen), doc_id, line_no))
    edges = brute_force_similar_pairs(spark, set(first_seen), deduplicator)
    canonical = {
        line: min(map(first_seen.get, component))[1:]
        for line, component in brute_force_components(first_seen, edges).items()
    }
    degree = Counter(line for edge in edges for line in edge)

    def deduplicate_document(doc_id: int | None, text: str | None) -> tuple:
        lines = dict(enumerate([] if text is None else text.split("\n")))
        removed = [
            n
            for n, line in lines.items()
            if canonical.get(line, (doc_id, n)) != (doc_id, n)
        ]
        deduped_text = text and "\n".join(
            line for n, line in lines.items() if n not in removed
        )
        n_edges = sum(degree[line] for line in lines.values())
        return (
            doc_id,
            deduped_text,
            len(lines),
            len(removed),
            n_edges,
            [(n, *canonical[lines[n]]) for n in removed],
        )

    return [deduplicate_document(*row) for row in rows]


@pytest.mark.parametrize("max_edits", [0, 1, 3, 7])
def test_bounded_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("ab é", k=rng.randint(0, 90))) for _ in range(1500)]
    pairs = [
        (text, add_typos(rng, text, rng.randint(0, 2 * max_edits + 2)))
        for text in texts
    ]
    df = create_small_dataframe(
        spark, [*pairs, ("", ""), ("", "a"), (None, "a")], "a string, b string"
    )
    actual = bounded_edit_distance(F.col("a"), F.col("b"), max_edits)
    expected = F.when(F.levenshtein("a", "b") <= max_edits, F.levenshtein("a", "b"))
    assert df.where(~actual.eqNullSafe(expected)).collect() == []


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_segment_join_finds_all_similar_pairs(spark, max_edits):
    rng = random.Random(1)
    deduplicator = LineDeduplicator(max_edits, 20, crowd_lines=6, tile_lines=4)
    base_lines = [random_text(n, 30, "abc")[: 18 + n] for n in range(45)]
    lines = {
        add_typos(rng, line, rng.randint(0, max_edits + 1)) for line in base_lines * 12
    }
    actual = deduplicator.similar_lines(documents(spark, enumerate(lines))).collect()
    pairs = create_small_dataframe(
        spark,
        brute_force_similar_pairs(spark, lines, deduplicator),
        "a string, b string",
    )
    expected = pairs.select(F.xxhash64("a"), F.xxhash64("b")).collect()
    assert len(actual) == len(expected) > 100
    assert set(map(frozenset, actual)) == set(map(frozenset, expected))


def make_tracking_lines(n_lines: int, digits: str = "0123456789") -> list[str]:
    """Generate shipping notices that differ only in their tracking number."""
    rng = random.Random(n_lines)
    numbers = ("".join(rng.choices(digits, k=12)) for _ in range(n_lines))
    return [
        f"Your parcel with the tracking number {number} is on its way"
        for number in numbers
    ]


def test_resegmenting_templated_lines_finds_all_similar_pairs(spark):
    rng = random.Random(3)
    deduplicator = LineDeduplicator(crowd_lines=40)
    notices = make_tracking_lines(900, "012é🙂")
    lines = {
        *notices,
        *(add_typos(rng, line, rng.randint(1, 4)) for line in notices[:300]),
    }
    actual = deduplicator.similar_lines(documents(spark, enumerate(lines))).collect()
    pairs = create_small_dataframe(
        spark,
        brute_force_similar_pairs(spark, lines, deduplicator),
        "a string, b string",
    )
    expected = pairs.select(F.xxhash64("a"), F.xxhash64("b")).collect()
    assert len(actual) == len(expected) > 200
    assert set(map(frozenset, actual)) == set(map(frozenset, expected))


@pytest.mark.parametrize("n_lines", [8_000, 32_000])
def test_candidate_pair_count_is_bounded_for_templated_lines(
    spark, monkeypatch, n_lines
):
    def count_candidate_pairs(_, lines):
        def count_postings(keys_column: str):
            postings = lines.select(F.explode(keys_column).alias("key"))
            return postings.groupBy("key").agg(F.count("*").alias(keys_column))

        key_counts = count_postings("index_keys").join(
            count_postings("probe_keys"), "key"
        )
        return key_counts.selectExpr("sum(index_keys * probe_keys)")

    monkeypatch.setattr(LineDeduplicator, "_verified", count_candidate_pairs)
    docs = documents(spark, enumerate(make_tracking_lines(n_lines)))
    (n_pairs,) = LineDeduplicator().similar_lines(docs).first()
    assert n_pairs <= n_lines * LineDeduplicator.crowd_lines


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_keeps_only_first_line_of_each_cluster(request, session, monkeypatch):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    for method_name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), method_name, None)
    monkeypatch.setattr(type(spark.range(0).groupBy()), "applyInArrow", None)
    base_lines = ["", " ", "Menu", "Menus", *(random_text(n, 12) for n in range(6))]
    texts = [
        "\n".join(
            add_typos(rng, rng.choice(base_lines), rng.choice([0, 0, 2, 5]))
            for _ in range(5)
        )
        for _ in range(30)
    ]
    long_line = random_text(0, 600)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *texts, long_line, f"?{long_line}!\n", "Menu\n" * 3000]
        )
    ]
    rows += [(None, "Menu\nonly here"), rows[15]]
    deduplicator = LineDeduplicator(crowd_lines=5, tile_lines=3)
    result = deduplicator.deduplicate(documents(spark, rows)).collect()
    actual = sort_rows((*row[:-1], list(map(tuple, row.removed))) for row in result)
    assert actual == sort_rows(brute_force_line_dedup(spark, rows, deduplicator))


def test_handles_duplicate_doc_ids_and_empty_input(spark):
    docs = documents(spark, [(1, "shared\nfirst"), (1, "shared\nsecond")])
    assert collect_sorted(LineDeduplicator().deduplicate(docs), "n_removed") == [
        (0,),
        (1,),
    ]
    assert LineDeduplicator().deduplicate(docs.limit(0)).count() == 0


def test_removes_duplicate_lines_from_sample(spark, sample_dir):
    original_lines = {
        row["doc_id"]: row["text"].split("\n")
        for row in sample(sample_dir, "documents")
    }
    result = queries.line_dedup(spark, sample_dir).collect()
    line_counts = Counter(
        line for row in result for line in row.text.split("\n") if line.strip()
    )
    assert len(result) == len(original_lines) and set(line_counts.values()) == {1}
    removals = [removal for row in result for removal in row.removed]
    assert removals and all(
        original_lines[doc_id][line_no] in line_counts
        for _, doc_id, line_no in removals
    )


def test_plan_size_estimates_stay_bounded_for_chain_of_similar_lines(spark, capsys):
    chain = ["a" * n + "b" * (120 - n) for n in range(0, 120, 3)]
    result = LineDeduplicator().deduplicate(documents(spark, enumerate(chain)))
    result.explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    assert max(int(exponent or 0) for exponent in exponents) < 2000
    assert result.where("n_removed = 0").count() == 1


def test_each_broadcast_stays_well_below_size_limit(spark, monkeypatch):
    session = spark.newSession()
    original_attach = Lookup.attach
    broadcast_sizes = []
    session.conf.set(BROADCAST_BYTES, "32000")

    def attach_spy(lookup, *args, **kwargs):
        broadcast_sizes.append(lookup.n_bytes * lookup.is_small)
        return original_attach(lookup, *args, **kwargs)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    docs = documents(session, ((n, f"line {n % 300}") for n in range(500)))
    assert LineDeduplicator().deduplicate(docs).where("n_removed = 0").count() == 300
    assert max(broadcast_sizes) <= 2000
