"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re

import pytest

from mealclock.llm.decontamination import Decontaminator
from mealclock.runtime import create_small_dataframe
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    collect_sorted,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    def inspect_document(doc_id: int | None, doc: tuple) -> tuple:
        hit_positions, matched_ids = set(), set()
        for item_id, item in (
            (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
        ):
            size = min(window, len(item))
            ngrams = {
                item[start : start + size] for start in range(len(item) - size + 1)
            }
            for start in range(len(doc)):
                if doc[start : start + size] in ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        return (
            doc_id,
            len(doc),
            len(hit_positions),
            item_ids,
            20 * len(hit_positions) >= max(1, len(doc)),
        )

    return [inspect_document(doc_id, tokenize(text)) for doc_id, text in rows]


@pytest.mark.parametrize(
    ("session", "volume_bytes"), [("spark", 10**6), ("cramped", 500)]
)
def test_finds_all_overlapping_and_short_items(request, session, volume_bytes):
    spark = request.getfixturevalue(session)
    items = [(n, random_text(n, 2 + n, "a")) for n in range(20)]
    items += [
        items[7],
        (7, "two words"),
        (None, "x"),
        (100, items[12][1]),
        (30, None),
        (31, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n + 50, 15 * n, "a") for n in range(25)),
        items[19][1].upper(),
    ]
    rows = [
        *enumerate(texts),
        (None, "x"),
        (5, texts[5]),
        (99, random_text(0, 30_000) + " two, words"),
    ]
    decontaminator = Decontaminator(window=4, volume_bytes=volume_bytes)
    result_df = decontaminator.inspect(documents(spark, rows), benchmark(spark, items))
    assert collect_sorted(result_df, *COLUMNS) == sort_rows(
        brute_force_contamination(rows, items, window=4)
    )


def test_drops_contaminated_rows_and_removes_spans_below_threshold(spark):
    item = [f"w{n}" for n in range(20)]
    passage = "-".join(item[3:16]).upper()
    short_passage = " ".join(item[:12])
    texts = [
        f"Né {'pad ' * 246}{passage}",
        f"Né {'pad ' * 246}({passage}) Über",
        f"{short_passage} gap {short_passage}",
        " ".join(item[12:]),
        None,
    ]
    docs_df = documents(spark, enumerate(texts), 1).selectExpr("*", "-1L AS n_chars")
    clean_df = Decontaminator().remove(docs_df, benchmark(spark, [(1, " ".join(item))]))
    cleaned_text = f"Né {'pad ' * 246}() Über"
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted(clean_df, "doc_id", "text", "n_chars", "found") == [
        (1, cleaned_text, len(cleaned_text), "mine"),
        *((n, texts[n], -1, "mine") for n in (2, 3, 4)),
    ]


def test_inspect_handles_empty_inputs_and_avoids_shuffle(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, 'a b' AS text")
    items_df = benchmark(spark, [(1, "a")])
    unmatched_df = Decontaminator().inspect(docs_df, items_df.limit(0))
    assert collect_sorted(unmatched_df, *COLUMNS) == [(1, 2, 0, [], False)]
    assert Decontaminator().inspect(docs_df.limit(0), items_df).count() == 0
    assert "Exchange" not in physical_plan(Decontaminator().inspect(docs_df, items_df))
