"""Test conversation repair against an exhaustive edit script search. All messages are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from mealclock.llm.conversation_repair import ConversationRepairer
from mealclock.llm.role_edits import EditCosts, SpillingStack
from mealclock.runtime import create_small_dataframe
from tests.compare import physical_plan
from tests.llm.conversations import digest, expected_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    collect_sorted,
    add_conflicting_columns,
)

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def make_messages_df(spark, conversations):
    rows = [
        (conv_id, *message)
        for conv_id, messages in conversations.items()
        for message in messages
    ]
    random.Random(0).shuffle(rows)
    conflicting_columns = dict.fromkeys(("fault", "visit", "cost"), F.lit("mine"))
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
            conflicting_columns
        )
    ).repartition(3)


def expected_reports(conversations):
    return sort_rows(
        (conv_id, *expected_report(messages))
        for conv_id, messages in conversations.items()
    )


@pytest.fixture(scope="module")
def tiny_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_short_conversations_match_reference_min_cost_and_tie_break(spark):
    message_types = [
        *product(("system", "user", "assistant", "tool"), (".", "")),
        ("user", None),
    ]
    patterns = (
        pattern
        for size in range(1, 5)
        for pattern in product(message_types, repeat=size)
    )
    conversations = {
        conv_id: [
            (turn, role, None if suffix is None else f"{turn}{suffix}")
            for turn, (role, suffix) in enumerate(pattern)
        ]
        for conv_id, pattern in enumerate(patterns)
    }
    report_df = ConversationRepairer().report(make_messages_df(spark, conversations))
    assert collect_sorted(report_df) == expected_reports(conversations)


def test_handles_edge_case_rows_across_batches_and_spills(tiny_batches):
    rng = random.Random(1)
    roles = ("user", "assistant") * 3 + ("system", "agent", "User", "", None)
    texts = (
        *EDGE_CASE_TEXTS,
        "Yes.",
        "No! \n",
        "Why?\x0c",
        "Why?\xa0",
        *(f"{n}." for n in range(20)),
    )
    turns = (None, -3, *range(12), 2**60 + 1)
    conversations = {
        conv_id: [
            tuple(map(rng.choice, (turns, roles, texts)))
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in (None, 2**62 + 1, 2**62 + 2, *range(150))
    }
    conversations[-1] = [(0, "user", "Hi.")] * 3 + [
        (1, "assistant", random_text(1, 2000) * 400)
    ]
    report_df = ConversationRepairer(spill_after=2).report(
        make_messages_df(tiny_batches, conversations)
    )
    assert collect_sorted(report_df) == expected_reports(conversations)


def test_edits_record_operation_for_each_message(spark):
    messages = [
        (0, "system", "Be brief."),
        (2, "assistant", "Hi!"),
        (3, "user", " "),
        (5, "user", "A"),
    ]
    messages_df = make_messages_df(spark, {7: [*messages, (6, "user", "B.")]})
    assert collect_sorted(ConversationRepairer().edits(messages_df)) == [
        (7, 0, 0, "K", 0, "system", "Be brief.", 0, "system", None),
        (7, 1, 1, "I", 2, "user", "", None, None, None),
        (7, 2, 2, "K", 0, "assistant", "Hi!", 2, "assistant", None),
        (7, 3, None, "D", 3, "user", " ", 3, "user", "blank"),
        (7, 4, 3, "K", 1, "user", "A", 5, "user", "truncated"),
        (7, 5, 4, "R", 2, "assistant", "B.", 6, "user", None),
    ]
    cheap_delete_repairer = ConversationRepairer(
        EditCosts(rerole=9, delete=1, insert=9)
    )
    assert collect_sorted(
        cheap_delete_repairer.report(messages_df), "cost", "audit"
    ) == [(5, "DDDDD")]


def test_streams_large_conversation_into_well_formed_output(spark):
    rng = random.Random(2)
    roles = rng.choices(("user", "assistant", "system"), k=30_000)
    messages_df = make_messages_df(
        spark, {1: [(n, role, f"{n % 25_000}.") for n, role in enumerate(roles)]}
    )
    spilling_repairer = ConversationRepairer(spill_after=1000)
    report_df = spilling_repairer.report(messages_df)
    repaired = sorted(spilling_repairer.repair(messages_df).collect())
    assert physical_plan(report_df).count("hashpartitioning") == 1
    assert collect_sorted(report_df) == collect_sorted(
        ConversationRepairer().report(messages_df)
    )
    assert re.fullmatch("s?(ua)+", "".join(row.role[0] for row in repaired))
    assert [row.turn for row in repaired] == list(range(len(repaired)))
    assert report_df.first().repaired_sha256 == digest(row[2:] for row in repaired)


def test_backpointer_stack_spills_to_disk_and_cleans_up(tmp_path):
    stack = SpillingStack(str(tmp_path), page_bytes=10)
    for byte in range(95):
        stack.push(byte)
    assert stack.n_spilled == len(list(tmp_path.iterdir())) == 9
    assert [stack.pop() for _ in range(95)] == list(reversed(range(95)))
    assert not stack and not list(tmp_path.iterdir())


def test_handles_string_ids_extreme_turns_and_empty_input(spark):
    rows = [("a", -(2**63), "user", "Hi."), ("a", 2**63 - 1, "assistant", "Hello.")]
    messages_df = create_small_dataframe(
        spark, rows, MESSAGES_SCHEMA.replace("long", "string", 1)
    )
    repairer = ConversationRepairer()
    actual = collect_sorted(repairer.report(messages_df), "conv_id", "gaps", "audit")
    assert actual == [("a", 2**63 - 1, "KK")]
    empty_df = make_messages_df(spark, {})
    assert repairer.report(empty_df).isEmpty() and repairer.repair(empty_df).isEmpty()


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
