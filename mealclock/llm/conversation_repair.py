"""Repair chat transcripts to an optional system message, then alternating user/assistant turns.

Messages are shuffled once, by conversation, and Spark's sort handles ordering and duplicate
detection. They then stream through a dynamic programming pass (:mod:`mealclock.llm.role_edits`)
that carries its state across batches. No conversation is ever held in memory: a very large one
only spills one byte of backpointers per message to the shared folder.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import StringIO
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealclock.llm.role_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    TRUNCATED,
    EditCosts,
    RoleEditor,
    SpillingStack,
)
from mealclock.llm.texts import WHITESPACE
from mealclock.runtime import scratch_folder

SENTENCE_ENDS = (".", "!", "?")
# Allowed role transitions, as pairs of role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")

# Ids and turns are passed as strings because pandas casts integer columns with NULLs to float.
_EDITS_SCHEMA = (
    "conv_id string, step long, position long, edit string, cost long, role string, "
    "text string, turn string, given_role string, fault string"
)
_REPORT_SCHEMA = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)
_REPORTS_PER_BATCH = 10_000
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class ConversationRepairer:
    """Finds the minimum-cost edits for a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    A message is flagged with the first fault that applies: ``blank`` if it is all whitespace,
    ``duplicate`` if its role and text occurred earlier, ``truncated`` if it lacks sentence-ending
    punctuation. Blank and duplicate messages are always deleted. Roles are compared by initial.
    Ties between equal-cost repairs are broken by the lexicographic order of the edit initials.

    A NULL role or text is treated as empty, and rows with a NULL id form one conversation.
    Messages are ordered by turn (NULLs first), role and text, so a repeated row is flagged as a
    duplicate. Texts are read in full regardless of length. Empty input gives empty output, and
    other columns are ignored. Backpointers spill in pages of ``spill_after`` messages.
    """

    costs: EditCosts = EditCosts()
    spill_after: int = 2**20

    def edits(self, messages: DataFrame) -> DataFrame:
        """Return one row per ``edit`` (initial of Keep, Rerole, Delete or Insert) with its ``cost``.

        ``step`` is the zero-based index of the edit in its conversation. ``position``, ``role``
        and ``text`` describe the repaired message; ``position`` is NULL for deletions. ``turn``,
        ``given_role`` and ``fault`` describe the original message and are NULL for insertions.
        """
        return self._edit_stream(messages).withColumns(
            {
                "conv_id": F.col("conv_id").cast(messages.schema["conv_id"].dataType),
                "turn": F.col("turn").cast("long"),
            }
        )

    def repair(self, messages: DataFrame) -> DataFrame:
        """Return the repaired conversations, with turns renumbered from 0."""
        retained_df = self.edits(messages).where(F.col("edit") != DELETE)
        return retained_df.selectExpr("conv_id", "position AS turn", "role", "text")

    def report(self, messages: DataFrame) -> DataFrame:
        """Summarise each conversation's faults and the repair chosen by :meth:`edits`.

        ``gaps`` counts the turns missing between the first and last, capped at the maximum long.
        ``illegal`` counts invalid role transitions. ``audit`` concatenates the edit initials.
        ``repaired_sha256`` is the hash of the repaired ``role:text`` entries, joined by newlines.
        """

        def summarise_partition(
            batches: Iterable[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            edits = chain.from_iterable(
                batch.itertuples(index=False) for batch in batches
            )
            conversations = groupby(edits, attrgetter("conv_id"))
            reports = (
                (conv_id, *_summarise_edits(group)) for conv_id, group in conversations
            )
            while report_batch := list(islice(reports, _REPORTS_PER_BATCH)):
                yield pd.DataFrame(report_batch, dtype=object)

        report_df = self._edit_stream(messages).mapInPandas(
            summarise_partition, _REPORT_SCHEMA
        )
        conv_id = F.col("conv_id").cast(messages.schema["conv_id"].dataType)
        return report_df.withColumn("conv_id", conv_id)

    def _edit_stream(self, messages: DataFrame) -> DataFrame:
        """Compute the edits, keeping each conversation's rows contiguous and ordered."""
        spill_folder = scratch_folder(messages.sparkSession, "backpointers")

        def compute_edits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            editor = RoleEditor(
                self.costs, SpillingStack(spill_folder, self.spill_after)
            )
            step = n_retained = 0
            for batch in batches:
                rows = []
                for conv_id, visit, role, text, turn, fault in batch.itertuples(
                    False, None
                ):
                    if visit < 0:
                        editor.look_back(role, fault)
                        step = n_retained = 0
                        continue
                    for edit in editor.edit(role, fault):
                        is_retained = edit.initial != DELETE
                        is_insert = edit.initial == INSERT
                        original = (
                            ("", None, None, None)
                            if is_insert
                            else (text, turn, role, fault)
                        )
                        rows.append(
                            (
                                conv_id,
                                step,
                                n_retained if is_retained else None,
                                *edit,
                                *original,
                            )
                        )
                        step = step + 1
                        n_retained = n_retained + is_retained
                if rows:
                    yield pd.DataFrame(rows, dtype=object)

        return _build_backward_forward_passes(_flag_faults(messages)).mapInPandas(
            compute_edits, _EDITS_SCHEMA
        )


def _flag_faults(messages: DataFrame) -> DataFrame:
    """Repartition by conversation and add ``place`` (a one-based row number) and ``fault``."""
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    df = messages.select(
        "conv_id", F.col("turn").cast("long"), *filled_cols
    ).repartition("conv_id")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_first("turn"), "role", "text"
    )
    row_number = F.count("*").over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE.decode())), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.lag("place").over(duplicate_window).isNotNull(), DUPLICATE)
        .when(~last_char.isin(*SENTENCE_ENDS), TRUNCATED)
    )
    return df.withColumn("place", row_number).withColumn("fault", fault)


def _build_backward_forward_passes(messages: DataFrame) -> DataFrame:
    """Emit each conversation twice: reversed without text (negative ``visit``), then in order."""
    return (
        messages.withColumn("visit", F.expr("explode(array(-place, place))"))
        .withColumns(
            {"text": F.expr("if(visit > 0, text, '')"), "turn": F.expr("string(turn)")}
        )
        .sortWithinPartitions("conv_id", "visit")
        .selectExpr(
            "string(conv_id) AS conv_id", "visit", "role", "text", "turn", "fault"
        )
    )


def _summarise_edits(edits: Iterable[Any]) -> tuple:
    """Compute the :meth:`ConversationRepairer.report` fields from a conversation's ordered edits."""
    counts = Counter()
    audit = StringIO()
    digest = hashlib.sha256()
    prev = None
    for edit in edits:
        audit.write(edit.edit)
        counts["cost"] += edit.cost
        if edit.edit != DELETE:
            digest.update(
                b"\n" * (edit.position > 0) + f"{edit.role}:{edit.text}".encode()
            )
        if edit.edit == INSERT:
            continue
        counts[edit.fault] += 1
        if prev:
            counts["illegal"] += (
                prev.given_role[:1] + edit.given_role[:1] not in VALID_ROLE_PAIRS
            )
            if pd.notna(prev.turn):
                counts["gaps"] += max(0, int(edit.turn) - int(prev.turn) - 1)
        prev = edit
    metrics = (
        min(counts[name], _MAX_LONG) for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    return *metrics, audit.getvalue(), digest.hexdigest()
