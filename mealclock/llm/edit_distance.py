"""Banded bit-parallel edit distance as a Spark expression (Hyyrö, Nordic J. Computing 2003).

An alignment with at most ``k`` edits stays within the ``2k + 1`` central diagonals of the distance
matrix. Each column of that band is encoded in 64-bit vectors as the signs of its vertical deltas,
so the next column can be computed with a few bitwise operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band plus one carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30

# Number of matrix columns between early-exit checks against the edit threshold.
_COLUMNS_PER_STRIDE = 8


def bounded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in characters, or NULL if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")

    def compute_distance(pair: Column) -> Column:
        texts = _FixedWidthText(pair[0]), _FixedWidthText(pair[1])
        min_length = F.least(*(text.length for text in texts))

        def compute_trimmed_distance(prefix_len: Column) -> Column:
            suffix_len = _common_affix_length(
                _FixedWidthText.last, *texts, min_length - prefix_len
            )
            return _let(
                texts[1].length - suffix_len,
                lambda end: _banded_edit_distance(*texts, prefix_len, end, max_edits),
            )

        # A common prefix or suffix does not affect the distance and is much cheaper to skip.
        distance = _let(
            _common_affix_length(_FixedWidthText.first, *texts, min_length),
            compute_trimmed_distance,
        )
        return F.when(F.abs(texts[0].length - texts[1].length) <= max_edits, distance)

    return _let(F.array(F.encode(a, "UTF-32"), F.encode(b, "UTF-32")), compute_distance)


class _FixedWidthText:
    """UTF-32 text (four bytes per character), which allows constant-time indexing."""

    def __init__(self, data: Column) -> None:
        self._data = data
        self.length = F.shiftright(F.length(data), 2)

    def at(self, index: Column) -> Column:
        return F.substring(self._data, 4 * index + 1, 4)

    def first(self, n: Column) -> Column:
        return F.substring(self._data, 1, 4 * n)

    def last(self, n: Column) -> Column:
        return F.substring(self._data, -4 * n, 4 * n)


def _common_affix_length(
    get_affix: Callable[..., Column],
    a: _FixedWidthText,
    b: _FixedWidthText,
    limit: Column,
) -> Column:
    """Binary search for the common prefix or suffix length, up to ``limit`` characters."""

    def try_extend(length: Column, exponent: Column) -> Column:
        candidate = length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            (candidate <= limit) & (get_affix(a, candidate) == get_affix(b, candidate)),
            candidate,
        ).otherwise(length)

    return F.aggregate(
        F.sequence(F.log2(limit + 1).cast("int"), F.lit(0)), F.lit(0), try_extend
    )


def _banded_edit_distance(
    rows: _FixedWidthText, columns: _FixedWidthText, start: Column, end: Column, k: int
) -> Column:
    """Compute the edit distance of texts that differ only within ``[start, end)`` of ``columns``.

    Bit ``t`` represents the row ``t - k`` below the main diagonal. The state fields ``rises`` and
    ``falls`` mark vertical deltas of +1 and -1 (VP and VN in the paper). ``cost`` tracks the
    diagonal ending in the matrix's last cell. Out-of-range reads above or below the matrix cannot
    affect that cell.
    """
    band_mask = 2 ** (2 * k + 1) - 1
    upper_mask = 2**k - 1
    length_diff = rows.length - columns.length

    def make_state(vp: Column, vn: Column, cost: Column) -> Column:
        deltas = (vp.cast("long").alias("rises"), vn.cast("long").alias("falls"))
        return F.struct(*deltas, cost.alias("cost"))

    def build_match_mask(col_idx: Column) -> Column:
        band_chars = (rows.at(col_idx + (t - k)) for t in range(2 * k + 1))
        bits = ((char == columns.at(col_idx)).cast("long") for char in band_chars)
        return _bitwise_or(*(F.shiftleft(bit, t) for t, bit in enumerate(bits)))

    def advance_column(state: Column, match_mask: Column) -> Column:
        def update_state(d0: Column) -> Column:
            hp = _bitwise_or(state.falls, F.bitwise_not(_bitwise_or(d0, state.rises)))
            d0_shifted = F.shiftright(d0, 1)
            vp = _bitwise_or(
                d0.bitwiseAND(state.rises), F.bitwise_not(_bitwise_or(d0_shifted, hp))
            )
            cost = state.cost + 1 - F.bit_get(d0, k + length_diff)
            return make_state(vp.bitwiseAND(band_mask), d0_shifted.bitwiseAND(hp), cost)

        # As in the paper, D0 marks diagonal deltas of 0 and HP marks horizontal deltas of +1.
        carry_bits = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return _let(
            _bitwise_or(carry_bits, match_mask, state.falls).bitwiseAND(band_mask),
            update_state,
        )

    def advance_stride(state: Column, stride_start: Column) -> Column:
        col_indices = F.sequence(
            stride_start, F.least(stride_start + _COLUMNS_PER_STRIDE, end) - 1
        )
        next_state = F.aggregate(
            F.transform(col_indices, build_match_mask), state, advance_column
        )
        return F.when((state.cost > k) | (stride_start >= end), state).otherwise(
            next_state
        )

    return F.aggregate(
        F.sequence(start, end, F.lit(_COLUMNS_PER_STRIDE)),
        make_state(
            F.lit(band_mask - upper_mask), F.lit(upper_mask), F.abs(length_diff)
        ),
        advance_stride,
        lambda state: F.when(state.cost <= k, state.cost),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _bitwise_or(*masks: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
