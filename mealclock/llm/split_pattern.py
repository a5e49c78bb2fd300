"""Regex pre-tokenisation that splits text exactly as tiktoken does.

Which code points count as letters or numbers depends on the Unicode version a regex engine was
built with, so tiktoken is probed once for each Unicode class in the pattern. The rare text with a
character that the two engines classify differently is split using explicit code point ranges.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import regex
import tiktoken

_UNICODE_CLASS_PATTERN = r"\\p\{\w+\}"
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class SplitPattern:
    """A split pattern in its original (``given``) and expanded (``spelt_out``) forms.

    ``disputed`` matches characters that the two regex engines classify differently.
    """

    given: str
    spelt_out: str
    disputed: str

    def for_text(self, text: str) -> regex.Pattern:
        """Return the fastest form of the pattern that splits ``text`` correctly."""
        if self.disputed and not text.isascii() and re.search(self.disputed, text):
            return regex.compile(self.spelt_out, regex.V1)
        return self._as_given

    @cached_property
    def _as_given(self) -> regex.Pattern:
        return regex.compile(self.given)


def build_split_pattern(pattern: str) -> SplitPattern:
    """Build a split pattern by comparing both engines on all code points for each Unicode class."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    ranks = {bytes([n]): n for n in range(256)}
    expanded, mismatches = pattern, set()
    for name in set(re.findall(_UNICODE_CLASS_PATTERN, pattern)):
        # Encoding drops unmatched characters, so a round trip yields the members of the class.
        encoding = tiktoken.Encoding(
            name, pat_str=name, mergeable_ranks=ranks, special_tokens={}
        )
        members = set(encoding.decode(encoding.encode_ordinary(all_chars)))
        mismatches |= members ^ set(regex.findall(name, all_chars))
        expanded = expanded.replace(name, _build_character_class(members))
    if not mismatches:
        return SplitPattern(pattern, pattern, "")
    # Checking one wide range first scans typical text much faster than many narrow ranges.
    mismatch_pattern = rf"[\U{ord(min(mismatches)):08x}-\U{sys.maxunicode:08x}](?<={_build_character_class(mismatches)})"
    return SplitPattern(pattern, expanded, mismatch_pattern)


def _build_character_class(characters: Iterable[str]) -> str:
    code_points = np.sort(list(map(ord, characters)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"
