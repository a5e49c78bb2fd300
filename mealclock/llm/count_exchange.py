"""Aggregate hash counts across blocks and send each block the global totals for its hashes.

Each hash is assigned to an owner. A direct all-to-all exchange would produce tiny messages, their
number quadratic in the corpus size. Instead, hashes are routed as in a butterfly network: each hop
resolves one digit of the owner id, and relays merge incoming requests before forwarding them.
Totals return along the same route. No block, relay or owner has more than ``fan_out`` peers per hop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mealclock.llm.planes import pack, unpack
from mealclock.llm.texts import sizes_to_bounds

# Hashes are counted separately per ``kind``. A reply has the same routing key as its request.
REQUEST_SCHEMA = "kind long, receiver long, sender long, gaps binary, counts binary"
_REPLY_SCHEMA = "kind long, receiver long, sender long, counts binary"


@dataclass(frozen=True)
class CountExchange:
    """A routing plan to ``n_owners`` owners, with ``n_hops`` remaining hops of fan-out ``radix``."""

    n_owners: int
    radix: int
    n_hops: int

    @classmethod
    def among(cls, n_blocks: int, fan_out: int) -> CountExchange:
        """Plan the fewest hops that provide an owner per block. ``fan_out`` must be at least 2."""
        n_hops = next(n for n in count(1) if fan_out**n >= n_blocks)
        radix = next(n for n in count(1) if n**n_hops >= n_blocks)
        return cls(radix**n_hops, radix, n_hops)

    def requests(
        self, kind: int, sender: int, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[dict]:
        """Split sorted ``hashes`` into one request per receiver, delta-encoded and with counts."""
        # The receiver id takes the digits resolved so far from the owner, the rest from the sender.
        stride = self.radix ** (self.n_hops - 1)
        owners = (hashes >> 32) * self.n_owners >> 32
        prefixes, starts = np.unique(owners // stride, return_index=True)
        for prefix, bucket in zip(
            prefixes.tolist(), map(slice, starts, [*starts[1:], None])
        ):
            deltas = np.diff(hashes[bucket], prepend=np.uint64(0))
            routing_key = {
                "kind": kind,
                "receiver": prefix * stride + sender % stride,
                "sender": sender,
            }
            yield routing_key | {"gaps": pack(deltas), "counts": pack(counts[bucket])}

    def replies(self, requests: DataFrame) -> DataFrame:
        """Return one reply per request, with the ``counts`` of its hashes summed over all blocks."""
        grouped_requests = requests.groupBy("kind", "receiver")
        if self.n_hops == 1:
            return grouped_requests.applyInArrow(_aggregate_requests, _REPLY_SCHEMA)
        next_hop = replace(self, n_hops=self.n_hops - 1)

        def forward_requests(messages: pa.Table) -> pa.Table:
            batch = _RequestBatch(messages)
            kind = messages["kind"][0].as_py()
            relay = messages["receiver"][0].as_py()
            return pa.Table.from_pylist(
                [*next_hop.requests(kind, relay, batch.hashes, batch.sums())]
            )

        grouped_replies = next_hop.replies(
            grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA)
        ).groupBy("kind", "sender")
        return grouped_requests.cogroup(grouped_replies).applyInArrow(
            _route_replies, _REPLY_SCHEMA
        )


def decode_reply_totals(replies: pa.Table) -> np.ndarray:
    """Decode the totals from all replies for one kind and sender, in the sender's hash order."""
    return _decode_counts(replies.sort_by("receiver"))


class _RequestBatch:
    """The requests sent to one receiver, with their distinct ``hashes`` in ascending order."""

    def __init__(self, requests: pa.Table) -> None:
        request_hashes = [
            unpack(deltas).cumsum() for deltas in requests["gaps"].to_pylist()
        ]
        self.hashes, self._numbers = np.unique(
            np.concatenate(request_hashes), return_inverse=True
        )
        self._requests = requests
        self._bounds = sizes_to_bounds([len(hashes) for hashes in request_hashes])

    def sums(self) -> np.ndarray:
        return np.bincount(self._numbers, _decode_counts(self._requests)).astype(
            np.uint64
        )

    def replies(self, totals: np.ndarray) -> pa.Table:
        reply_totals = np.split(
            totals.astype(np.uint64)[self._numbers], self._bounds[1:-1]
        )
        routing_keys = self._requests.select(["kind", "receiver", "sender"])
        return routing_keys.append_column(
            "counts", pa.array(map(pack, reply_totals), pa.binary())
        )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    batch = _RequestBatch(requests)
    return batch.replies(batch.sums())


def _route_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    return _RequestBatch(requests).replies(decode_reply_totals(replies))


def _decode_counts(messages: pa.Table) -> np.ndarray:
    """Unpack and concatenate the counts of all messages."""
    return np.concatenate([np.zeros(0), *map(unpack, messages["counts"].to_pylist())])
