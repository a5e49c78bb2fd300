"""Classify URLs by allow/block rules and host link analysis, using only DataFrame operations.

Trust propagates from trusted hosts along their links (Gyöngyi, Garcia-Molina and Pedersen, VLDB
2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and
Raj, AIRWeb 2006). Both are personalised PageRank over the host graph, computed in a single loop.

A blocked host's distrust is split among all hosts that link to it, so a large link farm would
dilute it. The same loop therefore computes a baseline: the distrust each host would receive if all
hosts were blocked. The ratio of received to baseline distrust is independent of the farm's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealclock.operators.lookup import Lookup
from mealclock.runtime import materialize

ALLOW, BLOCK = "allow", "block"
_BASELINE = "baseline"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""<(?i:a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?)//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a predicate that is true for URLs matching this rule."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs by explicit ``rules``, falling back to link analysis for unmatched URLs.

    Each seed host starts with one unit of trust or distrust. In each iteration, a host retains
    ``1 - damping`` of its incoming mass and splits the rest equally among its neighbours, until the
    residual per unit is below ``tolerance``. A host is blocked if its distrust exceeds its trust
    and reaches either ``min_distrust`` or the fraction ``min_share`` of its baseline distrust.
    """

    rules: Sequence[Rule] = ()
    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.01
    min_share: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.damping < 1 and 0 < self.tolerance < 1):
            raise ValueError("damping and tolerance must lie between 0 and 1")

    def judge(self, pages: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Classify each page's ``url``, building the link graph from the ``html`` column.

        Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``,
        and the host's ``trust`` and ``distrust``. A host is a seed if the rules give most of its
        pages the same verdict, or if it is in ``seeds`` (``host``, ``verdict``; any size).

        Block rules win ties between rules of equal length. A URL that is NULL or lacks ``://`` has
        an empty host and path and is allowed, like any unknown host. NULL html has no links, and
        links are deduplicated. Duplicate rows are kept, and empty input gives empty output.
        Other columns of ``pages`` are not read.
        """
        urls = pages.select(
            "page_id",
            _extract_host("url").alias("host"),
            _extract_path("url").alias("path"),
        )
        urls = urls.withColumn("ruling", self._ruling(F.col("host"), F.col("path")))
        all_seeds = _select_seed_hosts(urls)
        if seeds is not None:
            all_seeds = all_seeds.union(
                seeds.select(_ascii_lower(F.col("host")), "verdict")
            )
        ranks = Lookup(self.propagate(extract_host_links(pages), all_seeds), ["host"])
        flagged = (F.col("distrust") >= self.min_distrust) | (
            F.col("share") >= self.min_share
        )
        fallback = F.when(
            flagged & (F.col("distrust") > F.col("trust")), BLOCK
        ).otherwise(ALLOW)
        return (
            ranks.attach(urls, "left", spread_by="page_id")
            .fillna(0.0, ["trust", "distrust"])
            .withColumn("verdict", F.coalesce("ruling.verdict", fallback))
            .select(
                "page_id", "host", "path", "ruling.rule", "verdict", "trust", "distrust"
            )
        )

    def propagate(self, links: DataFrame, seeds: DataFrame) -> DataFrame:
        """Compute ``trust`` and ``distrust`` for each ``host`` that is a seed or has ``links``.

        ``share`` is the distrust a host receives divided by its baseline with all hosts blocked.
        """
        edges = materialize(
            links.selectExpr(
                f"stack(3, '{ALLOW}', source, target, '{BLOCK}', target, source, "
                f"'{_BASELINE}', target, source) AS (verdict, host, neighbour)"
            )
        )
        keys = ["verdict", "host"]
        degrees = materialize(edges.groupBy(keys).agg(F.count("*").alias("degree")))
        sources = seeds.select(keys).union(
            degrees.where(F.col("verdict") == _BASELINE)[keys]
        )
        frontiers = [
            materialize(sources.dropna().distinct().withColumn("mass", F.lit(1.0)))
        ]
        while self.damping ** len(frontiers) >= self.tolerance:
            contribution = (self.damping * F.col("mass") / F.col("degree")).alias(
                "share"
            )
            senders = Lookup(
                frontiers[-1].join(degrees, keys).select(*keys, contribution), keys
            )
            if senders.n_rows == 0:
                break
            messages = senders.attach(edges, spread_by="neighbour")
            receivers = messages.groupBy("verdict", F.col("neighbour").alias("host"))
            frontiers.append(materialize(receivers.agg(F.sum("share").alias("mass"))))

        def sum_mass(verdict: str, from_step: int) -> Column:
            return F.expr(
                f"sum(if(verdict = '{verdict}' AND step >= {from_step}, mass, 0))"
            )

        ranks = {
            "trust": (1 - self.damping) * sum_mass(ALLOW, 0),
            "distrust": (1 - self.damping) * sum_mass(BLOCK, 0),
            "share": F.try_divide(sum_mass(BLOCK, 1), sum_mass(_BASELINE, 1)),
        }
        step_dfs = (
            df.withColumn("step", F.lit(step)) for step, df in enumerate(frontiers)
        )
        # Round so that floating-point summation order cannot break a trust/distrust tie.
        agg_exprs = (F.round(rank, 12).alias(name) for name, rank in ranks.items())
        return reduce(DataFrame.union, step_dfs).groupBy("host").agg(*agg_exprs)

    def _ruling(self, host: Column, path: Column) -> Column:
        """Return the name and verdict of the longest matching rule, or NULL if none matches."""
        sorted_rules = sorted(
            self.rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
        matches = (
            F.when(
                rule.fits(host, path), F.struct(F.lit(rule.name), F.lit(rule.verdict))
            )
            for rule in sorted_rules
        )
        return F.coalesce(*matches, F.lit(None)).cast(
            "struct<rule: string, verdict: string>"
        )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) links between hosts, excluding self-links."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    return (
        pages.select(
            _extract_host("url").alias("source"),
            F.explode(linked_hosts).alias("target"),
        )
        .withColumn("target", _ascii_lower(F.col("target")))
        .where("source != '' AND source != target")
        .distinct()
    )


def _select_seed_hosts(urls: DataFrame) -> DataFrame:
    """Return each host with the rule verdict shared by more than half of its pages, or NULL."""
    majorities = (
        F.when(
            2 * F.count_if(F.col("ruling.verdict") == verdict) > F.count("*"), verdict
        )
        for verdict in (ALLOW, BLOCK)
    )
    return (
        urls.where("host != ''")
        .groupBy("host")
        .agg(F.coalesce(*majorities).alias("verdict"))
    )


def _extract_host(url_col: str) -> Column:
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def _extract_path(url_col: str) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
