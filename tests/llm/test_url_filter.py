"""Tests for URL rules against known results and trust propagation against a NumPy reference."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

import numpy as np
import pytest

from mealclock.llm import queries
from mealclock.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, extract_host_links
from mealclock.runtime import create_small_dataframe
from tests.llm.corpus import sort_rows, collect_sorted, sample, add_conflicting_columns

# All URLs and pages defined here are synthetic.
EXPECTED_BY_URL = {
    "HTTP://A.Example.ORG/es/X?q=/1": (
        "a.example.org",
        "/es/X",
        "example.org/es/",
        BLOCK,
    ),
    "https://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        BLOCK,
    ),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "https://org/": ("org", "/", "org/", ALLOW),
    "https://bare.org": ("bare.org", "", None, ALLOW),
    "https://port.org:80/": ("port.org:80", "/", None, ALLOW),
    "ftp://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", BLOCK),
    "x://b.com/DE/": ("b.com", "/DE/", None, ALLOW),
    "x://c.com?u=http://d.com/de/": ("c.com", "", None, ALLOW),
    "x://e.com/fr/"
    + "a" * 100_000: ("e.com", "/fr/" + "a" * 100_000, "com/fr/", ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def pages(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    rows = [
        *((n, url, None) for n, url in enumerate(EXPECTED_BY_URL)),
        (None, "", ""),
        (None, "", ""),
    ]
    result = (
        UrlFilter(queries.URL_RULES).judge(pages(spark, rows)).drop("trust", "distrust")
    )
    assert collect_sorted(result) == sort_rows(
        (n, *EXPECTED_BY_URL[url]) for n, url, _ in rows
    )


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark):
    url_filter = UrlFilter([Rule(ALLOW, "a.test"), Rule(BLOCK, "test", "/ab")])
    assert (
        url_filter.judge(pages(spark, [(1, "x://a.test/abc", None)])).first().rule
        == "test/ab"
    )
    assert UrlFilter().judge(pages(spark, [])).count() == 0


def test_extracts_only_anchor_links_to_external_hosts(spark):
    html = (
        "<A class=x\nHREF = 'HTTP://B.test?q'> <a href=//c.test> <a href='/d.test'>"
        "<img src='http://e.test'> <a data-href='http://f.test'> <area href='http://g.test'>"
    )
    rows = [
        (1, "x://a.test/", html + make_html_links("a.test", "b.test")),
        (2, None, html),
    ]
    assert collect_sorted(extract_host_links(pages(spark, rows))) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_blocks_hosts_linking_to_spam_unless_trusted(spark):
    outlinks = {
        "spam.test": ["victim.test"],
        "farm.test": ["spam.test"],
        "feeder.test": ["farm.test"],
        "good.test": ["careless.test"],
        "careless.test": ["spam.test"],
        "victim.test": [],
    }
    rows = [
        (n, f"x://{host}/", make_html_links(*outlinks[host]))
        for n, host in enumerate(outlinks)
    ]
    seeds = create_small_dataframe(
        spark, [("GOOD.test", ALLOW), (None, BLOCK)], "host string, verdict string"
    )
    result = UrlFilter([Rule(BLOCK, "spam.test")]).judge(pages(spark, rows), seeds)
    blocked = {row.host for row in result.collect() if row.verdict == BLOCK}
    assert blocked == {"spam.test", "farm.test", "feeder.test"}


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_ranks_match_forward_and_reverse_personalised_pagerank(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    n_hosts = 400
    hub_links = {(0, target) for target in range(1, n_hosts)}
    links = hub_links | {tuple(rng.sample(range(n_hosts), 2)) for _ in range(700)}
    seeds = [(0, ALLOW), (1, ALLOW), (2, BLOCK), (2, BLOCK)]
    url_filter = UrlFilter(damping=0.1, tolerance=2e-6)
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1

    def compute_ranks(matrix: np.ndarray, seed_vector: np.ndarray) -> np.ndarray:
        transition = (
            url_filter.damping * matrix / matrix.sum(axis=1, keepdims=True).clip(min=1)
        )
        exact_ranks = np.linalg.solve(np.eye(n_hosts) - transition.T, seed_vector)
        approx_ranks = seed_vector @ sum(
            np.linalg.matrix_power(transition, n) for n in range(6)
        )
        assert (
            exact_ranks - approx_ranks
        ).sum() < url_filter.tolerance * seed_vector.sum()
        return approx_ranks

    actual = np.zeros((3, n_hosts))
    for host, *ranks in url_filter.propagate(
        create_small_dataframe(spark, links, "source long, target long"),
        create_small_dataframe(spark, seeds, "host long, verdict string"),
    ).collect():
        actual[:, host] = [rank or 0 for rank in ranks]
    trusted = 1.0 * (np.arange(n_hosts) < 2)
    blocked = 1.0 * (np.arange(n_hosts) == 2)
    trust = compute_ranks(adjacency, trusted)
    distrust = compute_ranks(adjacency.T, blocked)
    distrust_share = (distrust - blocked) / (
        compute_ranks(adjacency.T, np.ones(n_hosts)) - 1
    ).clip(min=1e-30)
    np.testing.assert_allclose(
        actual, [0.9 * trust, 0.9 * distrust, distrust_share], atol=1e-11
    )


def test_blocks_large_link_farm_but_allows_directory(spark):
    link_farm = [
        (n, f"x://farm{n}.test/", make_html_links("spam.test")) for n in range(1000)
    ]
    directory = (
        -1,
        "x://directory.test/",
        make_html_links("spam.test", "a.test", "b.test"),
    )
    long_page = (
        1000,
        "x://long.test/",
        "<a <p>filler</p> " * 200_000 + make_html_links("spam.test"),
    )
    seeds = create_small_dataframe(
        spark, [("spam.test", BLOCK)], "host string, verdict string"
    )
    result = UrlFilter().judge(pages(spark, [*link_farm, directory, long_page]), seeds)
    assert collect_sorted(result.where(f"verdict = '{ALLOW}'"), "page_id") == [(-1,)]


def test_sample_verdicts_agree_with_plain_string_matching(spark, sample_dir):
    expected = []
    for page in sample(sample_dir, "pages"):
        _, host, path, *_ = urlsplit(page["url"])
        domains = {host.lower().split(".", n)[-1] for n in range(host.count(".") + 1)}
        matching_rules = [
            r
            for r in queries.URL_RULES
            if r.host in domains and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        expected.append((page["page_id"], host.lower(), path, rule))

    def get_expected_verdict(host: str, rule: Rule | None) -> str:
        # The sample has no cross-host links, so a host's distrust depends only on its own pages.
        blocked = [
            bool(r and r.verdict == BLOCK)
            for _, page_host, _, r in expected
            if page_host == host
        ]
        return rule.verdict if rule else BLOCK if np.mean(blocked) > 0.5 else ALLOW

    result = queries.url_filter(spark, sample_dir).drop("trust", "distrust")
    assert {rule for *_, rule in expected} == {None, *queries.URL_RULES}
    assert collect_sorted(result) == sort_rows(
        (page_id, host, path, rule and rule.name, get_expected_verdict(host, rule))
        for page_id, host, path, rule in expected
    )
