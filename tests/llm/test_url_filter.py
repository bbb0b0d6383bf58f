"""Tests for URL rules, and for host ranks against a linear solve. Hosts and pages are synthetic."""

import numpy as np
import pytest

from marketheat.llm.host_graph import extract_host_links, propagate_trust
from marketheat.llm.queries import URL_RULES
from marketheat.llm.url_filter import apply_rules, classify_urls, create_rules_table
from marketheat.runtime import literal_table
from tests.llm.support import assert_preserves_extra_columns, with_conflicting_columns
from tests.support import sorted_tuples


def make_pages_df(spark, rows):
    return literal_table(spark, rows, "url string, html string")


def make_links_html(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://xwww.example.com/en/": ("xwww.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://É.net/fr/\nhttp://b.com/": ("É.net", "/fr/\nhttp://b.com/", "net/fr/"),
        "://net/es/#": ("net", "/es/", "net/es/"),
        f"http://{'a.' * 20_000}com/": (f"{'a.' * 20_000}com", "/", "com/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls_df = make_pages_df(spark, [(url, None) for url in expected])
    results = apply_rules(urls_df, create_rules_table(spark, URL_RULES)).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in results} == expected
    assert all(row.verdict == URL_RULES.get(row.rule) for row in results)


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        ("b.org/", "allow"),
        ("org/ab", "block"),
        ("io/", "allow"),
        ("io/", "block"),
    ]
    rules_df = literal_table(
        spark, [*rules, (None, "block")], "rule string, verdict string"
    )
    urls_df = make_pages_df(spark, [("http://b.org/abc", None), ("http://c.io/", None)])
    assert sorted_tuples(apply_rules(urls_df, rules_df), "rule", "verdict") == [
        rules[0],
        rules[3],
    ]


def test_extracts_links_only_from_anchor_tags_with_a_host(spark):
    html = """<A HREF = '//B.org?x'> <a href=http://c.org> <a href="/local"> <a href="mailto:d">
              <img src="http://e.org"> <a data-href="http://f.org"> <abbr href="http://g.org">"""
    links_df = extract_host_links(make_pages_df(spark, [("http://a.org/", html)]))
    assert sorted_tuples(links_df) == [("a.org", "b.org"), ("a.org", "c.org")]


def test_ranks_solve_the_pagerank_equations_in_both_directions(spark):
    rng = np.random.default_rng(0)
    edges = np.vstack(
        [rng.integers(30, size=(90, 2)), [(node, 0) for node in range(30)]]
    )
    adjacency = np.zeros((30, 30))
    adjacency[edges[:, 0], edges[:, 1]] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(matrix: np.ndarray, seed_node: int) -> np.ndarray:
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, np.eye(30)[seed_node]
        )

    rows = [*(tuple(map(str, edge)) for edge in edges), (None, "1"), ("1", "")]
    links_df = literal_table(spark, rows, "source string, target string")
    seeds_df = literal_table(
        spark,
        [("1", 1, 0), ("2", None, 1)],
        "host string, trust double, distrust double",
    )
    actual = np.zeros((30, 2))
    for host, *ranks in propagate_trust(links_df, seeds_df, damping=0.5).collect():
        actual[int(host)] = ranks
    assert actual[:, 0] == pytest.approx(solve_pagerank(adjacency, 1), abs=1e-4)
    assert actual[:, 1] == pytest.approx(solve_pagerank(adjacency.T, 2), abs=1e-4)


def test_classifies_unmatched_hosts_by_link_graph(spark):
    rows = [
        ("http://good.com/", make_links_html("vouched.org")),
        ("http://spam.net/", make_links_html("victim.org")),
        ("http://vouched.org/", make_links_html("spam.net")),
        ("http://farm.org/", make_links_html("spam.net")),
        *[("http://feeder.org/", make_links_html("farm.org") * 5000)] * 2,
        ("http://victim.org/", ""),
        ("http://alone.org/", None),
        (None, make_links_html("spam.net")),
    ]
    rules_df = create_rules_table(spark, {"good.com/": "allow", "spam.net/": "block"})
    results = classify_urls(
        with_conflicting_columns(make_pages_df(spark, rows)), rules_df
    ).collect()
    assert len(results) == len(rows)
    assert {row.host for row in results if row.verdict != "allow"} == {
        "spam.net",
        "farm.org",
        "feeder.org",
    }
    assert_preserves_extra_columns(results, "host", "path", "rule", "verdict", "trust")


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(make_pages_df(spark, []), create_rules_table(spark, {})).collect()
        == []
    )
