"""Tests for URL rule matching against a brute-force search over all rules."""

from __future__ import annotations

import random

import pytest

from skyledger.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.support import CLASHING_NAMES, table, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string"


def find_best_matching_rule(
    host: str, path: str, rules: list[tuple[str, str, str]]
) -> tuple[str | None, str]:
    matching_rules = [
        (len(rule_host + path_prefix), verdict, len(rule_host), rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return rule, verdict


def test_nested_rules_match_brute_force_search(spark, session_setting):
    session_setting("spark.sql.shuffle.partitions", "13")
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xy/\U0010ffff", k=rng.randint(0, 4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    host_path_pairs = [
        ("a.b" if n % 3 == 0 else generate_host(), generate_path()) for n in range(900)
    ]
    pages = table(
        spark,
        [(n, f"http://{h}{p}?q=/x") for n, (h, p) in enumerate(host_path_pairs)],
        PAGE_SCHEMA,
    )
    actual = sorted(apply_url_rules(pages, table(spark, rules, RULE_SCHEMA)).collect())
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == [
        (*pair, *find_best_matching_rule(*pair, rules)) for pair in host_path_pairs
    ]


def test_handles_edge_case_urls_and_rules(spark):
    expected = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.org/a": ("", "", None, "block"),
        "HTTP://WWW.Example.ORG/A#x://y": ("www.example.org", "/A", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org?x=/a": ("example.org", "", None, "block"),
        "http://É.notorg/": ("É.notorg", "/", None, "block"),
        "http://example.org:80/": ("example.org:80", "/", None, "block"),
        "http://example.net": ("example.net", "", "net", "allow"),
        "http://both.org/\n": ("both.org", "/\n", "both.org/", "block"),
        "x://org/" + "y" * 200_000: ("org", "/" + "y" * 200_000, "org/", "allow"),
    }
    rules = [
        ("ORG", "/", "allow"),
        ("net", None, "allow"),
        ("both.org", "/", "allow"),
        ("both.org", "/", "block"),
    ]
    rules += [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("notorg", "/", None),
        ("notorg", "/", "maybe"),
    ]
    rows = [(None, url, "old", "old") for url in expected] * 2
    pages = with_clashing_columns(
        table(spark, rows, f"{PAGE_SCHEMA}, host string, verdict string")
    )
    result = apply_url_rules(pages, table(spark, rules, RULE_SCHEMA), default="block")
    actual = result.collect()
    assert result.columns == [
        "page_id",
        "url",
        "host",
        *CLASHING_NAMES,
        "path",
        "rule",
        "verdict",
    ]
    assert len(actual) == len(rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_handles_empty_tables_and_rejects_invalid_default_verdict(spark):
    pages = table(spark, [(1, "a://b/")], PAGE_SCHEMA)
    rules = table(spark, [("b", "/", "block")], RULE_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert apply_url_rules(pages, rules.limit(0)).collect() == [
        (1, "a://b/", "b", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="default verdict"):
        apply_url_rules(pages, rules, default="maybe")
