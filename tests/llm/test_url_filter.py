"""Test the URL rule trie against a linear scan of all rules. The URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from riskloom.llm import url_filter
from riskloom.llm.jobs import URL_RULES, filter_pages
from riskloom.llm.jobs_sql import PAGE_VERDICTS_SQL
from riskloom.llm.url_filter import RuleTrie, apply_url_rules
from tests.support import assert_same_table, get_physical_plan


def test_trie_matches_linear_scan():
    rng = random.Random(7)

    def random_host_and_path(min_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(min_labels, 3)))
        return host, "".join(
            f"/{segment}"
            for segment in rng.choices(["", "x", "xy"], k=rng.randint(0, 3))
        )

    for _ in range(30):
        rules = [
            (*random_host_and_path(0), rng.choice(["allow", "block"]))
            for _ in range(25)
        ]
        trie = RuleTrie((host + path, verdict) for host, path, verdict in rules)
        for host, path in (random_host_and_path(1) for _ in range(200)):
            matching_rules = [
                r
                for r in rules
                if (not r[0] or f".{host}".endswith(f".{r[0]}"))
                and path.startswith(r[1])
            ]
            best_rule = max(
                matching_rules,
                key=lambda rule: (len(rule[0]), len(rule[1]), rule[2]),
                default=None,
            )
            assert trie.match(host, path) == (
                best_rule and (best_rule[0] + best_rule[1], best_rule[2])
            )


def test_handles_edge_case_urls_and_conflicting_columns(frame):
    long_path = "/en/" + "x/" * 200_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x=/b#c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/?u=ftp://z",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://É.net/es", "É.net", "/es", None, "block"),
        ("http://example.com?/en/", "example.com", "", None, "block"),
        (
            f"x://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *((url, "", "", None, "block") for url in (None, None, "", "example.com/en/")),
    ]
    pages_df = frame((case[:1] for case in cases), "url string").withColumns(
        {"rule": lit(1), "host": lit(2)}
    )
    result_df = apply_url_rules(pages_df, URL_RULES, default="block").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert list(map(tuple, result_df.collect())) == cases
    assert apply_url_rules(frame([], "url string"), []).collect() == []


def test_rejects_invalid_or_oversized_rule_lists(monkeypatch):
    with pytest.raises(ValueError, match="must say"):
        RuleTrie([("com/", "maybe")])
    monkeypatch.setattr(url_filter, "MAX_TRIE_NODES", 3)
    with pytest.raises(ValueError, match="exceed"):
        RuleTrie(URL_RULES)


def test_job_matches_reference_sql_without_shuffling_or_reading_html(
    spark, data_dir, database
):
    result_df = filter_pages(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)
    assert_same_table(
        result_df.toArrow(), database.sql(PAGE_VERDICTS_SQL).to_arrow_table()
    )
