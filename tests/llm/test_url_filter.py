"""Test that URL verdicts match brute-force rule matching regardless of Bloom filter saturation."""

import random
import re

import pytest
from pyspark.sql.functions import format_string

from rentmill.catalog import sql_definition
from rentmill.llm.queries import URL_RULES, page_url_verdicts
from rentmill.llm.url_filter import _apply_bloom_filter, apply_url_rules
from rentmill.operators.bounded import create_small_dataframe
from tests.llm.corpus import query_corpus
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

RULE_SCHEMA = "host string, path string, verdict string"


def judged(spark, urls, rules, **options):
    pages_df = create_small_dataframe(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA), **options
    )


def test_example_urls_get_expected_verdicts(spark):
    expected = [
        (
            "HTTP://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.com/de/?u=http://a.net/", "É.com", "/de/", None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(judged(spark, [row[0] for row in expected], URL_RULES), expected)


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_large_rule_set_matches_brute_force(spark, max_blocks):
    rng = random.Random(1)

    def sample_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(min_labels, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = [
        (*sample_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(800)
    ]
    expected = []
    for host, path in (sample_host_and_path(1) for _ in range(1000)):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        outcome = (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        )
        expected.append((f"https://{host}{path}", host, path, *outcome))
    result_df = judged(
        spark, [row[0] for row in expected], rules, max_blocks=max_blocks
    )
    assert_same_rows(result_df, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = spark.range(100_000).select(
        "id", format_string("host%d/", "id").alias("rule")
    )
    matches = _apply_bloom_filter(
        candidates_df, candidates_df.where("id < 1600"), blocks=100
    ).collect()
    assert sum(row.id < 1600 for row in matches) == 1600 and len(matches) < 1600 + 600


def test_handles_bare_hosts_null_rule_fields_and_column_name_collisions(spark):
    url = "https://me@Shop.Example.com.:8443/" + "x" * 100_000
    pages_df = create_small_dataframe(
        spark, [(url, 1, 2, 3)], "url string, site int, Verdict int, `a.b` int"
    )
    rules = [("EXAMPLE.com", None, "allow"), (None, "/", "block")]
    result_df = apply_url_rules(
        pages_df,
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        "block",
        bare_hosts=True,
    )
    assert result_df.columns == [
        "url",
        "site",
        "a.b",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert result_df.drop("url", "path").first() == (
        1,
        3,
        "shop.example.com",
        "example.com",
        "allow",
    )


def test_accepts_empty_inputs_and_rejects_unknown_verdict(spark):
    assert judged(spark, [], URL_RULES).count() == 0
    assert judged(spark, ["http://a.net/"], []).first().verdict == "allow"
    with pytest.raises(Exception, match="has the verdict deny"):
        judged(spark, [], [("net", "/", "deny")])


def test_page_url_verdicts_match_sql_definition(spark, medium_dir, written_plans):
    verdicts_df = page_url_verdicts(spark, medium_dir)
    assert_same_rows(
        verdicts_df, query_corpus(medium_dir, sql_definition("page_url_verdicts"))
    )
    assert not re.search(
        "Python|Arrow|html", "".join([*written_plans, get_physical_plan(verdicts_df)])
    )
