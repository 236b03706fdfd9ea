import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from arcmatch.llm import queries, sql
from arcmatch.llm.url_rules import (
    find_candidate_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.llm import corpus
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.concurrent

PAGE_SCHEMA = "page_id BIGINT, url STRING"

# Synthetic URLs with their expected host, path, rule and verdict under the default rules.
CASES = [
    ("https://a.com/x", "a.com", "/x", "com/", "allow"),
    (
        "http://M.Example.COM/en/1?q=/",
        "m.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://x.www.example.com/en/#a",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://not-example.com/en/", "not-example.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("http://a.org/a.net/es/", "a.org", "/a.net/es/", None, "allow"),
    ("://net/fr/\nx://b.com/", "net", "/fr/\nx://b.com/", "net/fr/", "block"),
    (
        "x://É\n.NET/es/" + "é" * 50_000,
        "É\n.net",
        "/es/" + "é" * 50_000,
        "net/es/",
        "block",
    ),
    *((url, "", "", None, "allow") for url in (None, "", "example.com/en/", "http://")),
]


def test_longest_matching_rule_takes_precedence(any_strategy):
    rows = [*enumerate(CASES), (1, CASES[1]), (1, CASES[0]), (None, CASES[1])]
    pages_df = create_df(
        any_strategy, [(page_id, case[0]) for page_id, case in rows], PAGE_SCHEMA
    )
    verdicts_df = apply_url_rules(
        corpus.add_conflicting_columns(pages_df),
        create_rule_table(any_strategy, queries.URL_RULES),
    )
    assert_same_rows(verdicts_df, [(page_id, *case[1:]) for page_id, case in rows])


def test_handles_wildcards_ties_and_rules_without_literal_tokens(spark):
    rules = [
        ("allow", "ad*.org"),
        ("allow", "/*.p(g"),
        ("allow", "tie.io"),
        ("block", "tie.io"),
    ]
    rules += [("allow", "x.io/pre"), ("allow", "z*"), (None, "q.io"), ("allow", None)]
    expected = {
        "s://ads.org": ("ad*.org", "allow"),
        "s://bad.org/": (None, "block"),
        "s://q.io/a/b.p(g": ("/*.p(g", "allow"),
        "s://tie.io/": ("tie.io", "block"),
        "s://x.io/prefix": ("x.io/pre", "allow"),
        "s://a.zoo/": ("z*", "allow"),
    }
    pages_df = create_df(
        spark, [(url, url) for url in expected], "page_id STRING, url STRING"
    )
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules), default="block"
    )
    assert {
        row.page_id: (row.rule, row.verdict) for row in verdicts_df.collect()
    } == expected


def test_joins_urls_to_candidate_rules_on_rare_tokens_only(spark):
    rules_df = create_rule_table(
        spark, [("block", f"www.site{i}.com/en/") for i in range(500)]
    )
    urls_df = spark.range(300).selectExpr(
        "'www.site' || id || '.com' AS host", "'/en/a' AS path"
    )
    assert find_candidate_rules(urls_df, rules_df).count() == 300


def test_handles_empty_rules_and_empty_pages(spark):
    page_df = create_df(spark, [(1, "http://a.com/")], PAGE_SCHEMA)
    assert_same_rows(
        apply_url_rules(page_df, create_rule_table(spark, [])),
        [(1, "a.com", "/", None, "allow")],
    )
    assert (
        apply_url_rules(
            page_df.limit(0), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="unknown verdict"):
        apply_url_rules(
            create_df(spark, [], PAGE_SCHEMA),
            create_rule_table(spark, [("deny", "com/")]),
        )


def test_report_matches_reference_sql(spark, tmp_path):
    edge_case_rows = [{"page_id": None, "url": url} for url, *_ in CASES]
    pages = pa.Table.from_pylist(corpus.read_input_rows("pages") + edge_case_rows)
    pq.write_table(pages, tmp_path / "pages.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(connection.register("pages", pages).sql(sql.URL_VERDICTS))
    assert_same_rows(queries.url_verdicts(spark, str(tmp_path)), expected)
