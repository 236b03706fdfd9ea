"""Match URLs against allow and block rules, scaling to millions of rules.

Each rule is indexed by its most selective literal token: the one that occurs in the fewest URLs.
URLs are joined to this inverted index on their tokens, and only the resulting candidate rules have
their regex evaluated.

A rule consists of a ``pattern``, such as ``example.com/en/``, and a ``verdict``. It matches its
host and all subdomains when its path is a prefix of the URL's path. A pattern without a path
matches any path, one without a host matches any host, and ``*`` matches any characters within the
host or the path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    substring_index,
    transform,
    translate,
    when,
)

from arcmatch.functions.names import quoted
from arcmatch.llm.documents import text_or_empty
from arcmatch.plans.balance import LookupTable
from arcmatch.plans.checkpoints import materialize
from arcmatch.plans.ordered import top_per_group

VERDICTS = ("allow", "block")

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"

# A pattern token is literal only if there is no adjacent wildcard that could extend it.
_LITERAL_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"

# Added to every URL's tokens, and used as the index key for rules with no literal token.
_WILDCARD_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, pattern)`` pairs."""
    schema = pa.schema({"verdict": pa.string(), "pattern": pa.string()})
    rows = [{"verdict": verdict, "pattern": pattern} for verdict, pattern in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and ``verdict`` per row.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. The longest matching pattern takes
    precedence, with ties broken by preferring block rules, then by byte order. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Duplicate rows and null ids are evaluated like
    any other row. Rules with a null field are ignored, and an unknown verdict raises an error.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}, got {default!r}")
    host, path = (
        regexp_extract(text_or_empty(url_column), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    page_id = col(quoted(id_column)).alias("page_id")
    parsed_pages = pages.select(
        page_id, _ascii_lower(host).alias("host"), path.alias("path")
    )
    distinct_urls = materialize(parsed_pages.select("host", "path").distinct())
    candidates = find_candidate_rules(distinct_urls, rules)
    matches = candidates.filter(regexp_like(concat("host", "path"), "regex"))
    precedence = [length("rule").desc(), desc("verdict"), "rule"]
    best_matches = top_per_group(matches, ["host", "path"], precedence, 1)
    verdict_lookup = LookupTable(
        best_matches.select("host", "path", "rule", "verdict"), ["host", "path"]
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return verdict_lookup.join(parsed_pages, "left").select(
        "page_id", "host", "path", "rule", verdict
    )


def find_candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``host`` and ``path`` to the rules indexed by any of its tokens."""
    token_array = array_append(
        _extract_tokens(col("host"), col("path"), _TOKEN_PATTERN), _WILDCARD_TOKEN
    )
    url_tokens = urls.select("host", "path", explode(token_array).alias("token"))
    return LookupTable(_build_rule_index(rules, url_tokens), ["token"]).join(url_tokens)


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per distinct rule, with its ``regex`` and least frequent ``token``."""
    verdict = col("verdict")
    verdict_error = raise_error(concat(lit("unknown verdict: "), verdict))
    host = _ascii_lower(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    literal_tokens = _extract_tokens(
        host, concat(path, lit("*")), _LITERAL_TOKEN_PATTERN
    )
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        col("pattern").alias("rule"),
        when(verdict.isin(*VERDICTS), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        _build_rule_regex(host, path).alias("regex"),
        explode_outer(literal_tokens).alias("token"),
    )
    rule_tokens = rule_tokens.fillna(_WILDCARD_TOKEN, "token")
    rule_counts = LookupTable(
        rule_tokens.groupBy("token").agg(count("*").alias("rules")), ["token"]
    )
    url_counts = (
        rule_counts.join(url_tokens.select("token")).groupBy("token", "rules").count()
    )
    # A token absent from all URLs has a null count and sorts first, so its rule is never evaluated.
    tokens_with_counts = LookupTable(url_counts, ["token"]).join(rule_tokens, "left")
    rarest_tokens = top_per_group(
        tokens_with_counts, ["rule", "verdict"], ["count", "rules", "token"], 1
    )
    return rarest_tokens.select("token", "rule", "verdict", "regex")


def _build_rule_regex(host: Column, path: Column) -> Column:
    """Build the regex that must match a prefix of a URL's concatenated host and path."""

    def glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
        return regexp_replace(escaped, r"\*+", wildcard_regex)

    domain_regex = concat(lit(r"(?:[^/]*\.)?"), glob_to_regex(host, "[^/]*"))
    host_regex = when(host == "", "[^/]*").otherwise(domain_regex)
    return concat(
        lit(r"(?s)\A"), host_regex, lit(r"(?=/|\z)"), glob_to_regex(path, ".*")
    )


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Extract the distinct host and path tokens, prefixing path tokens with a slash."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(pattern), 0) for part in (host, path)
    )
    return array_union(
        host_tokens, transform(path_tokens, lambda token: concat(lit("/"), token))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
