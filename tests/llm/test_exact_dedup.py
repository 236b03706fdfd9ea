from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, col

from arcmatch.llm import exact_dedup, queries, sql
from arcmatch.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_copies,
    fold_case_and_space,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.concurrent

# Skewed data: most bytes come from duplicates of one text and from texts with a long common prefix.
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((1000 + i, "copied " * 300, None) for i in range(300)),
    *((2000 + i, "shared " * 300 + str(i % 150), None) for i in range(200)),
]


def group_duplicates(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return groups


def select_canonical_id(ids, keep):
    return {"smallest": min, "largest": max}[keep](set(ids) - {None}, default=None)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_duplicate_groups_match_python_reference(spark, keep):
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    expected = []
    for text, ids in group_duplicates(ROWS).items():
        keep_id = select_canonical_id(ids, keep)
        digest = sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            expected.append(
                (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            )
    assert_same_rows(find_exact_copies(documents(spark, ROWS), keep), expected)


def test_dedup_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs = documents(spark, ROWS)
    deduped = drop_exact_copies(docs, "largest")
    assert deduped.dtypes == docs.dtypes
    expected = [
        (select_canonical_id(ids, "largest"), text, "a.b")
        for text, ids in group_duplicates(ROWS).items()
    ]
    assert_same_rows(
        [(row.doc_id, row.text or "", row["a.b"]) for row in deduped.collect()],
        expected,
    )
    assert not any(
        keyword in physical_plan(deduped) for keyword in ("Python", "Pandas", "Arrow")
    )


def test_duplicates_and_common_prefixes_do_not_skew_range_partitions(spark):
    text_expr = "if(id % 2 = 0, repeat('a', 100), repeat('a', 99) || id) AS text"
    docs = spark.range(4000).selectExpr("id AS doc_id", text_expr)
    ordered = exact_dedup._compare_adjacent_rows(docs, col("text"), asc("doc_id"))
    partition_sizes = [
        row["count"] for row in ordered.groupBy("range").count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1500


def test_normalizer_is_applied_before_comparison(spark):
    rows = [
        (1, "Two  Words", None),
        (2, " two\u2003words\n", None),
        (3, "twowords", None),
    ]
    result = find_exact_copies(documents(spark, rows), normalize=fold_case_and_space)
    assert_same_rows(result.select("doc_id", "keep_id"), [(1, 1), (2, 1), (3, 3)])


@pytest.mark.parametrize("operator", [find_exact_copies, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_report_matches_duckdb_reference(spark):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.Table.from_pylist(corpus.read_input_rows("documents"))
        )
        expected = pa.table(connection.sql(sql.EXACT_DUPLICATE_DOCUMENTS))
    assert_same_rows(
        queries.exact_duplicate_documents(spark, corpus.get_data_dir()), expected
    )
