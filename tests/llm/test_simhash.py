import random
import re

import numpy as np
import pytest
import xxhash

from arcmatch.llm import queries
from arcmatch.llm.hamming import TrieForest, find_spanning_edges
from arcmatch.llm.simhash import drop_near_copies, find_near_copies
from arcmatch.plans.limits import TASK_ROWS
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import BROADCAST_LIMIT, assert_same_rows, create_df

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *((500 + n, generate_text(3, 900 + 2 * n), None) for n in range(25)),
]


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def close_pairs(values, max_distance):
    pairs = ((a, b) for a in values for b in values if a < b)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def expected_rows(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in rows]
    values = {value for _, value in fingerprints}
    representatives = {}
    for component in connected_components(values, close_pairs(values, 3)):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        representatives.update(
            dict.fromkeys(component, (min(ids, default=None), min(component)))
        )
    return [
        (doc_id, f"{value:016x}", *representatives[value])
        for doc_id, value in fingerprints
    ]


def generate_chained_fingerprints(seed, count):
    """Generate chains of similar fingerprints and a cluster that differs only in the low bits."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    values += [values[2] ^ rng.getrandbits(22) for _ in range(count // 4)]
    while len(values) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(values))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_traversal_finds_each_close_pair_once(budget):
    values = generate_chained_fingerprints(budget, 600)
    root = np.zeros(1, np.int64)
    batches = TrieForest(np.array(values, np.uint64), root).close_pairs(
        root, root, budget
    )
    pairs = [
        (values[min(a, b)], values[max(a, b)])
        for batch in batches
        for a, b in zip(*batch)
    ]
    assert sorted(pairs) == close_pairs(values, budget)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "budget, task_rows", [(3, 10**6), (3, 60), (0, 10**6), (4, 10**6)]
)
def test_spanning_edges_preserve_connected_components(spark, budget, task_rows):
    spark.conf.set(TASK_ROWS.key, str(task_rows))
    values = [value - 2**63 for value in generate_chained_fingerprints(7, 400)]
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint BIGINT"
    )
    edges = find_spanning_edges(fingerprints_df, budget).collect()
    assert connected_components(values, edges) == connected_components(
        values, close_pairs(values, budget)
    )


@pytest.mark.concurrent
def test_dense_cluster_does_not_emit_all_pairs(spark):
    edges = find_spanning_edges(spark.range(2048).toDF("fingerprint"), 3).collect()
    assert len(edges) < 4 * 2048 and len(connected_components(range(2048), edges)) == 1


@pytest.mark.concurrent
def test_matches_brute_force_on_edge_case_documents(spark):
    spark.conf.set(BROADCAST_LIMIT, "-1")
    expected = expected_rows(ROWS)
    assert len({row[1] for row in expected}) > len({row[3] for row in expected}) + 3
    assert_same_rows(
        find_near_copies(documents(spark, ROWS)), [row[:3] for row in expected]
    )


@pytest.mark.concurrent
def test_deduplication_keeps_one_full_row_per_component(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = {row[2:] for row in expected_rows(ROWS)}
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "key") for doc_id, _ in representatives],
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("operator", [find_near_copies, drop_near_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.concurrent
def test_report_matches_brute_force_on_input_documents(spark):
    rows = [
        (row["doc_id"], row["text"], None)
        for row in corpus.read_input_rows("documents")
    ]
    expected = [row[:3] for row in expected_rows(rows)]
    assert_same_rows(
        queries.near_duplicate_documents(spark, corpus.get_data_dir()), expected
    )


@pytest.mark.concurrent
def test_deduplicates_repeated_rows_under_every_strategy(any_strategy):
    long_text = generate_text(8, 1500)
    other_text = generate_text(9, 60)
    representatives = [
        (1, long_text, "en"),
        (None, other_text, None),
        (7, generate_text(10, 60), "en"),
    ]
    duplicates = [
        (2, long_text, "en"),
        (3, long_text + " and one more", "en"),
        (None, long_text, "en"),
    ]
    rows = [
        *representatives,
        *duplicates * 2,
        representatives[0],
        *[representatives[1]] * 300,
    ]
    deduplicated_df = drop_near_copies(documents(any_strategy, rows))
    assert_same_rows(deduplicated_df.select("doc_id", "text", "lang"), representatives)


@pytest.mark.concurrent
def test_avoids_shuffling_text_when_duplicates_are_few(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id % 9, 60), "en") for doc_id in range(10)]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    deduplicated_df = drop_near_copies(spark.read.parquet(str(tmp_path / "docs")))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(9))
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
