import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text

pytestmark = pytest.mark.concurrent


def run(spark, data_dir, rows):
    """Run the pipeline on the given rows and return the document IDs output by each stage."""
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = [
        spark.read.parquet(str(data_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [[row.doc_id for row in df.select("doc_id").collect()] for df in stage_dfs]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    original = generate_text(5, 1500)
    texts = [
        generate_text(6, 50),
        original,
        original + " and one more",
        "same",
        "same",
        "1 2 3",
        None,
    ]
    ids_by_stage = run(
        spark, tmp_path, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    assert [sorted(set(ids)) for ids in ids_by_stage] == [
        [0, 1, 2, 3, 4],
        [0, 1, 2, 4],
        *[[0, 1, 4]] * 2,
    ]


def test_first_stage_drops_documents_in_unknown_languages(spark, tmp_path):
    # The second text is synthetic and uses a script that appears in no labeled row.
    rows = [
        (1, generate_text(6, 500), "en"),
        (3, "жук шум дух люк " * 50, None),
        (5, generate_text(7, 50), None),
    ]
    assert [sorted(set(ids)) for ids in run(spark, tmp_path, rows)] == [[1, 5]] * 4


def test_every_stage_handles_edge_case_documents(spark, tmp_path):
    ids_by_stage = run(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    assert [
        [ids.count(doc_id) for ids in ids_by_stage] for doc_id in (100, 101, None)
    ] == [
        [3, 1, 1, 1],
        [2, 2, 2, 2],
        [2, 1, 1, 1],
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert run(spark, tmp_path, []) == [[], [], [], []]


def test_packs_most_input_documents_without_duplicates(spark):
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in corpus.read_input_rows("documents", "sf0.001")
    }
    first_chunks = (
        corpus_pipeline.run(spark, corpus.get_data_dir("sf0.001"))
        .filter("piece = 0")
        .collect()
    )
    assert (
        len({texts_by_id[row.doc_id] for row in first_chunks})
        == len(first_chunks)
        > 0.8 * len(texts_by_id)
    )
