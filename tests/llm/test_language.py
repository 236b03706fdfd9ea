import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arcmatch.llm import queries
from arcmatch.llm.language import (
    NgramHasher,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows

# Two synthetic languages, plus rows that training should ignore.
TRAINING_DOCUMENTS = [
    (1, "ala bala kala dala " * 9, "aa"),
    (2, "жук шум дух люк " * 9, "zz"),
    *((3, "unlabelled", None), (4, None, "null"), (5, "12 34", "digits")),
]


# Synthetic sentences in scripts absent from the input dataset, and synthetic Base64 data.
UNSEEN_LANGUAGE_TEXTS = [
    "Это совершенно другой язык, которого модель никогда не видела.",
    "これは全く別の言語です。 モデルは知りません。",
    "Αυτή είναι μια άλλη γλώσσα που δεν ξέρει. " * 5000,
]
BASE64_TEXT = "aGVsbG8gd29ybGQgdGhpcyBpcyBiYXNlNjQgZW5jb2RlZA=="


def count_buckets(texts, target_index):
    hasher, counts = NgramHasher(), Counter()
    for text_indices, offsets, buckets in hasher.of(pa.array(texts)):
        for text_index, text_buckets in zip(
            text_indices, np.split(buckets, offsets[1:])
        ):
            counts.update(
                text_buckets[text_buckets < hasher.buckets].tolist()
                if text_index == target_index
                else []
            )
    return counts


def test_long_text_ngrams_are_counted_once_regardless_of_adjacent_texts():
    text = generate_text(1, 20_000)
    bucket_counts = count_buckets([text], 0)
    assert bucket_counts.total() == 3 * (len(text) + 1)
    assert bucket_counts == count_buckets(["before", "", text, "after"], 2)
    padded = f" {text}  "
    ngram_counts = Counter(
        padded[i : i + n] for i in range(len(text) + 1) for n in (1, 2, 3)
    )
    assert sorted(bucket_counts.values())[-40:] == sorted(ngram_counts.values())[-40:]


@pytest.mark.concurrent
def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    model = train_language_model(documents(spark, TRAINING_DOCUMENTS))
    assert model.languages == ["aa", "zz"]
    texts = ["KALA", "шум", "ala " * 20_000 + "жук " * 60_000, None, "", "12 + 3 🙂"]
    docs = documents(spark, [(doc_id, text, "zz") for doc_id, text in enumerate(texts)])
    predictions = identify_languages(docs, model).select(
        "doc_id", "lang_pred", F.round("score", 3)
    )
    expected = [("aa", 1.0), ("zz", 1.0), ("zz", 1.0), *[("und", 0.0)] * 3]
    assert_same_rows(
        predictions, [(doc_id, *row) for doc_id, row in enumerate(expected)]
    )
    assert_same_rows(
        filter_by_language(docs, model, ["zz"]), docs.filter("doc_id IN (1, 2)")
    )


@pytest.mark.concurrent
def test_ties_resolve_to_first_language_and_can_be_filtered_by_min_score(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    model = train_language_model(docs)
    assert_same_rows(identify_languages(docs, model), [(1, "a", 0.5), (2, "a", 0.5)])
    assert filter_by_language(docs, model, min_score=0.6).collect() == []


@pytest.mark.concurrent
def test_filter_preserves_edge_case_rows_containing_letters(spark):
    docs = documents(spark)
    filtered = filter_by_language(docs, train_language_model(docs))
    assert_same_rows(filtered, docs.filter(col("text").rlike(r"\p{L}")))


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("strictness", "texts"),
    [(0.1, UNSEEN_LANGUAGE_TEXTS), (1, [*UNSEEN_LANGUAGE_TEXTS, BASE64_TEXT])],
)
def test_filter_drops_unseen_languages_and_keeps_all_training_documents(
    spark, strictness, texts
):
    training_docs = spark.read.parquet(f"{corpus.get_data_dir()}/documents.parquet")
    model = train_language_model(training_docs, strictness=strictness)
    unseen_docs = documents(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    for row in identify_languages(unseen_docs, model).collect():
        assert row.lang_pred in model.languages and 0 <= row.score < 1e-6
    assert filter_by_language(unseen_docs, model).collect() == []
    assert filter_by_language(training_docs, model).count() == training_docs.count()


@pytest.mark.concurrent
def test_predictions_are_undetermined_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    expected = [(doc_id, "und", 0.0) for doc_id, *_ in EDGE_CASE_DOCUMENTS]
    assert_same_rows(identify_languages(documents(spark), model), expected)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.concurrent
def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        train_language_model(
            documents(spark, [(i, "text", f"language {i}") for i in range(300)])
        )


@pytest.mark.concurrent
def test_held_out_documents_are_identified_without_label_leakage(spark):
    labels = {row["doc_id"]: row["lang"] for row in corpus.read_input_rows("documents")}
    rows = queries.document_languages(spark, corpus.get_data_dir()).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )

    held_out_id = next(row.doc_id for row in rows if row.held_out)
    assert (
        queries.train_on_language_split(
            documents(spark, [(held_out_id, "text", "xx")])
        ).languages
        == []
    )
