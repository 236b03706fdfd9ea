"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. The model is a matrix of log-probabilities
(languages by hash buckets) whose size is independent of corpus size. It is broadcast, and each
batch of texts is scored by multiplying its sparse n-gram matrix by the model matrix.

A closed-set classifier would assign any long text to a known language with near certainty. To avoid
this, a background ("foreign") class gives every n-gram the same small probability, and scores
highest when most n-grams are unseen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from arcmatch.functions.names import quoted
from arcmatch.llm.documents import select_id_and_text, text_or_empty
from arcmatch.llm.ragged import lengths_to_offsets

UNDETERMINED = "und"

# Maximum model size (languages times buckets) to collect and broadcast: 128 MB.
MAX_MODEL_CELLS = 1 << 25

_MAX_COUNT_CELLS = 1 << 23
_WINDOW_CHARACTERS = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramHasher(NamedTuple):
    """Hashes lowercased character n-grams of length 1 to ``longest`` into ``bits`` bits."""

    longest: int = 3
    bits: int = 17

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def of(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield CSR-style sparse matrices as (text index per row, row offsets, bucket ids).

        A long text spans several rows. The bucket id equal to `buckets` is reserved for padding.
        """
        text_indices, windows, num_chars = [], [], 0
        for text_index, window in self._windows(texts):
            text_indices.append(text_index)
            windows.append(window)
            num_chars += len(window)
            if num_chars >= _WINDOW_CHARACTERS:
                yield np.array(text_indices), *self._hashed(windows)
                text_indices, windows, num_chars = [], [], 0
        if text_indices:
            yield np.array(text_indices), *self._hashed(windows)

    def _windows(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Split each text into windows with just enough overlap for every n-gram to fit in one."""
        overlap = self.longest - 1
        for text_index, text in enumerate(texts):
            padded = (
                f" {str(text.as_buffer(), 'utf-8', 'replace').lower()}{' ' * overlap}"
            )
            for start in range(0, len(padded) - overlap, _WINDOW_CHARACTERS):
                yield text_index, padded[start : start + _WINDOW_CHARACTERS + overlap]

    def _hashed(self, windows: list[str]) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets([len(window) for window in windows])
        joined = "".join(windows) + " " * self.longest
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        hashes = np.ones(offsets[-1], np.uint32)
        buckets = np.empty((offsets[-1], self.longest), np.intp)
        for pos in range(self.longest):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[pos:][: len(hashes)]
            ) * _HASH_MULTIPLIER
            buckets[:, pos] = hashes >> 32 - self.bits
        for overlap in range(1, self.longest):
            buckets[offsets[1:] - overlap] = self.buckets
        return offsets[:-1] * self.longest, buckets.ravel()


class LanguageModel(NamedTuple):
    """A naive Bayes model: sorted languages, each with a log prior and a row of log-probabilities.

    ``log_foreign`` is the log-probability that the background class assigns to every n-gram.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_foreign: float
    ngrams: NgramHasher


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    ngrams: NgramHasher | None = None,
    smoothing: float = 0.01,
    strictness: float = 0.1,
) -> LanguageModel:
    """Train on all labelled rows whose text contains a letter, including duplicates.

    A ``smoothing`` fraction of each language's probability mass is spread uniformly over the
    buckets, so unseen n-grams have the same penalty in every language, regardless of training set
    size. If no rows qualify, the model has no languages. Raises ``ValueError`` if the model would
    exceed `MAX_MODEL_CELLS`.

    A text falls into the background class if the geometric mean of its n-gram probabilities is
    below ``strictness`` times the uniform bucket probability. The default rejects unknown scripts;
    1 also rejects encoded data.
    """
    if not 0 < smoothing < strictness:
        raise ValueError(
            f"smoothing must be between 0 and the strictness, got {smoothing!r}"
        )
    ngrams = ngrams or NgramHasher()
    language = col(quoted(language_column)).cast("string").alias("language")
    labelled_df = docs.select(
        language, text_or_empty(text_column).alias("text")
    ).dropna()
    schema = "language STRING, bucket BIGINT, count BIGINT"
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    count_table = (
        labelled_df.mapInArrow(lambda batches: _count_ngrams(batches, ngrams), schema)
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("language")
        .agg(collect_list(struct("bucket", "count")).alias("cells"))
        .orderBy("language")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(count_table) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; hash the n-grams to fewer bits"
        )
    counts = np.zeros((len(count_table), ngrams.buckets + 1))
    for row, cells in zip(counts, count_table["cells"], strict=True):
        row[cells.values.field("bucket").to_numpy()] = cells.values.field(
            "count"
        ).to_numpy()
    counts, doc_counts = counts[:, :-1], counts[:, -1]
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    log_probabilities = np.log(
        (1 - smoothing) * frequencies + smoothing / ngrams.buckets
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    languages = count_table["language"].to_pylist()
    log_foreign = math.log(strictness / ngrams.buckets)
    return LanguageModel(
        languages, log_priors, np.float32(log_probabilities), log_foreign, ngrams
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for every row.

    Predictions use the full text and no other features. Texts that are null or contain no letters
    are labelled 'und' with score 0, as are all texts if the model has no languages. Ties resolve to
    the first language. Background-class texts get the most likely known language, with a score
    near 0.
    """
    prediction = _predict_language(docs.sparkSession, model, col("text")).alias(
        "predicted"
    )
    df = select_id_and_text(docs, id_column, text_column)
    return df.select("doc_id", prediction).select("doc_id", "predicted.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows predicted as one of ``languages`` with at least ``min_score``, unchanged.

    By default all of the model's languages are accepted; 'und' and background-class texts are not.
    """
    accepted = set(model.languages if languages is None else languages) - {UNDETERMINED}
    prediction = _predict_language(docs.sparkSession, model, text_or_empty(text_column))
    is_accepted = col("predicted.lang_pred").isin(sorted(accepted))
    scored_df = docs.select(struct("*").alias("row"), prediction.alias("predicted"))
    return scored_df.filter(is_accepted & (col("predicted.score") >= min_score)).select(
        "row.*"
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    # Weights are relative to the background class, so its own logit is 0.
    log_odds = model.log_probabilities - model.log_foreign
    broadcast_weights = spark.sparkContext.broadcast(np.pad(log_odds, ((0, 0), (0, 1))))
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    ngrams = model.ngrams

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        if len(log_priors):
            logits = np.tile(log_priors[:, None], len(texts))
            for text_indices, offsets, buckets in ngrams.of(texts):
                for lang_logits, weights in zip(
                    logits, broadcast_weights.value, strict=True
                ):
                    np.add.at(
                        lang_logits,
                        text_indices,
                        np.add.reduceat(weights.take(buckets), offsets),
                    )
            has_letter = np.asarray(_has_letter(texts))
            label_indices[has_letter] = logits.argmax(axis=0)[has_letter]
            max_logits = logits.max(axis=0, initial=0)
            odds = np.exp(logits - max_logits)
            scores[has_letter] = (
                odds.max(axis=0) / (odds.sum(axis=0) + np.exp(-max_logits))
            )[has_letter]
        columns = [pa.array(labels).take(label_indices), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    predict_udf = arrow_udf(predict, "lang_pred STRING, score DOUBLE")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    return predict_udf.asNondeterministic()(text)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], ngrams: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and bucket. The padding bucket holds the document count."""
    counts_by_language: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            nonzero_buckets = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, names=["language", "bucket", "count"])

    for batch in batches:
        labels = pc.if_else(_has_letter(batch["text"]), batch["language"], None)
        for language in labels.drop_null().unique().to_pylist():
            texts = batch["text"].filter(pc.equal(labels, language))
            counts = counts_by_language.setdefault(
                language, np.zeros(ngrams.buckets + 1, np.int64)
            )
            doc_count = counts[-1] + len(texts)
            for _, _, buckets in ngrams.of(texts):
                counts += np.bincount(buckets, minlength=len(counts))
            counts[-1] = doc_count
            if len(counts_by_language) * ngrams.buckets >= _MAX_COUNT_CELLS:
                yield from flush()
    yield from flush()


def _has_letter(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, r"\pL")
