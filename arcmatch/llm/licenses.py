"""Detect licence statements with a trained paragraph classifier.

A logistic regression over a paragraph's word unigrams and bigrams predicts the probability of each
licence family and of 'unknown' (no licence, or an unlisted one). When it predicts a family, the
paragraph is compared with that family's templates, and only a close match is reported. The matched
features are then removed and the remainder is reclassified, as it may name another licence.

The classifier is trained on augmented templates mixed with corpus paragraphs, plus any labelled
paragraphs that the caller provides. A quarter of the examples are held out for calibration.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    explode,
    lit,
    sort_array,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from arcmatch.llm import logistic
from arcmatch.llm.documents import bounded_sample, select_id_and_text, text_or_empty
from arcmatch.llm.license_templates import (
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSE_NAMES,
    STATEMENT_TEMPLATES,
    LicenseFamily,
)
from arcmatch.llm.logistic import LogisticModel, SparseRows
from arcmatch.llm.ragged import to_binary_array, flatten_bytes, rebatch_by_text_size
from arcmatch.plans.checkpoints import materialize

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.8

# A paragraph ends at a line with terminal punctuation or a line without words. Other line breaks
# are treated as line wrapping. The pattern behaves the same in Python and Java regex engines.
_PARAGRAPH_END = re.compile(r"\n(?:[^\w\n]*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))", re.ASCII)

# Matches a negated licence clause, up to the first word or punctuation mark that could introduce
# another licence.
_NEGATION_PATTERN = re.compile(
    r"\b(?:is|are|was|were)(?:n['’]t|\s+(?:not|never|no\s+longer))"
    r"\s+(?:licen[cs]ed|released|distributed|available|offered|covered|governed)\s+(?:under|by)\b"
    r".{0,120}?(?=[,;:(]|[.!?]?\s*\Z|[.!?]\s|\b(?:and|but|except|other|only|is|are|under)\b)",
    re.IGNORECASE | re.DOTALL,
)

# Common bigrams that look like a licence name after case and punctuation are normalised, as in "on
# cc by mistake", "her license. MIT said" and "MIT licensed the patent". Matches are replaced with a
# placeholder token to break up the bigram.
_FALSE_POSITIVE_BIGRAM = re.compile(
    r"\b(?i:cc)[^\w-]+by(?=\s+(?!(?i:sa|nc|nd|licen[cs]e|\d\W\d)\b)\w)"
    r"|(?<=(?i:licen[cs]e))[.!?](?=\s)"
    r"|(?<=\s)licen[cs]ed(?=\s+(?:the|an?|its|their)\b)"
)

# Maps each spelling variant to its canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "unauthorised": "unauthorized",
}

_EXAMPLES_PER_FAMILY = 200
_STANDALONE_EXAMPLES = 5
_MAX_EXAMPLE_CHARS = 5000

_FINDING_TYPE = pa.struct(
    {
        "family": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)})


class WordNgrams:
    """Vectorizer for word unigrams and bigrams. Bigram feature ids follow the unigram ids."""

    def __init__(self, texts: Sequence[str]):
        unique_tokens = _words(texts).flatten().unique().to_pylist()
        vocabulary = sorted(
            {
                _SPELLING_VARIANTS.get(word, word)
                for word in [*unique_tokens, *_SPELLING_VARIANTS]
            }
            - {""}
        )
        self.word_count = len(vocabulary)
        self._spellings = [*vocabulary, *_SPELLING_VARIANTS, ""]
        self._numbers = np.array(
            [
                *range(len(vocabulary)),
                *map(vocabulary.index, _SPELLING_VARIANTS.values()),
            ]
        )
        self._pairs = np.append(
            np.unique(self._occurrences(texts)[3]), self.word_count**2
        )
        self.size = self.word_count + len(self._pairs)

    def of(self, texts: Sequence[str]) -> SparseRows:
        """Return a sparse binary feature matrix with one row per text, sorted by row."""
        flat_indices = self._cells(texts)
        return SparseRows(
            len(texts),
            *np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) > 0], self.size),
        )

    def counts(self, texts: Sequence[str]) -> list[Counter[int]]:
        """Return the feature counts of each text."""
        rows, features = np.divmod(self._cells(texts), self.size)
        features_by_text = np.split(features, np.searchsorted(rows, range(len(texts))))[
            1:
        ]
        return [Counter(text_features.tolist()) for text_features in features_by_text]

    def _cells(self, texts: Sequence[str]) -> np.ndarray:
        """Return each feature occurrence as a flat index into the text-by-feature matrix, sorted."""
        word_rows, word_ids, bigram_rows, bigram_codes = self._occurrences(texts)
        bigram_ids = np.searchsorted(self._pairs, bigram_codes)
        in_vocabulary = self._pairs[bigram_ids] == bigram_codes
        rows = np.concatenate([word_rows, bigram_rows[in_vocabulary]])
        return np.sort(
            rows * self.size
            + np.concatenate([word_ids, self.word_count + bigram_ids[in_vocabulary]])
        )

    def _occurrences(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return the rows and ids of in-vocabulary words, and the rows and codes of their bigrams."""
        tokens = _words(texts)
        spelling_ids = (
            pc.index_in(tokens.flatten(), pa.array(self._spellings))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(
            (spelling_ids >= 0) & (spelling_ids < len(self._numbers))
        )
        rows = pc.list_parent_indices(tokens).to_numpy()[positions]
        word_ids = self._numbers[spelling_ids[positions]]
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        return (
            rows,
            word_ids,
            rows[bigram_starts],
            word_ids[bigram_starts] * self.word_count + word_ids[bigram_starts + 1],
        )


class Template(NamedTuple):
    """The features of a licence name or notice.

    ``compared`` is the subset used for similarity: the bigrams, or the unigram of a single word.
    """

    features: frozenset[int]
    compared: frozenset[int]

    def similarity(self, feature_counts: Counter[int]) -> float:
        return len(feature_counts.keys() & self.compared) / max(len(self.compared), 1)


class LicenseModel(NamedTuple):
    """The trained classifier and per-family templates. The last class is 'unknown'."""

    families: list[str]
    ngrams: WordNgrams
    regression: LogisticModel
    templates: list[list[Template]]


def train_license_model(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    *,
    text_column: str = "text",
    max_examples: int = 1000,
) -> LicenseModel:
    """Train the classifier, using non-licence paragraphs of ``docs`` as 'unknown' examples.

    ``labelled`` optionally provides extra examples with ``text`` and ``family`` columns; a null or
    unlisted family is treated as 'unknown'. At most ``max_examples`` paragraphs, of up to 5,000
    characters, are sampled by hash from each DataFrame. Either DataFrame may be empty.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    texts = materialize(bounded_sample(texts, max_examples))
    paragraphs = texts.select(
        explode(split("text", _PARAGRAPH_END.pattern)).alias("text")
    )
    background = [row.text for row in _collect_examples(paragraphs, max_examples)]
    labelled_rows = []
    if labelled is not None:
        labelled_rows = _collect_examples(
            labelled.select("text", "family"), max_examples
        )

    statements_by_family = {
        name: _expand_statements(family) for name, family in families.items()
    }
    statements_by_family[UNKNOWN] = _expand_statements(
        LicenseFamily(OTHER_LICENSE_NAMES, HARD_NEGATIVES)
    )
    statements = [
        text
        for groups in statements_by_family.values()
        for group in groups
        for text in group
    ]
    ngrams = WordNgrams([*statements, *(row.text for row in labelled_rows)])
    templates = [_build_templates(ngrams, family) for family in families.values()]
    background = [
        text
        for text, counts in zip(background, ngrams.counts(background), strict=True)
        if all(
            template.similarity(counts) < MIN_SIMILARITY
            for family_templates in templates
            for template in family_templates
        )
    ]

    examples = [
        *_augment_examples(statements_by_family, background),
        *map(tuple, labelled_rows),
    ]
    random.Random(0).shuffle(examples)
    label_by_family = {name: index for index, name in enumerate(families)}

    def encode_examples(subset: list[tuple[str, str]]) -> tuple[SparseRows, np.ndarray]:
        labels = [label_by_family.get(family, len(families)) for _, family in subset]
        return ngrams.of([text for text, _ in subset]), np.array(labels)

    holdout_size = len(examples) // 4
    fitted = logistic.fit(
        *encode_examples(examples[holdout_size:]), (len(families) + 1, ngrams.size)
    )
    calibrated = logistic.calibrate(fitted, *encode_examples(examples[:holdout_size]))
    return LicenseModel(list(families), ngrams, calibrated, templates)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_probability: float = 0.5,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Classify every paragraph of every document, and return one row per input row.

    ``findings`` lists the matched paragraphs in order, with their ``family``, ``start`` and ``end``
    character offsets, calibrated ``probability``, and ``similarity`` (the fraction of the closest
    template's bigrams that they contain). ``families`` lists the distinct families. ``license`` and
    ``probability`` come from the most probable finding, with ties broken by the name that sorts
    last. Without findings, as for null or empty text, they are 'unknown' and null. No shuffle is
    required.

    A paragraph that declares several families has a finding for each, and they do not reduce one
    another's probability. Simple negations, such as "is not licensed under ...", are ignored.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 2 << 20):
            findings = [[] for _ in range(len(batch))]
            for row, finding in _classify_paragraphs(
                batch["text"], model, min_probability, min_similarity
            ):
                findings[row].append(finding)
            yield pa.record_batch([batch["doc_id"], findings], schema=_SCAN_SCHEMA)

    texts = select_id_and_text(docs, id_column, text_column)
    scored_families = transform(
        "findings", lambda finding: struct(finding.probability, finding.family)
    )
    top_finding = array_max(scored_families).cast(
        "STRUCT<probability: DOUBLE, family: STRING>"
    )
    return texts.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA)).select(
        "doc_id",
        coalesce(top_finding.family, lit(UNKNOWN)).alias("license"),
        top_finding.probability.alias("probability"),
        sort_array(array_distinct("findings.family")).alias("families"),
        "findings",
    )


def _classify_paragraphs(
    texts: pa.Array, model: LicenseModel, min_probability: float, min_similarity: float
) -> Iterator[tuple[int, dict]]:
    """Yield ``(text index, finding)`` for each licence detected in the paragraphs of ``texts``."""
    locations, paragraphs = [], []
    for row, value in enumerate(texts):
        text = str(value.as_buffer(), "utf-8", "replace")
        bounds = [
            0,
            *(
                offset
                for separator in _PARAGRAPH_END.finditer(text)
                for offset in separator.span()
            ),
            len(text),
        ]
        for start, end in zip(bounds[::2], bounds[1::2], strict=True):
            locations.append((row, start, end))
            paragraphs.append(text[start:end])
    probabilities = model.regression.probabilities(model.ngrams.of(paragraphs))
    candidate_indices = np.flatnonzero(1 - probabilities[-1] >= min_probability)
    cleaned_paragraphs = [
        _FALSE_POSITIVE_BIGRAM.sub(" x ", _NEGATION_PATTERN.sub(" ", paragraphs[index]))
        for index in candidate_indices
    ]
    probabilities = model.regression.probabilities(model.ngrams.of(cleaned_paragraphs))
    counts = model.ngrams.counts(cleaned_paragraphs)
    for index, feature_counts, initial_probs in zip(
        candidate_indices, counts, probabilities.T, strict=True
    ):
        (row, *span), findings = locations[index], {}
        matches = _match_families(
            model, feature_counts, initial_probs, min_probability, min_similarity
        )
        for family, class_probs, similarity in reversed(list(matches)):
            probability = (
                class_probs[family]
                / np.delete(class_probs, list(findings.keys() - {family})).sum()
            )
            if probability >= min_probability:
                findings[family] = (
                    model.families[family],
                    *span,
                    probability,
                    similarity,
                )
        for finding in sorted(findings.values()):
            yield row, dict(zip(_FINDING_TYPE.names, finding, strict=True))


def _match_families(
    model: LicenseModel,
    feature_counts: Counter[int],
    class_probs: np.ndarray,
    min_probability: float,
    min_similarity: float,
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Greedily match the most probable family in a paragraph, remove its features, and repeat.

    Yields each family index, the class probabilities before the removal, and the similarity. Each
    iteration removes at least one feature, so the number of iterations is bounded by the templates
    regardless of paragraph length.
    """
    while 1 - class_probs[-1] >= min_probability:
        for family in np.argsort(-class_probs[:-1], kind="stable").tolist():
            family_templates = model.templates[family]
            if matched := [
                template
                for template in family_templates
                if template.similarity(feature_counts) >= min_similarity
            ]:
                break
        else:
            return
        best_match = max(
            matched,
            key=lambda template: (
                template.similarity(feature_counts),
                len(template.compared),
            ),
        )
        yield family, class_probs, best_match.similarity(feature_counts)
        match_counts = [
            feature_counts[feature]
            for feature in feature_counts.keys() & best_match.compared
        ]
        if not match_counts:
            return
        # Also remove notices containing the matched name, or their leftover features could match
        # a related family.
        supersets = (
            template.features
            for template in matched
            if template.features >= best_match.features
        )
        feature_counts = feature_counts - Counter(
            dict.fromkeys(frozenset().union(*supersets), min(match_counts))
        )
        remaining = np.array(sorted(feature_counts), np.intp)
        class_probs = model.regression.probabilities(
            SparseRows(1, np.zeros_like(remaining), remaining)
        )[:, 0]


def _words(texts: Sequence[str]) -> pa.ListArray:
    """Tokenize each text into alphanumeric words, lowercasing ASCII letters."""
    data, offsets = flatten_bytes(pa.array(texts, pa.large_string()))
    translation_table = bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    )
    normalised = np.frombuffer(
        bytearray(data).translate(translation_table.lower()), np.uint8
    )
    # UTF-8 lead bytes for U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        normalised[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            0x20
        )
    return pc.ascii_split_whitespace(
        to_binary_array(normalised, offsets).view(pa.string())
    )


def _build_templates(ngrams: WordNgrams, family: LicenseFamily) -> list[Template]:
    feature_sets = map(frozenset, ngrams.counts([*family.names, *family.notices]))
    return [
        Template(features, features.difference(range(ngrams.word_count)) or features)
        for features in feature_sets
    ]


def _expand_statements(family: LicenseFamily) -> list[list[str]]:
    """Return a group of example statements for each of a family's names and notices."""
    name_statements = [
        [template.format(name) for template in STATEMENT_TEMPLATES]
        for name in family.names
    ]
    return [*name_statements, *([notice] for notice in family.notices)]


def _augment_examples(
    statements_by_family: Mapping[str, list[list[str]]], background: list[str]
) -> Iterator[tuple[str, str]]:
    """Yield examples of each class, with random context and word dropout on long statements."""
    rng = random.Random(0)
    contexts = [*background, *HARD_NEGATIVES]
    for family, groups in statements_by_family.items():
        # Oversample standalone names: they have few features and must outweigh texts with none.
        yield from [(group[0], family) for group in groups] * _STANDALONE_EXAMPLES
        for index in range(_EXAMPLES_PER_FAMILY):
            words = rng.choice(groups[index % len(groups)]).split()
            sampled_words = [
                word for word in words if len(words) < 20 or rng.random() > 0.05
            ]
            context = rng.choice(contexts) if rng.random() < 0.4 else ""
            yield " ".join([context, *sampled_words]), family
    yield from ((text, UNKNOWN) for text in [*background, *[""] * _EXAMPLES_PER_FAMILY])


def _collect_examples(df: DataFrame, max_examples: int) -> list:
    return bounded_sample(
        df.where(F.length("text") <= _MAX_EXAMPLE_CHARS), max_examples
    ).collect()
