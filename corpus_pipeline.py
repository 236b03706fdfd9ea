"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first three filter ``docs``, preserving its schema and row values; the last returns the placement of
each document chunk. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcmatch.llm import exact_dedup, language, queries, simhash
from arcmatch.plans.checkpoints import new_checkpoint_path
from arcmatch.sources.tables import table_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is in a language unknown to the model.

    The model is trained on ``docs``. Rows without a ``lang`` label are classified like any other,
    but if no row is labeled, no language can be identified and the result is empty.
    """
    return language.filter_by_language(docs, queries.train_on_language_split(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences. A null or empty text takes one token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's result is written as Parquet under ``output`` (by default a new directory under
    ``spark.checkpoint.dir``) and read back by the next stage.
    """
    output = output or new_checkpoint_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
