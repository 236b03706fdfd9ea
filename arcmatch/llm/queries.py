"""Queries that run each operator on a full table in a data directory, with production settings.

A data directory holds ``documents``, ``pages``, ``embeddings`` and ``conversations`` as
``<table>.parquet``. Queries return digests in place of large operator outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from arcmatch.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    packing,
    permutation_index,
    simhash,
)
from arcmatch.llm.chat import ChatTemplate, format_conversations
from arcmatch.llm.token_files import read_token_files, write_token_files
from arcmatch.llm.tokens import resolve_tokenizer_path
from arcmatch.llm.url_rules import apply_url_rules, create_rule_table
from arcmatch.plans.checkpoints import new_checkpoint_path
from arcmatch.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow and block rules to each page's URL."""
    return apply_url_rules(
        _read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = _read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(docs, train_on_language_split(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return a summary per document."""
    output = output or new_checkpoint_path(spark, "token-files")
    docs = _read_table(spark, data_dir, "documents")
    write_token_files(docs, output, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)
    tokens_df = read_token_files(spark, output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 3."""
    return simhash.find_near_copies(_read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    tokenizer = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(_read_table(spark, data_dir, "documents"), tokenizer).select(
        *("doc_id", "ids"),
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact duplicates, which has the largest id."""
    return exact_dedup.find_exact_copies(
        _read_table(spark, data_dir, "documents"), keep="largest"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence statements in every document."""
    docs = _read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train_license_model(docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vector."""
    vectors = _read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(vectors)
    return permutation_index.search(
        index, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_for_training(_read_table(spark, data_dir, "documents"))


def train_on_language_split(docs: DataFrame) -> language.LanguageModel:
    """Train the language model on 75% of the documents, holding out the rest for evaluation."""
    return language.train_language_model(docs.filter(~_is_held_out()))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Chunk documents, using EOS id 0, and return each chunk's position in the packed sequences."""
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    chunks = packing.chunk_documents(docs, tokenizer, SEQUENCE_LENGTH, end_id=0)
    return packing.pack_chunks(chunks, SEQUENCE_LENGTH)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of the re-parsed turns and the loss-masked text.

    Each part is parsed separately, and single-part conversations are hashed before aggregation.
    SHA-256 digests cannot be merged, so multi-part conversations are concatenated and then hashed.
    """
    template, newline = ChatTemplate(), lit("\n")
    parts = format_conversations(turns, template).select(
        *("conv_id", "part", (col("parts") > 1).alias("is_divided")),
        template.parse(col("formatted")).alias("turns"),
        template.masked_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").alias("formatted_chars"),
    )

    def aggregate_digest(text: Column) -> Column:
        text_or_hash = (
            when(col("is_divided"), text).otherwise(sha2(text, 256)).alias("sent")
        )
        concatenated = array_join(
            sort_array(collect_list(struct("part", text_or_hash))).sent, ""
        )
        return when(col("is_divided"), sha2(concatenated, 256)).otherwise(concatenated)

    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    digests = parts.groupBy("conv_id", "is_divided").agg(
        F.sum(size("turns")).alias("n_turns"),
        aggregate_digest(array_join(lines, "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest(col("loss")).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return digests.drop("is_divided")


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
