"""Edge-case documents and shared helpers for the corpus operator tests."""

import functools
import os
import random
import struct
import zlib

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from arcmatch.llm.tokens import resolve_tokenizer_path
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "range",
        "rank",
        "content",
        "position",
        "shard",
        "ids",
        "fingerprint",
        "host",
    ),
    *(
        "score",
        "lang_pred",
        "predicted",
        "kept",
        "length",
        "start",
        "token",
        "_slice",
        "a.b",
    ),
)


def generate_text(seed, num_words):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ster", "an", "thu", "é", "ção", "ß"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" ", " ", " ", ", ", ".\n"]) for word in words)


# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "a",
        "one two",
        "One  TWO\tthree",
        "one two three",
        "123 456 !!!",
    ),
    *(
        "it's  they'll   'd\n\n x \n",
        "a <|endoftext|>  <|startoftext|>b",
        "İ, ΣΑΣ. e\u0301 ﬁ",
    ),
    *(
        "日本語のテキスト。\u3000次",
        "🙂🙂 \U00031350, x\xa0 \ny\u2003 z\x85 w",
        "nul\0byte\x1f \x1c.",
    ),
    *("x" * 5000, "same text", "same text", "same text "),
    generate_text(1, 30_000),
]

# The edge-case texts, plus duplicate rows, an id shared by two texts, null ids and boundary ids.
EDGE_CASE_DOCUMENTS = [
    *((3 * i - 7, text, "en") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(100, "a repeated row", None)] * 3,
    (101, "first under this id", "en"),
    (101, "second under this id", "en"),
    (None, "no id at all", "en"),
    (None, "same text", None),
    (2**63 - 1, generate_text(2, 40), "en"),
    (-(2**63), generate_text(2, 40), "en"),
]


def add_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows=EDGE_CASE_DOCUMENTS):
    """Build a multi-partition DataFrame with extra columns that conflict with internal names."""
    return add_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)).repartition(
        3
    )


def get_data_dir(scale_factor="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def read_input_rows(table, scale_factor="sf0.01"):
    return pq.read_table(f"{get_data_dir(scale_factor)}/{table}.parquet").to_pylist()


@functools.cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference_tokenizer(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids):
    return zlib.crc32(pack_token_ids(ids))
