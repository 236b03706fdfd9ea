import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from arcmatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from arcmatch.llm.tokens import WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, library, encode_with_reference_tokenizer

FRAGMENTS = st.sampled_from(
    [
        *"aZé İß1.,'!<|> \n\t\r\x0b\x1c\x85\xa0\u0301\u180e\u2028\u3000語",
        "'s",
        "<|endoftext|>",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map("".join)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def named_encoder(request):
    return request.param, WordEncoder(library(request.param).to_str())


def encode_all(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(st.lists(TEXTS, max_size=6))
@settings(max_examples=400, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_all(encoder, texts) == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]


def test_handles_any_character_before_word_boundary(named_encoder):
    name, encoder = named_encoder
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 997)]
    texts = [f"A{c}, {c}  {c}\n{c}." for c in map(chr, code_points)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert encoder.cuts_texts
    assert encode_all(encoder, texts) == [
        encode_with_reference_tokenizer(name, text) for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    encoder = WordEncoder(tokenizer.to_str())
    assert not encoder.cuts_texts
    assert encode_all(encoder, ["aa a"]) == [[0, 2, 0]]


def test_ignores_truncation_and_padding_in_tokenizer_config():
    tokenizer = Tokenizer.from_str(library(BYTE_TOKENIZER).to_str())
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=50)
    encoder = WordEncoder(tokenizer.to_str())
    text = "more than 2 tokens: 1-2-3-4"
    assert encode_all(encoder, [text]) == [
        encode_with_reference_tokenizer(BYTE_TOKENIZER, text)
    ]
