"""Tests comparing batched word splitting, hashing and encoding with per-text reference results."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from martwright.llm import encoding
from martwright.llm.encoding import Encoder
from martwright.llm.words import (
    PUNCTUATION_APART,
    PUNCTUATION_ATTACHED,
    PUNCTUATION_DROPPED,
    Words,
)
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, tokenizer_path

FRAGMENTS = [*"~aAbé É.,'1\n\t\r\v\x00\x1c\x85\xa0́   　Σ😀", "  ", "'s", "longword"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.mark.parametrize(
    "byte_kinds, pattern",
    [
        (PUNCTUATION_ATTACHED, rb"\S+"),
        (PUNCTUATION_DROPPED, rb"[^\s!-/:-@\[-`{-~]+"),
        (PUNCTUATION_APART, rb"[^\s!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+"),
    ],
    ids=["attached", "dropped", "apart"],
)
@given(texts=TEXTS)
@settings(deadline=None, database=None, derandomize=True)
def test_hashes_match_iff_words_match(byte_kinds, pattern, texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:], byte_kinds)
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    assert words.lengths.tolist() == list(map(len, expected))
    flat_words = [word for text in expected for word in text]
    pairs = set(zip(flat_words, words.hashes.tolist()))
    assert len(pairs) == len(set(flat_words)) == len(set(words.hashes.tolist()))
    assert words.endings.tolist() == [
        int.from_bytes((word[:1] + word)[-2:]) for word in flat_words
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(Tokenizer.from_file(path).to_str())


@given(texts=TEXTS)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_chunked_encoding_matches_whole_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert encoder.may_cut
    assert ids.tolist() == [token for text in expected for token in [*text, 7]]
    assert lengths.tolist() == [len(text) + 1 for text in expected]


def test_full_cache_does_not_change_token_ids(path, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_ENTRIES", 10)
    encoder = Encoder(Tokenizer.from_file(path).to_str())
    texts = list(EDGE_CASE_TEXTS.values())
    initial_cache_size = len(encoder.memory)
    ids, _ = encoder.encode(pa.array(texts), end_id=0)
    assert ids.tolist() == [
        token for text in reference_token_ids(path, texts, 0) for token in text
    ]
    assert len(encoder.memory) == initial_cache_size


def test_texts_are_not_chunked_when_tokens_can_span_spaces():
    line_tokenizer = Tokenizer(models.WordLevel({"?": 0, "New York": 1}, unk_token="?"))
    line_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
    ids, _ = Encoder(line_tokenizer.to_str()).encode(
        pa.array(["New York\nOld York"]), end_id=9
    )
    assert ids.tolist() == [1, 0, 9]
