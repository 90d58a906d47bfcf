import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsieve.llm.tokenizing import Encoder, default_tokenizer_file
from cardsieve.llm.words import Words
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!7aéΩж日\x1c\x85\u00a0\u1680\u2003\u205f\u3000",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(default_tokenizer_file()))


def encode_to_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:], 0)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_to_lists(encoder, texts) == list(map(plain.token_ids, texts))


def test_word_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: words.lengths.astype(np.uint64))
    encoder = Encoder(plain.tokenizer())
    texts = ["one two six", "six ten two", *EDGE_CASE_TEXTS]
    for _ in range(2):
        assert encode_to_lists(encoder, texts) == list(map(plain.token_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_to_lists(Encoder(tokenizer), EDGE_CASE_TEXTS) == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        default_tokenizer_file()
