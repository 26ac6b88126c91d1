import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm import bpe
from farelane.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    make_documents,
    collect_sorted_by_id,
)

TEXT_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "re",
    "d",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "1",
    "½",
    "!",
    "é",
    "🙂",
    "the",
]
SPECIAL_TOKEN_FRAGMENTS = ["<|endoftext|>", "<|endof", "text|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + SPECIAL_TOKEN_FRAGMENTS), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=8))
@settings(deadline=None, max_examples=400)
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    token_ids = vocabulary.encode(make_text_batch(texts))
    assert token_ids.to_pylist() == reference_token_ids(library, texts)
    assert vocabulary.decode(token_ids).to_pylist() == texts


def test_long_fragments_match_reference_tokenizer(vocabulary, library):
    rng = random.Random(0)
    texts = [
        character * count for character in "a-0 \né" for count in (47, 48, 49, 50, 3001)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("aeinrst", "0123456789", "-=")
    ]
    assert vocabulary.encode(make_text_batch(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_splits_word_at_byte_pair_absent_from_all_tokens(vocabulary):
    assert not any(b"qz" in token for token in vocabulary.tokens.to_pylist())
    assert vocabulary.cuts(make_text_batch(["iraqzone here"])).tolist() == [0, 4, 8, 13]


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_400), max_size=12))
@settings(deadline=None)
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(
        pa.array([ids, None, [None, -3]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [library.decode(ids, skip_special_tokens=False), "", ""]


def test_edge_case_texts_round_trip_through_spark(spark, vocabulary, library):
    rows = collect_sorted_by_id(
        bpe.decode(
            bpe.encode(make_documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
        )
    )
    assert [row.token_ids for row in rows] == reference_token_ids(
        library, EDGE_CASE_TEXTS
    )
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
