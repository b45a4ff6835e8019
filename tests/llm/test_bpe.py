import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankfolio.llm import bpe
from rankfolio.llm.documents import read_corpus
from rankfolio.llm.queries import token_digests
from rankfolio.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.support import assert_rows, collect_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0'!.0aeé中😀",
    "  ",
    " the",
    *"'s 'll 'S aaa ... <|endoftext|> <|".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def reference_token_ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    ids = bpe.encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == reference_token_ids(tokenizer, texts)
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == texts


def test_encode_matches_reference_across_vocabulary_and_unicode_planes(
    vocabulary, tokenizer
):
    tokens = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(tokens),
        " ".join(tokens),
        " ".join(f"a{c}'s 1{c}" for c in characters),
    ]
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == reference_token_ids(tokenizer, texts)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 51_000), max_size=12))
def test_decode_matches_reference_for_arbitrary_ids(vocabulary, tokenizer, ids):
    decoded = bpe.decode_ids(pa.array([ids], pa.list_(pa.int32())), vocabulary)
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_decode_treats_null_lists_and_invalid_ids_as_empty(vocabulary):
    assert bpe.decode_ids(
        pa.array([None, [64, None, -5, 65]]), vocabulary
    ).to_pylist() == ["", "ab"]


def test_token_digests_match_reference(spark, tokenizer, any_corpus):
    docs = read_corpus(spark, any_corpus, "documents").collect()
    expected = []
    for doc, ids in zip(
        docs, reference_token_ids(tokenizer, [doc.text or "" for doc in docs])
    ):
        digest_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert_rows(token_digests(spark, any_corpus), expected)


def test_round_trip_preserves_other_columns(vocabulary, odd_docs):
    result_df = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    assert_rows(
        result_df.drop("token_ids", "decoded"),
        collect_rows(odd_docs.drop("token_ids", "decoded")),
    )
    assert result_df.filter("decoded != coalesce(text, '')").isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
