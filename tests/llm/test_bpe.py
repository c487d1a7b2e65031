"""Tests for byte-pair encoding, using the ``tokenizers`` library as the reference."""

import json
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fairnight.llm import bpe
from tests.llm.support import documents, make_edge_case_rows, prose, table
from tests.support import assert_same_rows, collect_tuples

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0 \x1c\x85\0a'sΣİé́🙂1!",
    "  ",
    "aaaaaaa",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def both(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()
    return bpe.Vocabulary(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_library(vocabulary, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded).to_pylist() == [
        tokenizer.decode(ids, False) for ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_library(*both(name), texts)


@settings(deadline=None, database=None)
@given(
    st.permutations(
        [("a", "a"), ("a", "b"), ("ab", "a"), ("aa", "a"), ("a", "aa"), ("b", "ab")]
    ),
    st.text("abc "),
)
def test_supports_any_merge_order(merges, text):
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "aa", "ab", "aba", "aaa", "bab"])
    }
    tokenizer = Tokenizer(models.BPE(token_to_id, list(merges)))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert_matches_library(
        bpe.Vocabulary(tokenizer.to_str()), tokenizer, [text, "abababaaaaaa"]
    )


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 60)
    for seed in (1, 2, 1):
        assert_matches_library(*both(TOKENIZER_FILES[0]), [prose(seed, 40)])


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, prose(1, 200_000)),
        (2, "x" * 50_000),
        *make_edge_case_rows("It's <|endoftext|> ÉTÉ\r\n"),
    ]
    path, (_, tokenizer) = bpe.get_tokenizer_uri(TOKENIZER_FILES[1]), both(
        TOKENIZER_FILES[1]
    )
    encoded_df = bpe.encode(documents(spark, rows), path, with_decoded=True)
    assert_same_rows(
        encoded_df.collect(),
        [
            (doc_id, tokenizer.encode(text or "").ids, text or "")
            for doc_id, text in rows
        ],
    )
    assert_same_rows(
        bpe.decode(encoded_df, path).collect(),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_skips_null_and_unknown_token_ids(spark):
    tokens_df = table(
        spark,
        [(1, None), (2, [None, 320, -1, 99_999, 49_407])],
        "doc_id bigint, token_ids array<int>",
    )
    assert collect_tuples(
        bpe.decode(tokens_df, bpe.get_tokenizer_uri(TOKENIZER_FILES[0]))
    ) == [(1, ""), (2, "a</w> <|endoftext|>")]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(both(TOKENIZER_FILES[0])[1].to_str())
    for override in (
        {"model": {**config["model"], "dropout": 0.1}},
        {"pre_tokenizer": None},
    ):
        with pytest.raises(ValueError):
            bpe.Vocabulary(json.dumps(config | override))
