"""Tests that caching token IDs per word never changes the encoding of a text."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimgraph.llm import queries
from claimgraph.llm.token_ids import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *"The the 's 'S 'll É é ß İ Σ Да 1 漢 😀 . , .. ' - <|endoftext|> <|ENDOFTEXT|>".split(),
    *"   \n\t  \x1c\x85\x00́",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


def assert_matches_tokenizer(encoder, tokenizer, texts):
    expected_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    actual = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    assert actual.to_pylist() == [
        struct.pack(f"<{len(ids)}I", *ids) for ids in expected_ids
    ]


@pytest.mark.parametrize("cache_bytes", [0, 2**20])
def test_token_ids_match_reference_tokenizer(cache_bytes):
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    encoder = Encoder(tokenizer_path, cache_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path)

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(st.lists(TEXTS, max_size=6))
    def check(texts):
        assert_matches_tokenizer(encoder, tokenizer, texts)

    check()


def test_preserves_case_for_cased_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    tokenizer.normalizer = None
    tokenizer.save(str(tmp_path / "cased.json"))
    texts = ["The the THE. the,", generate_text(1, 2000).title(), *EDGE_CASE_TEXTS[1:]]
    assert_matches_tokenizer(Encoder(str(tmp_path / "cased.json")), tokenizer, texts)
