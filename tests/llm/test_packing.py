"""Tests for splitting documents into token pieces and bin-packing them into sequences."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimgraph.llm import packing, queries
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
)
from tests.support.tables import bag, create_df, read_rows


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def get_contiguous_sequence_lengths(rows) -> list[int]:
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_is_optimal(items, capacity):
    selected = packing.solve_subset_sum(sorted(set(items)), Counter(items), capacity)
    sums = {
        sum(subset) for n in range(len(items) + 1) for subset in combinations(items, n)
    }
    assert Counter(selected) <= Counter(items)
    assert sum(selected) == max(total for total in sums if total <= capacity)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_each_item_once_within_bin_capacity(items):
    bins = list(packing.pack_bins(items, 20))
    assert sorted(item for bin_items in bins for item in bin_items) == sorted(items)
    assert all(sum(bin_items) <= 20 for bin_items in bins)


def test_packs_tighter_than_greedy_fit():
    assert list(packing.pack_bins([5, 4, 3, 3, 3, 2], 10)) == [[5, 3, 2], [4, 3, 3]]


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_pieces_match_full_text_tokenization(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 20_000)),
        (50, "a " * 63),
        (50, "a " * 63),
    ]
    pieces_df = packing.tokenize_into_pieces(
        create_corpus_df(spark, rows, True), queries.get_tokenizer_path(name), 1, 64
    )
    assert bag(pieces_df) == bag(reference_chunks(rows, name, 64))


def test_packing_plan_matches_reference_and_is_near_optimal(spark, sample):
    rows = queries.packing_plan(spark, sample).collect()
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample, "documents")]
    expected = reference_chunks(docs, queries.PACKING_TOKENIZER, 4096)
    assert bag(row[:5] for row in rows) == bag(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = get_contiguous_sequence_lengths(rows)
    assert max(lengths) <= 4096 and len(lengths) <= ceil(sum(lengths) / 4096) + 1


def test_distributes_duplicate_rows_across_pools_and_preserves_columns(spark):
    pieces_df = create_corpus_df(spark, [(None, None)] * 600, True).selectExpr(
        "*", "3 AS length", "9 AS offset"
    )
    packed_df = packing.pack_pieces(pieces_df, 10, pool_size=100)
    rows = packed_df.collect()
    assert packed_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "length",
        "offset",
        "sequence_id",
    ]
    assert len(rows) == 600 and len(get_contiguous_sequence_lengths(rows)) <= 206
    assert max(Counter(row.sequence_id % 6 for row in rows).values()) < 200


def test_assembles_sequences_in_offset_order(spark):
    rows = [(n, generate_text(n, n)) for n in range(12)]
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            create_corpus_df(spark, rows), tokenizer_path, 1, 16
        ),
        16,
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert piece.offset in sequence.offsets


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        packing.pack_pieces(
            queries.build_training_pieces(create_corpus_df(spark, [])), 4096
        ).count()
        == 0
    )
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="length from 1 to 10"):
            packing.pack_pieces(create_df(spark, "length bigint", [(length,)]), 10)
