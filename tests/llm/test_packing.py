import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corridora.llm import queries
from corridora.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from corridora.llm.packing_plan import plan_layouts
from corridora.llm.tokens import encode_documents
from tests.support.compare import assert_rows, table


def reference_pieces(ids: list[int], capacity: int) -> list[tuple]:
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (piece, start, end - start, np.array(ids[start:end], "<u4").tobytes())
        for piece, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return len(remaining_capacities)


def assert_gapless(pieces, capacity: int) -> int:
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_packs_every_piece_and_is_no_worse_than_best_fit(counts):
    layouts = plan_layouts(counts, 40)
    packed_counts = Counter()
    for remaining, runs, n_sequences in layouts:
        assert (
            0 <= remaining == 40 - sum(length * n_pieces for length, n_pieces in runs)
        )
        for length, n_pieces in runs:
            packed_counts[length] += n_pieces * n_sequences
    assert packed_counts == counts
    assert sum(layout.sequences for layout in layouts) <= reference_best_fit(
        list(packed_counts.elements()), 40
    )


@pytest.mark.parametrize(
    "counts", [{40: 1, 30: 2}, {31: 1, 23: 3}, {44: 1, 26: 1, 17: 1, 13: 1}]
)
def test_pairs_and_triples_fill_gaps_exactly_at_any_scale(counts):
    (layout,) = plan_layouts(
        {length: count * 10**11 for length, count in counts.items()}, 100
    )
    assert (layout.room, layout.sequences) == (0, 10**11)


def test_sample_documents_are_packed_near_optimally(spark, data_dir, plain_ids):
    packed_rows = queries.packed_documents(spark, data_dir).collect()
    expected = [
        (doc["doc_id"], *piece_metadata, zlib.crc32(ids))
        for doc in table(data_dir, "documents")
        for *piece_metadata, ids in reference_pieces(plain_ids(doc["text"]), 1024)
    ]
    assert_rows([piece[:5] for piece in packed_rows], expected)
    min_sequences = math.ceil(sum(piece.length for piece in packed_rows) / 1024)
    assert assert_gapless(packed_rows, 1024) <= 1.005 * min_sequences


def test_edge_case_rows_are_assembled_without_data_loss(frame, odd_rows, plain_ids):
    docs = [
        *odd_rows,
        (1, " a" * 63),
        (2, " a" * 64),
        *((n, "same size") for n in range(3, 300)),
    ]
    packed_df = pack_pieces(split_into_pieces(encode_documents(frame(docs)), 64), 64)
    assert_gapless(packed_df.collect(), 64)
    unpacked = [
        (
            entry.doc_id,
            entry.piece,
            sequence.ids[4 * entry.offset : 4 * (entry.offset + entry.length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for entry in sequence.pieces
    ]
    expected = [
        (doc_id, piece, ids)
        for doc_id, text in docs
        for piece, _, _, ids in reference_pieces(plain_ids(text), 64)
    ]
    assert_rows(unpacked, expected)


def test_packing_is_independent_of_row_order_and_extra_columns(frame):
    pieces_df = frame((doc_id, None) for doc_id in range(200)).drop("piece", "length")
    pieces_df = pieces_df.selectExpr("*", "0 AS piece", "doc_id % 7 + 1 AS length")
    packed_df = pack_pieces(pieces_df, 16)
    assert set(packed_df.columns) == set(pieces_df.columns)
    assert_rows(packed_df, pack_pieces(pieces_df.repartition(5), 16))
    with pytest.raises(ValueError, match="1 to 6 tokens"):
        pack_pieces(pieces_df, 6)


def test_empty_input_produces_no_sequences(frame, tokenizer_dir):
    assert pack_pieces(split_into_pieces(encode_documents(frame([])))).isEmpty()
