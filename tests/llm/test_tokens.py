import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corridora.llm import queries, token_store, tokens
from corridora.llm.token_store import ChunkLayout
from corridora.llm.tokens import (
    DEFAULT_TOKENIZER,
    Encoder,
    encode_documents,
    build_text_encoder,
)
from tests.support.compare import assert_rows, collect_rows, table

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\xa0 　᠎﻿.,'<|>_-0aZé日🙂\0",
    *("'s", "'ll", "the", "12", "<|endoftext|>", "é"),
]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return Encoder((tokenizer_dir / DEFAULT_TOKENIZER).read_text("utf-8"))


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=8
    )
)
def test_fragment_encoding_matches_full_text_encoding(
    encoder, plain_ids, monkeypatch, texts
):
    monkeypatch.setattr(tokens, "_REMEMBERED_FRAGMENTS", 50)
    encoded = encoder.encode([text.encode() for text in texts], 2)
    assert encoded.to_pylist() == [ids_to_bytes(plain_ids(text)) for text in texts]


def test_nonstandard_pre_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    definition = json.loads((tokenizer_dir / DEFAULT_TOKENIZER).read_text("utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    text = "One, two.\nThree"
    expected = [*Tokenizer.from_str(definition).encode(text).ids, 7]
    assert Encoder(definition).encode([text.encode()], 7).to_pylist() == [
        ids_to_bytes(expected)
    ]


def test_special_tokens_can_be_encoded_as_plain_text(spark, frame, tokenizer_dir):
    docs_df = frame([(1, "<|endoftext|>")])
    encoders = [
        build_text_encoder(spark, special_as_text=as_text) for as_text in (False, True)
    ]
    assert [
        len(encode_documents(docs_df, encode).first().ids) for encode in encoders
    ] == [8, 32]


def test_sample_documents_round_trip_through_token_store(spark, data_dir, plain_ids):
    docs = sorted(
        (doc["doc_id"], plain_ids(doc["text"])) for doc in table(data_dir, "documents")
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for (doc_id, ids), start in zip(docs, starts)
    ]
    assert_rows(queries.stored_tokens(spark, data_dir), expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_across_chunks_and_shards(
    spark, frame, odd_rows, plain_ids, configure, tmp_path, plane_bits
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_store.write_tokens(
        frame(odd_rows), tmp_path, layout=ChunkLayout(plane_bits, 1001)
    )
    stored_rows = collect_rows(
        token_store.read_tokens(spark, tmp_path, ids_per_task=50_000).orderBy("start")
    )
    assert_rows(
        [row[::2] for row in stored_rows],
        [(i, ids_to_bytes(plain_ids(t))) for i, t in odd_rows],
    )
    doc_ids, starts, token_buffers = zip(*stored_rows)
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(starts) == list(
        accumulate((len(buffer) // 4 for buffer in token_buffers[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob("*.tokens"))) > 2


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_shard_supports_range_reads_without_spark(frame, tmp_path, plane_bits):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 100).tolist()
    encoded = pa.array([ids_to_bytes(ids)])
    layout = ChunkLayout(plane_bits, 10)
    token_store.write_tokens(frame([(1, "")]), tmp_path, lambda _: encoded, layout)
    with next(tmp_path.glob("*.tokens")).open("rb") as file:
        shard = token_store.TokenShard(file)
        for start, stop in [(0, 100), (37, 38), (9, 31), (50, 50), (95, 200)]:
            assert shard.read(start, stop).tolist() == ids[start:stop]


def test_empty_token_store_round_trips(spark, frame, tokenizer_dir, tmp_path):
    token_store.write_tokens(frame([]), tmp_path)
    assert token_store.read_tokens(spark, tmp_path).isEmpty()
