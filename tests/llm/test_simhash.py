import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from corridora.llm import queries, simhash
from corridora.llm.components import connected_components
from tests.support.compare import assert_rows, table


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: list[tuple], radius: int = 2) -> list[tuple]:
    unvisited, result = list(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for _, bits in group:
            group += [
                other for other in unvisited if (bits ^ other[1]).bit_count() <= radius
            ]
            unvisited = [
                other for other in unvisited if (bits ^ other[1]).bit_count() > radius
            ]
        group_id = min(
            (doc_id for doc_id, _ in group if doc_id is not None), default=None
        )
        result += [(*member, group_id) for member in group]
    return result


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_sample_document_groups_match_reference(spark, data_dir):
    docs = table(data_dir, "documents")
    groups = reference_groups(
        [(doc["doc_id"], reference_fingerprint(doc["text"])) for doc in docs]
    )
    expected = [(doc_id, f"{bits:016x}", group_id) for doc_id, bits, group_id in groups]
    assert_rows(queries.near_duplicates(spark, data_dir), expected)


def test_groups_and_deduplicates_edge_case_rows(frame, odd_rows):
    docs = [
        *odd_rows,
        (1, "É\x0bA\xa0b\x1cc"),
        (2, "É a\xa0B\x1cc"),
        (3, "é a\xa0b\x1cc"),
    ]
    groups = reference_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    )
    expected = [
        (doc_id, to_signed_int64(bits), group_id) for doc_id, bits, group_id in groups
    ]
    assert_rows(simhash.group_near_duplicates(frame(docs)), expected)
    deduplicated_df = simhash.drop_near_duplicates(frame(docs))
    assert deduplicated_df.columns == frame(docs).columns
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        {(group_id, "extra") for *_, group_id in groups},
    )


@pytest.mark.parametrize("radius, segments", [(0, None), (2, 1), (2, 5), (3, 3)])
def test_tile_pruning_preserves_all_edges(spark, radius, segments):
    rng, fingerprints = random.Random(radius), []
    for bits in [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(10))]:
        for _ in range(50):
            for _ in range(rng.choice([0, 1, 2, 2, 2, 3, 4])):
                bits ^= 1 << rng.randrange(64)
            fingerprints.append((rng.getrandbits(40), bits))
    fingerprints_df = spark.createDataFrame(
        [(i, to_signed_int64(bits)) for i, bits in fingerprints],
        ["doc_id", "fingerprint"],
    )
    actual_df = simhash.group_fingerprints(
        fingerprints_df, radius, tile_size=8, segments=segments
    )
    assert_rows(
        actual_df.drop("fingerprint"),
        [row[::2] for row in reference_groups(fingerprints, radius)],
    )


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(9_000, leaf) for leaf in range(1_000, 3_000)]
    roots_df = connected_components(spark.createDataFrame(edges, ["high", "low"]))
    assert_rows(roots_df.groupBy("root").count(), [(0, 299), (1_000, 2_000)])


def test_drop_near_duplicates_handles_empty_input(frame):
    assert simhash.drop_near_duplicates(frame([])).isEmpty()
