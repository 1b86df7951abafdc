"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corridora.functions.columns import ColumnLike, build_struct, make_unique_name
from corridora.llm.batches import (
    as_list,
    flatten_list_array,
    map_texts,
    sizes_to_offsets,
)
from corridora.llm.components import connected_components, compute_local_stars
from corridora.operators.joins import join_lookup
from corridora.session import checkpoint

SHINGLE_WORDS = 3
RADIUS = 2
TILE_SIZE = 512

_BITS = 64
_SEED = 42
_MAX_SEGMENTS = 16
# Shuffling one fingerprint costs about as much as this many comparisons.
_COMPARISONS_PER_SHUFFLED_ROW = 500
_LINKS_PER_BATCH = 1 << 20


def fingerprint(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a ``bigint``.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words (all words if there are fewer) is joined with spaces and hashed with
    XXH64. A bit is set if it is set in more than half of the hashes, so null or blank text gives 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            _compute_simhash(text, shingle_words)
            for text in as_list(texts.cast(pa.binary()))
        ]
        return pa.array(np.frombuffer(b"".join(hashes), "<i8"))

    return map_texts(text, compute_fingerprints, "bigint")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents share an edge if their fingerprints are within Hamming distance ``radius``, and
    ``component_id`` is the smallest id in the connected component. Blank texts are matched like any
    others. Null ids are ignored when labelling, so a component with only null ids is labelled null.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then row hash.
    """
    key_col, rank_col = (
        make_unique_name(name, docs.columns) for name in ("key", "nth")
    )
    doc_key = build_struct(
        unnamed=F.isnull("doc_id"), doc_id="doc_id", text=F.xxhash64("text")
    )
    keyed_docs = docs.select(doc_key.alias("doc_id"), "text")
    groups = group_near_duplicates(keyed_docs, shingle_words, radius)
    duplicates = (
        groups.where(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .toDF(key_col)
    )
    row_hash = F.xxhash64(
        F.to_json(F.struct(*(docs[i] for i in _non_text_column_indices(docs))))
    )
    window = Window.partitionBy(key_col).orderBy(row_hash, F.isnull("text"))
    ranked = docs.withColumn(key_col, doc_key).withColumn(
        rank_col, F.row_number().over(window)
    )
    return (
        ranked.where(F.col(rank_col) == 1)
        .join(duplicates, key_col, "left_anti")
        .drop(key_col, rank_col)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    segments: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    See :func:`find_near_duplicate_edges` for how fingerprints are matched.
    """
    fingerprints = checkpoint(fingerprints.select("doc_id", "fingerprint"))
    distinct_df = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, radius, tile_size, segments)
    )
    with_roots = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = join_lookup(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, lookup, ["fingerprint"])


def find_near_duplicate_edges(
    distinct_df: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    segments: int | None = None,
) -> DataFrame:
    """Return edges that connect all distinct fingerprints within Hamming distance ``radius``.

    Fingerprints are bucketed by popcount and split into tiles, which are compared exhaustively.
    A bit flip changes one popcount by one, so tile pairs whose popcounts differ by more than the
    radius can be pruned without missing matches. A single popcount over all 64 bits prunes two
    thirds of the work. More ``segments`` prune more, and the default grows with the corpus size.
    Neither ``segments`` nor ``tile_size`` affects the resulting components.
    """
    if radius < 0:
        raise ValueError("The radius cannot be negative")
    segments = segments or _choose_segment_count(distinct_df.count(), radius)
    base = math.ceil(_BITS / segments) + 1
    popcounts = distinct_df.select(
        "fingerprint", _population_counts(segments, base).alias("counts")
    )
    tile_counts = popcounts.groupBy("counts").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    tiles = checkpoint(
        join_lookup(popcounts, tile_counts, ["counts"])
        .groupBy("counts", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"))
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    deltas = F.lit(_population_count_deltas(segments, base, radius))
    neighbors = tiles.select("*", F.explode(deltas).alias("step"))
    neighbors = neighbors.withColumn("other_counts", F.col("counts") + F.col("step"))
    first_part = F.when(F.col("step") == 0, F.col("part")).otherwise(0)
    last_parts = (
        tiles.groupBy("counts").agg(F.max("part")).toDF("other_counts", "last_part")
    )
    candidates = join_lookup(neighbors, last_parts, ["other_counts"]).select(
        "tile",
        "other_counts",
        F.explode(F.sequence(first_part, "last_part")).alias("other_part"),
    )
    join_keys = ["other_counts", "other_part"]
    pairs = candidates.join(tiles.toDF(*join_keys, "other_tile"), join_keys)
    compare = partial(_compare_tiles, radius)
    return pairs.select("tile", "other_tile").mapInArrow(
        compare, "high bigint, low bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _non_text_column_indices(docs: DataFrame) -> list[int]:
    return [i for i, name in enumerate(docs.columns) if name.lower() != "text"]


def _population_counts(segments: int, base: int) -> Column:
    """Pack the per-segment popcounts into one integer, as digits in the given ``base``."""
    packed = F.lit(0).cast("bigint")
    for segment in range(segments):
        mask = np.uint64(sum(1 << bit for bit in range(segment, _BITS, segments))).view(
            np.int64
        )
        packed = packed * base + F.bit_count(F.col("fingerprint").bitwiseAND(int(mask)))
    return packed


def _population_count_deltas(segments: int, base: int, radius: int) -> list[int]:
    """Return the non-negative :func:`_population_counts` deltas for up to ``radius`` bit flips."""
    flips = [0, *(sign * base**digit for digit in range(segments) for sign in (1, -1))]
    deltas = {0}
    for _ in range(radius):
        deltas = {delta + flip for delta in deltas for flip in flips}
    return sorted(delta for delta in deltas if delta >= 0)


def _choose_segment_count(n_fingerprints: int, radius: int) -> int:
    """Return the segment count with the lowest estimated cost.

    More segments reduce comparisons but shuffle each tile to more neighbors.
    """

    def estimate_cost(segments: int) -> float:
        change_counts = range(min(segments, radius) + 1)
        n_neighbors = sum(
            2**n * math.comb(segments, n) * math.comb(radius, n) for n in change_counts
        )
        bucket_size = n_fingerprints * (math.pi * _BITS / segments) ** (-segments / 2)
        return n_neighbors * (bucket_size + _COMPARISONS_PER_SHUFFLED_ROW)

    return min(range(1, _MAX_SEGMENTS + 1), key=estimate_cost)


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges, n_edges = [np.empty((2, 0), np.int64)], 0

    def build_edge_batch() -> pa.RecordBatch:
        return pa.record_batch(
            list(compute_local_stars(*np.hstack(edges))), names=["high", "low"]
        )

    for batch in batches:
        for tile, other_tile in zip(*map(_unpack_tiles, batch.columns)):
            distances = np.bitwise_count((tile[:, None] ^ other_tile).view(np.uint64))
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(other_tile)
            )
            if len(rows):
                edges.append(np.stack([tile[rows], other_tile[columns]]))
                n_edges += len(rows)
            if n_edges >= _LINKS_PER_BATCH:
                yield build_edge_batch()
                edges, n_edges = edges[:1], 0
    yield build_edge_batch()


def _unpack_tiles(column: pa.Array) -> list[np.ndarray]:
    values, sizes = flatten_list_array(column)
    return np.split(values, sizes_to_offsets(sizes)[1:])[:-1]
