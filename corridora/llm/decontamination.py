"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Texts are compared word by word, ignoring case, punctuation and whitespace. A passage matches an
item if their word-level edit distance is at most ``edit_share`` times the item's word count.
Candidates are generated by :mod:`corridora.llm.cgk`, then verified with the exact edit distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from corridora.functions.columns import make_unique_name
from corridora.llm.batches import as_list, map_texts
from corridora.llm.cgk import Probe, WindowIndex, hash_bigrams, window_size
from corridora.llm.expressions import sanitize_text
from corridora.llm.words import Words
from corridora.session import checkpoint

_MATCH_FIELDS = ("distance", "item_id", "start", "end")
_MATCHES_TYPE = pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))


@dataclass(frozen=True)
class MatchSettings:
    """The edit distance threshold and the target recall for passages at that threshold.

    Items are indexed in shards of about ``characters_per_pass`` characters, which bounds the data
    sent to the executors. A larger benchmark requires one pass over the documents per shard.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    characters_per_pass: int = 4_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError("edit_share must lie in [0, 0.5) and recall in (0, 1)")


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    output_col: str = "matches",
) -> DataFrame:
    """Add or replace ``output_col`` with the best match for each item found, sorted by distance.

    ``benchmark`` has ``item_id`` and ``text``. A match has ``distance`` in words, ``item_id``, and
    ``start`` and ``end`` in code points. Items and documents that are null or have no words never
    match, and benchmark items are deduplicated.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items_df = items_df.distinct()
    total_chars = items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    num_shards = total_chars // settings.characters_per_pass + 1

    def match_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        matcher = _Matcher(sorted(shard_df.collect(), key=repr), settings)
        return df.withColumn(
            output_col,
            map_texts("text", matcher.matches, from_arrow_type(_MATCHES_TYPE)),
        )

    if num_shards == 1:
        return match_shard(docs, 0)
    join_key = make_unique_name("digest", [*docs.columns, output_col])
    digest = F.sha2(sanitize_text("text"), 256)
    matches_df = None
    for shard in range(num_shards):
        shard_matches_df = match_shard(docs.select("text"), shard).select(
            digest.alias(join_key), F.explode_outer(output_col)
        )
        shard_matches_df = checkpoint(
            shard_matches_df.where("col IS NOT NULL").distinct()
        )
        matches_df = (
            shard_matches_df
            if matches_df is None
            else matches_df.union(shard_matches_df)
        )
    by_text_df = matches_df.groupBy(join_key).agg(
        F.sort_array(F.collect_list("col")).alias(output_col)
    )
    joined_df = docs.drop(output_col).join(
        by_text_df, digest.eqNullSafe(F.col(join_key)), "left"
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
        join_key
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows for which :func:`with_benchmark_matches` finds a match, preserving all columns."""
    matches_col = make_unique_name("matches", docs.columns)
    annotated_df = with_benchmark_matches(docs, benchmark, settings, matches_col)
    return annotated_df.where(F.size(matches_col) == 0).drop(matches_col)


def find_closest_passage(
    item_words: list[str], words: list[str]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``item_words``.

    Each dynamic programming cell encodes its cost and span start as ``cost * unit_cost + start``.
    """
    vocab = {word: word_id for word_id, word in enumerate(item_words)}
    word_ids = np.array([vocab.get(word, -1) for word in words])
    unit_cost = len(words) + 1
    row = np.arange(unit_cost)
    insertion_costs = row * unit_cost
    for word in item_words:
        previous_row, row = row, row + unit_cost
        np.minimum(
            row[1:],
            previous_row[:-1] + unit_cost * (word_ids != vocab[word]),
            out=row[1:],
        )
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return (*divmod(int(row[end]), unit_cost), end)


class _Matcher:
    """Match texts against one benchmark shard, using one index per window size."""

    def __init__(self, items: list[tuple[int | None, str]], settings: MatchSettings):
        words = Words([text for _, text in items])
        self._items, probes_by_size = [], {}
        for (item_id, _), (start, stop) in zip(items, pairwise(words.bounds.tolist())):
            if stop > start:
                max_edits = int((stop - start) * settings.edit_share + 1e-9)
                probe = Probe(len(self._items), words.hashes[start:stop], max_edits)
                probes_by_size.setdefault(window_size(stop - start), []).append(probe)
                self._items.append(
                    (item_id, " ".join(words.spelled(start, stop)), max_edits)
                )
        self.indexes = [
            WindowIndex(size, probes, settings.recall, settings.seed)
            for size, probes in sorted(probes_by_size.items())
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = Words(as_list(texts))
        results = [[] for _ in range(len(texts))]
        bigrams = hash_bigrams(words.hashes)
        for index in self.indexes:
            candidates = sorted(
                index.candidates(words.hashes, bigrams, words.bounds).tolist()
            )
            for (text_idx, item_idx), rows in groupby(
                candidates, key=lambda row: row[:2]
            ):
                starts = [start for *_, start in rows]
                results[text_idx] += self._verified(
                    words, text_idx, item_idx, starts, index.size
                )
        for text_matches in results:
            text_matches.sort(
                key=lambda match: (
                    match[0],
                    match[1] is not None,
                    match[1] or 0,
                    *match[2:],
                )
            )
        return pa.array(results, _MATCHES_TYPE)

    def _verified(
        self,
        words: Words,
        text_idx: int,
        item_idx: int,
        starts: list[int],
        padding: int,
    ) -> list[tuple]:
        """Return the item's best match, if any, near the candidate start positions."""
        item_id, item_text, max_edits = self._items[item_idx]
        item_words, passages = item_text.split(" "), []
        for first, stop in _merge_intervals(
            starts, padding + max_edits, len(item_words) + padding + max_edits
        ):
            first = max(first, words.bounds[text_idx])
            stop = min(stop, words.bounds[text_idx + 1])
            candidate_words = words.spelled(first, stop)
            if len(set(item_words).difference(candidate_words)) <= max_edits:
                distance, start, end = find_closest_passage(item_words, candidate_words)
                passages.append((distance, first + start, first + end - 1))
        distance, first, last = min(passages, default=(max_edits + 1, 0, 0))
        if distance > max_edits:
            return []
        (start,), (end,) = words.offsets(np.array([first]), np.array([last]))
        return [(distance, item_id, start, end)]


def _merge_intervals(
    positions: list[int], pad_before: int, pad_after: int
) -> Iterator[tuple[int, int]]:
    """Expand ascending positions into padded intervals and merge those that overlap."""
    start = positions[0]
    for position, next_position in zip(positions, [*positions[1:], None]):
        if next_position is None or next_position - pad_before > position + pad_after:
            yield start - pad_before, position + pad_after
            start = next_position
