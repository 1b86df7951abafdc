import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corridora.llm import queries
from corridora.llm.decontamination import (
    MatchSettings,
    find_closest_passage,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.support.compare import assert_rows, collect_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "Wie groß ist die Straße, which runs from the old mill down to the river bank?"
)


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def reference_edit_distance(item: list, words: list, match_substring: bool) -> int:
    row = [0 if match_substring else i for i in range(len(words) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[i] + 1)
            )
    return min(row) if match_substring else row[-1]


@settings(max_examples=300)
@given(st.lists(st.sampled_from("abc"), min_size=1), st.lists(st.sampled_from("abcd")))
def test_closest_passage_matches_reference_edit_distance(item, words):
    distance, start, end = find_closest_passage(item, words)
    assert distance == reference_edit_distance(item, words, True)
    assert distance == reference_edit_distance(item, words[start:end], False)


def test_counts_benchmark_leaks_in_sample_documents(spark, data_dir):
    items = [
        f" {' '.join(tokenize_words(item['text']))} "
        for item in table(data_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: f" {' '.join(tokenize_words(doc['text']))} "
        for doc in table(data_dir, "documents")
    }
    expected = [
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "n_items"), expected
    )


def test_fuzzy_matching_meets_target_recall_without_false_positives(frame, data_dir):
    rng = random.Random(5)
    corpus_words = [
        word
        for doc in table(data_dir, "documents")[:30]
        for word in tokenize_words(doc["text"])
    ]
    items = [tokenize_words(item["text"]) for item in table(data_dir, "benchmark")]
    items += [rng.choices(corpus_words, k=size) for size in (6, 81, 300)]
    docs, expected = [], set()
    for doc_id in range(900):
        item = items[doc_id % len(items)]
        passage = list(item)
        for _ in range(rng.choice([1, len(item) // 5, len(item) // 5, len(item) // 3])):
            position, (n_deleted, n_inserted) = rng.randrange(len(passage)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            passage[position : position + n_deleted] = rng.choices(
                corpus_words, k=n_inserted
            )
        prefix, suffix = (
            rng.choices(corpus_words, k=rng.choice([0, 20])) for _ in range(2)
        )
        docs.append((doc_id, " ".join(prefix + passage + suffix)))
        if (
            distance := reference_edit_distance(item, prefix + passage + suffix, True)
        ) <= len(item) // 5:
            expected.add((doc_id, distance, doc_id % len(items)))
    matched_df = with_benchmark_matches(
        frame(docs), frame(enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    actual = set(
        collect_rows(
            matched_df.select("doc_id", F.inline("matches")).drop("start", "end")
        )
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 600


def test_matches_edge_case_rows_in_single_and_multiple_passes(frame, odd_rows):
    uppercase_question = QUESTION.upper().replace(" ", "\n")
    long_text = "ß filler " * 50_000 + uppercase_question
    docs_df = frame(
        [
            *odd_rows,
            (1, long_text),
            (None, "Yes or no? " + QUESTION),
            (2, QUESTION[:40]),
        ]
    )
    items = [(7, QUESTION), (7, QUESTION), (None, "yes or no"), (8, None), (9, "?")]
    benchmark_df = frame(items, ITEMS_SCHEMA)
    expected = [
        (1, 0, 7, 450_000, len(long_text) - 1),
        (None, 0, None, 0, 9),
        (None, 0, 7, 11, 87),
    ]
    for match_settings in (MatchSettings(), MatchSettings(characters_per_pass=40)):
        matched_df = with_benchmark_matches(docs_df, benchmark_df, match_settings)
        assert_rows(matched_df.select("doc_id", F.inline("matches")), expected)
        assert_rows(
            drop_contaminated(docs_df, benchmark_df, match_settings),
            frame([*odd_rows, (2, QUESTION[:40])]),
        )


def test_drop_contaminated_handles_empty_inputs(frame):
    assert (
        drop_contaminated(frame([(1, QUESTION)]), frame([], ITEMS_SCHEMA)).count() == 1
    )
    assert drop_contaminated(frame([]), frame([(1, QUESTION)], ITEMS_SCHEMA)).isEmpty()
    assert (
        drop_contaminated(frame([(1, None)]), frame([(1, "one")], ITEMS_SCHEMA)).count()
        == 1
    )
