"""Detect and mask PII with weak supervision, using only native Spark expressions.

Finders generate candidate spans, and labelers vote on each using format, checksums, gazetteers and
context. Spark aggregates the vote patterns over the whole corpus. The resulting small table is used
to estimate labeler reliabilities, and the weighted votes train one classifier per finder, which
makes the final prediction.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import (
    ColumnLike,
    column,
    build_struct,
    make_unique_name,
    with_costly,
)
from corridora.llm.expressions import let, prefix_scan, sanitize_text
from corridora.llm.logistic import fit_logistic
from corridora.llm.pii_finders import FINDERS, NON_PII_CUES, KINDS, SpanFinder, any_of
from corridora.llm.weak_supervision import estimate_reliabilities, compute_posteriors

# Labeler names and their prior reliabilities.
LABELERS = {
    "checksum": 0.97,
    "shape": 0.7,
    "gazetteer": 0.8,
    "cue": 0.9,
    "boundary": 0.85,
}

# Classifier features in addition to the votes: an intercept, a long value, a multi-part value,
# an opening quote, and a preceding colon or equals sign.
_FEATURE_PATTERNS = (
    ("value", ""),
    ("value", ".{24}"),
    ("value", "[ .-]"),
    ("before", r"[\"']\z"),
    ("before", r"[:=]\W{0,2}\z"),
)
_CONTEXT_CHARS = 40
_ALL_ABSTAIN_PROBABILITY = 0.05
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler ``reliabilities`` and logistic regression ``coefficients`` per finder."""

    reliabilities: dict[str, float]
    coefficients: list[list[float]]


def fit_span_classifier(docs_df: DataFrame) -> SpanClassifier:
    """Fit a classifier on the candidate spans of all documents; no labels are required.

    Votes and features have low cardinality, so the number of rows collected is bounded regardless
    of corpus size. For a finder with no candidates, the classifier reduces to a weighted vote.
    """
    candidates_df = docs_df.select(F.inline_outer(_find_candidate_spans("text")))
    patterns = sorted(
        candidates_df.groupBy("finder", "features").count().dropna().collect()
    )
    num_labelers = len(LABELERS)
    num_features = len(LABELERS) + len(_FEATURE_PATTERNS)
    finder_ids = np.array([row.finder for row in patterns], int)
    features = np.array([row.features for row in patterns], float).reshape(
        -1, num_features
    )
    counts = np.array([row["count"] for row in patterns], float)
    votes = features[:, :num_labelers]
    reliabilities = estimate_reliabilities(
        votes, counts, np.array(list(LABELERS.values()))
    )
    # Add one synthetic example per single-labeler vote and one with no votes, so no case is unseen.
    synthetic = np.vstack(
        [np.eye(num_labelers + 1, num_features), -np.eye(num_labelers, num_features)]
    )
    synthetic[:, num_labelers] = 1
    coefficients = []
    for finder_id in range(len(FINDERS)):
        examples = np.vstack([features[finder_ids == finder_id], synthetic])
        weights = np.append(counts[finder_ids == finder_id], np.ones(len(synthetic)))
        probs = compute_posteriors(examples[:, :num_labelers], reliabilities)
        targets = np.where(
            examples[:, :num_labelers].any(axis=1), probs, _ALL_ABSTAIN_PROBABILITY
        )
        coefficients.append(
            fit_logistic(examples, targets, weights, penalty=0.02).tolist()
        )
    return SpanClassifier(dict(zip(LABELERS, reliabilities.tolist())), coefficients)


def detect_pii_spans(classifier: SpanClassifier, text: ColumnLike = "text") -> Column:
    """Return sorted PII spans: ``start`` and ``end`` in code points, ``kind`` and ``is_base``.

    Base spans are well-formed email addresses, IP addresses, card numbers and international phone
    numbers. They are always reported, even when they overlap. Other spans are reported if the
    classifier accepts them and they are not nested in another span. Null or empty text has no spans.
    """
    coefficients = F.lit(classifier.coefficients)

    def is_pii(span: Column) -> Column:
        terms = F.zip_with(
            span["features"], coefficients[span["finder"]], lambda x, w: x * w
        )
        return span["is_base"] | (
            F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) > 0
        )

    def to_sortable_struct(span: Column) -> Column:
        fields = {name: span[name] for name in ("finder", "end", "kind", "is_base")}
        return build_struct(start=span["start"], longest_first=-span["end"], **fields)

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
            )

        filtered_spans = let(_running_max_end(spans), filter_spans)
        return F.transform(
            filtered_spans, lambda span: span.dropFields("longest_first", "finder")
        )

    pii_spans = F.filter(_find_candidate_spans(text), is_pii)
    return let(
        F.sort_array(F.transform(pii_spans, to_sortable_struct)), drop_nested_spans
    )


def masked(text: ColumnLike, spans: ColumnLike) -> Column:
    """Replace each span from :func:`detect_pii_spans` with its kind, such as ``[EMAIL]``.

    Text without spans, including null text, is returned unchanged.
    """
    spans = column(spans)

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one byte-order mark, so prepend one to preserve any in the text.
            part = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

        def build_masked_segment(span: Column, i: Column) -> Column:
            mask = F.format_string("[%s]", F.upper(span["kind"]))
            segment = F.concat(slice_text(max_ends[i], span["start"]), mask)
            return F.when(span["end"] > max_ends[i], segment)

        suffix = slice_text(max_ends[F.size(spans)], F.length(sanitize_text(text)))
        return F.concat(
            F.array_join(F.transform(spans, build_masked_segment), ""), suffix
        )

    # UTF-32 is fixed-width, so the cost of a slice does not grow with its offset.
    utf32_text = F.encode(sanitize_text(text), "UTF-32")
    running_max = _running_max_end(spans)
    result = let(
        utf32_text,
        lambda utf32: let(running_max, lambda ends: apply_masks(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, result).otherwise(column(text))


def mask_personal_data(docs_df: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Mask PII in ``text`` using :func:`masked`, preserving all rows and other columns."""
    spans_col = make_unique_name("spans", docs_df.columns)
    spans_df = with_costly(docs_df, **{spans_col: detect_pii_spans(classifier)})
    return spans_df.withColumn("text", masked("text", spans_col)).drop(spans_col)


def format_spans(spans: ColumnLike) -> Column:
    """Format spans as comma-separated ``kind:start:end``, ordered by kind and then by start."""

    def to_sortable_label(span: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        kind_order = F.array_position(F.lit(list(KINDS)), span["kind"])
        return build_struct(kind=kind_order, start=span["start"], label=label)

    return F.array_join(
        F.sort_array(F.transform(column(spans), to_sortable_label))["label"], ","
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _find_candidate_spans(text: ColumnLike) -> Column:
    """Return the candidate spans from all finders, each with its labeler votes and features."""
    prefilters = sorted({finder.needs for finder in FINDERS})

    def find_all(sanitized: Column, hits: Column) -> Column:
        spans_per_finder = (
            F.when(
                hits[prefilters.index(finder.needs)],
                _apply_finder(finder_id, sanitized),
            )
            for finder_id, finder in enumerate(FINDERS)
        )
        return F.flatten(F.array_compact(F.array(*spans_per_finder)))

    def prefilter_and_find(sanitized: Column) -> Column:
        return let(
            F.array(*map(sanitized.rlike, prefilters)),
            lambda hits: find_all(sanitized, hits),
        )

    return let(sanitize_text(text), prefilter_and_find)


def _apply_finder(finder_id: int, text: Column) -> Column:
    """Return one finder's candidate spans, with offsets from cumulative match and gap lengths."""
    finder = FINDERS[finder_id]

    def build_candidate(match: Column) -> Column:
        value = match["value"]
        is_valid = finder.check(value) if finder.check else F.lit(True)
        features = (
            match[field].rlike(pattern).cast("int")
            for field, pattern in _FEATURE_PATTERNS
        )
        return build_struct(
            start=match["end"] - F.length(value),
            end=match["end"],
            finder=F.lit(finder_id),
            kind=F.lit(finder.kind),
            is_base=is_valid if finder.is_base else F.lit(False),
            features=F.array(*_apply_labelers(finder, match), *features),
        )

    def build_spans(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        matches = F.transform(
            prefix_scan(strides, lambda a, b: a + b),
            lambda end, i: build_struct(
                value=values[i],
                end=end,
                before=F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS),
                after=F.substring(gaps[i + 1], 1, 2),
            ),
        )
        plausible_matches = F.filter(
            matches, lambda match: match["value"].rlike(finder.plausible)
        )
        return F.transform(plausible_matches, build_candidate)

    def build_spans_if_matched(values: Column) -> Column:
        gaps_expr = F.split(text, finder.pattern)
        return F.when(
            F.size(values) > 0, let(gaps_expr, lambda gaps: build_spans(values, gaps))
        )

    return let(
        F.regexp_extract_all(text, F.lit(finder.pattern), 0), build_spans_if_matched
    )


def _apply_labelers(finder: SpanFinder, match: Column) -> list[Column]:
    """Return each labeler's vote: 1 for PII, -1 for non-PII, 0 to abstain."""

    def matches(field: str, pattern: str | None) -> Column:
        return match[field].rlike(pattern).cast("int") if pattern else F.lit(0)

    def vote(
        field: str, positive_pattern: str | None, negative_pattern: str | None
    ) -> Column:
        return matches(field, positive_pattern) - matches(field, negative_pattern)

    def build_cue_pattern(words: str, max_gap: int) -> str:
        return rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})[^0-9]{{0,{max_gap}}}\z"

    non_pii_pattern = build_cue_pattern(any_of(NON_PII_CUES), 9)
    left_boundary_vote = vote("before", None, r"(?:[\p{L}0-9]|[0-9][.,-])\z")
    right_boundary_vote = vote("after", None, r"^(?:[\p{L}0-9]|[.,-][0-9])")
    votes = {
        "checksum": (
            finder.check(match["value"]).cast("int") * 2 - 1
            if finder.check
            else F.lit(0)
        ),
        "shape": vote("value", finder.usual, finder.unusual),
        "gazetteer": vote("value", finder.listed, finder.barred),
        "cue": vote("before", build_cue_pattern(finder.cues, 14), non_pii_pattern),
        "boundary": F.least(left_boundary_vote, right_boundary_vote),
    }
    return [votes[name] for name in LABELERS]
