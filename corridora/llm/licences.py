"""Sentence-based licence detection using only built-in Spark expressions.

Each text is split into sentences, which are normalised and matched against known licence sentences.
Ordered rules then map the resulting sequence of sentence ids to licences. This follows
German, Manabe and Inoue (2010). No shuffle is required.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from corridora.functions.columns import ColumnLike, map_lookup, build_struct
from corridora.llm.expressions import let, sanitize_text
from corridora.llm.licence_rules import (
    CATEGORIES,
    KEYWORDS,
    LEGAL_WORDING_PATTERN,
    NEUTRAL_SENTENCE_IDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
)

# Whitespace after sentence-ending punctuation (except abbreviations), or a line that is blank or
# has only comment markers.
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.|\bver\.|\binc\.|\bltd\.)\s|\n[ \t\r#*/;>%!-]*+\n"
_PUNCTUATION = r"(?:[^a-z0-9+.]|(?<![0-9])\.|\.(?![0-9]))++"


def detect_licences(text: ColumnLike = "text") -> Column:
    """Return a struct of a text's ``licences``, ``category``, ``sentences`` and ``unknown``.

    Licences are distinct and in order of appearance, and the category is that of the most
    restrictive. If no licence is found, it is ``unknown`` when there is legal wording that no rule
    matches, and otherwise ``none``, as for null and empty texts. ``sentences`` lists the matched
    sentence ids, and ``unknown`` the normalised legal sentences that match no known pattern.
    """

    def build_result(sentences: Column) -> Column:
        sentence_ids = F.flatten(sentences["names"])
        unknown_sentences = F.filter(
            sentences, lambda sentence: F.array_contains(sentence["names"], UNKNOWN)
        )["text"]
        return let(
            _apply_rules(sentence_ids),
            lambda tagged_sequence: build_struct(
                licences=_extract_licences(tagged_sequence),
                category=_get_strictest_category(tagged_sequence),
                sentences=sentence_ids,
                unknown=unknown_sentences,
            ),
        )

    sentences = let(F.lower(sanitize_text(text)), _extract_legal_sentences)
    labelled = F.transform(
        sentences,
        lambda sentence: build_struct(
            text=sentence, names=_match_sentence_ids(sentence)
        ),
    )
    return let(labelled, build_result)


def _has_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, KEYWORDS))


def _extract_legal_sentences(lowered: Column) -> Column:
    """Extract and normalise the sentences that contain a licence keyword."""

    def normalise_sentence(sentence: Column) -> Column:
        for variant, canonical in (("licence", "license"), ("©", " copyright ")):
            sentence = F.replace(sentence, F.lit(variant), F.lit(canonical))
        return F.trim(F.regexp_replace(sentence, _PUNCTUATION, " "))

    sentences = F.filter(F.split(lowered, _SENTENCE_END), _has_keyword)
    return F.when(
        _has_keyword(lowered), F.transform(sentences, normalise_sentence)
    ).otherwise(F.array())


def _match_sentence_ids(sentence: Column) -> Column:
    """Return all matching ids by position. Several can match, as headers often omit full stops."""
    positions = F.array(
        *(
            F.regexp_instr(sentence, F.lit(pattern))
            for pattern in SENTENCE_PATTERNS.values()
        )
    )
    matches = F.zip_with(
        positions,
        F.lit(list(SENTENCE_PATTERNS)),
        lambda pos, name: build_struct(at=pos, name=name),
    )
    matched_ids = F.sort_array(F.filter(matches, lambda match: match["at"] > 0))["name"]

    def flag_unknown(sentence_ids: Column) -> Column:
        is_unknown = (F.size(sentence_ids) == 0) & sentence.rlike(LEGAL_WORDING_PATTERN)
        return F.when(is_unknown, F.lit([UNKNOWN])).otherwise(sentence_ids)

    return let(matched_ids, flag_unknown)


def _apply_rules(sentence_ids: Column) -> Column:
    """Join the sentence ids with ``;`` and replace each rule match with ``<licence>;``."""
    sequence = F.concat(F.lit(";"), F.array_join(sentence_ids, ";"), F.lit(";"))
    for rule in RULES:
        sequence = F.regexp_replace(
            sequence, f"(?<=;){rule.sequence}", f"<{rule.licence}>;"
        )
    return F.when(F.size(sentence_ids) > 0, sequence).otherwise("")


def _extract_licences(tagged_sequence: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(tagged_sequence, F.lit("<([^>]+)>")))


def _get_strictest_category(tagged_sequence: Column) -> Column:
    ranks = {rule.licence: CATEGORIES.index(rule.category) for rule in RULES}
    max_rank = F.array_max(
        F.transform(
            _extract_licences(tagged_sequence),
            lambda licence: map_lookup(licence, ranks),
        )
    )
    has_unmatched = tagged_sequence.rlike(
        rf";(?!(?:{'|'.join(NEUTRAL_SENTENCE_IDS)});)\w"
    )
    fallback = F.when(has_unmatched, "unknown").otherwise("none")
    return F.coalesce(F.get(F.lit(list(CATEGORIES)), max_rank), fallback)
