"""License notice detection using a positional index of each template's rarest words and only built-in functions."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.llm.expressions import (
    ascii_lower,
    bind,
    typed_literal,
    split_words,
    expand_struct,
)
from podiumfit.llm.license_templates import MENTIONS, NOTICES, Template

ANCHORS_PER_TEMPLATE = 2
PHRASE_SLACK = 6

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string, length: int, n_anchors: int,
    phrases: array<struct<text: string, offset: int, length: int, slack: int>>,
    shares: array<struct<word: string, share: double>>
>>"""


def tokenize_license_text(text: Column) -> Column:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII. Match positions index into the resulting words."""
    return split_words(ascii_lower(text), _SEPARATORS)


def _parse_template(template: Template) -> tuple[list[str], list[range]]:
    """Return a template's words and the index range of each key phrase."""
    words, phrases = [], []
    for part_idx, part in enumerate(
        re.split(r"[\[\]]", template.text.encode().lower().decode())
    ):
        part_words = re.findall(f"[^{_SEPARATORS}]+", part)
        if part_idx % 2 and part_words:
            phrases.append(range(len(words), len(words) + len(part_words)))
        words += part_words
    if not phrases:
        raise ConfigurationError(
            f"The template '{template.text}' has no key phrase in square brackets."
        )
    return words, phrases


def inverse_document_frequencies(
    docs: DataFrame, text: Column, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    present = array_intersect(
        tokenize_license_text(text), typed_literal(list(vocabulary), "array<string>")
    )
    # Words are never empty, so an empty-string sentinel gives the total document count in the same pass.
    counts = dict(
        docs.select(explode(concat(present, array(lit("")))))
        .groupBy("col")
        .count()
        .collect()
    )
    return {
        word: math.log((counts.get("", 0) + 2) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> tuple[dict, list[dict]]:
    """Build the postings list for each anchor word, and the metadata needed to verify and score each template.

    A template's anchors are the rarest words of its first key phrase. That phrase is required, so the index lookup
    has no false negatives.
    """
    postings, entries = defaultdict(list), []
    for template_idx, template in enumerate(templates):
        words, phrases = _parse_template(template)
        word_idfs = [idf[word] for word in words]
        anchors = sorted(phrases[0], key=word_idfs.__getitem__)[-ANCHORS_PER_TEMPLATE:]
        for offset in anchors:
            postings[words[offset]].append({"template": template_idx, "offset": offset})
        total_idf = sum(idf[word] for word in dict.fromkeys(words))
        entries.append(
            {
                "label": template.label,
                "length": len(words),
                "n_anchors": len(anchors),
                "phrases": [
                    {
                        "text": f" {' '.join(words[phrase.start : phrase.stop])} ",
                        "offset": phrase.start,
                        "length": len(phrase),
                        "slack": 0 if phrase == phrases[0] else PHRASE_SLACK,
                    }
                    for phrase in phrases
                ],
                "shares": [
                    {"word": word, "share": idf[word] / total_idf}
                    for word in dict.fromkeys(words)
                ],
            }
        )
    return postings, entries


def _slice_window(
    words: Column, start: Column, length: Column, slack: Column | int
) -> Column:
    """Return ``length`` words from ``start``, extended by ``slack`` on each side and clamped to the array bounds."""
    window_start = greatest(start - slack, lit(0))
    return F.slice(
        words, window_start + 1, greatest(start + length + slack - window_start, lit(0))
    )


def _match_templates(
    words: Column, postings: Mapping[str, list], entries: Sequence[dict]
) -> Column:
    index = typed_literal(postings, _POSTINGS_TYPE)
    templates = typed_literal(entries, _TEMPLATES_TYPE)

    def get_anchor_hits(word: Column, position: Column) -> Column:
        def to_hit(posting: Column) -> Column:
            return struct(
                (position - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            )

        return when(word.isin(list(postings)), transform(index[word], to_hit))

    def select_candidates(hits: Column) -> Column:
        """Keep start positions implied by all of a template's anchors, which appear as runs of equal sorted hits."""
        return F.filter(
            hits,
            lambda hit, i: hit
            == get(hits, i + templates[hit["template"]]["n_anchors"] - 1),
        )

    def has_key_phrases(candidate: Column) -> Column:
        def is_present(phrase: Column) -> Column:
            window = _slice_window(
                words,
                candidate["start"] + phrase["offset"],
                phrase["length"],
                phrase["slack"],
            )
            return concat(lit(" "), array_join(window, " "), lit(" ")).contains(
                phrase["text"]
            )

        return forall(templates[candidate["template"]]["phrases"], is_present)

    def build_match(candidate: Column) -> Column:
        template = templates[candidate["template"]]
        window = _slice_window(
            words, candidate["start"], template["length"], PHRASE_SLACK
        )
        missing = F.filter(
            template["shares"], lambda entry: ~array_contains(window, entry["word"])
        )
        score = aggregate(missing, lit(1.0), lambda acc, entry: acc - entry["share"])
        return struct(
            template["label"].alias("label"),
            candidate["template"].alias("template"),
            (candidate["start"] + template["phrases"][0]["offset"])
            .cast("long")
            .alias("first_word"),
            greatest(score, lit(0.0)).alias("score"),
        )

    hits = sort_array(flatten(array_compact(transform(words, get_anchor_hits))))
    return transform(
        F.filter(bind(hits, select_candidates), has_key_phrases), build_match
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = MENTIONS + NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of ``(label, template, first_word, score)``, to every row.

    The first pass computes the document frequency of each template word. The second looks up the anchors (the
    highest-IDF words) in each text and keeps positions where all of a template's anchors occur at the expected
    relative offsets. The first key phrase must then match exactly at ``first_word``, and the others within
    ``PHRASE_SLACK`` words of their expected position. ``template`` is an index into ``templates``, and ``score`` is
    the IDF-weighted fraction of that template's words found nearby. Texts are never shuffled.

    Null or empty text has no words and no matches. Each row is scanned independently, regardless of its other
    columns, so duplicate rows get identical results. Empty input produces empty output.
    """
    text = column(text_column).cast("string")
    vocabulary = sorted(
        {word for template in templates for word in _parse_template(template)[0]}
    )
    postings, entries = _build_index(
        templates, inverse_document_frequencies(docs, text, vocabulary)
    )

    def scan_words(words: Column) -> Column:
        n_words = size(words).cast("long")
        return struct(
            n_words.alias("n_words"),
            _match_templates(words, postings, entries).alias("licenses"),
        )

    return expand_struct(docs, bind(tokenize_license_text(text), scan_words))
