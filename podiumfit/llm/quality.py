"""Rejects documents whose statistics are outliers for their language and source, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from podiumfit.functions.names import column
from podiumfit.llm.expressions import (
    WHITE_SPACE,
    bind,
    null_to_empty,
    split_words,
    expand_struct,
)
from podiumfit.llm.robust_covariance import (
    SUPPORT_FRACTION,
    chi_square_quantile,
    fit_robust_covariances,
    squared_distance,
)
from podiumfit.operators.skew import broadcast_or_salted_join
from podiumfit.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_STRATUM_ROWS = 100
OUTLIER_TAIL = 1e-9

_REPEAT_WINDOW_WORDS = 3

# Each coordinate, transformed towards a normal shape, and the spread below which a difference in it means nothing.
_FEATURE_SCALE_FLOORS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more. Sorting brings equal windows side by side."""

    def window(_: Column, at: Column) -> Column:
        return struct(
            xxhash64(*(words[at + step] for step in range(_REPEAT_WINDOW_WORDS))).alias(
                "hash"
            ),
            at.alias("at"),
        )

    def covered(windows: Column) -> Column:
        def with_next(this: Column, place: Column) -> Column:
            following = get(windows, place + 1)
            positions = [
                start["at"] + step
                for start in (this, following)
                for step in range(_REPEAT_WINDOW_WORDS)
            ]
            return when(this["hash"] == following["hash"], array(*positions))

        return size(
            array_distinct(flatten(array_compact(transform(windows, with_next))))
        )

    starts = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW_WORDS + 1, lit(0)))
    return bind(sort_array(transform(starts, window)), covered)


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text, all zero for null.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines with
    a word, ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words in three-word windows that
    occur more than once. Windows are compared by 64-bit hashes.
    """
    text = null_to_empty(text)

    def n_characters(members: str) -> Column:
        return regexp_count(text, lit(f"[{members}]"))

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": n_characters("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": n_characters(r"\p{Lu}"),
            "n_non_letters": n_characters(rf"^\p{{L}}{WHITE_SPACE}\p{{M}}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    filled_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return bind(
        split_words(text),
        lambda words: bind(filled_lines, lambda lines: counted(words, lines)),
    )


def _strata(groups: Sequence[str]) -> Column:
    """Names of the ever wider strata that hold a row: by all grouping columns, by all but the last, and so on."""
    values = array(*(column(name).cast("string") for name in groups)).cast(
        "array<string>"
    )
    return array(
        *(to_json(F.slice(values, 1, depth)) for depth in range(len(groups), -1, -1))
    )


def evaluate_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    groups: Sequence[str] = ("lang", "source"),
    *,
    support: float = SUPPORT_FRACTION,
    outlier_tail: float = OUTLIER_TAIL,
    min_stratum_rows: int = MIN_STRATUM_ROWS,
) -> DataFrame:
    """One row per input row: its id, its :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``.

    A text fails outright if it is shorter than ``MIN_WORDS``, as null and empty ones are, or mostly repeats itself.
    The others give a minimum-covariance-determinant estimate for each value of ``groups``, null being a value like
    any other. A text is kept unless its Mahalanobis ``distance`` is one that a normal distribution exceeds with
    probability ``outlier_tail``. A group of under ``min_stratum_rows`` texts borrows the estimate of its language,
    or else of the corpus. If the corpus is too small as well, distances are null and only outright failures go.

    Repeated rows stay and each counts in the estimates. Other columns are not read, and no rows give no rows.
    """
    text = column(text_column).cast("string")
    rows = docs.select(
        column(id_column).alias("id"),
        _strata(groups).alias("strata"),
        text.alias("text"),
    )
    counted = expand_struct(rows, text_statistics(col("text"))).drop("text")
    counted = materialize(counted.withColumn("key", monotonically_increasing_id()))
    fails = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    measured = counted.withColumn("base_failed", expr(fails)).withColumn(
        "vector",
        expr(
            f"CASE WHEN NOT base_failed THEN array({', '.join(_FEATURE_SCALE_FLOORS)}) END"
        ),
    )

    sizes = measured.filter("NOT base_failed").groupBy("strata").count()
    options = sizes.select(
        "strata", "count", posexplode("strata").alias("breadth", "stratum")
    )
    large = (
        options.groupBy("stratum")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") >= min_stratum_rows)
    )
    n_groups = sizes.count()
    usable = broadcast_or_salted_join(
        options,
        large,
        ["stratum"],
        "strata",
        "inner",
        size=n_groups * (len(groups) + 1),
    )
    choices = materialize(
        usable.groupBy("strata").agg(min_by("stratum", "breadth").alias("stratum"))
    )

    members = measured.filter("NOT base_failed").select(
        "key", "vector", explode("strata").alias("stratum")
    )
    points = broadcast_or_salted_join(
        members,
        choices.select("stratum").distinct(),
        ["stratum"],
        "key",
        "left_semi",
        size=n_groups,
    )
    floors = list(_FEATURE_SCALE_FLOORS.values())
    estimates = fit_robust_covariances(
        materialize(points), floors, min_rows=min_stratum_rows, support=support
    )

    chosen = broadcast_or_salted_join(
        choices, estimates, ["stratum"], "strata", size=n_groups
    )
    distance = sqrt(squared_distance(len(floors)))
    judged = broadcast_or_salted_join(
        measured, chosen, ["strata"], "key", size=n_groups
    ).withColumn("distance", distance)
    is_outlier = col("distance") ** 2 > chi_square_quantile(
        1 - outlier_tail, len(floors)
    )
    kept = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    statistics = counted.drop("id", "key", "strata").columns
    return judged.select(
        col("id").alias(id_column),
        *statistics,
        "base_failed",
        "distance",
        kept.alias("kept"),
    )
