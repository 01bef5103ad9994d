"""Distribution-free prediction intervals using split conformal prediction."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.operators.skew import running_total


def interval_radius(scored: DataFrame, label: str, coverage: float) -> float:
    """Return the half-width of a prediction interval that contains a new label with probability at least ``coverage``.

    The radius is an exact order statistic of the absolute errors in ``scored``, which must be held out from
    training (Lei et al., 2018). Returns infinity if there are too few rows for the requested ``coverage``.
    """
    if not 0 < coverage < 1:
        raise ConfigurationError(
            f"Coverage must lie strictly between 0 and 1, not {coverage}."
        )
    error_counts = scored.groupBy(
        F.abs(column(label) - col("prediction")).alias("error")
    ).count()
    ranked = running_total(error_counts, [], ["error"], col("count"), "rank")
    n_rows = ranked.agg(F.max("rank")).first()[0] or 0
    target_rank = math.ceil((n_rows + 1) * Fraction(str(coverage)))
    radius = ranked.filter(col("rank") >= target_rank).agg(F.min("error")).first()[0]
    return math.inf if radius is None else radius
