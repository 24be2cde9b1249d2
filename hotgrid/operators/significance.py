"""Which scores are significant when very many cells are tested at once."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.scores import numbered
from hotgrid.work_tables import materialize

# Terms of the continued fraction; enough for 12 digits from z = 1.2 on.
_TERMS = 120


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value is at least ``z``, for ``z`` of 1.2 or more.

    Laplace's continued fraction, so the tail keeps its relative precision far out.
    """
    fraction = z
    for k in range(_TERMS, 0, -1):
        fraction = z + F.lit(float(k)) / fraction
    return F.exp(-z * z / 2) / (F.lit(math.sqrt(2 * math.pi)) * fraction)


def significant_cells(scores: DataFrame, q: float = 0.05) -> DataFrame:
    """The rows of ``scores`` that stay significant at false discovery rate ``q`` (Benjamini-Hochberg).

    ``scores`` has ``ix, iy, it, gi``; an undefined score is no test. Only
    scores whose own probability is at most ``q`` can pass, so only these are
    ranked. ``q`` may be up to 0.1. Equal scores pass or fail together.
    """
    if not 0 < q <= 0.1:
        raise ValueError(f"the false discovery rate must lie in (0, 0.1], got {q!r}")
    defined = materialize(scores.where(F.col("gi").isNotNull()), "scores")
    m = defined.count()
    likely = defined.where(F.col("gi") >= NormalDist().inv_cdf(1 - q) - 1e-6)
    ranked = materialize(numbered(likely, [F.desc("gi"), F.asc("ix"), F.asc("iy"), F.asc("it")], "position"), "ranked")
    passing = ranked.where(upper_tail(F.col("gi")) <= q * F.col("position") / max(m, 1))
    least = passing.agg(F.min("gi").alias("gi")).first()["gi"]
    return ranked.where(F.col("gi") >= F.lit(math.inf if least is None else least)).drop("position")
