"""The Getis-Ord-style score and the ranked lists built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.neighbors import neighbour_sums, with_neighbour_count
from hotgrid.work_tables import materialize

SCORE_DECIMALS = 6


def getis_ord(sumx: Column, k: Column, n: Column, mean: Column, stddev: Column) -> Column:
    """``(sumx - mean*k) / (stddev * sqrt((n*k - k²) / (n - 1)))``.

    NULL when the score is undefined: ``n <= 1``, no deviation (negative
    variance), zero deviation or ``k >= n``.
    """
    kd = k.cast("double")
    defined = (n > 1) & stddev.isNotNull() & (stddev > 0) & (kd < n)
    spread = F.sqrt(F.try_divide(n * kd - kd * kd, n - F.lit(1.0)))
    return F.when(defined, F.try_divide(sumx - mean * kd, stddev * spread))


def score_cells(cells: DataFrame, stats: Column, value: str = "xi", include_self: bool = False,
                out: str = "gi") -> DataFrame:
    """Scores every cell that has an occupied cell in its neighbourhood.

    ``stats`` is the struct scalar of ``grid_statistics`` (bounds, ``n``,
    ``mean``, ``stddev``). Output: ``ix, iy, it, k, sumxi, <out>``. Empty
    cells can score; an occupied cell without occupied neighbours has no row.
    """
    sums = neighbour_sums(cells, stats, value=value, include_self=include_self)
    withk = with_neighbour_count(sums, stats, include_self=include_self)
    gi = getis_ord(F.col("sumxi"), F.col("k"), stats["n"], stats["mean"], stats["stddev"])
    return withk.select("ix", "iy", "it", "k", "sumxi", gi.alias(out))


RANK_KEY = "_rank_key"


def with_rank_key(df: DataFrame, score: str = "gi", decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """Adds the sort key of a ranked list: the score rounded to ``decimals``.

    Rounding first makes near-equal sums rank as ties. The key is projected
    once per row so that sorting never re-evaluates the rounding.
    """
    return df.withColumn(RANK_KEY, rounded_key(F.col(score), decimals))


def rounded_key(score: Column, decimals: int | None = SCORE_DECIMALS) -> Column:
    """``score`` rounded to ``decimals`` places, scaled by ``10**decimals``.

    Plain double arithmetic (``rint``) keeps the key inside generated code;
    ``round`` on doubles goes through a decimal per row and is many times
    slower on millions of scored cells. Only the order of the key matters.
    """
    if decimals is None:
        return score
    return F.rint(score * F.lit(float(10 ** decimals)))


def ranking_order(descending: bool = True, ties: Sequence[str] = ("ix", "iy", "it")) -> list[Column]:
    """Rank key first (see ``with_rank_key``), then the tie columns ascending."""
    key = F.col(RANK_KEY)
    return [key.desc() if descending else key.asc()] + [F.col(c).asc() for c in ties]


def defined(score: str) -> Column:
    """Scores are NULL, never NaN, when undefined (see ``getis_ord``).

    Keep this a single null test: the optimizer pushes it below the score
    projection, and a larger predicate repeats the whole score expression
    in generated code.
    """
    return F.col(score).isNotNull()


# Longest list ranked in one final task; longer lists are numbered by a distributed sort.
TAKE_ORDERED_MAX = 1_000_000


def numbered(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order`` (a total order).

    Rows are range partitioned by the order; each partition numbers its own
    rows, and the row counts of the partitions before it (one row per
    partition) give its offset. No task holds more than its own partition.
    """
    sliced = materialize(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "numbered")
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "_slice")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_slice", "_offset", "_local")
    )


def top_ranked(scores: DataFrame, k: int, score: str = "gi", descending: bool = True,
               ties: Sequence[str] = ("ix", "iy", "it"), decimals: int | None = SCORE_DECIMALS,
               keep: Column | None = None) -> DataFrame:
    """The ``k`` best rows by score with a ``rank`` from 1, NULL scores left out.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``k``
    rows and only those meet in the final merge, so there is no global sort.
    Lists longer than ``TAKE_ORDERED_MAX`` are numbered by a distributed
    sort instead, so no single task has to hold them. ``keep``, when given,
    replaces the null test on the score by an equivalent cheaper predicate.
    """
    order = ranking_order(descending, ties)
    keyed = with_rank_key(scores.where(keep if keep is not None else defined(score)), score, decimals)
    if k > TAKE_ORDERED_MAX:
        return numbered(keyed, order).where(F.col("rank") <= k).drop(RANK_KEY)
    best = keyed.orderBy(*order).limit(k)
    # At most k rows remain, in one partition; numbering them is cheap.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.drop(RANK_KEY)


def top_ranked_per_group(scores: DataFrame, group: Sequence[str], k: int, score: str = "gi",
                         descending: bool = True, ties: Sequence[str] = ("ix", "iy", "it"),
                         decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """Top ``k`` rows within each group, ranked from 1.

    ``row_number() <= k`` over a group window lets Spark insert a partial
    per-group limit before the shuffle, so a large group ships at most ``k``
    rows per map task.
    """
    order = ranking_order(descending, ties)
    w = Window.partitionBy(*group).orderBy(*order)
    keyed = with_rank_key(scores.where(defined(score)), score, decimals)
    return (
        keyed.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .drop(RANK_KEY)
    )


def rising_scores(scores: DataFrame, z: float = 1.96, window: int = 3) -> DataFrame:
    """Cells whose score rises over ``window`` consecutive time buckets and ends at or above ``z``.

    Per place ``(ix, iy)`` the scored buckets are ordered in time; a cell is
    flagged when it and the ``window - 1`` buckets before it are all scored,
    consecutive and strictly rising. ``rise`` is the gain over the window and
    ``status`` is ``new`` when the place never reached ``z`` in an earlier
    bucket, else ``intensifying``. A place's series has at most one row per
    time bucket, so its window group is bounded by the time span.
    """
    scored = scores.where(F.col("gi").isNotNull())
    w = Window.partitionBy("ix", "iy").orderBy("it")
    out = scored
    rising = F.lit(True)
    for lag in range(1, window):
        out = out.withColumn(f"gi_{lag}", F.lag("gi", lag).over(w)).withColumn(f"it_{lag}", F.lag("it", lag).over(w))
        newer = F.col("gi") if lag == 1 else F.col(f"gi_{lag - 1}")
        rising = rising & (F.col(f"it_{lag}") == F.col("it") - lag) & (newer > F.col(f"gi_{lag}"))
    earlier_hot = F.max(F.when(F.col("gi") >= z, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = out.withColumn("earlier_hot", earlier_hot).where(F.coalesce(rising, F.lit(False)) & (F.col("gi") >= z))
    return flagged.select(
        "ix", "iy", "it", "gi",
        (F.col("gi") - F.col(f"gi_{window - 1}")).alias("rise"),
        F.when(F.coalesce(F.col("earlier_hot"), F.lit(0)) == 1, "intensifying").otherwise("new").alias("status"),
    )
