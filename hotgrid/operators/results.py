"""Earlier result files: decoding, checking and mapping their rows.

A result row is ``id,gi`` where ``id`` is ``<ix>_<iy>_<it>``. Rows come with
their ``run_name``, ``file_name`` and ``row_no`` so that every row of every
part file counts, the first one included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.functions.grid import cell_id, id_part, is_usable_id, trimmed_id
from hotgrid.work_tables import materialize


def decode_ids(rows: DataFrame) -> DataFrame:
    """Rows with a usable id, with ``ix, iy, it`` decoded and the id trimmed."""
    return rows.where(is_usable_id("id")).withColumns({
        "ix": id_part("id", 0), "iy": id_part("id", 1), "it": id_part("id", 2),
        "id": trimmed_id("id"),
    })


def georeference(decoded: DataFrame, settings: DataFrame) -> DataFrame:
    """Adds ``lon = ix * step_x`` and ``lat = iy * step_y`` from each run's grid setting.

    Each axis uses its own step, and a cell maps to its upper edge.
    """
    steps = settings.select("setting_id", "step_x", "step_y")
    joined = decoded.join(steps, "setting_id", "left")
    return joined.withColumns({
        "lon": F.col("ix") * F.col("step_x"),
        "lat": F.col("iy") * F.col("step_y"),
    })


def heat_density(decoded_geo: DataFrame) -> DataFrame:
    """Per run and place: how many listed rows fall on it, whatever their time and score."""
    return decoded_geo.groupBy("run_name", "ix", "iy").agg(
        F.max("lon").alias("lon"), F.max("lat").alias("lat"),
        F.count(F.lit(1)).alias("intensity"),
    ).select("run_name", "ix", "iy", "lon", "lat", "intensity")


def row_problems(rows: DataFrame) -> DataFrame:
    """Rows with a problem: ``id_null``, ``id_malformed``, ``gi_null``, ``gi_nan``,
    or ``repeated`` (an earlier row of the same run has the same trimmed id).

    "Earlier" is by (file_name, row_no) within the run. The first occurrence
    of every (run, id) is found with a grouped minimum, so no window has to
    hold a whole run.
    """
    usable = is_usable_id("id")
    firsts = (
        rows.where(usable)
        .groupBy("run_name", trimmed_id("id").alias("tid"))
        .agg(F.min(F.struct("file_name", "row_no")).alias("first"))
    )
    tagged = rows.withColumn("tid", F.when(usable, trimmed_id("id")))
    joined = tagged.join(firsts, ["run_name", "tid"], "left")
    repeated = F.col("first").isNotNull() & (
        F.struct("file_name", "row_no") != F.col("first")
    )
    problem = (
        F.when(F.col("id").isNull(), "id_null")
        .when(~usable, "id_malformed")
        .when(F.col("gi").isNull(), "gi_null")
        .when(F.isnan("gi"), "gi_nan")
        .when(repeated, "repeated")
    )
    return joined.select("run_name", "file_name", "row_no", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def run_summaries(rows: DataFrame) -> DataFrame:
    """Per run: setting, files, rows, usable rows and the range of defined scores."""
    good_gi = F.when(~F.isnan("gi"), F.col("gi"))
    return rows.groupBy("run_name").agg(
        F.min("setting_id").alias("setting_id"),
        F.countDistinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(is_usable_id("id"), 1).otherwise(0)).cast("long").alias("n_usable"),
        F.max(good_gi).alias("max_gi"),
        F.min(good_gi).alias("min_gi"),
    )


def ranks_within(df: DataFrame, group: str, score: str) -> DataFrame:
    """``group, score, rank, dense_rank`` for every distinct score of each group, best first.

    ``rank`` = 1 + rows of the group with a strictly greater score and
    ``dense_rank`` = 1 + distinct greater scores. Distinct scores are range
    partitioned by (group, score descending), so a large group spreads over
    several tasks; each task ranks its slice, and the totals of the slices
    before it (a table of at most one row per task and group) give the
    offsets. No window ever holds more than one task's slice.
    """
    per = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("n"))
    sliced = materialize(
        per.repartitionByRange(F.col(group), F.col(score).desc()).withColumn("slice", F.spark_partition_id()),
        "rank-slices",
    )
    totals = sliced.groupBy("slice", group).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values")
    )
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "slice", group,
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("row_offset"),
        F.coalesce(F.sum("values").over(earlier), F.lit(0)).alias("value_offset"),
    )
    within = Window.partitionBy("slice", group).orderBy(F.col(score).desc())
    local = sliced.select(
        "slice", group, score,
        F.coalesce(F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.row_number().over(within).alias("position"),
    )
    return local.join(offsets, ["slice", group]).select(
        group, score,
        (F.col("row_offset") + F.col("before") + 1).cast("long").alias("rank"),
        (F.col("value_offset") + F.col("position")).cast("long").alias("dense_rank"),
    )


def score_ranks(rows: DataFrame) -> DataFrame:
    """Rank rows of each run by score: ``rank`` counts strictly greater scores
    plus one, ``dense_rank`` counts distinct greater scores plus one.

    Ranks are computed once per distinct score (see ``ranks_within``) and
    joined back to the rows; copies of a score cost nothing extra.
    """
    kept = rows.where(F.col("gi").isNotNull() & ~F.isnan("gi"))
    ranked = ranks_within(kept, "run_name", "gi")
    return kept.join(ranked, ["run_name", "gi"]).select(
        "run_name", "file_name", "row_no", "gi", "rank", "dense_rank"
    )


def cells_in_many_runs(decoded: DataFrame, min_runs: int = 2) -> DataFrame:
    """Cells listed by at least ``min_runs`` distinct runs of the same grid setting."""
    per_cell = decoded.groupBy("setting_id", "ix", "iy", "it").agg(
        F.countDistinct("run_name").alias("n_runs")
    )
    return per_cell.where(F.col("n_runs") >= min_runs).select(
        "setting_id", cell_id().alias("id"), "n_runs"
    )


def run_changes(decoded: DataFrame) -> DataFrame:
    """Each run's cells compared with those of the run before it on the same grid setting.

    Runs follow one another by name; a setting's first run has nothing to be
    compared with. A cell counts once per run, with its highest score. Every
    cell is sent to the comparison of its own run and to that of the next run,
    where one grouping brings the two scores together.
    """
    cells = decoded.where(F.col("gi").isNotNull() & ~F.isnan("gi")).groupBy(
        "setting_id", "run_name", "ix", "iy", "it").agg(F.max("gi").alias("gi"))
    in_order = Window.partitionBy("setting_id").orderBy("run_name")
    runs = decoded.where(F.col("gi").isNotNull() & ~F.isnan("gi")).select("setting_id", "run_name").distinct().select(
        "setting_id", "run_name",
        F.lag("run_name").over(in_order).alias("earlier"), F.lead("run_name").over(in_order).alias("later"),
    )
    none = F.lit(None).cast("double")
    sides = F.inline(F.array(
        F.struct(F.col("run_name").alias("run"), F.col("earlier").alias("prev_run_name"),
                 F.col("gi").alias("now"), none.alias("prev")),
        F.struct(F.col("later").alias("run"), F.col("run_name").alias("prev_run_name"),
                 none.alias("now"), F.col("gi").alias("prev")),
    ))
    compared = (
        cells.join(runs, ["setting_id", "run_name"])
        .select("setting_id", "ix", "iy", "it", sides)
        .where(F.col("run").isNotNull() & F.col("prev_run_name").isNotNull())
        .groupBy("setting_id", "run", "prev_run_name", "ix", "iy", "it")
        .agg(F.max("now").alias("gi"), F.max("prev").alias("prev_gi"))
    )
    change = (
        F.when(F.col("prev_gi").isNull(), "entered").when(F.col("gi").isNull(), "left")
        .when(F.col("gi") > F.col("prev_gi"), "up").when(F.col("gi") < F.col("prev_gi"), "down").otherwise("same")
    )
    return compared.select("setting_id", F.col("run").alias("run_name"), "prev_run_name", cell_id().alias("id"),
                           "gi", "prev_gi", change.alias("change"))


def latest_places(decoded: DataFrame, latest_run: Column) -> DataFrame:
    """The distinct places ``ix, iy`` that the run named ``latest_run`` lists, at any time and score."""
    return decoded.where(F.col("run_name") == latest_run).select("ix", "iy").distinct()


def settings_check(settings: DataFrame) -> DataFrame:
    """Which grid settings are usable; the first failing check names the reason."""
    from hotgrid.functions.grid import is_finite

    def ok(c: str) -> F.Column:
        return is_finite(F.col(c).cast("double")) & (F.col(c) > 0)

    reason = (
        F.when(~ok("step_x"), "step_x")
        .when(~ok("step_y"), "step_y")
        .when(~ok("step_minutes"), "step_minutes")
        .when(~ok("top_k"), "top_k")
    )
    return settings.select("setting_id", reason.isNull().alias("valid"), reason.alias("reason"))
