"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target in words. A source whose target exceeds its size is
taken in complete epochs first; the remaining words come from a weighted sample
of its documents (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006): each document draws an exponential key, divided by its
quality weight, and the smallest keys are taken up to the remaining budget.

The draw is a hash of the document, so reruns agree. Finding where a source's
sample ends takes two small sums: over narrow ranges of keys, then inside the
one range that the budget ends in. No source is ever sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.tables import row_key
from hotgrid.work_tables import materialize


@dataclass(frozen=True)
class Mixture:
    """``weights`` go to the sources in order of their names, repeating; null comes last.

    The mix takes ``total`` times all words, and at most ``most_epochs`` times
    those of any source.
    """

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    total: float = 1.5
    most_epochs: float = 2.0


# Key ranges per doubling of the key; a range holds less than a thousandth of a source.
RANGES_PER_OCTAVE = 4096


def word_count() -> Column:
    """Number of words of the text; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight() -> Column:
    """Share of the text's characters that are neither digits nor markup signs, at least 0.1."""
    odd = "0123456789#*$%&|<>{}[]=+_~^@\\/"
    share = F.length(F.translate("text", odd, "")) / F.greatest(F.length("text"), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.1))


def sampling_key(weight: Column) -> Column:
    """An exponential draw divided by the weight; heavier documents tend to come first."""
    draw = (F.shiftrightunsigned(F.xxhash64(row_key()), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(draw) / weight


def targets(sizes: list[tuple[str | None, int]], mix: Mixture) -> dict[str | None, float]:
    """Words to take from each source.

    A target above the cap stops there, and what it leaves is shared among the
    others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: mix.weights[i % len(mix.weights)] for i, (name, _) in enumerate(order)}
    cap = {name: mix.most_epochs * size for name, size in order}
    left, open_, out = mix.total * sum(size for _, size in order), dict(weight), {}
    while open_:
        share = left / sum(open_.values())
        full = [name for name in open_ if share * open_[name] >= cap[name]]
        if not full:
            return out | {name: share * w for name, w in open_.items()}
        for name in full:
            out[name] = cap[name]
            left -= cap[name]
            del open_[name]
    return out


def source_plan(facts: DataFrame, mix: Mixture) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, last_range, last_key``.

    ``facts`` has ``source, size, key``. A document is sampled if its key range
    is below ``last_range``, or if it is that one and its key is at most ``last_key``.
    """
    spark = facts.sparkSession
    sizes = [(r["source"], r["size"] or 0) for r in facts.groupBy("source").agg(F.sum("size").alias("size")).collect()]
    goal, rows = targets(sizes, mix), []
    for name, size in sizes:
        epochs = int(goal[name] / size + 1e-9) if size else 0
        rows.append((name, size, float(goal[name]), epochs, max(0.0, goal[name] - epochs * size)))
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, epochs long, rest double")

    ranged = facts.withColumn("range", _key_range())
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    ends = (sums.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where("before <= rest and rest < before + words").select("of", "range", "before", "rest"))
    inside = ranged.join(ends.withColumnRenamed("range", "end"),
                         F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("end")))
    by_key = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2
    last = inside.withColumn("taken", middle <= F.col("rest")).groupBy("of").agg(
        F.first("end").alias("last_range"), F.max(F.when(F.col("taken"), F.col("key"))).alias("last_key"))
    return materialize(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"), "mixture")


def _key_range() -> Column:
    return F.floor(F.log2("key") * RANGES_PER_OCTAVE).cast("long")


def _copies() -> Column:
    """How often a row with ``key`` is taken under its source's plan."""
    sampled = (F.col("_range") < F.col("last_range")) | (
        (F.col("_range") == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    return F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long")


def mixing_report(docs: DataFrame, mix: Mixture = Mixture()) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` of every row.

    ``docs`` needs ``doc_id, text, source``. Sizes are in words. A document
    without words is never short of its target, so it counts its source's
    epochs but takes no words. A null source is a source of its own. Repeated
    rows draw the same key and are taken or left together.
    """
    facts = materialize(_facts(docs), "sizes")
    return _planned(facts, source_plan(facts, mix)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _facts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count().alias("size"), sampling_key(quality_weight()).alias("key"))


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``source`` and ``key`` joined to the plan, which has one row per source."""
    plan = plan.withColumnRenamed("source", "of")
    return rows.withColumn("_range", _key_range()).join(plan, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "copies", _copies())


def mixed(docs: DataFrame, mix: Mixture = Mixture()) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as the mix takes it, with its columns.

    See ``mixing_report`` for odd rows. An empty table stays empty.
    """
    plan = source_plan(materialize(_facts(docs), "sizes"), mix)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("source"), sampling_key(quality_weight()).alias("key"))
    return (_planned(row, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
