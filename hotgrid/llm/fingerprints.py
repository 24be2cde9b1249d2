"""Fingerprints of texts as sums of hashed paragraph vectors.

A paragraph (a line of the text) becomes a wide vector: its own hash and the
hashes of its runs of three words each set some of 128 lanes, and the lanes are
counted. A text's vector is the sum over its paragraphs, modulo powers of two. So

* equal multisets of paragraphs have equal fingerprints in any order,
* a paragraph is inserted or deleted by adding or subtracting its vector, with
  no look at the rest of the text,
* the lanes of similar texts rise and fall together, which gives a likeness.

Four 16-bit lanes share a 64-bit number, so 32 plain sums hold a vector. A lane
has room for 32,767 elements. Longer texts are summed in parts, which are then
added lane by lane: modulo 2**16 for the fingerprint, in full for the likeness.

Everything here is built-in functions: explode, hash, sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.tables import row_key
from hotgrid.work_tables import materialize

RUN = 3
# One bit in each 16-bit lane, and the seeds of the hashes whose bits set the lanes.
_LANES = 0x0001000100010001
_SEEDS = (11, 23)
WORDS = tuple(f"w{s}_{j}" for s in range(len(_SEEDS)) for j in range(16))
VECTOR = ("elements", *WORDS)
# Elements that are summed together; fewer than a lane has room for.
PART = 32_000
_EVERY_OTHER_LANE = 0x0000FFFF0000FFFF


def elements(text: Column) -> Column:
    """Hashes of the text's paragraphs and of their three-word runs, as an array.

    A paragraph is what stands between line feeds. One without a word counts
    too, so texts that differ in blank lines have different fingerprints.
    """

    def of_line(line: Column) -> Column:
        parts = F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")
        whole = F.array(F.xxhash64(F.lit("paragraph"), line))
        runs = F.zip_with(
            F.zip_with(parts, F.slice(parts, 2, F.size(parts)), lambda a, b: F.xxhash64(a, b)),
            F.slice(parts, RUN, F.size(parts)), lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)))
        return F.concat(whole, F.filter(runs, lambda h: h.isNotNull()))

    return F.flatten(F.transform(F.split(text, "\n", -1), of_line))


def summed(rows: DataFrame, keys: list[str], element: str = "element", sign: Column | None = None) -> DataFrame:
    """The vector of each key: the sum over its elements, as columns ``VECTOR``.

    With ``sign`` (1 or -1 per row) elements are inserted and deleted.
    """
    sign = F.lit(1) if sign is None else sign
    sums = [F.sum(sign.cast("long")).alias("elements")]
    hashed = rows
    for s, seed in enumerate(_SEEDS):
        hashed = hashed.withColumn(f"_h{s}", F.xxhash64(F.col(element), F.lit(seed)))
        for j in range(16):
            lane = F.shiftrightunsigned(F.col(f"_h{s}"), j).bitwiseAND(F.lit(_LANES))
            sums.append(F.sum(lane * sign).alias(f"w{s}_{j}"))
    return hashed.groupBy(*keys).agg(*sums)


def fingerprint(vector: str = "") -> Column:
    """The vector as a string of hexadecimal digits."""
    return F.concat(*(F.lpad(F.hex(F.col(f"{vector}{c}")), 16, "0") for c in VECTOR))


def parts_of(vectors: DataFrame, key: str, *others: str) -> DataFrame:
    """One row per ``key`` with the vectors of all its parts as an array, and the first value of ``others``."""
    part = F.struct("elements", F.array(*WORDS).alias("words"))
    return vectors.groupBy(key).agg(*(F.first(c).alias(c) for c in others), F.collect_list(part).alias("parts"))


def _folded(parts: Column, of_part, add) -> Column:
    """``of_part`` of all parts, added up; most texts have one part."""
    return F.aggregate(F.slice(parts, 2, F.size(parts)), of_part(parts[0]), lambda total, p: add(total, of_part(p)))


def whole_fingerprint(parts: Column) -> Column:
    """The fingerprint of a text from its parts, equal to ``fingerprint`` of a single one."""

    def add(a: Column, b: Column) -> Column:
        low, high = (
            (F.shiftrightunsigned(a, shift).bitwiseAND(F.lit(_EVERY_OTHER_LANE))
             + F.shiftrightunsigned(b, shift).bitwiseAND(F.lit(_EVERY_OTHER_LANE))).bitwiseAND(F.lit(_EVERY_OTHER_LANE))
            for shift in (0, 16))
        return low.bitwiseOR(F.shiftleft(high, 16))

    words = _folded(parts, lambda p: p["words"], lambda a, b: F.zip_with(a, b, add))
    n = _folded(parts, lambda p: p["elements"], lambda a, b: a + b)
    return F.array_join(F.transform(F.concat(F.array(n), words), lambda w: F.lpad(F.hex(w), 16, "0")), "")


def lanes(parts: Column) -> Column:
    """The 128 lanes of a text, centred so that unrelated texts are uncorrelated."""

    def of_part(p: Column) -> Column:
        return F.flatten(F.transform(p["words"], lambda w: F.array(*(
            (2 * F.shiftrightunsigned(w, 16 * i).bitwiseAND(F.lit(0xFFFF)) - p["elements"]).cast("double")
            for i in range(4)))))

    return _folded(parts, of_part, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two arrays of lanes, from 0 (unrelated) to 1 (equal)."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    size = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(size == 0, (a == b).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(a, b) / size)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``place, doc_id, text, next_text``: each text with that of the next document by ``doc_id``.

    The last document is followed by the first. ``place`` numbers the rows
    from 0. Nulls come first; rows with equal ids follow each other by a hash.
    Rows are split into ranges of ids. Inside a range a window finds the next
    row; only the first row of each range is sent to the range before.
    """
    rows = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", "row_key"]
    ranged = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
    by_range = Window.orderBy("range")
    starts = sizes.select(
        "range", (F.sum("rows").over(by_range) - F.col("rows")).alias("before"),
        F.lag("range").over(by_range).alias("previous"), F.max("range").over(Window.partitionBy()).alias("last"))
    inside = Window.partitionBy("range").orderBy(*order)
    placed = ranged.withColumns({"_in": F.row_number().over(inside), "_next": F.lead("text").over(inside)})
    heads = ranged.groupBy("range").agg(F.min_by("text", F.struct(*order)).alias("head")).join(starts, "range").select(
        F.coalesce("previous", "last").alias("range"), "head")
    return placed.join(starts.select("range", "before"), "range").join(heads, "range").select(
        (F.col("before") + F.col("_in") - 1).alias("place"), "doc_id", "text",
        F.coalesce("_next", "head").alias("next_text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, with their likeness.

    In the edited copy the last quarter of the code points, rounded down, is
    replaced by the first as many (or all) of the next document's text.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``. A null text counts as empty. A single document
    is its own next one. An empty table gives an empty result.
    """
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.left("text", size - cut), F.left("next_text", cut))
    both = with_next_text(docs).select(
        "place", "doc_id", size.cast("long").alias("n_chars"), F.inline(F.array(
            F.struct(F.lit(0).alias("version"), F.lit(None).cast("string").alias("sha"), F.col("text").alias("body")),
            F.struct(F.lit(1).alias("version"), F.sha2(edited, 256).alias("sha"), edited.alias("body")))))
    keys = ["place", "doc_id", "n_chars", "version", "sha"]
    rows = both.select(*keys, F.posexplode(elements(F.col("body"))).alias("at", "element")).withColumn(
        "part", F.floor(F.col("at") / PART))
    vectors = materialize(summed(rows, [*keys, "part"]), "fingerprints")

    plain = parts_of(vectors.where("version = 0"), "place", "doc_id", "n_chars")
    changed = parts_of(vectors.where("version = 1"), "place", "sha").select(
        "place", "sha", F.col("parts").alias("edited_parts"))
    count = vectors.where("version = 0 and part = 0").count()
    after = plain.select(F.pmod(F.col("place") - 1, F.lit(max(count, 1))).alias("place"), F.col("parts").alias("next_parts"))
    together = plain.join(changed, "place").join(after, "place").withColumn("lanes", lanes(F.col("parts")))
    return together.select(
        "doc_id", "n_chars", F.col("sha").alias("edited_sha256"), whole_fingerprint(F.col("parts")).alias("fingerprint"),
        whole_fingerprint(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), lanes(F.col("edited_parts"))).alias("near_edited"),
        likeness(F.col("lanes"), lanes(F.col("next_parts"))).alias("near_next"))
