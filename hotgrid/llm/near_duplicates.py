"""Near-duplicate documents: MinHash bands, odd sketches and an exact check.

1. Every text becomes a set of word shingles. Texts with equal sets form one
   class, so a group of copies counts once from here on, however large.
2. Each class is put into one bucket per MinHash band. Sets at or above the
   similarity limit meet in at least one bucket with near certainty.
3. In every bucket each member is compared with one chosen member. The choice
   differs from bucket to bucket, so a member of a large group meets up to 32
   others, and confirmed links join the group. Components give each class a label.
4. Members of a bucket that still have different labels are compared with each
   other. All but the members of the bucket's most frequent label seek
   partners, in blocks, so that one large group isn't compared with itself.

A comparison first looks at the odd sketches, which rule a pair out without
ever losing one (see ``_may_be_similar``); the rest are counted on full sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.shingles import MinHash, set_key, shingle_sets
from hotgrid.llm.tables import row_key
from hotgrid.llm.words import freeing_memory
from hotgrid.operators.regions import star_components
from hotgrid.work_tables import materialize


@dataclass(frozen=True)
class Similarity:
    """What counts as near: ``100 * shared >= percent * union`` over runs of ``width`` words.

    With 32 bands of 5 rows, sets of similarity 0.8 miss each other in all
    bands with a probability of 3 in a million.
    """

    width: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 5
    sketch_words: int = 16
    whole: int = 1500

    def minhash(self) -> MinHash:
        return MinHash(self.bands, self.rows, 64 * self.sketch_words)


# Members of a bucket that seek partners within one join key.
SEEKERS_PER_BLOCK = 1024

_SIGNATURES = "row_key long, doc_id long, class long, n_shingles long, bands array<long>, sketch array<long>"


def signatures(docs: DataFrame, like: Similarity) -> DataFrame:
    """``row_key, doc_id, class, n_shingles, bands, sketch`` of every row.

    ``class`` is equal for equal sets and null for an empty set. A set of at
    most ``like.whole`` members is folded into the sketch whole, as its own
    sample; of a larger one the MinHash samples are folded.
    """

    def sign(batches):
        import numpy as np
        import pyarrow as pa

        minhash = like.minhash()
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), like.width))
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets], np.int64)
            samples = np.stack([minhash.samples(s) for s in sets])
            sketches = minhash.odd_sketches(samples)
            for i in np.flatnonzero(sizes <= like.whole):
                sketches[i] = minhash.fold(sets[i])

            def rows(values):
                offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
                return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))

            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array(sizes), rows(minhash.band_keys(samples)), rows(sketches)],
                ["row_key", "doc_id", "class", "n_shingles", "bands", "sketch"])

    return docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), "text").mapInArrow(
        freeing_memory(sign), _SIGNATURES)


def _may_be_similar(like: Similarity, a: str, b: str) -> Column:
    """Whether the sizes and sketches of two sets leave room for a link.

    Each member that only one of two sets has flips one bit, and flips can
    only cancel, so the XOR of two whole-set sketches never counts more bits
    than members that differ. Linked sets differ in at most
    ``(100 - percent) / (100 + percent)`` of their summed sizes. For sets
    folded from samples the limit leaves six standard deviations.
    """
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sizes = 100 * F.least(n_a, n_b) >= like.percent * F.greatest(n_a, n_b)
    differing = sum(
        (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(like.sketch_words)),
        F.lit(0))
    whole = F.greatest(n_a, n_b) <= like.whole
    sampled = F.least(n_a, n_b) > like.whole
    most = like.minhash().most_flips(like.percent / 100)
    fits = (F.when(whole, (100 + like.percent) * differing <= (100 - like.percent) * (n_a + n_b))
            .when(sampled, differing <= most).otherwise(F.lit(True)))
    return sizes & fits


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """``class, members``: the full shingle set of each text."""

    def members(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), pa.array(sets, pa.list_(pa.int64()))], ["class", "members"])

    return texts.select("class", "text").mapInArrow(freeing_memory(members), "class long, members array<long>")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """The pairs ``u, v`` of classes whose full sets are linked.

    Texts are fetched for the classes that the sketches leave in play only.
    """
    facts = classes.select("class", F.struct("n_shingles", "sketch").alias("facts"))
    left = pairs.select("u", "v").distinct()
    left = left.join(facts.withColumnsRenamed({"class": "u", "facts": "a"}), "u")
    left = left.join(facts.withColumnsRenamed({"class": "v", "facts": "b"}), "v")
    left = materialize(left.where(_may_be_similar(like, "a", "b")).select("u", "v"), "pairs")
    if left.isEmpty():
        return left
    wanted = left.select(F.explode(F.array("u", "v")).alias("class")).distinct()
    rows = classes.select("class", F.col("first.row_key").alias("row_key")).join(wanted, "class", "left_semi")
    texts = docs.select(row_key().alias("row_key"), "text").join(rows, "row_key")
    sets = materialize(_shingles(texts, like.width).dropDuplicates(["class"]), "sets")
    both = (left.join(sets.withColumnsRenamed({"class": "u", "members": "a"}), "u")
            .join(sets.withColumnsRenamed({"class": "v", "members": "b"}), "v"))
    shared = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - F.col("shared")
    return materialize(both.withColumn("shared", shared).where(100 * F.col("shared") >= like.percent * union)
                       .select("u", "v"), "links")


def _unlabelled_pairs(buckets: DataFrame, labels: DataFrame, classes: DataFrame, like: Similarity) -> DataFrame:
    """Pairs that share a bucket, have different labels and pass the sketches.

    The seekers of a bucket are dealt into blocks; each block meets all
    members of the bucket under a join key of its own.
    """
    member = buckets.join(labels.withColumnsRenamed({"u": "class"}), "class", "left").select(
        "bucket", "class", F.coalesce("label", "class").alias("label"))
    per_label = member.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = per_label.groupBy("bucket").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), (F.sum("n") - F.max("n")).alias("seekers"),
    ).where("seekers > 0")
    blocks = F.ceil(F.col("seekers") / SEEKERS_PER_BLOCK).cast("int")
    facts = classes.select("class", F.struct("n_shingles", "sketch", "bands").alias("facts"))
    member = member.join(mixed, "bucket").withColumn("blocks", blocks).join(facts, "class")
    seeking = member.where("label != main").select(
        "bucket", F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("block"),
        F.col("class").alias("u"), F.col("label").alias("lu"), F.col("facts").alias("a"))
    sought = member.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("class").alias("v"), F.col("label").alias("lv"), F.col("facts").alias("b"),
        (F.col("label") == F.col("main")).alias("settled"))
    # Two seekers meet twice; the pair counts where the smaller one seeks.
    meet = (F.col("lu") != F.col("lv")) & (F.col("settled") | (F.col("u") < F.col("v")))
    # Similar texts share many buckets; they are compared in the first one.
    first_shared = F.get(F.array_intersect("a.bands", "b.bands"), F.lit(0)) == F.col("bucket")
    joined = seeking.join(sought, ["bucket", "block"]).where(meet & _may_be_similar(like, "a", "b") & first_shared)
    return joined.select("u", "v").distinct()


def near_duplicate_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Every row's group of near-duplicates.

    Returns ``row_key, doc_id, n_shingles, component_id, kept``. A group is
    what links of at least the given similarity connect; ``component_id`` is
    its smallest doc_id, and ``kept`` marks the document with that id.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.

    * A null, empty or blank text has no shingles, is linked with nothing and
      stays in a group of its own.
    * Rows with equal texts are in one group, also repeated rows; those with the
      smallest doc_id all count as kept (``without_near_duplicates`` leaves one).
    * A null doc_id counts as larger than all others; a group of nothing else
      has a null ``component_id`` and keeps its rows.
    * An empty table gives an empty result.
    """
    signed = materialize(signatures(docs, like), "signatures")
    classes = materialize(
        signed.where("class is not null").groupBy("class").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first"),
            F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch")),
        "classes")
    placed = classes.select("class", F.explode("bands").alias("bucket"))
    chosen = placed.groupBy("bucket").agg(
        F.min_by("class", F.xxhash64("bucket", "class")).alias("chosen"), F.count(F.lit(1)).alias("members")
    ).where("members > 1")
    buckets = materialize(placed.join(chosen.select("bucket", "chosen"), "bucket"), "buckets")

    links = confirmed(buckets.where("class != chosen").select(F.col("chosen").alias("u"), F.col("class").alias("v")),
                      classes, docs, like)
    found = _labels(links)
    more = confirmed(_unlabelled_pairs(buckets, found, classes, like), classes, docs, like)
    if not more.isEmpty():
        found = _labels(links.unionByName(more))

    grouped = classes.select("class", "first").join(found.withColumnsRenamed({"u": "class"}), "class", "left")
    grouped = grouped.withColumn("label", F.coalesce("label", "class"))
    heads = grouped.groupBy("label").agg(F.min("first").alias("head"))
    of_class = materialize(grouped.join(heads, "label").select("class", "head"), "groups")
    out = signed.select("row_key", "doc_id", "class", "n_shingles").join(of_class, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return out.select(
        "row_key", "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        (F.col("class").isNull() | (F.col("row_key") == F.col("head.row_key"))).alias("is_head"))


def _labels(links: DataFrame) -> DataFrame:
    """``u, label``: the smallest class that links connect each linked class with."""
    if links.isEmpty():
        return links.select("u", F.col("v").alias("label"))
    return materialize(star_components(links), "labels")


def without_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates, all columns kept.

    Rows with null, empty or blank texts stay, but for exact repeats of a row.
    """
    heads = near_duplicate_groups(docs, like).where("is_head").select(F.col("row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", row_key())
    return keyed.join(heads.distinct(), "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
