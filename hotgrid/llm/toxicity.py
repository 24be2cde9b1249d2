"""A toxicity classifier learnt from confirmed examples and unlabelled text.

Few toxic texts are confirmed, and unlabelled text holds more of them, so it
can't serve as a clean counter-example. The classifier minimises the
non-negative risk estimate of Kiryo, Niu, du Plessis and Sugiyama
("Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017): the
loss on unlabelled text as if it were clean, less the share that its toxic part
causes, which the class prior and the confirmed examples tell. That difference
can't truly be negative; where it is, the fit has gone too far and steps back.

Features are whole words and their first letters, so that inflected forms share some.
In scripts of thousands of characters, which put no spaces between words, every
two and three characters in a row are features too. So all of a text counts.
Only features much more frequent in toxic than in unlabelled text get a weight;
a long text therefore gathers no score from ordinary words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.words import chunks, freeing_memory, lower_ascii, text_buffers, word_bounds, word_hashes
from hotgrid.work_tables import materialize

PREFIXES = (3, 4, 5, 6)
RUNS = (2, 3)
# First byte of characters of three and more bytes, among them Chinese, Japanese and Thai.
_LONG_CHARACTER = 0xE0


@dataclass(frozen=True)
class Training:
    """``labelled_rows`` and ``unlabelled_rows`` bound the two samples that the classifier is fitted on.

    ``prior`` is the share of toxic texts among all; without it, it is estimated
    as their share in the labelled sample. A feature gets a weight if it occurs
    ``lift`` times as often in confirmed as in unlabelled texts, and in more
    confirmed ones than chance explains by ``deviations`` standard deviations.
    """

    labelled_rows: int = 12_000
    unlabelled_rows: int = 12_000
    prior: float | None = None
    feature_bits: int = 20
    lift: float = 3.0
    deviations: float = 5.0
    steps: int = 400
    rate: float = 0.05
    decay: float = 1e-3


@dataclass(frozen=True)
class Classifier:
    """Weights of the features that have one, and the bias."""

    feature_bits: int
    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts, bits: int):
    """Per chunk of texts: ``first text, last text, owner, feature``; a feature may repeat."""
    data, offsets = text_buffers(texts)
    for first, last in chunks(offsets):
        part = lower_ascii(data[offsets[first]: offsets[last]])
        starts, ends, word_at = word_bounds(part, offsets[first: last + 1] - offsets[first])
        owner = np.repeat(np.arange(first, last), np.diff(word_at))
        # Where each character starts, and the number of the first one of every word.
        characters = np.append(np.flatnonzero(part & 0xC0 != 0x80), len(part))
        begin, end = np.searchsorted(characters, starts), np.searchsorted(characters, ends)
        hashed, owners = [word_hashes(part, starts, ends)], [owner]
        for k in PREFIXES:
            long = end - begin > k
            hashed.append(word_hashes(part, starts[long], characters[begin[long] + k]))
            owners.append(owner[long])
        dense = np.flatnonzero(part[characters[:-1]] >= _LONG_CHARACTER)
        if len(dense):
            word = np.searchsorted(begin, dense, "right") - 1
            for k in RUNS:
                inside = dense + k <= end[word]
                hashed.append(word_hashes(part, characters[dense[inside]], characters[dense[inside] + k]))
                owners.append(owner[word[inside]])
        hashed = [h >> np.uint64(64 - bits) for h in hashed]
        yield first, last, np.concatenate(owners), np.concatenate(hashed).astype(np.int64)


def fit(owner: np.ndarray, feature: np.ndarray, confirmed: np.ndarray, prior: float, chosen: np.ndarray,
        how: Training = Training()) -> Classifier:
    """Fits weights for the ``chosen`` features on distinct ``(owner, feature)`` pairs that hold no others.

    ``confirmed`` marks the toxic examples among the texts; the others are
    unlabelled, and a share of about ``prior`` of them is toxic as well.
    """
    n = len(confirmed)
    positive, unlabelled = np.flatnonzero(confirmed), np.flatnonzero(~confirmed)
    if not len(positive) or not len(unlabelled) or not 0 < prior < 1:
        return Classifier(how.feature_bits, np.zeros(0, np.int64), np.zeros(0), -4.0)
    row, col = owner, np.searchsorted(chosen, feature)

    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    means = [np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)]
    for step in range(1, how.steps + 1):
        score = bias + np.bincount(row, weights[col], minlength=n)
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        # Logistic losses: of calling a text clean, and of calling a toxic one toxic.
        as_clean = np.logaddexp(0, score)
        clean_risk = as_clean[unlabelled].mean() - prior * as_clean[positive].mean()
        slope = chance / len(unlabelled)
        slope[positive] = -prior * chance[positive] / len(positive)
        if clean_risk < 0:
            slope = -slope
        else:
            slope[positive] += prior * (chance[positive] - 1) / len(positive)
        gradient = np.append(np.bincount(col, slope[row], minlength=len(chosen)) + how.decay * weights, slope.sum())
        means[0] = 0.9 * means[0] + 0.1 * gradient
        means[1] = 0.999 * means[1] + 0.001 * gradient**2
        move = how.rate * (means[0] / (1 - 0.9**step)) / (np.sqrt(means[1] / (1 - 0.999**step)) + 1e-8)
        weights -= move[:-1]
        bias -= float(move[-1])
    return Classifier(how.feature_bits, chosen, weights, bias)


def telling_features(table: DataFrame, how: Training) -> np.ndarray:
    """The features that are much more frequent in confirmed than in unlabelled texts, rising.

    ``table`` has ``toxic`` and the distinct ``features`` of each text. There are at most ``2**feature_bits``.
    """
    sizes = {r["toxic"]: r["count"] for r in table.groupBy("toxic").count().collect()}
    counts = table.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_others"))
    expected = F.col("in_others") * (sizes.get(1, 0) / max(sizes.get(0, 0), 1))
    unlikely = F.col("in_toxic") - expected >= how.deviations * F.sqrt(expected + 0.5)
    rows = counts.where(unlikely & (F.col("in_toxic") >= how.lift * expected)).select("feature").toArrow()
    return np.sort(rows.column("feature").to_numpy().astype(np.int64))


def train_classifier(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> Classifier:
    """Learns from the toxic documents in ``labels`` (``doc_id, toxic``) and from ``docs`` without labels.

    Both samples are picked by a hash of the id and bounded by ``how``, which
    keeps what reaches the driver constant. Null labels are skipped, and of
    contradicting ones the toxic label counts. Without any toxic example all
    scores are low.
    """
    def sample(ids: DataFrame, seed: int, most: int) -> DataFrame:
        return ids.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)

    labelled = sample(labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")), 1, how.labelled_rows)
    prior = how.prior if how.prior is not None else labelled.agg(F.avg("toxic")).first()[0] or 0.0
    unlabelled = sample(docs.select("doc_id").where("doc_id is not null"), 2, how.unlabelled_rows)
    chosen = labelled.where("toxic = 1").unionByName(unlabelled.distinct().withColumn("toxic", F.lit(0)))
    bits = how.feature_bits

    def distinct_features(batches):
        import pyarrow as pa

        for batch in batches:
            for first, last, owner, feature in text_features(batch.column("text"), bits):
                pairs = np.unique(((owner - first) << bits) | feature)
                at = np.searchsorted(pairs >> bits, np.arange(last - first + 1)).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(at), pa.array((pairs & ((1 << bits) - 1)).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, last - first), values], ["toxic", "features"])

    # The samples' size has a fixed bound, so they can be sent to all tasks.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    table = materialize(rows.select(F.col("toxic").cast("int"), "text").mapInArrow(
        freeing_memory(distinct_features), "toxic int, features array<int>"), "features")
    chosen = telling_features(table, how)

    def only_chosen(batches):
        import pyarrow as pa

        for batch in batches:
            lists = batch.column("features")
            values, kept = lists.flatten(), np.isin(lists.flatten().to_numpy(), chosen)
            at = np.concatenate([[0], np.cumsum(kept)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()].astype(np.int32)
            left = pa.ListArray.from_arrays(pa.array(at), values.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), left], ["toxic", "features"])

    sparse = table.mapInArrow(only_chosen, "toxic int, features array<int>").toArrow()
    features = sparse.column("features").combine_chunks()
    lengths = features.value_lengths().to_numpy()
    return fit(np.repeat(np.arange(len(lengths)), lengths), features.flatten().to_numpy().astype(np.int64),
               sparse.column("toxic").to_numpy() == 1, float(prior), chosen, how)


def toxicity_score(text: Column | str, classifier: Classifier) -> Column:
    """How likely the text is toxic, from 0 to 1. Null, empty and blank texts get the bias alone."""

    @F.arrow_udf("double")
    def score(texts):
        import pyarrow as pa

        bits = classifier.feature_bits
        weight = np.zeros(1 << bits)
        weight[classifier.features] = classifier.weights
        total = np.full(len(texts), classifier.bias)
        for _, _, owner, feature in text_features(texts, bits):
            hit = weight[feature] != 0
            pairs = np.unique((owner[hit] << bits) | feature[hit])
            total += np.bincount(pairs >> bits, weight[pairs & ((1 << bits) - 1)], minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)


def without_toxic(docs: DataFrame, classifier: Classifier, most: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``most``, with all columns."""
    return docs.where(toxicity_score("text", classifier) < most)
