"""How the tokens of two tokenizers line up over the same texts.

Token A is linked with token B wherever their bytes overlap. Both tokenizers
start a new token at a single space between two words, so a text is cut there
into stretches, and each distinct stretch is tokenised and aligned once per
batch. Alignment is a chain of Arrow operations over all stretches at once:

* the lists of tokens are flattened, with the index of the stretch each came from,
* a cumulative sum of token widths, restarted at every stretch, gives the byte where each token ends,
* an outer hash join on (stretch, end) brings together the ends of both sides. Each row is a
  piece of text between two ends, and the next end on each side names the tokens that cover it.

How many documents hold a pair of linked ids is counted per batch with Arrow
and summed with Spark.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.words import chunks, freeing_memory, text_buffers
from hotgrid.work_tables import materialize

# First bytes of characters that are neither white space nor word marks: ASCII signs and letters, and
# two-byte letters (U+00C0 to U+07FF). A text is cut only between such characters.
_OPENS = np.zeros(256, bool)
_OPENS[0x21:0x7F] = _OPENS[0xC3:0xE0] = True
_SPACE = 0x20
_CHUNK_BYTES = 2 << 20


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of texts start in their bytes, with the end; and each text's first stretch.

    Every text starts with a space, as does every stretch.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before = (data[:-2] < 0x7F) & _OPENS[data[:-2]]
        before[1:] |= (data[1:-2] >= 0x80) & _OPENS[data[:-3]] & (data[:-3] >= 0xC3)
        cut[1: len(data) - 1] = (data[1:-1] == _SPACE) & before & _OPENS[data[2:]]
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, offsets)


# How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerPair:
    """A byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B), with their tokens' bytes.

    The vocabulary of A is numbered in the order of its merges, which is all that ``tiktoken`` needs;
    it gives the same ids several times faster.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(path_a, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"] for t in described["added_tokens"]}
        byte_of = {sign: bytes([b]) for b, sign in _byte_signs().items()}
        names = {i: name.encode() if name in special else b"".join([byte_of[sign] for sign in name])
                 for name, i in described["model"]["vocab"].items()}
        self.bytes_a = [names[i] for i in range(len(names))]
        ranks = {names[i]: i for name, i in described["model"]["vocab"].items() if name not in special}
        self.a = Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of texts that start with a space, by both tokenizers; B adds that space itself."""
        return ([self.a.encode_ordinary(t) for t in texts],
                self.b.encode([t[1:] for t in texts], num_threads=1))


def _byte_signs() -> dict[int, str]:
    """The sign that byte-level vocabularies write for each byte."""
    from hotgrid.llm.token_ids import _SIGN

    return _SIGN


def _token_ends(ids, widths):
    """A table ``stretch, end, token``: the byte where each token of each list ends, counted from the list's start."""
    import pyarrow as pa
    import pyarrow.compute as pc

    tokens, stretch = pc.list_flatten(ids), pc.list_parent_indices(ids)
    total = pc.cumulative_sum(widths.take(tokens))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets).take(stretch)
    return pa.table({"stretch": stretch, "end": pc.subtract(total, before), "token": tokens})


def token_ends(ids_a, ids_b, widths_a, widths_b):
    """A table ``stretch, end, a, b``, in order: each byte where a token ends, and which ones (or null).

    The lists of both sides hold tokens of the same stretches.
    """
    a, b = _token_ends(ids_a, widths_a), _token_ends(ids_b, widths_b)
    return a.rename_columns(["stretch", "end", "a"]).join(
        b.rename_columns(["stretch", "end", "b"]), ["stretch", "end"], join_type="full outer", use_threads=False
    ).sort_by([("stretch", "ascending"), ("end", "ascending")]).combine_chunks()


def _joined(strings, offsets: np.ndarray, sign: str):
    """The strings between each two offsets, joined."""
    import pyarrow as pa
    import pyarrow.compute as pc

    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), strings), sign)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _groups(ends, cut: np.ndarray, n_groups: np.ndarray):
    """``a1,a2|b1;a3|b2,b3`` for each stretch: the ids between two bytes at which tokens of both sides end."""
    import pyarrow as pa
    import pyarrow.compute as pc

    sides = []
    for side in ("a", "b"):
        there = ends[side].is_valid().to_numpy()
        tokens = pc.drop_null(ends[side]).cast(pa.string()).combine_chunks()
        sides.append(_joined(tokens, np.concatenate([[0], np.flatnonzero(cut[there]) + 1]), ","))
    return _joined(pc.binary_join_element_wise(*sides, "|"), _offsets(n_groups), ";")


def _misspelled(texts: list[str], ids: list[list[int]], names: list[bytes]) -> set[int]:
    """The texts whose tokens' bytes, put together, differ from them."""
    spelled = [b"".join([names[i] for i in of_text]) for of_text in ids]
    # One comparison settles the usual case.
    if len(spelled) == len(texts) and b"\n".join(spelled) == "\n".join(texts).encode():
        return {i for i, s in enumerate(spelled) if b"\n" in s and s != texts[i].encode()}
    return {i for i, (s, text) in enumerate(zip(spelled, texts)) if s != text.encode()}


@dataclass
class Aligned:
    """Per distinct stretch: whether both sides spell it, its counts, its groups and its links."""

    spelled: np.ndarray
    counts: np.ndarray
    groups: object
    link_at: np.ndarray
    link_ids: np.ndarray


def align(texts: list[str], pair: TokenizerPair) -> Aligned:
    """Aligns distinct stretches. One that a tokenizer doesn't spell byte by byte has no tokens."""
    import pyarrow as pa
    import pyarrow.compute as pc

    ids_a, ids_b = pair.encode(texts)
    spelled = np.ones(len(texts), bool)
    for i in _misspelled(texts, ids_a, pair.bytes_a) | _misspelled(texts, ids_b, pair.bytes_b):
        spelled[i], ids_a[i], ids_b[i] = False, [], []
    widths = [[len(t) for t in side] for side in (pair.bytes_a, pair.bytes_b)]
    lists = [pa.array(ids, pa.list_(pa.int64())) for ids in (ids_a, ids_b)]
    ends = token_ends(*lists, *(pa.array(side, pa.int64()) for side in widths))
    stretch = ends["stretch"].to_numpy()
    cut = pc.and_(ends["a"].is_valid(), ends["b"].is_valid()).to_numpy()
    n_groups = np.bincount(stretch[cut], minlength=len(texts))
    link_at = np.searchsorted(stretch, np.arange(len(texts) + 1))
    a, b = (pc.fill_null_backward(ends[side]).to_numpy() for side in ("a", "b"))
    counts = np.stack([[len(ids) for ids in ids_a], [len(ids) for ids in ids_b], n_groups, np.diff(link_at)], axis=1)
    return Aligned(spelled, counts, _groups(ends, cut, n_groups), link_at, a << 32 | b)


def _document_links(codes: np.ndarray, first: np.ndarray, aligned: Aligned) -> tuple[np.ndarray, ...]:
    """``document, pair, times``: the distinct linked id pairs of each document, in its order."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    used, times = np.unique(owner << 32 | codes, return_counts=True)
    document, code = used >> 32, used & 0xFFFFFFFF
    size = np.diff(aligned.link_at)[code]
    at = np.repeat(aligned.link_at[code] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    document, pairs, times = np.repeat(document, size), aligned.link_ids[at], np.repeat(times, size)
    order = np.lexsort((pairs, document))
    document, pairs, times = document[order], pairs[order], times[order]
    fresh = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (document[1:] != document[:-1])])[: len(pairs)])
    return document[fresh], pairs[fresh], np.add.reduceat(times, fresh) if len(fresh) else times


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times`` of every document.

    A text is tokenised with a space before it. ``groups`` lists the token ids
    of both sides between bytes at which both end. ``pairs`` has the distinct
    linked ids as ``a * 2**32 + b`` and ``times`` how often each link occurs.

    A null or empty text, and one that either tokenizer doesn't spell byte by
    byte, has no tokens: zeros, an empty string and empty lists.
    """

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        pair = TokenizerPair(path_a, path_b)
        for batch in batches:
            for first, last in chunks(text_buffers(batch.column("text"))[1], _CHUNK_BYTES):
                texts = pc.fill_null(batch.column("text").slice(first, last - first), "")
                part, offsets = text_buffers(pc.binary_join_element_wise(pa.scalar(""), texts, pa.scalar(" ")))
                bounds, of_text = stretches(part, offsets)
                strings = pa.StringArray.from_buffers(
                    len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(part))
                encoded = strings.dictionary_encode()
                aligned = align(encoded.dictionary.to_pylist(), pair)
                codes = encoded.indices.to_numpy().astype(np.int64)
                lengths = np.diff(offsets)
                bad = np.concatenate([[0], np.cumsum(~aligned.spelled[codes])])[of_text]
                good = (np.diff(bad) == 0) & (lengths > 1)
                sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(aligned.counts[codes], axis=0)])[of_text]
                counts = np.where(good[:, None], np.diff(sums, axis=0), 0)
                groups = pc.if_else(pa.array(good), _joined(aligned.groups.take(encoded.indices), of_text, ";"), "")
                document, pairs, times = _document_links(codes, of_text, aligned)
                kept = good[document]
                document, pairs, times = document[kept], pairs[kept], times[kept]
                at = pa.array(np.searchsorted(document, np.arange(last - first + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *(pa.array(c) for c in counts.T.copy()),
                     groups, pa.ListArray.from_arrays(at, pa.array(pairs)),
                     pa.ListArray.from_arrays(at, pa.array(times, pa.int32()))],
                    ["doc_id", *_COUNTS, "groups", "pairs", "times"])
                pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        freeing_memory(run), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n_docs, is_best``: how many documents hold each linked pair of ids.

    ``is_best`` marks the pairs that no other pair of the same A id exceeds.
    """

    def count(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch.column("pairs"))})
            counts = pairs.group_by("pair").aggregate([([], "count_all")])
            yield from counts.select(["pair", "count_all"]).rename_columns(["pair", "n"]).combine_chunks().to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs"))
    # One A id is linked with at most as many ids as vocabulary B has.
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(of_a))


def alignment_report(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's token counts and links, and how common its links are over all documents.

    ``n_best`` counts the links whose pair is the most common one of its A id
    (ties included), ``count_sum`` adds up how many documents hold each link's
    pair, and ``groups_sha256`` is a digest of the groups, empty without tokens.
    """
    aligned = materialize(aligned_tokens(docs, path_a, path_b).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *_COUNTS,
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "pairs", "times"), "aligned")
    common = materialize(pair_counts(aligned), "pair_counts")
    held = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = held.join(common, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", *_COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
