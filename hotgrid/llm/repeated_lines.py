"""Lines that repeat earlier documents, such as menus, notices and footers.

Lines are compared by a 128-bit hash of their key: the line without white
space at both ends and with A-Z in lower case. The hashes are range-partitioned
and sorted by document and line, so a single pass over each range meets the
first document of every key first. A very common line may fill several ranges;
then only one row per range tells the later ones which document came first.

What goes back to the documents is not text but a bitmap: one bit per line,
in words of 64 lines, with only the words in which a line is dropped.

Everything here is built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.tables import row_key
from hotgrid.work_tables import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
LINES_PER_WORD = 64
_KEY = ["key_1", "key_2"]


def lines_of(text: str | Column) -> Column:
    """The lines of a text as an array; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: str | Column) -> Column:
    """The line stripped of ASCII white space at both ends, A-Z in lower case and all else as it is."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    only_ascii = F.octet_length(bare) == F.length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def dropped_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, row_key, line``: lines whose key an earlier document holds; lines count from 0."""
    lines = docs.select("doc_id", row_key().alias("row_key"), F.posexplode(lines_of("text")).alias("line", "value"))
    keyed = lines.withColumn("key", line_key("value")).where(F.length("key") >= min_chars).select(
        F.xxhash64(F.lit(1), "key").alias("key_1"), F.xxhash64(F.lit(2), "key").alias("key_2"),
        "doc_id", "row_key", "line")
    ranges = materialize(keyed.repartitionByRange(*keyed.columns).withColumn("range", F.spark_partition_id()), "lines")
    in_order = Window.partitionBy("range", *_KEY).orderBy("doc_id", "row_key", "line")
    opened = ranges.withColumn("first", F.first(F.struct("doc_id")).over(in_order))

    # The last key of a range may go on in the next ones: at most one row per range.
    last = opened.groupBy("range").agg(F.max(F.struct(*_KEY, "first")).alias("last"))
    going_on = last.groupBy("last.key_1", "last.key_2").agg(F.min(F.struct("range", "last.first")).alias("earliest"))
    return opened.join(F.broadcast(going_on), _KEY, "left").where(
        ~F.col("doc_id").eqNullSafe(F.coalesce("earliest.first", "first")["doc_id"])).select("doc_id", "row_key", "line")


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id, row_key, n_dropped, keep``: for each document that loses lines, which ones it keeps.

    ``keep`` maps the number of a word of 64 lines to its bits, 1 for a line
    that stays. A word that isn't listed keeps all its lines.
    """
    bit = F.expr(f"shiftleft(1L, line % {LINES_PER_WORD})")
    words = dropped_lines(docs, min_chars).groupBy(
        "doc_id", "row_key", F.expr(f"line div {LINES_PER_WORD}").cast("int").alias("word")).agg(F.bit_or(bit).alias("dropped"))
    return words.groupBy("doc_id", "row_key").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("dropped")))).alias("keep"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_text``: every document without the lines of earlier ones.

    A line with a key of at least ``min_chars`` characters stays only in the
    document with the smallest doc_id that holds it, there as often as it
    occurs. Shorter lines always stay.

    A null text counts as empty, which is one empty line. Rows that share a
    doc_id count as one document; a null doc_id is smaller than any other. An
    empty table gives an empty result.
    """
    marks = keep_bitmaps(docs, min_chars).withColumnsRenamed({"doc_id": "_doc_id", "row_key": "_row_key"})
    rows = docs.select("doc_id", "text", row_key().alias("row_key"))
    marked = rows.join(marks, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("row_key") == F.col("_row_key")), "left")

    def stays(line: Column, i: Column) -> Column:
        word = F.element_at("keep", F.floor(i / LINES_PER_WORD).cast("int"))
        return F.coalesce(F.getbit(word, i % LINES_PER_WORD) == 1, F.lit(True))

    lines = lines_of("text")
    return marked.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(
            F.array_join(F.filter(lines, stays), "\n")).alias("kept_text"))
