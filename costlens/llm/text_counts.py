"""Counts of words, symbols and repetition in one text, as column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# A window's place in its text takes the low bits of the sort key, the top of
# its hash the rest; longer texts sort (hash, place) pairs instead.
_PLACE_BITS = 24


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def with_text_counts(rows: DataFrame, text: str) -> DataFrame:
    """Add ``n_words``, ``n_lines``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` for the string column ``text`` of ``rows``.

    * ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``.
    * ``n_lines``: lines with a word; ``n_dup_lines``: those that equal an earlier line.
    * ``n_repeat_words``: words lying in a three-word window that occurs twice
      or more in the text, its first occurrence included.

    A null text counts as empty: every count is zero.  Windows are compared by
    64-bit hash.  Any other column of ``rows`` passes through, but for names
    that start with ``_tc_``.
    """
    mask = (1 << _PLACE_BITS) - 1
    step = rows.withColumn("_tc_text", F.coalesce(F.col(text), F.lit("")))
    step = step.withColumn("_tc_words", words(F.col("_tc_text")))
    step = step.withColumn("_tc_n", F.size("_tc_words"))
    step = step.withColumn("_tc_hash", F.expr(
        "slice(transform(_tc_words, (w, i) -> xxhash64(w, get(_tc_words, i + 1), get(_tc_words, i + 2))),"
        " 1, greatest(_tc_n - 2, 0))"))
    # Sorting brings equal windows together; texts without any are spared the sort.
    step = step.withColumn("_tc_order", F.expr(
        f"CASE WHEN _tc_n > {mask} OR size(array_distinct(_tc_hash)) = size(_tc_hash) THEN array()"
        f" ELSE sort_array(transform(_tc_hash, (h, i) -> (h & {~mask}L) | i)) END"))
    same = (f"((k ^ get(_tc_order, i {{0}} 1)) & {~mask}L) = 0"
            f" AND get(_tc_hash, int(k & {mask}L)) = get(_tc_hash, int(get(_tc_order, i {{0}} 1) & {mask}L))")
    step = step.withColumn("_tc_pairs", F.expr(
        f"CASE WHEN _tc_n > {mask} THEN array_sort(transform(_tc_hash, (h, i) -> struct(h AS h, i AS i))) END"))
    step = step.withColumn("_tc_starts", F.expr(
        f"CASE WHEN _tc_n > {mask} THEN sort_array(transform(filter(_tc_pairs,"
        " (p, i) -> p.h = get(_tc_pairs, i - 1).h OR p.h = get(_tc_pairs, i + 1).h), p -> bigint(p.i)))"
        f" ELSE sort_array(transform(filter(_tc_order, (k, i) -> ({same.format('+')}) OR ({same.format('-')})),"
        f" k -> k & {mask}L)) END"))
    length = lambda drop: F.length(F.translate("_tc_text", drop, ""))
    lines = F.filter(F.split("_tc_text", "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    counts = F.struct(
        F.col("_tc_n").cast("long").alias("n_words"),
        F.size("_tc_lines").cast("long").alias("n_lines"),
        length(BLANKS).cast("long").alias("word_chars"),
        (F.length("_tc_text") - length(SYMBOLS)).cast("long").alias("n_symbols"),
        F.col("_tc_dup").cast("long").alias("n_dup_lines"),
        F.expr("aggregate(transform(_tc_starts, (p, i) -> least(3L, coalesce(get(_tc_starts, i + 1) - p, 3L))),"
               " 0L, (a, x) -> a + x)").alias("n_repeat_words"),
    )
    step = step.withColumn("_tc_lines", lines)
    step = step.withColumn("_tc_dup", F.size("_tc_lines") - F.size(F.array_distinct("_tc_lines")))
    # Passing the counts through a generator keeps later filters from being
    # rewritten in terms of the arrays, which would evaluate those again and again.
    return step.select(*[F.col(f"`{c}`") for c in rows.columns], F.inline(F.array(counts)))
