"""Document fingerprints from closed syncmers, and how alike two fingerprints are.

A k-mer is k words in a row, its inner substrings the pairs of neighbouring
words in it. It is a closed syncmer if the least of these pairs, by hash, comes
first or last. Whether it is depends on its own words alone, so a passage has
the same anchors in every text that holds it. A fingerprint lists the anchors in
text order, each with the distance to the next one: two texts match where the
same anchors follow at the same distances, wherever the passage stands.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of letters and digits, cut after 12 characters so that long strings without a break have anchors
#: too. Any other visible character, and each letter of scripts that put no spaces between words, is a word of its own.
WORD = r"[a-zA-Z0-9[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]]{1,12}+|\S"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not copied for every element that ``use`` visits."""
    return F.transform(F.array(value), use)[0]


def _starts(pairs: Column, span: int) -> Column:
    """Where ``span`` hashes in a row start of which the least comes first or last (of equal ones, the last counts)."""
    def all_of(tests: list[Column]) -> Column:
        # Nested to the right, so that the first failing test ends the evaluation.
        return tests[0] & all_of(tests[1:]) if len(tests) > 1 else tests[0]

    ahead = lambda x, i: all_of([x < F.get(pairs, i + j) for j in range(1, span)])
    behind = lambda x, i: all_of([x <= F.get(pairs, i - j) for j in range(1, span)])
    opened = F.transform(pairs, lambda x, i: F.when(ahead(x, i), i))
    closed = F.transform(pairs, lambda x, i: F.when(behind(x, i), i - (span - 1)))
    return F.sort_array(F.array_compact(F.concat(opened, closed)))


def anchors(text: Column | str, k: int = 5) -> Column:
    """``array<int>``: the distinct anchors of a text, in order, each hashed with its distance to the next.

    A text without a closed syncmer, such as one of fewer than ``k`` words, is one anchor as a whole; null counts as empty.
    """
    def of(words: Column) -> Column:
        return _bound(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))), lambda pairs: chosen(words, pairs))

    def chosen(words: Column, pairs: Column) -> Column:
        # The last word has no pair: k-mers that would need one are cut off.
        starts = F.filter(_starts(pairs, k - 1), lambda at: at <= F.size(words) - k)
        kmer = lambda p: [F.get(pairs, p + j) for j in range(k - 1)]
        marks = lambda at: F.transform(at, lambda p, i: F.hash(*kmer(p), F.get(at, i + 1) - p))
        return _bound(starts, lambda at: F.when(F.size(at) > 0, F.array_distinct(marks(at))).otherwise(F.array(F.hash(words))))

    text = F.col(text) if isinstance(text, str) else text
    return _bound(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), of)


def fingerprint(marks: Column | str) -> Column:
    """Anchors as text: eight hex digits each."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.hex(m.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of two texts' anchors that both have: 0 for nothing in common, 1 for equal anchors."""
    return F.size(F.array_intersect(a, b)) * 2 / (F.size(a) + F.size(b))


def with_next(documents: DataFrame, buckets_per_task: int = 8) -> tuple[DataFrame, Window]:
    """``documents`` dealt into ranges of ``doc_id``, so that a window over a range sees each row's successor.

    Rows follow in descending order of ``doc_id`` (null last, equal ids by
    text), and the first row follows the last. Returns the rows with two more
    columns and the window that orders them; rows with ``guest`` set are copies
    from the next range that only serve as successors.
    """
    spark = documents.sparkSession
    rows = documents.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    n = buckets_per_task * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("place", [i / n for i in range(1, n)], 10 * n)).first()[0]
    cut = F.lit(sorted(set(cuts or []))).cast("array<bigint>")
    rows = rows.withColumn("range", F.size(F.filter(cut, lambda c: c < F.col("place"))))
    # One row per range: where its first row is needed as a successor.
    firsts = rows.groupBy("range").agg(F.max("place").alias("first"))
    above = F.lead("range").over(Window.orderBy("range"))
    lowest = F.min("range").over(Window.partitionBy())
    firsts = firsts.select(F.col("range").alias("of"), "first", F.coalesce(above, lowest).alias("also"))
    placed = rows.join(F.broadcast(firsts), F.col("range") == F.col("of"))
    here = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    there = F.struct(F.col("also").alias("range"), F.lit(True).alias("guest"))
    seats = F.when(F.col("place") == F.col("first"), F.array(here, there)).otherwise(F.array(here))
    tie = F.xxhash64("text").alias("tie")
    dealt = placed.select(*documents.columns, "place", tie, F.inline(seats))
    return dealt, Window.partitionBy("range").orderBy("guest", F.desc("place"), F.desc("tie"))


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited copy of it and its successor, and compare them.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by
    as many of the next document's first ones, in descending order of
    ``doc_id``. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per row of
    ``documents``; null texts are empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt, order = with_next(texts)
    half = F.floor(F.length("text") / 2).cast("int")
    paired = dealt.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit("")))
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    marked = paired.select("doc_id", "range", "guest", "place", "tie", "text", edited.alias("edited"), anchors("text").alias("marks"))
    compared = marked.withColumn("next_marks", F.lead("marks").over(order)).where("not guest")
    compared = compared.withColumn("edited_marks", anchors("edited"))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint("marks").alias("fingerprint"), fingerprint("edited_marks").alias("edited_fingerprint"),
        likeness("marks", "edited_marks").alias("near_edited"), likeness("marks", "next_marks").alias("near_next"))
