"""Removal of lines that repeat an earlier line, exactly or with one word changed.

Lines that differ by one word inserted, removed or replaced share a variant: the line with that word
deleted. Every line emits the hashes of its variants, equal hashes are joined, and each match is
verified on the words. Only lines that share their first or last half with another one can match, so
only these emit variants. Exact repeats are found by the hash of the whole line, however short it is. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

#: Shorter lines go as exact repeats only: one changed word would be more than a fifth of them.
LEAST_WORDS = 5

_SAME_TEXT = ["doc_id", "text_key"]


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _hashed_lines(texts: DataFrame) -> DataFrame:
    """Where each line that isn't empty is (``place``), its hash ``line`` and those of its ``halves``.

    A line of n words has the hashes of its first and last n // 2 words, and of (n - 1) // 2 for matches
    with a line one word shorter. Lines of fewer than ``LEAST_WORDS`` words have none.
    """
    lines = texts.select(*_SAME_TEXT, F.posexplode(F.split("text", "\n")).alias("number", "text")).where("text <> ''")
    words = lines.select(*_SAME_TEXT, "number", F.split("text", " ").alias("words")).withColumn("n", F.size("words"))
    half = lambda n: [F.xxhash64(F.lit(0), F.slice("words", 1, n)), F.xxhash64(F.lit(1), F.slice("words", F.col("n") - n + 1, n))]
    halves = F.array(*half(F.floor(F.col("n") / 2).cast("int")), *half(F.floor((F.col("n") - 1) / 2).cast("int")))
    place = F.struct(*_SAME_TEXT, "number").alias("place")
    halves = F.when(F.col("n") >= LEAST_WORDS, F.array_distinct(halves)).otherwise(F.array().cast("array<bigint>"))
    return words.select(place, F.xxhash64("words").alias("line"), halves.alias("halves"))


def _variants(suspects: DataFrame) -> DataFrame:
    """For each line (``line``, ``first``, ``words``): ``variant``, the hash of its words without the one at ``gap``; gap 0 has all.

    Hashes of words at their positions are combined by exclusive or, up to the gap and, moved by one
    position, after it.
    """
    none = F.array(F.lit(0).cast("long"))
    hashed = lambda moved: F.transform("words", lambda w, i: F.xxhash64(w, i - moved))
    running = lambda values: F.aggregate(values, none, lambda sums, x: F.array_append(sums, _xor(F.element_at(sums, -1), x)))
    sums = suspects.select("line", "first", running(hashed(0)).alias("before"), running(hashed(1)).alias("after"))
    last = F.element_at("after", -1)
    without = F.transform(
        F.sequence(F.lit(1), F.size("before") - 1), lambda i: _xor(F.element_at("before", i), _xor(last, F.element_at("after", i + 1)))
    )
    return sums.select("line", "first", F.posexplode(F.concat(F.array(F.element_at("before", -1)), without)).alias("gap", "variant"))


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether one word inserted, removed or replaced at most turns the words ``a`` into ``b``."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    differs = F.transform(F.sequence(F.lit(1), F.size(short)), lambda i: ~F.element_at(short, i).eqNullSafe(F.element_at(long, i)))
    at = F.array_position(differs, True).cast("int")  # 0: the shorter one begins the longer one
    at = F.when(at == 0, F.size(long)).otherwise(at)
    rest = lambda words, start: F.slice(words, start, F.size(words))
    replaced = (F.size(a) == F.size(b)) & (rest(short, at + 1) == rest(long, at + 1))
    inserted = (F.size(long) == F.size(short) + 1) & (rest(short, at) == rest(long, at + 1))
    return replaced | inserted


def _near_repeats(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """The distinct lines (``line``, ``first``, ``halves``) that are one word away from an earlier one: ``line``."""
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared-halves")
    suspects = halves.join(shared, "half").select("line").distinct().join(lines.select("line", "first"), "line")
    wanted = stored(suspects.select("line", "first", "first.*"), "suspect-lines")
    # Their words, from the document where each comes first.
    of_text = wanted.groupBy(*_SAME_TEXT).agg(F.collect_list(F.struct("number", "line", "first")).alias("wanted"))
    # These lists grow with the corpus, so they are never sent to every executor.
    found = texts.join(of_text.hint("merge"), texts["doc_id"].eqNullSafe(of_text["doc_id"]) & (texts["text_key"] == of_text["text_key"]))
    split = found.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    words = F.split(F.element_at("lines", F.col("w.number") + 1), " ")
    suspects = stored(split.select("w.line", "w.first", words.alias("words")).dropDuplicates(["line"]), "suspect-words")

    variants = stored(_variants(suspects), "line-variants")
    earliest = F.min(F.struct("first", "line")).alias("other")
    replaced = variants.where("gap > 0").groupBy("variant", "gap").agg(earliest, F.count("*").alias("n")).where("n > 1").drop("n")
    whole, gapped = variants.where("gap = 0"), variants.where("gap > 0")
    pairs = [
        gapped.join(replaced, ["variant", "gap"]),
        gapped.join(whole.groupBy("variant").agg(earliest), "variant"),
        whole.join(gapped.groupBy("variant").agg(earliest), "variant"),
    ]
    earlier = [p.where(F.col("other.first") < F.col("first")).select("line", F.col("other.line").alias("other")) for p in pairs]
    matched = earlier[0].unionByName(earlier[1]).unionByName(earlier[2]).distinct()
    words = suspects.select("line", "words")
    both = matched.join(words, "line").join(words.select(F.col("line").alias("other"), F.col("words").alias("others")), "other")
    return both.where(_within_one_word(F.col("words"), F.col("others"))).select("line").distinct()


def without_repeated_lines(docs: DataFrame, drop_spent: bool = False) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of any document, or are one word away from it.

    Earlier means a smaller ``doc_id``, then a smaller line number. A line goes even if the earlier one
    goes too. Words are what stands between spaces, and lines of fewer than ``LEAST_WORDS`` words
    go only if they repeat an earlier one exactly. Empty lines stay. Every row and column stays: ``text`` loses lines, ``n_chars`` follows it
    where the column exists, and a text left without lines is empty. With ``drop_spent``, documents go
    that lost lines and have none left but empty ones. Null texts stay null. Rows that repeat both ``doc_id``
    and ``text`` count as one and keep the same lines; rows without ``doc_id`` come first.
    """
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    texts = keyed.where("text is not null").select("doc_id", "text_key", "text")
    hashed = stored(_hashed_lines(texts), "hashed-lines")
    lines = hashed.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.any_value("halves").alias("halves"))
    lines = stored(lines, "distinct-lines")
    near = _near_repeats(texts, lines).withColumn("near", F.lit(True))
    marked = lines.join(near, "line", "left").where("near or first < last")
    marked = stored(marked.select("line", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated-lines")
    gone = hashed.select("place", "line").join(marked, "line").where("near or place > first")
    gone = stored(gone.groupBy("place.doc_id", "place.text_key").agg(F.collect_set("place.number").alias("gone")), "removed-lines")

    same = keyed["doc_id"].eqNullSafe(gone["doc_id"]) & (keyed["text_key"] == gone["text_key"])
    rows = keyed.drop("text").join(gone.hint("merge"), same, "left")
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("gone", i)), "\n")
    if drop_spent:
        rows = rows.where(F.col("gone").isNull() | (F.translate(left, "\n", "") != ""))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(left)
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(columns.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
