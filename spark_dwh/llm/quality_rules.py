"""Text quality rules: repetition inside a document and lines shared across documents.

Lines are normalised and hashed, and the distinct documents holding each line are counted per
host.  Lines above the limit are removed, and a document of which too little is left is
rejected.  Copies of one document must not condemn its own lines, so documents are told apart
by what they hold besides widely held lines: by the smallest window hash of their other lines.

Everything is a DataFrame expression.  ``let`` binds a value that a lambda uses many times;
written inline it would be computed again for every element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_dwh.llm.marks import flagged
from spark_dwh.llm.tables import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_BREAK), "")


def window_hashes(words: Column) -> Column:
    """Hash of each three-word window; no window in shorter texts."""
    return F.when(F.size(words) < 3, F.expr("array()").cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                    lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))


def words_in_repeats(windows: Column) -> Column:
    """Words covered by windows that occur more than once."""
    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))),
                           F.lit(0).cast("bigint"), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]))
        return let(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(
        let(F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), repeated))


def normalised(line: Column) -> Column:
    """Hash of a line without case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\r"))))


def measure(docs: DataFrame, host: str) -> DataFrame:
    """Counts of each text, and the hash, length and smallest window hash of each line; one pass over the text."""
    texts = docs.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    of_words = let(split_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        let(window_hashes(words), words_in_repeats).alias("n_repeat_words")))
    of_lines = let(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        F.transform(x, lambda y: F.struct(normalised(y).alias("line"), F.length(y).alias("size"), F.coalesce(
            F.array_min(let(split_words(y), window_hashes)), normalised(y)).alias("low"))).alias("all")))
    symbols = F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))
    return texts.select("doc_id", "host", F.xxhash64("text").alias("hash"), symbols.cast("bigint").alias("n_symbols"),
                        of_words.alias("words"), of_lines.alias("lines"))


def judge(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
          line_limit: int = 50, min_left_percent: int = 30) -> DataFrame:
    """Verdict on each row of ``docs`` (doc_id, text, ``host``): doc_id, host, hash of the text, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and frequent_lines, hashes.

    A line is frequent if more than ``line_limit`` documents of one host hold it.  ``kept`` is
    false for a document that fails a base rule (few words, or too many in repeated windows) or
    that frequent lines leave with less than ``min_left_percent`` of its characters.  A null text is
    an empty one and is rejected; null hosts form one host; equal rows get equal results; other
    columns are ignored.  An empty table gives an empty one.
    """
    measured = stored(measure(docs, host), "measured")
    key = ["doc_id", "host", "hash"]
    same = [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in key]

    def holding(lines: DataFrame, listed: DataFrame, name: str) -> DataFrame:
        """The listed (l_host, l_line) among ``lines`` (key, line), gathered per document."""
        return (lines.join(listed, F.col("host").eqNullSafe(F.col("l_host")) & (F.col("line") == F.col("l_line")), "left_semi")
                .groupBy(*[F.col(c).alias(f"f_{c}") for c in key]).agg(F.collect_set("line").alias(name)))

    def above(counted: DataFrame, name: str) -> DataFrame:
        return stored(counted.where(F.col("n") > line_limit).select(F.col("host").alias("l_host"), F.col("line").alias("l_line")), name)

    lines = measured.select(*key, F.explode("lines.all.line").alias("line"))
    wide = holding(lines, above(lines.groupBy("host", "line").agg(F.count("*").alias("n")), "wide"), "wide")
    others = F.filter("lines.all", lambda x: ~F.array_contains("wide", x["line"]))
    told = stored(measured.join(wide, same[0] & same[1] & same[2]).select(*key, "wide", F.coalesce(
        F.array_min(F.transform(others, lambda x: x["low"])), "hash").alias("family")), "told")
    lines = told.select(*key, "family", F.explode("wide").alias("line"))
    found = holding(lines, above(lines.groupBy("host", "line").agg(F.countDistinct("family").alias("n")), "frequent"), "frequent_lines")
    judged = measured.join(found, same[0] & same[1] & same[2], "left").select(
        *key, "words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words",
        "frequent_lines", F.aggregate(
            F.filter("lines.all", lambda x: F.array_contains("frequent_lines", x["line"])), F.lit(0),
            lambda total, x: total + x["size"]).alias("removed"), F.aggregate(
            "lines.all", F.lit(0), lambda total, x: total + x["size"]).alias("size"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("size") - F.coalesce("removed", F.lit(0))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (100 * left >= min_left_percent * F.col("size"))).drop("removed", "size")


def keep_good(docs: DataFrame, host: str = "source", **limits: int) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all columns, with frequent lines removed from ``text``."""
    def row(doc_id: str, of_host: str, text_hash: Column) -> Column:
        return F.xxhash64(F.col(doc_id), F.col(of_host), text_hash)
    verdicts = stored(judge(docs, host, **limits).select(
        row("doc_id", "host", F.col("hash")).alias("_judged"), F.col("kept").alias("_kept"), F.col("frequent_lines").alias("_lines"))
        .distinct(), "verdicts")
    as_is = F.col("_kept") & F.col("_lines").isNull()
    told = flagged(docs.withColumn("_row", row("doc_id", f"`{host}`", F.xxhash64(F.coalesce("text", F.lit(""))))), "_row", "_touched",
                   verdicts.where(~as_is).select("_judged"), verdicts.where(as_is).select("_judged"))
    changed = told.where("_touched").join(verdicts.where("_kept and _lines is not null"), F.col("_row") == F.col("_judged"))
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_lines", normalised(x))), "\n")
    return told.where("not _touched").drop("_row", "_touched").union(
        changed.withColumn("text", clean).drop("_row", "_touched", *verdicts.columns))
