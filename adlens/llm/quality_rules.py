"""Quality rules with thresholds learned from the corpus, per language and source.

Each document gets a few measures of its text. Quantile sketches of every
measure are built per language and source; sketches merge, so groups with few
documents borrow those of their language, then of the whole corpus. A document
fails where a measure lies far outside the middle of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space separates words.
BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window that counts as repeated when it is found again.
WINDOW = 5

#: Measures and the least spread each is given, so that a group without variation keeps some tolerance.
MEASURES = {"symbol_share": 0.01, "capital_share": 0.05, "repeat_share": 0.04, "word_length": 1.0}
#: A document fails beyond the upper quartile plus so many spreads (median to upper quartile).
FENCE = 5.0
#: Groups with fewer documents use the thresholds of the next larger group.
LEAST_DOCUMENTS = 200
SKETCH_SIZE = 400


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def chars_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more, the first occurrence included.

    Windows are compared by 64-bit hashes.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        last = F.size(hashes) - 1

        def again(pairs: Column) -> Column:
            same = F.filter(pairs, lambda p, i: ((i > 0) & (pairs[F.greatest(i - 1, F.lit(0))]["h"] == p["h"]))
                            | ((i < last) & (pairs[F.least(i + 1, last)]["h"] == p["h"])))
            starts = F.sort_array(F.transform(same, lambda p: p["i"]))
            return F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("before"), F.lit(0).alias("words")),
                               lambda a, s: F.struct(s.alias("before"),
                                                     (a["words"] + F.least(F.lit(WINDOW), s - a["before"])).alias("words")),
                               lambda a: a["words"])

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(placed, again))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW))))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(windows, covered))


def text_counts(text: Column) -> Column:
    """Counts of a whole text as one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.char_length(F.translate(line, BLANKS, "")) > 0)
    return F.struct(
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("words"),
                                      repeated_words(w).cast("long").alias("repeated"))).alias("w"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        chars_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        chars_of(text, CAPITALS).cast("long").alias("n_capitals"))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of each whole text and its measures."""
    counted = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"),
                          text_counts(F.col("text")).alias("c"))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    return counted.select(
        "doc_id", "lang", "source", F.col("c.w.words").alias("n_words"), "c.word_chars", "c.n_symbols", "c.n_dup_lines",
        F.col("c.w.repeated").alias("n_repeat_words"),
        share(F.col("c.n_symbols"), F.col("c.word_chars")).alias("symbol_share"),
        share(F.col("c.n_capitals"), F.col("c.word_chars")).alias("capital_share"),
        share(F.col("c.w.repeated"), F.col("c.w.words")).alias("repeat_share"),
        share(F.col("c.word_chars"), F.col("c.w.words")).alias("word_length"))


def thresholds(measures: DataFrame, fence: float = FENCE, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per lang and source, the highest accepted value of every measure."""
    sketches = measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES))

    def merged(groups: DataFrame, *keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def limits(sketch: Column, spread: float) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return upper + fence * F.greatest(upper - middle, F.lit(spread))

    def fences(groups: DataFrame, name: str) -> DataFrame:
        return groups.select(*(c for c in ("lang", "source") if c in groups.columns),
                             F.struct("n", *(limits(F.col(m), s).alias(m) for m, s in MEASURES.items())).alias(name))

    languages = merged(sketches, "lang")
    own, wider, all_ = fences(sketches, "own"), fences(languages, "wider"), fences(merged(languages), "all")
    chosen = F.when(F.col("own.n") >= least, F.col("own")).when(F.col("wider.n") >= least, F.col("wider")).otherwise(F.col("all"))
    # One row stands for the whole corpus.
    joined = own.join(wider.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(all_))
    return joined.select("lang", "source", chosen.alias("limit"))


def judged(measures: DataFrame, limits: DataFrame, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Measures with ``base_failed``, ``failed`` (the measures beyond their limit) and ``kept``.

    ``base_failed`` holds for texts of under ``least_words`` words or with over
    ``most_repeated`` percent of their words in repeated windows, which null and
    empty texts therefore are.
    """
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limit")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    failed = F.filter(F.array(*(F.when(F.col(m) > F.col(f"limit.{m}"), F.lit(m)) for m in MEASURES)), lambda m: m.isNotNull())
    return (measures.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("base_failed", base).withColumn("failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
            .drop("of_lang", "of_source", "limit"))
