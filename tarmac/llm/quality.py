"""Quality rules for texts: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent short words of English, German, French and Spanish; running text has some of them.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "der", "die", "und", "den", "das", "ein", "zu", "ist",
    "mit", "von", "le", "la", "les", "de", "des", "et", "un", "une", "que", "est", "el", "los", "las", "del", "y", "en", "por",
    "con", "se", "no",
]

#: A text fails if a measure is below the first or above the second number; None sets no bound.
THRESHOLDS = {
    "mean_word_chars": (2.0, 15.0),
    "symbol_ratio": (None, 0.05),
    "stop_word_ratio": (0.02, None),
    "dup_line_ratio": (None, 0.5),
}

#: Words of a window that counts as a repeated passage when the text has it twice.
WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in windows which occur at least twice."""
    positions = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(
        F.array().cast("array<int>"))
    hashes = F.transform(positions, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, k: (F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]))
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        return let(places, lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def count(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(ordered, covered)).otherwise(0).cast("long")

    return let(hashes, count)


def text_measures(text: Column) -> Column:
    """Struct of counts and ratios of a text; a null text is an empty one, and ratios of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    split = lambda t: F.array_remove(F.split(t, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("stop_words"),
        )

    return let(let(split(text), counts), lambda c: F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
        c["lines"]["again"].alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
        ratio(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
        ratio(c["n_symbols"], c["word_chars"]).alias("symbol_ratio"),
        ratio(c["stop_words"], c["n_words"]).alias("stop_word_ratio"),
        ratio(c["lines"]["again"], c["lines"]["all"]).alias("dup_line_ratio")))


def within(measures: Column, thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """Whether every measure keeps to its thresholds."""
    passed = F.lit(True)
    for name, (least, most) in thresholds.items():
        if least is not None:
            passed &= measures[name] >= least
        if most is not None:
            passed &= measures[name] <= most
    return passed


def judge_quality(docs: DataFrame, thresholds: dict = THRESHOLDS) -> DataFrame:
    """Add to `docs` the measures of its text column, base_failed and kept, replacing columns of these names.

    base_failed marks texts of fewer than 20 words and those of which repeated passages make up more than 30%.
    kept marks texts that pass this and `thresholds`, whose keys name measures.
    """
    measured = docs.withColumn("__measures", text_measures(F.col("text")))
    m = F.col("__measures")
    names = [f.name for f in measured.schema["__measures"].dataType.fields]
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return measured.withColumns(
        {n: m[n] for n in names} | {"base_failed": failed, "kept": ~failed & within(m, thresholds)}).drop("__measures")


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Counts, ratios and the verdict of the quality rules for every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
