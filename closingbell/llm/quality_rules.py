"""Quality rules: a table of thresholds on text ratios, compiled into expressions of one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
_BLANKS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_WORDS = r"[\x20\x09-\x0D]+"

#: Frequent words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "is", "in", "it", "for",
    "der", "die", "das", "und", "ist", "nicht", "mit", "von", "den", "ein",
    "le", "la", "les", "des", "et", "est", "que", "un", "du", "dans",
    "el", "los", "de", "que", "en", "y", "las", "por", "con", "una",
)

#: Ratio, lowest and highest allowed value (None: no bound).
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.1),
    ("stop_words", 2, None),
    ("repeated_line_share", None, 0.5),
    ("capital_share", None, 0.5),
)


def _bound(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_run_words(words: Column) -> Column:
    """Words that stand in runs of three words found twice or more in the array, the first included."""

    def covered(runs: Column) -> Column:
        # Sorted by hash, a run that occurs again stands next to its copy.
        def marked(ordered: Column) -> Column:
            pairs = F.zip_with(F.slice(ordered, 1, F.size(ordered) - 1), F.slice(ordered, 2, F.size(ordered) - 1), lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
            starts = F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull())))
            return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda x: F.array(x, x + 1, x + 2)))))

        placed = F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_bound(F.array_sort(placed), marked))

    def counted(own: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda k: F.xxhash64(F.get(own, k), F.get(own, k + 1), F.get(own, k + 2)))
        return F.when(F.size(own) < 3, 0).otherwise(_bound(runs, covered))

    return _bound(words, counted)


def measured(docs: DataFrame) -> DataFrame:
    """Adds the counts that the rules need to documents; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _WORDS), lambda x: x != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0)
    ratios = _bound(words, lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"),
        repeated_run_words(own).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect(own, F.array(*(F.lit(x) for x in dict.fromkeys(STOP_WORDS))))).alias("stop_words"),
    ))
    of_lines = _bound(lines, lambda own: F.struct(F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")))
    return docs.withColumns({
        "_words": ratios,
        "_lines": of_lines,
        "word_chars": F.length(F.translate(text, _BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
        "_capitals": F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")),
    }).select("*", "_words.*", "_lines.*").drop("_words", "_lines")


def apply_rules(docs: DataFrame, rules: tuple[tuple[str, float | None, float | None], ...] = RULES, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """One row per document with its counts, base_failed, the names of the rules it breaks, and kept.

    ``docs`` has doc_id and text; other columns are not read. base_failed: fewer than
    ``least_words`` words, or more than ``most_repeated`` of them in repeated runs of three.
    kept: not base_failed and no rule broken. Null and empty texts fail.
    """
    counts = measured(docs.select("doc_id", "text"))
    words = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_words": F.col("stop_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "capital_share": F.col("_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
    }
    broken = [
        F.when(F.lit(False) if low is None else ratios[name] < low, name).when(F.lit(False) if high is None else ratios[name] > high, name)
        for name, low, high in rules
    ]
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.array_compact(F.array(*broken)).alias("broken_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
