"""Quality rules whose limits follow the corpus instead of fixed cut-offs.

Each document is measured first: length of its words, share of symbols, of
repeated lines and of repeated passages.  What is usual differs between
languages and sources, so quantile sketches of every measure are kept per
language and source.  Sketches merge: those of a language, or of all
documents, come from the sketches of its sources and stand in where a source
has too few documents of its own.  A document is dropped if a measure lies
far outside the usual range of its language and source.

Everything is Spark's own functions.  A source that holds a third of all
documents is combined inside each task, and only measures, never texts,
travel to the limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesales.llm.stored import Stored

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8

# A limit lies this many times the distance between median and quartile beyond the quartile.
REACH = 5.0

# The measures that have limits: one count per other count, and the least
# distance between median and limit.  Where a measure hardly varies, ordinary
# texts still pass.
MEASURES = {
    "word_length": ("word_chars", "n_words", 1.2),
    "symbol_share": ("n_symbols", "word_chars", 0.02),
    "line_share": ("n_dup_lines", "n_lines", 0.35),
    "repeat_share": ("n_repeat_words", "n_words", 0.3),
}

# Documents that a source needs for limits of its own; with fewer, those of its language count.
LEAST_DOCUMENTS = 200
SKETCH_SIZE = 800


def _words_in_repeats(windows: Column, width: int) -> Column:
    """How many words lie in a window that occurs again; ``windows`` is a sorted array of (hash, place)."""

    def same(window: Column, place: Column) -> Column:
        return F.coalesce(F.get(windows, place)["hash"] == window["hash"], F.lit(False))

    repeated = F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
    places = F.sort_array(F.transform(repeated, lambda w: w["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last"))
    add = lambda s, p: F.struct((s["words"] + F.least(F.lit(width), p - s["last"])).alias("words"), p.alias("last"))
    return F.aggregate(places, start, add, lambda s: s["words"])


def measure(documents: DataFrame) -> DataFrame:
    """Counts of words, symbols, lines and repeats for each of ``documents`` (doc_id, lang, source, text).

    Null texts have no words.  ``n_repeat_words`` counts the words in windows
    of eight that the text holds twice or more, told apart by 64-bit hashes.
    """
    kept = ["doc_id", "lang", "source"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    read = documents.select(*kept, text.alias("_text"), lines.alias("_lines"), F.array_remove(F.split(text, SPACES), "").alias("_words"))
    starts = F.sequence(F.lit(1), F.size("_words") - (REPEAT_WORDS - 1))
    hashes = F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice("_words", i, REPEAT_WORDS)).alias("hash"), i.alias("place")))
    windows = F.when(F.size("_words") > REPEAT_WORDS, F.sort_array(hashes))
    counted = read.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    repeats = F.coalesce(_words_in_repeats(F.col("_windows"), REPEAT_WORDS), F.lit(0)).cast("long")
    return counted.withColumn("n_repeat_words", repeats).drop("_windows")


def _ratio(measure: str) -> Column:
    count, per, _ = MEASURES[measure]
    return F.col(count) / F.col(per)


def _limits(sketches: dict[str, Column]) -> Column:
    """Lowest and highest usual value of every measure, from its sketch."""
    bounds = []
    for name, sketch in sketches.items():
        room = MEASURES[name][2]
        filled = F.kll_sketch_get_n_double(sketch) > 0
        low, middle, high = (F.when(filled, F.kll_sketch_get_quantile_double(sketch, F.lit(q))) for q in (0.25, 0.5, 0.75))
        bounds.append(F.least(low - REACH * (middle - low), middle - room).alias(f"{name}_low"))
        bounds.append(F.greatest(high + REACH * (high - middle), middle + room).alias(f"{name}_high"))
    return F.struct(*bounds)


def usual_ranges(measures: DataFrame, stored: Stored) -> DataFrame:
    """``(lang, source, limits)`` for every language and source of ``measures``."""
    words = measures.where("n_words > 0")
    sketched = [F.kll_sketch_agg_double(_ratio(name), F.lit(SKETCH_SIZE)).alias(name) for name in MEASURES]
    sources = stored.keep(words.groupBy("lang", "source").agg(F.count("*").alias("documents"), *sketched))
    merged = {name: F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)) for name in MEASURES}
    own = {name: F.col(name) for name in MEASURES}
    languages = sources.groupBy("lang").agg(F.sum("documents").alias("of_lang"), _limits(merged).alias("lang_limits"))
    overall = sources.agg(_limits(merged).alias("limits")).first()["limits"]
    everywhere = F.struct(*(F.lit(value).cast("double").alias(bound) for bound, value in overall.asDict().items()))
    both = sources.withColumnRenamed("lang", "_lang").join(languages, F.col("_lang").eqNullSafe(F.col("lang")))
    limits = F.when(F.col("documents") >= LEAST_DOCUMENTS, _limits(own)).when(F.col("of_lang") >= LEAST_DOCUMENTS, F.col("lang_limits"))
    return stored.keep(both.select("lang", "source", F.coalesce(limits, everywhere).alias("limits")))


def judge(documents: DataFrame, base_failed: Column) -> DataFrame:
    """Every row of ``documents`` (doc_id, text, lang, source) measured, with ``base_failed`` and ``kept``.

    ``base_failed`` is a fixed rule over the measures; documents that break it
    are not kept and don't count for the limits.  Documents without words have
    no measures to compare and are kept unless the fixed rule drops them.
    Null languages and sources form groups of their own.
    """
    stored = Stored(documents.sparkSession, "quality-rules")
    measures = stored.keep(measure(documents).withColumn("base_failed", F.coalesce(base_failed, F.lit(False))))
    limits = usual_ranges(measures.where("not base_failed"), stored)
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name in MEASURES:
        within = F.when(F.col("n_words") > 0, _ratio(name)).between(F.col(f"limits.{name}_low"), F.col(f"limits.{name}_high"))
        usual = usual & F.coalesce(within, F.lit(True))
    judged = measures.join(limits, same, "left")
    return judged.select(*measures.columns, (~F.col("base_failed") & usual).alias("kept"))
