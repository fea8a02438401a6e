"""Quality rules whose limits follow the collection: what is odd depends on language and source.

Every text is measured: length of its words, odd signs, lines and passages that
repeat. A quantile sketch of each measure is kept per language and source. Its
quartiles set the limits, and texts far outside are rejected. A sketch counts
values by levels one percent apart, so sketches merge by adding counts, always to
the same result: those of a language's sources into one for the language, and all
into one for the collection. These stand in for groups too small to judge by.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.written import written

#: Words of a passage that counts as repeated when it stands in a text twice.
PASSAGE = 8
#: Texts of fewer words, or with more percent of them in repeated passages, are always rejected.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Ratio of neighbouring levels of a sketch.
STEP = 1.01
#: Texts that a group must have to set its own limits.
LEAST_TEXTS = 100
#: Limits lie so many interquartile ranges beyond the quartiles.
RANGES = 3

#: Measures of a text, and how far beyond the quartiles it may lie in any case: in most groups nearly all texts
#: have no odd sign and no repeat at all, and a single one is no reason to reject a text.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 0.7),
    "symbols": ("try_divide(n_symbols, n_words)", 0.1),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.4),
    "stuttered_words": ("try_divide(n_stuttered, n_words)", 0.05),
}

_BLANK, _WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words in passages that stand in the text at least twice. Passages are told apart by 64-bit hashes."""
    places = F.sequence(F.lit(0), F.size(words) - PASSAGE)
    hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(PASSAGE))))

    def count(hashes: Column) -> Column:
        passages = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = _with(passages, lambda p: F.filter(
            p, lambda x, i: x["hash"].eqNullSafe(F.get(p, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(p, i + 1)["hash"])))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        # Each passage adds the words that the one before it doesn't reach.
        covered = _with(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(PASSAGE), F.coalesce(at - F.get(s, i - 1), F.lit(PASSAGE)))), F.lit(0), lambda a, b: a + b))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)

    return F.when(F.size(words) > PASSAGE, _with(hashes, count)).otherwise(0)


def measured(docs: DataFrame, key: str, text: str, lang: str, source: str) -> DataFrame:
    """``key``, ``lang``, ``source`` and the counts behind the measures, for every row."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, _BLANK), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_WORD))
    by_words = _with(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.char_length(F.array_join(w, "")).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x, i: x.eqNullSafe(F.get(w, i - 1)))).alias("n_stuttered"),
    ))
    by_lines = _with(lines, lambda n: F.struct(F.size(n).alias("n_lines"), (F.size(n) - F.size(F.array_distinct(n))).alias("n_dup_lines")))
    rows = docs.select(
        F.col(key).alias("key"), _named(lang).alias("lang"), _named(source).alias("source"),
        by_words.alias("words"), by_lines.alias("lines"), F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
    )
    counts = ("words.n_words", "words.word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines", "words.n_repeat_words", "words.n_stuttered")
    return rows.select("key", "lang", "source", *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in counts))


def _named(group: str) -> Column:
    """A group's name, with one for null, so that plain joins find it."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))


def _values() -> Column:
    """A row's measures, by name."""
    return F.create_map(*(x for name, (value, _) in MEASURES.items() for x in (F.lit(name), F.expr(value))))


def sketches(rows: DataFrame) -> DataFrame:
    """Texts per language, source, measure and level; a level stands for the values up to one percent below it."""
    level = F.when(F.col("value") > 0, F.pow(F.lit(STEP), F.ceil(F.log("value") / F.log(F.lit(STEP))))).otherwise(0.0)
    values = rows.select("lang", "source", F.explode(_values()).alias("measure", "value"))
    return values.groupBy("lang", "source", "measure", level.alias("level")).agg(F.count("*").alias("n"))


def limits(sketch: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Merge the sketches of each group ``by``; ``name`` maps its measures to the least and greatest accepted values.

    The map is empty for groups of too few texts.
    """
    merged = sketch.groupBy(*by, "measure", "level").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "measure")
    shares = merged.withColumn("texts", F.sum("n").over(group)).withColumn("up_to", F.sum("n").over(group.orderBy("level")))
    low, high = (F.min(F.when(4 * F.col("up_to") >= q * F.col("texts"), F.col("level"))) for q in (1, 3))
    quartiles = shares.where(F.col("texts") >= LEAST_TEXTS).groupBy(*by, "measure").agg(low.alias("low"), high.alias("high"))
    slack = F.create_map(*(F.lit(x) for measure, (_, s) in MEASURES.items() for x in (measure, s)))
    reach = RANGES * (F.col("high") - F.col("low")) + slack[F.col("measure")]
    entry = F.struct("measure", F.struct((F.col("low") - reach).alias("least"), (F.col("high") + reach).alias("most")))
    return quartiles.groupBy(*by).agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per row of ``docs`` with its counts, the limits it breaks, and whether it stays.

    Returns ``key``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    ``base_failed`` (under 20 words, or over 30 percent of them in repeated
    passages), ``broken`` (the measures outside the limits of the row's group) and
    ``kept``. Words are parted by ASCII white space.

    Only texts that pass the base rules count towards the limits and are held to
    them. Null, empty and blank texts have no words and fail. A null language or
    source is a group of its own. Rows that repeat a key are judged one by one.
    In a collection of fewer than 100 sound texts only the base rules hold; an
    empty table gives an empty one.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = written(measured(docs, key, text, lang, source).withColumn("base_failed", failed), "measures")
    sketch = written(sketches(rows.where(~F.col("base_failed"))), "sketches")
    groups = (
        sketch.select("lang", "source").distinct()
        .join(limits(sketch, ["lang", "source"], "own"), ["lang", "source"], "left")
        .join(limits(sketch, ["lang"], "shared"), "lang", "left")
        .join(limits(sketch.withColumn("all", F.lit(1)), ["all"], "common"), F.lit(True), "left")  # one row at most
        .select("lang", "source", F.coalesce("own", "shared", "common").alias("limits"))
    )
    # Written, the limits have a known size: Spark sends them to all tasks only where that is small.
    judged = rows.join(written(groups, "limits"), ["lang", "source"], "left")

    def outside(name: str) -> Column:
        value, limit = F.expr(MEASURES[name][0]), F.col("limits")[name]
        return F.when((value < limit["least"]) | (value > limit["most"]), F.lit(name))

    broken = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*map(outside, MEASURES))))
    return judged.withColumn("broken", broken).select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "broken",
        (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"),
    )
