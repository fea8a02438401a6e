"""Personal data in texts: plain patterns, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card numbers, phone numbers and random-looking
keys of a strict form are found by pattern. They are the seeds of a second search:
the wording around them becomes lexical patterns. Where a pattern nearly always
holds one kind of data, looser candidates in it (numbers without a plus sign,
addresses written with "(at)", short strings with digits) are of this kind too.
What is found so counts as known in the next round, wherever else it stands, and
leads to new patterns.

Everything runs on built-in functions; a text is read in place and only short
excerpts around the finds move between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.written import written

#: Kinds whose strict form alone defines them, and all kinds.
KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")

#: Strict forms. The quantifiers never give back what they took, and a match starts where a run of its
#: characters or the search starts, so that long runs cost no more than one pass.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Keys and passwords: at least 16 letters and digits in which these take turns.
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9]++[A-Za-z]++[0-9])[A-Za-z0-9]{16,}+",
}
#: Candidates that count as personal data only behind a learned pattern.
LOOSE = (
    r"(?<![A-Za-z0-9._+-])(?:[(]?[0-9][0-9().-]*+(?:\x20[0-9(][0-9().-]*+)*+"
    r"|[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9.-]++"
    r"|(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{5,}+)"
)
#: Digits that a loose number must have.
LOOSE_DIGITS = 7
#: A pattern needs this many different known instances, and this score of at most 1, to find new data.
LEAST_KNOWN, LEAST_SCORE = 5, 0.8
ROUNDS = 3


def _finds(text: str, kind: str, pattern: str) -> Column:
    """All matches of a pattern as structs of kind, order, length of the gap before, words before and after, and value."""
    # Blanks part words; a piece of a gap next to the find may be part of a word, such as an opening quote.
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.translate(g, "\n\r\t", "   "))
    sides = F.transform(gaps, lambda g: F.struct(
        F.char_length(g).alias("gap"), F.substring_index(g, " ", -3).alias("left"), F.substring_index(g, " ", 2).alias("right")))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(
        F.arrays_zip(sides.alias("before"), F.slice(sides, 2, F.size(values)).alias("after"), values.alias("value")),
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), p["before"]["gap"].alias("gap"), p["before"]["left"].alias("left"),
            p["after"]["right"].alias("right"), p["value"].alias("value"),
        ),
    )
    return F.when(F.size(values) > 0, F.slice(pairs, 1, F.size(values)))


def _contexts(left: str, right: str) -> Column:
    """Patterns of a find: one to three pieces of the text before it, and two with what follows. ``*`` stands for the find."""
    left, right = F.lower(left), F.lower(right)
    near = F.substring_index(left, " ", -2)
    patterns = [F.concat(near, F.lit("*"), right), *(F.concat(x, F.lit("*")) for x in (left, near, F.substring_index(left, " ", -1)))]
    return F.filter(F.array_distinct(F.array(*patterns)), lambda p: F.trim(p) != "*")


def _digits(value: str) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: str) -> Column:
    """Whether the 16 to 19 digits of a card number pass the Luhn check."""
    padded = F.lpad(_digits(value), 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 == 0 else padded, i, 1).cast("int") for i in range(1, 20)), F.lit(0))
    return F.char_length(_digits(value)).between(16, 19) & (total % 10 == 0)


def _holds(kind: Column) -> Column:
    """Whether a find meets the rules of its kind."""
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    n_digits = F.char_length(_digits("value"))
    return (
        F.when(kind == "ip", F.col("value").rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", _luhn("value"))
        .when(kind == "phone", n_digits.between(8, 15))
        .when(kind == "loose", (n_digits >= LOOSE_DIGITS) | F.col("value").rlike("[A-Za-z]"))
        .otherwise(True)
    )


def _mentions(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Finds of every kind with their place in the text and the wording around them.

    One row per find: row, key, fingerprint of the text, kind, start and end (in
    characters, end exclusive), ``contexts`` and ``instance``.
    """
    body = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(text, F.lit("")).alias("_text"),
    )
    kinds = {**STRICT, "loose": LOOSE}
    finds = F.filter(F.array(*(_finds("_text", k, p) for k, p in kinds.items())), lambda a: a.isNotNull())
    rows = body.select("row", "key", "text_hash", F.explode(F.flatten(finds)).alias("find")).select("row", "key", "text_hash", "find.*")
    upto = Window.partitionBy("row", "kind").orderBy("place")
    length = F.char_length("value")
    placed = rows.withColumn("end", F.sum(F.col("gap") + length).over(upto)).withColumn("start", F.col("end") - length)
    placed = placed.where(_holds(F.col("kind")))

    # A secret must not touch data of the other kinds, and a loose candidate none of a strict form.
    by_start = Window.partitionBy("row").orderBy("start", "end")

    def free(of: Column) -> Column:
        before = F.max(F.when(of, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        after = F.min(F.when(of, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
        return (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))

    defined, kind = F.col("kind").isin(*KINDS), F.col("kind")
    placed = placed.withColumn("free", F.when(defined, True).when(kind == "secret", free(defined)).otherwise(free(kind != "loose")))
    return placed.where("free").select(
        "row", "key", "text_hash", "kind", "start", "end", _contexts("left", "right").alias("contexts"), F.xxhash64(F.lower("value")).alias("instance")
    )


def learned_patterns(mentions: DataFrame) -> DataFrame:
    """Contexts that reliably hold one kind of data: ``context``, ``kind`` and ``score``.

    Seeds are known from the start, with a belief of 1. Each round, a pattern scores
    the beliefs in its instances of one kind by the number of all its instances
    (plus one). Loose candidates in good patterns are then known for the next round,
    with the score of their best pattern.
    """
    links = written(mentions.select(F.explode("contexts").alias("context"), "instance", "kind").distinct(), "contexts")
    sizes = links.groupBy("context").agg(F.count_distinct("instance").alias("n")).where(F.col("n") >= LEAST_KNOWN)
    links = written(links.join(sizes, "context"), "patterns")
    seeds = links.where("kind != 'loose'").select("instance", F.col("kind").alias("known_kind"), F.lit(1.0).alias("belief")).distinct()
    candidates = links.where("kind = 'loose'").select("context", "instance").distinct()
    known = seeds
    for turn in range(ROUNDS):
        support = links.select("context", "instance", "n").distinct().join(known, "instance").groupBy("context", "known_kind").agg(
            F.count("*").alias("known"), (F.sum("belief") / (F.max("n") + 1)).alias("score")
        )
        patterns = written(support.where((F.col("known") >= LEAST_KNOWN) & (F.col("score") >= LEAST_SCORE)), "good-patterns")
        if turn < ROUNDS - 1:
            best = F.max(F.struct("score", "known_kind")).alias("best")
            found = candidates.join(seeds, "instance", "left_anti").join(patterns, "context").groupBy("instance").agg(best)
            known = seeds.union(found.select("instance", "best.known_kind", "best.score"))
    return patterns.select("context", F.col("known_kind").alias("kind"), "score")


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every span of personal data: row, ``key``, text_hash, kind, start, end and ``learned``.

    ``learned`` is true for spans found through their context. ``row`` tells apart
    rows that repeat a key. Null and empty texts have no spans, and an empty table
    gives an empty one.
    """
    mentions = written(_mentions(docs, key, text), "mentions")
    patterns = learned_patterns(mentions)
    place = ["row", "key", "text_hash", "start", "end"]
    base = mentions.where("kind != 'loose'").select(*place, "kind", F.lit(False).alias("learned"))
    loose = mentions.where("kind = 'loose'").select(*place, F.explode("contexts").alias("context"))
    more = loose.join(patterns, "context").groupBy(*place).agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return base.union(more.select(*place, "kind", F.lit(True).alias("learned"))).withColumnRenamed("key", key)


def mask_private(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Spans that overlap leave none of their characters. All other columns and
    rows stay as they are.
    """
    in_order = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = find_private(docs, key, text).withColumn("from", F.coalesce(F.max("end").over(in_order), F.lit(0)))
    per_row = spans.groupBy("row", F.col(key).alias("__key"), "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "from", "kind"))).alias("__spans")
    )
    per_row = per_row.withColumnRenamed("text_hash", "__hash").dropDuplicates(["__key", "__hash"]).drop("row")  # repeated rows have the same spans

    def masked(span: Column) -> Column:
        kept = F.substring(text, (span["from"] + 1).cast("int"), F.greatest(span["start"] - span["from"], F.lit(0)).cast("int"))
        return F.concat(kept, F.when(span["end"] > span["from"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise(""))

    rest = F.substring(text, (F.array_max(F.transform("__spans", lambda s: s["end"])) + 1).cast("int"), F.char_length(text))
    clean = F.concat(F.array_join(F.transform("__spans", masked), ""), rest)
    joined = docs.join(per_row, F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__hash")), "left")
    return joined.withColumn(text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(clean)).select(*docs.columns)
