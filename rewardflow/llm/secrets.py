"""Finds secrets in texts: known key formats, and tokens that look random.

Known formats are found by pattern. Other tokens of an encoding's alphabet pass a battery of randomness
tests: even use of the alphabet, runs, and correlation of neighbours. What looks random enough is reported.
How much is enough is set per length, so that few of the reported tokens are ordinary names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardflow.llm.rows import once, read_corpus, stored

# Kinds in order, each with its pattern, the group whose length counts, and the least length.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
SYMBOLS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BLOCK = 64  # values that are combined one after another at a time
CELLS = 8  # equal parts of an alphabet whose use is compared
FALSE_DISCOVERIES = 0.05  # the share of reported tokens that may be ordinary names
P_STEPS = 40  # p-values are counted in steps of a fortieth; the lowest step is never reported
FOUND = "array<struct<begin: int, nr: int, kind: string, until: int, word: string>>"


def running(values: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """For each value of an array, ``combine`` over it and all before it.

    Growing an array copies it each time, so this is done in blocks first; the time is then near linear.
    """

    def whole(part: Column) -> Column:
        grown = F.aggregate(part, F.array(F.lit(start)), lambda acc, v: F.concat(acc, F.array(combine(F.element_at(acc, -1), v))))
        return once(grown, lambda out: F.slice(out, F.lit(2), F.size(out) - 1))

    def joined(blocks: Column) -> Column:
        ends = whole(F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(start))))
        before = F.concat(F.array(F.lit(start)), F.slice(ends, F.lit(1), F.size(ends) - 1))
        return F.flatten(F.zip_with(blocks, before, lambda b, first: F.transform(b, lambda v: combine(first, v))))

    def in_blocks(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(v)), F.lit(BLOCK))
        return once(F.transform(starts, lambda i: whole(F.slice(v, i, F.lit(BLOCK)))), joined)

    return once(values, in_blocks)


def matches(text: Column, nr: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Places of the leftmost, non-overlapping matches whose ``group`` has at least ``least`` characters.

    The lengths of the matches and of the pieces between them give the places. Shorter matches are left
    out but still use up their text.
    """
    words = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    parts = F.arrays_zip(F.transform(F.split(text, pattern), F.length).alias("gap"), words.alias("word"), counted.alias("counted"))

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: p["gap"] + F.coalesce(F.length(p["word"]), F.lit(0))), add, 0)
        long = F.filter(F.zip_with(parts, ends, lambda p, until: F.struct(p.alias("part"), until.alias("until"))), lambda m: m["part"]["counted"] >= least)
        word = lambda m: m["part"]["word"]
        return F.transform(long, lambda m: F.struct((m["until"] - F.length(word(m))).alias("begin"), F.lit(nr).alias("nr"), F.lit(kind).alias("kind"), m["until"].alias("until"), word(m).alias("word")))

    return F.when(text.rlike(pattern), once(parts, placed)).otherwise(F.array().cast(FOUND))


def apart_from_known(spans: Column) -> Column:
    """The spans, in order of place, without the tokens that overlap a span of a known kind."""
    last = 2**31 - 1

    def checked(spans: Column) -> Column:
        known = lambda s, value, other: F.when(s["nr"] < len(KINDS), value).otherwise(F.lit(other))
        covered = running(F.transform(spans, lambda s: known(s, s["until"], 0)), F.greatest, 0)
        following = F.reverse(running(F.reverse(F.transform(spans, lambda s: known(s, s["begin"], last))), F.least, last))
        around = F.zip_with(spans, F.arrays_zip(covered.alias("covered"), following.alias("following")), lambda s, a: F.struct(s.alias("span"), a.alias("known")))
        free = F.filter(around, lambda s: (s["span"]["nr"] < len(KINDS)) | ((s["known"]["covered"] <= s["span"]["begin"]) & (s["known"]["following"] >= s["span"]["until"])))
        return F.transform(free, lambda s: s["span"])

    return once(F.sort_array(spans), checked)


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    z = F.greatest(F.lit(-12.0), F.least(F.lit(12.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(word: Column) -> Column:
    """How likely a random key of the token's encoding looks at least this uneven (a combined p-value)."""
    plain = F.regexp_replace(F.translate(word, "-_", "+/"), "=+$", "")

    def cells(encoding: str, text: Column) -> Column:
        symbols = SYMBOLS[encoding]
        return F.translate(text, symbols, "".join(str(i * CELLS // len(symbols)) for i in range(len(symbols))))

    cell = (
        F.when(plain.rlike("^([0-9a-f]+|[0-9A-F]+)$"), cells("hex", F.lower(plain)))
        .when(plain.rlike("^[A-Z2-7]+$"), cells("base32", plain))
        .otherwise(cells("base64", plain))
    )

    def tests(c: Column) -> Column:
        n = F.length(c).cast("double")

        def times(text: Column, part: str) -> Column:
            return (n - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)

        squares = reduce(add, [times(c, str(i)) * times(c, str(i)) for i in range(CELLS)])
        free = CELLS - 1
        uneven = F.cbrt(F.greatest(F.lit(0.0), squares * CELLS / n - n) / free)
        uniform = upper_tail((uneven - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)

        half = F.translate(c, "01234567", "00001111")
        high = times(half, "1")
        both = 2 * high * (n - high)
        spread = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-6)))
        runs = 2 * upper_tail(F.abs(times(half, "01") + times(half, "10") - both / n) / spread)

        def neighbours(apart: Column) -> Column:
            shared = F.aggregate(F.zip_with(apart, F.slice(apart, F.lit(2), F.size(apart)), lambda a, b: a * F.coalesce(b, F.lit(0.0))), F.lit(0.0), add)
            return F.abs(shared) / F.greatest(F.aggregate(apart, F.lit(0.0), lambda t, a: t + a * a), F.lit(1e-6))

        mean = reduce(add, [i * times(c, str(i)) for i in range(1, CELLS)]) / n
        apart = once(mean, lambda m: F.transform(F.regexp_extract_all(c, F.lit("."), F.lit(0)), lambda v: v.cast("double") - m))
        serial = 2 * upper_tail(once(apart, neighbours) * F.sqrt(n))

        # Fisher's method for three tests.
        x = -reduce(add, [F.log(F.greatest(p, F.lit(1e-15))) for p in (uniform, runs, serial)])
        return once(x, lambda x: F.exp(-x) * (1 + x + x * x / 2))

    return once(cell, tests)


def random_levels(tokens: DataFrame) -> dict[int, float]:
    """Per length class, the p-value from which on tokens are reported.

    Random keys have all p-values equally often, and ordinary names hardly ever have one above a half. So the
    tokens above a half tell how many random keys lie above any other level. What is there beyond that number
    is false. The lowest level is taken at which this is at most a share of ``FALSE_DISCOVERIES``, give or take
    a standard error.
    """
    steps = tokens.groupBy("size_class", F.least(F.floor(F.col("p") * P_STEPS), F.lit(P_STEPS - 1)).alias("step")).count()
    of_class = Window.partitionBy("size_class")
    above = F.sum("count").over(of_class.orderBy(F.desc("step")))
    sure = F.coalesce(F.sum(F.when(F.col("step") * 2 >= P_STEPS, F.col("count"))).over(of_class), F.lit(0))
    counted = steps.select("size_class", "step", above.alias("above"), (2 * sure * (1 - F.col("step") / P_STEPS)).alias("random"))
    passed = counted.where((F.col("step") > 0) & (F.col("above") - F.col("random") <= FALSE_DISCOVERIES * F.col("above") + F.sqrt("above")))
    return {r["size_class"]: r["step"] / P_STEPS for r in passed.groupBy("size_class").agg(F.min("step").alias("step")).collect()}  # a row per power of two


def size_class(word: Column) -> Column:
    return F.floor(F.log2(F.length(word))).cast("int")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text, one row per input row: ``doc_id`` and ``secrets``.

    Each secret has ``begin`` and ``until`` (characters, the end exclusive), ``kind`` and ``word``, in order
    of place and kind: ``assign`` (a value given to a password-like name), ``access`` (an access key id),
    ``hex`` (a long run of hex digits) and ``random`` (another token that passes the randomness tests and
    overlaps none of the others). A NULL text counts as empty; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [matches(text, nr, kind, *rule) for nr, (kind, rule) in enumerate(KINDS.items())]
    spans = apart_from_known(F.concat(*found, matches(text, len(KINDS), "random", TOKEN, 0, 20)))
    tested = F.transform(spans, lambda s: F.struct(s.alias("span"), size_class(s["word"]).alias("size_class"), F.when(s["nr"] == len(KINDS), randomness(s["word"])).alias("p")))
    scanned = stored(docs.select(F.col(id_col).alias("doc_id"), tested.alias("tested")))
    levels = random_levels(scanned.select(F.inline("tested")).where("p IS NOT NULL"))

    def random(t: Column) -> Column:
        return reduce(lambda a, b: a | b, [(t["size_class"] == c) & (t["p"] >= p) for c, p in levels.items()], F.lit(False))

    kept = F.filter("tested", lambda t: t["p"].isNull() | random(t))
    return scanned.select("doc_id", F.transform(kept, lambda t: t["span"]).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each known kind it has, and the places of all secrets."""

    def places(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["until"])), ",")

    known = F.filter("secrets", lambda s: s["nr"] < len(KINDS))
    counts = [F.size(F.array_remove(F.transform("secrets", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_secrets(read_corpus(spark, tables_dir)).select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
