"""Finds lines that repeat, or nearly repeat, an earlier line of the corpus.

Lines within a small edit distance are joined by segments: a line is cut into one segment more than the
edits allowed, so at least one segment of a similar line is left intact near its place. Only those places
are looked up, for lines of about the same length.

Two lines that meet alone are compared by their edit distance. Many versions of one line are never paired with
each other: they all follow one of them, and where a version departs from it, the few edits that lead back are
applied. Similar versions then become equal texts, which are grouped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.rows import once, read_corpus, stored

WINDOW = 16  # characters read before a pair of lines is read to the end
NOT_BLANK = r"[^\s\p{Z}]"


def keyed_segments(lines: DataFrame, edits: int) -> DataFrame:
    """Each line's ``id`` with its keys, of which two lines share at least one if they are at most ``edits`` edits apart.

    Lengths are rounded down, by an eighth at most, and all lines of one rounded length are cut alike. A line
    also has the keys of the rounded lengths that shorter similar lines may have. Some segment is left intact
    with as many edits before it as there are segments before it, or fewer, and likewise behind it. Its place is
    counted from the nearer end of the line, where it can shift least.
    """

    def rounded(n: Column) -> Column:
        return n - n % F.greatest(F.call_function("shiftleft", F.lit(1), F.floor(F.log2(n)).cast("int") - 3), F.lit(1))

    sized = lines.select("id", "line", F.length("line").alias("length"))
    sized = sized.select("*", *[rounded(F.col("length") - shorter).alias(f"about{shorter}") for shorter in range(edits + 1)])
    keys = []
    for shorter in range(edits + 1):
        length, size = F.col(f"about{shorter}"), F.floor(F.col(f"about{shorter}") / (edits + 1)).cast("int")
        for i in range(edits + 1):
            behind = edits - i
            start, most = (i * size, i) if i <= behind else (F.col("length") - (behind + 1) * size, behind)
            for shift in range(-most, most + 1):
                key = F.xxhash64(length, F.lit(i), F.substr(F.col("line"), start + shift + 1, size))
                keys.append(F.when(length != F.col(f"about{shorter - 1}"), key) if shorter else key)
    return sized.select("id", F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")


def common_start(a: Column, b: Column) -> Column:
    """How many characters two different texts have in common before they first differ, by halving steps."""
    widths = F.transform(F.sequence(F.floor(F.log2(F.greatest(F.length(a), F.lit(1)))).cast("int"), F.lit(0)), lambda e: F.call_function("shiftleft", F.lit(1), e))
    return F.aggregate(widths, F.lit(0), lambda at, width: F.when(F.substr(a, at + 1, width) == F.substr(b, at + 1, width), at + width).otherwise(at))


def band_after(a: Column, b: Column, edits: int) -> Column:
    """The places in ``b`` that ``a`` can lead to with at most ``edits`` insertions, deletions and replacements.

    Bit d of ``r<e>`` says that the characters of ``a`` read so far can become the first characters of ``b``,
    d - ``edits`` more of them, with ``e`` edits. Only that band of places is kept; one step reads one character.
    """
    band = (1 << (2 * edits + 1)) - 1
    begin = F.struct(*[F.lit(((1 << (e + 1)) - 1) << edits & band).alias(f"r{e}") for e in range(edits + 1)])

    def step(acc: Column, i: Column, left: Column, right: Column) -> Column:
        same = reduce(Column.bitwiseOR, [F.when(F.get(right, i + d) == F.get(left, i), 1 << (d + edits)).otherwise(0) for d in range(-edits, edits + 1)])
        rows: list[Column] = []
        for e in range(edits + 1):
            row = acc[f"r{e}"].bitwiseAND(same)
            if e:
                fewer = acc[f"r{e - 1}"]
                row = row.bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(rows[-1], 1)).bitwiseAND(F.lit(band))
            rows.append(row)
        return F.struct(*[r.alias(f"r{e}") for e, r in enumerate(rows)])

    letters = F.struct(F.split(a, "").alias("left"), F.split(b, "").alias("right"))
    places = F.when(F.length(a) > 0, F.sequence(F.lit(0), F.length(a) - 1)).otherwise(F.array().cast("array<int>"))
    return once(letters, lambda x: F.aggregate(places, begin, lambda acc, i: step(acc, i, x["left"], x["right"]), lambda acc: acc[f"r{edits}"]))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two different texts are at most ``edits`` insertions, deletions and replacements apart.

    Their common start is skipped. Most unlike texts then use up their edits within the next ``WINDOW``
    characters; only the others are read to the end.
    """
    place = F.length(b) - F.length(a) + edits

    def apart(x: Column) -> Column:
        near = band_after(F.substr(x["a"], F.lit(1), F.lit(WINDOW)), F.substr(x["b"], F.lit(1), F.lit(WINDOW + edits)), edits) != 0
        return F.when(near, F.getbit(band_after(x["a"], x["b"], edits), place) == 1).otherwise(False)

    rest = once(common_start(a, b), lambda n: F.struct(F.substr(a, n + 1).alias("a"), F.substr(b, n + 1).alias("b")))
    return F.when(F.abs(F.length(b) - F.length(a)) > edits, False).otherwise(once(rest, apart))


def led_back(versions: DataFrame, most: int) -> DataFrame:
    """The versions, and what one edit makes of each ``fresh`` one to lead it back to its path, for a cost of 2."""
    text, path, at = F.col("text"), F.col("path"), F.col("at")
    before, after, step = F.substr(text, F.lit(1), at), F.substr(text, at + 2), F.substr(path, at + 1, F.lit(1))
    inside, along = at < F.length(text), at < F.length(path)
    edited = [(inside, F.concat(before, after)), (along, F.concat(before, step, F.substr(text, at + 1))), (inside & along, F.concat(before, step, after))]
    row = lambda text, cost, fresh: F.struct(text.alias("text"), cost.alias("cost"), F.lit(fresh).alias("fresh"))
    texts = [row(text, F.col("cost"), False)] + [F.when(F.col("fresh") & (F.col("cost") + 2 <= most) & can, row(new, F.col("cost") + 2, True)) for can, new in edited]
    out = versions.select("group", "id", "path", F.explode(F.array(*texts)).alias("to")).where("to IS NOT NULL")
    return out.select("group", "id", "path", "to.*").withColumn("at", common_start(F.col("text"), F.col("path")))


def alike_versions(versions: DataFrame, edits: int) -> DataFrame:
    """Groups in which similar versions meet: ``group``, ``id`` and ``cost``.

    ``versions`` has a ``group``, the ``id`` and ``text`` of a line and a ``path``, the text of one line of its group.
    Two lines of a group are at most ``edits`` edits apart if and only if they are in one of the resulting
    groups with costs of at most ``2 * edits`` together.

    Two versions follow the path for a while. If one departs first, an edit between them is there, and it takes
    the one that departs back to the path: cost 2. If both depart at one place with different characters, either
    one is removed, also for 2, or both are left open, for 1 each. With the same character they go on together,
    in a group of their own with a new path.
    """
    most = 2 * edits
    ahead, ends = versions.withColumn("cost", F.lit(0)), []
    while True:
        texts = ahead.select("group", "id", "path", "text", "cost", F.lit(True).alias("fresh"), common_start(F.col("text"), F.col("path")).alias("at"))
        for _ in range(edits):
            texts = led_back(texts, most)
        group, at, cost, rest = F.col("group"), F.col("at"), F.col("cost"), F.substr("text", F.col("at") + 2)
        row = lambda group, cost, text: F.struct(group.alias("group"), cost.alias("cost"), text.alias("text"))
        end, departs = F.lit(None).cast("string"), at < F.length("text")
        # Equal texts meet at once, so whoever goes on must afford another edit.
        to = [
            row(F.xxhash64(group, "text"), cost, end),
            F.when(departs & (cost + 2 <= most), row(F.xxhash64(group, at, rest), cost + 1, end)),
            F.when(departs & (cost + 2 <= most), row(F.xxhash64(group, at, F.substr("text", at + 1, F.lit(1))), cost, rest)),
            F.when(departs & (cost + 4 <= most), row(F.xxhash64(group, at, F.lit("")), cost + 1, rest)),
        ]
        step = stored(texts.select("id", F.explode(F.array(*to)).alias("to")).where("to IS NOT NULL").select("id", "to.*"))
        ends.append(step.where("text IS NULL").select("group", "id", "cost"))
        if step.isEmpty():
            return reduce(DataFrame.union, ends)
        going = step.where("text IS NOT NULL")
        # Any text of a group can be its next path; who goes on alone, or could afford no further edit, is done.
        paths = going.groupBy("group").agg(F.min(F.struct("cost", "id", "text")).alias("first"), F.max("id").alias("high"), F.min("id").alias("low")).where("low <> high")
        ahead = going.join(paths, "group").where(F.col("cost") + F.col("first.cost") + 2 <= most).withColumn("path", F.col("first.text"))


def repeated_lines(docs: DataFrame, edits: int = 2, least: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of each document repeat an earlier line, exactly or up to ``edits`` edits.

    Returns a row per document id: ``doc_id``, ``lines`` (how many it has) and ``repeated`` (the numbers, from
    0, of the lines that an earlier document or line has, ascending).

    * Earlier means a smaller id, then a smaller line number. The first of equal or similar lines stays, so a
      line is repeated if it equals or resembles any line whose first occurrence is earlier.
    * Lines end at a line feed. Those of fewer than ``least`` characters repeat only an equal line, as a few edits
      can make another word of them; if they are blank, they part paragraphs and are never repeated. A NULL or
      empty text is one empty line.
    * Rows that repeat an id count as one document, whose equal lines of equal number are one line. A row
      without an id comes before all others. Other columns are ignored.
    """
    if least <= 2 * edits:
        raise ValueError("lines must be more than twice as long as the edits allowed")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("nr", "line")).where((F.length("line") >= least) | F.col("line").rlike(NOT_BLANK))
    keyed = lines.select(F.xxhash64("line").alias("id"), F.xxhash64(F.lit(1), "line").alias("id2"), F.struct("doc_id", "nr").alias("at"))
    distinct = stored(keyed.groupBy("id", "id2").agg(F.min("at").alias("first"), F.count("*").alias("copies")))

    # Lines that share a key form a group, named after one of them.
    long = lines.where(F.length("line") >= least).select(F.xxhash64("line").alias("id"), "line")
    entries = stored(keyed_segments(long, edits))
    common = stored(entries.groupBy("key").agg(F.min("id").alias("group"), F.max("id").alias("last")).where("group <> last").select("key", "group"))
    members = stored(entries.join(common, "key").select("group", "id").distinct())
    texts = long.join(members.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.first("line").alias("text"))
    texts = stored(texts.join(distinct.select("id", "first"), "id"))
    members = members.join(members.groupBy("group").agg(F.count("*").alias("n")), "group").where("id <> group OR n > 2")
    members = stored(members.join(texts, "id").join(texts.select(F.col("id").alias("group"), F.col("text").alias("path"), F.col("first").alias("path_first")), "group"))

    alone = members.where("n = 2").where(within_edits(F.col("text"), F.col("path"), edits)).select(F.when(F.col("first") > F.col("path_first"), F.col("id")).otherwise(F.col("group")).alias("id"))
    met = stored(alike_versions(members.where("n > 2"), edits).join(texts.select("id", "first"), "id"))
    earliest = F.array(*[F.min(F.when(F.col("cost") <= 2 * edits - cost, F.col("first"))) for cost in range(2 * edits + 1)])
    later = met.join(met.groupBy("group").agg(earliest.alias("earliest")), "group").where(F.col("first") > F.get("earliest", F.col("cost"))).select("id")
    resembling = stored(alone.union(later).distinct()).withColumn("resembles", F.lit(True))

    found = distinct.join(resembling, "id", "left").where("copies > 1 OR resembles")
    repeats = keyed.join(stored(found), ["id", "id2"]).where("resembles OR at > first").select("at.*").groupBy("doc_id").agg(F.array_sort(F.collect_set("nr")).alias("repeated"))
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.size(F.split(text, "\n")).alias("lines")).groupBy("doc_id").agg(F.max("lines").alias("lines"))
    repeats = repeats.withColumnRenamed("doc_id", "of")
    return sizes.join(repeats, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of the given numbers (from 0)."""
    lines = F.split(text, "\n")
    return F.array_join(F.transform(F.filter(F.arrays_zip(lines.alias("line"), F.sequence(F.lit(0), F.size(lines) - 1).alias("nr")), lambda x: ~F.array_contains(dropped, x["nr"])), lambda x: x["line"]), "\n")


def document_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that an earlier line of the corpus already has, up to two edits."""
    return repeated_lines(read_corpus(spark, tables_dir))
