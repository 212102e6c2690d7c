import random

from corpus_rows import corpus, documents, prose
from pyspark.sql import functions as F
from rewardflow.llm.line_dedup import alike_versions, repeated_lines, within_edits, without_lines


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + rng.choice("xyz") + text[i:], text[:i] + rng.choice("xyz") + text[i + 1 :]])
    return text


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance(spark):
    rng = random.Random(3)
    pairs = [(a, edited(rng, a, rng.randint(0, 4))) for a in ("".join(rng.choices("ab", k=rng.randint(6, 20))) for _ in range(400))]
    long = [prose(rng, 40) for _ in range(40)]
    pairs += [(a, edited(rng, a, rng.randint(1, 4))) for a in long] + [(a, a[:-1]) for a in long] + [(a, a + "é") for a in long]
    pairs = [(a, b) for a, b in pairs if a != b]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), 2).alias("near")).collect()
    assert all(r["near"] == (distance(r["a"], r["b"]) <= 2) for r in got)


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(6)
    lines = [prose(rng, rng.randint(3, 7)) for _ in range(30)] + ["short"]
    rows = corpus(n=10)[:-1] + [(100 + i, "\n".join(edited(rng, x, rng.choice([0, 0, 1, 2, 3])) for x in rng.choices(lines, k=6)), None, None, None) for i in range(40)]
    first: dict[str, tuple[int, int]] = {}
    places = [(r[0], nr, line) for r in sorted(rows) for nr, line in enumerate((r[1] or "").split("\n"))]
    for doc, nr, line in places:
        first.setdefault(line, (doc, nr))
    near = {a: min([first[b] for b in first if len(b) >= 20 and abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2]) for a in first if 20 <= len(a) < 500}
    expected = {r[0]: [] for r in rows}
    for doc, nr, line in places:
        if line.strip() and (doc, nr) > near.get(line, first[line]):
            expected[doc].append(nr)
    assert {r["doc_id"]: r["repeated"] for r in repeated_lines(documents(spark, rows)).collect()} == expected


def test_versions_of_one_long_line_equal_brute_force(spark):
    rng = random.Random(9)
    base = prose(rng, 14)
    lines = {base}
    for _ in range(150):
        words = base.split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(["gull", "stone", "mill", "a"])
        lines.add(edited(rng, " ".join(words), rng.choice([0, 0, 1, 2])))
    lines = rng.sample(sorted(lines), len(lines))
    expected = {i: [0] if any(distance(a, b) <= 2 for b in lines[:i]) else [] for i, a in enumerate(lines)}
    got = repeated_lines(documents(spark, [(i, line, None, None, None) for i, line in enumerate(lines)]))
    assert {r["doc_id"]: r["repeated"] for r in got.collect()} == expected


def test_versions_are_not_paired_with_each_other(spark):
    rng = random.Random(12)
    base = prose(rng, 14)
    places = [i for i in range(10, len(base) - 10)]
    # Versions made up for the test: an edit near the start, and three more letters elsewhere.
    lines = sorted({base[:5] + rng.choice("xyz") + base[6:i] + "".join(rng.choices("qvwxyz", k=3)) + base[i:] for i in rng.choices(places, k=300)})
    versions = spark.createDataFrame([(0, i, line, base) for i, line in enumerate(lines)], "group long, id long, text string, path string")
    met = alike_versions(versions, 2).collect()
    assert len(met) < 3 * alike_versions(versions.where("id % 2 = 0"), 2).count()  # four times as many if all were paired
    groups: dict[int, list] = {}
    for r in met:
        groups.setdefault(r["group"], []).append(r)
    pairs = {(a["id"], b["id"]) for g in groups.values() for a in g for b in g if a["id"] < b["id"] and a["cost"] + b["cost"] <= 4}
    sample = range(0, len(lines), 10)
    assert {p for p in pairs if p[0] in sample} == {(a, b) for a in sample for b in range(a + 1, len(lines)) if distance(lines[a], lines[b]) <= 2}


def test_short_lines_repeat_only_equal_lines(spark):
    rows = [(1, "Contents\n\n* * *\n \u00a0", None, None, None), (2, "Contents\n\nContent\n* * *\n \u00a0\nContents", None, None, None)]
    assert {r["doc_id"]: r["repeated"] for r in repeated_lines(documents(spark, rows)).collect()} == {1: [], 2: [0, 3, 5]}


def test_odd_tables(spark):
    assert repeated_lines(documents(spark, [])).collect() == []
    rows = [(None, None, None, None, None), (1, "a long enough line here\n\na long enough line here", None, None, None)]
    out = repeated_lines(documents(spark, rows))
    assert {(r["doc_id"], r["lines"], tuple(r["repeated"])) for r in out.collect()} == {(None, 1, ()), (1, 3, (2,))}
    text = documents(spark, rows).join(out, "doc_id").select(without_lines(F.col("text"), F.col("repeated"))).first()[0]
    assert text == "a long enough line here\n"
