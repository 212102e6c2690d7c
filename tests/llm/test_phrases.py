import random
import re
from collections import Counter, defaultdict

import pytest
from corpus_rows import documents, save_tables
from rewardflow.llm.phrases import collocations, document_collocations, frequent_phrases


def brute_force(rows, min_count, percent=80, top=2000):
    times, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            times[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in times.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i : i + n] for q, b in candidates.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * b >= percent * f[q[i : i + n]]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["New", "york", "city", "é", "É", "a.b", "x\x1cy", "\x85", "hall", "of", "fame", "the", "\tto", "be!", "or\n", "not", "漢字", " "]
    texts = [" ".join(rng.choice(words[: rng.choice([4, 18])]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    rows = [(i, t, rng.choice(["en", "en", "fr", None, "und"]), None, None) for i, t in enumerate(texts)]
    return rows + [(900, None, "en", None, None), (901, "", None, None, None), (None, "new york city " * 4000, "en", None, None), rows[3], rows[3]]


@pytest.mark.parametrize("bits", [64, 9])
def test_equals_brute_force_even_when_fingerprints_collide(spark, bits):
    rows = made_up_rows(bits)
    found = frequent_phrases(documents(spark, rows), min_count=8, fingerprint_bits=bits).cache()
    out = collocations(found, per_language=50).drop("seen_in").collect()
    found.unpersist()
    assert sorted(map(tuple, out)) == brute_force(rows, 8, top=50)


def test_report_names_a_document_with_the_phrase(spark, tmp_path):
    rows = made_up_rows(1)
    out = document_collocations(spark, save_tables(spark, tmp_path, rows)).collect()
    assert sorted(tuple(r)[:8] for r in out) == brute_force(rows, 30)
    texts = dict((r[0], (r[1] or "").lower()) for r in rows)
    assert out and all(set(r["phrase"].split(" ")) <= set(re.split("[ \t.,;:!?\n]", texts[r["seen_in"]])) for r in out)


def test_empty_table(spark):
    assert collocations(frequent_phrases(documents(spark, []))).collect() == []
