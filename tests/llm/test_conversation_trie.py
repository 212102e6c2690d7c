import hashlib
import random
from collections import defaultdict

import pytest
from rewardflow.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def brute_force(rows, more_ids=()):
    turns = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append(((turn is not None, turn), role or "", text or ""))
    begins = {c: tuple(t[1:] for t in sorted(turns[c])) for c in [*turns, *more_ids]}
    members = defaultdict(list)
    for c, seq in begins.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    out = []
    for seq, convs in members.items():
        below = [s for s in members if s[: len(seq)] == seq]
        children = [s for s in below if len(s) == len(seq) + 1]
        leaves = [s for s in below if not any(len(t) == len(s) + 1 and t[: len(s)] == s for t in below)]
        saved = sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)
        ends = ",".join(str(c) for c in sorted(convs) if len(begins[c]) == len(seq))
        parent = min(members[seq[:-1]]) if seq else None
        out.append((min(convs), len(seq), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


def made_up_chats(seed: int) -> list[tuple]:
    """Made-up chats: many copies of one, long common beginnings, and chats that stop one turn after another."""
    rng = random.Random(seed)
    opening = [("system", "be kind"), ("user", "hé"), ("assistant", ""), (None, "x" * 30)]
    rows = []
    for c in range(150):
        kind = rng.randint(0, 4)
        chat = opening[: rng.randint(0, 4)] if kind < 2 else opening * 3 if kind == 2 else (opening * 5)[: c % 20] if kind == 3 else [("user", str(c))]
        chat = chat + [(rng.choice(["user", "assistant"]), rng.choice(["a", "b", None])) for _ in range(rng.randint(0, 3) if kind < 2 else 0)]
        rows += [(c * 7 % 1000, i if i else None, role, text, "p") for i, (role, text) in enumerate(chat)]
    return rows + [(None, 1, "user", "lost", "p"), (5000, None, None, None, None)]


@pytest.mark.parametrize("container_turns", [3, 40, 100_000])
def test_equals_brute_force(spark, container_turns):
    rows = made_up_chats(container_turns)
    more = spark.createDataFrame([(7,), (8001,), (8002,)], "conv_id long")
    out = conversation_trie(spark.createDataFrame(rows, SCHEMA), more, container_turns=container_turns).collect()
    assert sorted(map(tuple, out), key=lambda r: r[:2]) == brute_force(rows, [7, 8001, 8002])


def test_chats_without_turns_and_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    out = conversation_trie(none, spark.createDataFrame([(3,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in out] == brute_force([], [3, 12])
    assert conversation_trie(none).collect() == []


def test_repeated_rows_are_turns_in_an_order_that_holds(spark):
    rows = [(c, 1, "user", t, None) for c in (1, 2) for t in ("b", "a", "a")]
    forth, back = (sorted(map(tuple, conversation_trie(spark.createDataFrame(r, SCHEMA)).collect())) for r in (rows, rows[::-1]))
    assert forth == back and [r[1:4] for r in forth] == [(0, None, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2)]
