import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import CountingTokenizer, corpus, documents
from rewardflow.llm import packing
from rewardflow.llm.packing import WordTokenizer, default_tokenizer, pack, plan_sequences, token_pieces, word_splitter
from rewardflow.llm.rows import ENCODED_TOGETHER


def test_pieces_join_to_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    texts = [r[1] for r in corpus()] + ["Übung macht 3.5 x  \n\n don't <|endoftext|> 漢字 🙂   end  "]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    plain = Tokenizer.from_file(default_tokenizer())
    got = defaultdict(list)
    for r in sorted(token_pieces(docs, default_tokenizer(), capacity=100).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(got[r["doc_id"]]) and r["length"] == len(ids) <= 100 and (r["piece"] == 0 or len(ids) == 100)
        got[r["doc_id"]] += ids
    assert dict(got) == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", range(6))
def test_plan_fills_sequences_without_overlap(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choice([rng.randint(1, 60), rng.randint(1, 20), 60]) for _ in range(rng.choice([1, 50, 3000])))
    filled, used = defaultdict(list), Counter()
    for n, first, until, each, sequence, offset in plan_sequences(dict(counts), 60):
        assert first == used[n] and until > first
        used[n] = until
        for rank in range(until - first):
            filled[sequence + rank // each].append((offset + rank % each * n, n))
    assert used == counts
    for places in filled.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= 60
    large = sum(c for n, c in counts.items() if 2 * n > 60)
    assert len(filled) <= 1.05 * max(large, sum(n * c for n, c in counts.items()) / 60) + 1


def test_pack_places_every_piece(spark):
    rng = random.Random(3)
    rows = [(i % 50, i, rng.choice([5, 5, 7, 40, 90, 100]), "x") for i in range(700)] + [(None, None, 5, None)] * 2
    out = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string"), capacity=100).collect()
    assert Counter((r["doc_id"], r["piece"], r["length"]) for r in out) == Counter(r[:3] for r in rows)
    by_sequence = defaultdict(list)
    for r in out:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 100


def test_empty_table(spark):
    assert pack(token_pieces(documents(spark, []), os.path.join(default_tokenizer()))).collect() == []


def test_characters_beyond_the_listed_ones_do_not_change_other_words():
    words, text = word_splitter(), "Übung's  ½ x² Ⅷ٣ 漢字_a\u0301 \u3000\n don't"
    assert words(text) == ["Übung", "'s", " ", " ½", " x", "²", " Ⅷ٣", " 漢字", "_", "a", "\u0301", " \u3000\n", " don", "'t"]
    assert words(text + " 🙂") == [*words(text), " 🙂"]


def test_a_worker_holds_few_encodings_at_once():
    tokenizer = WordTokenizer(default_tokenizer())
    plain, tokenizer.tokenizer = tokenizer.tokenizer, CountingTokenizer(tokenizer.tokenizer)
    text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(25_000))
    assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(tokenizer.tokenizer.sizes) == 25_000 and max(tokenizer.tokenizer.sizes) <= ENCODED_TOGETHER


def test_frequent_words_are_encoded_once_among_many_rare_ones(monkeypatch):
    monkeypatch.setattr(packing, "WORD_CACHE", 500)
    tokenizer = WordTokenizer(default_tokenizer())
    plain, tokenizer.tokenizer = tokenizer.tokenizer, CountingTokenizer(tokenizer.tokenizer)
    words = [" " + "".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(3_100)]
    texts = ["".join(5 * words[:100] + words[at : at + 30]) for at in range(100, 3_100, 30)]
    for t in texts:
        assert np.frombuffer(tokenizer.encode([t])[0], "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids
    assert sum(tokenizer.tokenizer.sizes) == 3_100
