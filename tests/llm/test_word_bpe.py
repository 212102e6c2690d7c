import os
import random
from collections import Counter

import numpy as np
import pytest
from corpus_rows import CountingTokenizer, corpus, documents, save_tables
from rewardflow.llm.rows import ENCODED_TOGETHER
from rewardflow.llm.word_bpe import TOKENIZER_FILE, WordEndTokenizer, decode_tokens, document_tokens, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def odd_texts() -> list[str | None]:
    """Made-up texts with long unbroken runs, mixed scripts, special tokens and unusual white space."""
    rng = random.Random(5)
    letters = "aaaabcdeinorst" + "éßİΣ漢字語เ" + "0123.!'"
    runs = ["".join(rng.choice(letters) for _ in range(rng.randint(60, 900))) for _ in range(40)]
    return runs + [
        None, "", " \n\t ", "a" * 1000, "ab" * 400, "inin" * 300 + "'s", "don't \x85 stop　here\x1cnow é ́",
        "x" * 70 + "<|endoftext|>" + "y" * 90, "<|startoftext|>Hi<|endoftext|>", "the " * 50 + "in" * 200 + " end " + "z" * 61, "🙂" * 80,
    ]


def test_ids_and_texts_equal_the_tokenizers(spark, plain):
    texts = [r[1] for r in corpus()] + odd_texts()
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    docs = documents(spark, rows + [(None, "q" * 200, None, None, None)] * 2 + [rows[-1]])
    out = decode_tokens(encode_texts(docs, PATH, piece=50), PATH).collect()
    want = Counter()
    for i, t in [r[:2] for r in rows] + [(None, "q" * 200)] * 2 + [rows[-1][:2]]:
        ids = plain.encode(t or "", add_special_tokens=False).ids
        want[i, tuple(ids), plain.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["token_ids"], "<u4").tolist()), r["decoded"]) for r in out) == want


@pytest.mark.parametrize("seed", range(4))
def test_joined_halves_equal_the_whole_word(seed):
    rng, tokenizer = random.Random(seed), WordEndTokenizer(PATH)
    for _ in range(1500):
        word = "".join(rng.choice("ainhert"[: rng.randint(1, 7)]) for _ in range(rng.randint(2, 80)))
        at = rng.randint(1, len(word) - 1)
        halves = tokenizer.encode_piece(word[:at], True), tokenizer.encode_piece(word[at:], False)
        assert tokenizer.join(*halves) == tokenizer.encode_piece(word, False), word


def test_report_covers_every_document(spark, tmp_path, plain):
    import hashlib

    out = document_tokens(spark, save_tables(spark, tmp_path, corpus())).collect()
    assert Counter(r["doc_id"] for r in out) == Counter(r[0] for r in corpus())
    text = dict((r[0], r[1]) for r in corpus())
    for r in out:
        ids = plain.encode(text[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())


def test_empty_table(spark):
    assert decode_tokens(encode_texts(documents(spark, []), PATH), PATH).collect() == []


def test_a_worker_holds_few_encodings_at_once(plain):
    tokenizer = WordEndTokenizer(PATH)
    tokenizer.tokenizer = counting = CountingTokenizer(tokenizer.tokenizer)
    text = " ".join(f"w{i}" for i in range(25_000))
    assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(counting.sizes) == 25_000 and max(counting.sizes) <= ENCODED_TOGETHER
    assert "unended" not in vars(tokenizer)  # the second model is loaded for very long words only
