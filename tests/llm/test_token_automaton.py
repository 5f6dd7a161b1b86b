from __future__ import annotations

import hashlib
import os
import random

import pytest

from adlens.llm.token_automaton import TokenAutomaton, decode_ids, document_token_digests, encode_texts


def merged(word: str, merges: list[tuple[str, str]], suffix: str) -> list[str]:
    """Every merge in turn, at all places from the left."""
    tokens = [*word[:-1], word[-1] + suffix]
    for left, right in merges:
        at, out = 0, []
        while at < len(tokens):
            both = tokens[at : at + 2] == [left, right]
            out.append(left + right if both else tokens[at])
            at += 1 + both
        tokens = out
    return tokens


@pytest.mark.parametrize("suffix", ["", "$"])
def test_automaton_gives_what_merging_gives(suffix):
    choose = random.Random(5)
    for _ in range(40):
        tokens = [*"abc", *("abc" if not suffix else ["a$", "b$", "c$"])]
        vocab, merges = dict.fromkeys(tokens), []
        while len(merges) < 14:
            pair = choose.choice([t for t in vocab if not suffix or not t.endswith(suffix)]), choose.choice(list(vocab))
            if "".join(pair) not in vocab:
                merges.append(pair)
                vocab["".join(pair)] = None
        vocab = {text: i for i, text in enumerate(vocab)}
        words = ["".join(choose.choice("abc") for _ in range(choose.randint(1, 12))) for _ in range(60)] + ["a" * 9, "ab" * 6]
        ids, counts = TokenAutomaton(vocab, merges, suffix).encode(words)
        names = {i: text for text, i in vocab.items()}
        wanted = [merged(w, merges, suffix) for w in words]
        assert [names[i] for i in ids.tolist()] == [t for tokens in wanted for t in tokens]
        assert counts.tolist() == [len(tokens) for tokens in wanted]


def test_unsupported_merges_are_refused():
    with pytest.raises(ValueError):
        TokenAutomaton({"a": 0, "b": 1, "ab": 2, "abab": 3}, [("ab", "ab"), ("a", "b")])


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    choose = random.Random(2)
    odd = [None, "", " \n", "　漢字", " x y　", "<|endoftext|>a<|startoftext|><|endoftext|> b", "don't'll 'S", "x" * 40_000, "ﷺ İß Å", "a", "a"]
    return odd + ["".join(choose.choice("aAbtheΣ'éß 　<|>1٣s \t\n👩語́") for _ in range(80)) for _ in range(300)]


def test_ids_and_text_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(i or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    got = {r.doc_id: (r.token_ids, r.decoded) for r in decode_ids(encode_texts(docs)).collect()}
    assert got == {r.doc_id: (r.token_ids, r.decoded) for r in encode_texts(docs, with_text=True).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i or None] == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_texts(docs.limit(0)).isEmpty()


def test_digests(spark, scratch):
    spark.createDataFrame([(1, "Ab cd"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in document_token_digests(spark, scratch).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows[2] == (0, nothing, nothing)
    assert rows[1][2] == hashlib.sha256(b"ab</w> cd</w>").hexdigest()
