from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm.token_counts import count_tokens
from adlens.llm.token_files import Ends, encode_ends, read_documents, read_token_index, write_token_table
from adlens.llm.words import NOT_SPACE, WordSlots, blocks

ODD = [None, "", "  \n", "Hello, it's  <|endoftext|>x ΑΣΣ İstanbul don't'll 12ab", "a" * 5000, "x\u00a0y\u3000z\u0085w", "日本語 👩‍👩‍👧 ﷺ", "'S 'RE", "a", "a", "\u3000\u6f22\u5b57", "\u00a0a b\u2003", "\u3000"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    choose = random.Random(1)
    return ODD + ["".join(choose.choice("aAbΣ'éß ¨<|>1٣s \t\n👩語") for _ in range(60)) for _ in range(200)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_words_and_slots_match_a_regular_expression(texts):
    slots, names = WordSlots(300), []
    for row, to, words in blocks(pa.array(texts), NOT_SPACE, lower=True, block_bytes=500):
        wanted = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts[row:to]]
        flat = [w for found in wanted for w in found]
        assert words.strings(np.arange(len(words))) == flat
        assert words.counts.tolist() == list(map(len, wanted))
        slot, new = slots.find(words, names.clear)
        names += words.strings(new)
        assert [names[i] for i in slot.tolist()] == flat


def test_token_counts_match_the_library(spark, texts, library):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, limit=30).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 30)
    assert count_tokens(docs.limit(0)).count() == 0


def test_token_counts_of_any_characters_match_the_library(spark, library):
    choose = random.Random(7)
    spaces = "\u3000\u00a0\u2003\u0085\u1680\u2028\x1c \n"
    texts = ["".join(choose.choice(spaces) if choose.random() < 0.2 else chr(choose.choice([choose.randrange(0x20, 0x250), choose.randrange(0x300, 0xD800), choose.randrange(0x10000, 0x1FAFF)])) for _ in range(20)) for _ in range(400)]
    # A small batch each, so that many of them begin with an odd word.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(100, "doc_id")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_boundaries_are_selected_exactly():
    rng = np.random.default_rng(0)
    for n in (1, 63, 64, 65, 700):
        for step in (1, 5, 3000):
            ends = np.cumsum(rng.integers(1, step + 1, n))
            code = Ends(*encode_ends(ends))
            assert code.count == n
            assert (code.select(np.arange(n)) == ends).all()


def test_token_table_round_trip(spark, texts, library, scratch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    write_token_table(docs, f"{scratch}/ids")
    ids = {r.doc_id: r.token_ids for r in read_documents(spark, f"{scratch}/ids").collect()}
    index = {r.doc_id: tuple(r)[1:] for r in read_token_index(spark, f"{scratch}/ids").collect()}
    start = 0
    for i, text in enumerate(texts):
        wanted = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids[i] == wanted
        assert index[i] == (start, len(wanted), zlib.crc32(np.array(wanted, "<u4").tobytes()))
        start += len(wanted)
