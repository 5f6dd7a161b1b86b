"""Exact token counts of whole texts by rank-synchronous merging of byte pairs.

The texts' distinct words are cut into pre-tokens, and all pre-tokens of a block lie in one ragged
numpy array of symbols. In each step every sequence applies its own lowest-ranked pair, all sequences
at the same time, until no pair is left to merge; the surviving symbols are the tokens. No token ids
are made. Counts equal those of the ``tokenizers`` library for byte-level BPE files.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.words import NOT_SPACE, WordSlots, blocks

NO_PAIR = np.int64(1) << 31


def tokenizer_text(spark: SparkSession, path: str | None = None, name: str = "word_bpe_49k.json"):
    """The tokenizer file's text as a broadcast value (its size is fixed), so that only the driver
    needs the file. ``path`` defaults to ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return spark.sparkContext.broadcast(Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text("utf-8"))


class PairMerger:
    """Counts the tokens of words under one byte-level BPE file."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(text)
        self.normalize = self.library.normalizer.normalize_str if self.library.normalizer else str
        content = json.loads(text)
        special = [re.escape(t["content"]) for t in content["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        model = content["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-level BPE files are supported")
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.by_key = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.by_key], merged
        made = np.full(max(vocab.values()) + 1, -1, np.int64)
        np.maximum.at(made, merged, np.arange(len(merged)))
        #: Whether a merged symbol only ever joins later pairs, so that a pair can merge everywhere at once.
        self.everywhere = bool((np.maximum(made[keys >> 32], made[keys & 0xFFFFFFFF]) < np.arange(len(keys))).all())
        letters = {c: i for c, i in vocab.items() if len(c) == 1}
        self.inner, self.final = np.full(0x200, -1, np.int64), np.full(0x200, -1, np.int64)
        for c in letters:
            self.inner[ord(c)], self.final[ord(c)] = vocab[c], vocab.get(c + suffix, -1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], NO_PAIR)

    def merge(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each pre-token (in the byte-level alphabet, none empty)."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = length.copy()
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        last = np.cumsum(length) - 1
        symbols = self.inner[codes]
        symbols[last] = self.final[codes[last]]
        sequence = np.repeat(np.arange(len(pieces)), length)
        rank = np.full(len(symbols), NO_PAIR)  # of the pair that a symbol makes with the next one
        inner = np.flatnonzero(sequence[:-1] == sequence[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(sequence, prepend=-1))
            length = np.diff(starts, append=len(symbols))
            lowest = np.minimum.reduceat(rank, starts)
            counts[sequence[starts]] = length
            going = np.repeat(lowest < NO_PAIR, length)
            lowest = np.repeat(lowest, length)[going]
            symbols, sequence, rank = symbols[going], sequence[going], rank[going]
            hits = np.flatnonzero(rank == lowest)
            if not len(hits):
                break
            if self.everywhere:  # of overlapping places, as in "aaa", every other one from the left
                runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
                hits = hits[(np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))) % 2 == 0]
            else:
                hits = hits[np.diff(sequence[hits], prepend=-1) != 0]
            symbols[hits] = self.merged[rank[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            at = (np.cumsum(kept) - 1)[hits]
            symbols, sequence, rank = symbols[kept], sequence[kept], rank[kept]
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(changed)
            after = np.minimum(changed + 1, len(symbols) - 1)
            joined = (sequence[changed] == sequence[after]) & (changed < after)
            rank[changed] = np.where(joined, self._ranks(symbols[changed], symbols[after]), NO_PAIR)
        return counts

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a special token's string inside a word counts as one token."""
        counts, pieces, owner = np.zeros(len(words), np.int64), [], []
        plain = []
        for i, word in enumerate(words):
            if self.special and "<" in word and self.special.search(word):
                counts[i] = len(self.special.findall(word))
                parts = self.special.split(word)
            elif word.split() == [word]:
                plain.append(i)
                continue
            else:  # other white space than the ASCII one that ends a word, be it at its beginning or end
                parts = [word]
            for part in parts:
                found = self.library.pre_tokenizer.pre_tokenize_str(self.normalize(part))
                pieces += [p for p, _ in found]
                owner += [i] * len(found)
        if plain:  # words without white space: one call takes them all, joined by spaces
            joined = self.normalize(" ".join([words[i] for i in plain]))
            spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 0x20)
            found = self.library.pre_tokenizer.pre_tokenize_str(joined)
            pieces += [p for p, _ in found]
            begins = np.fromiter((at for _, (at, _) in found), np.int64, len(found))
            owner = np.concatenate([np.array(owner, np.int64), np.array(plain)[np.searchsorted(spaces, begins)]])
        if pieces:
            np.add.at(counts, np.asarray(owner, np.int64), self.merge(pieces))
        return counts


merger = lru_cache(maxsize=2)(PairMerger)


def _count_batches(text, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, slots, known = merger(text.value), WordSlots(), np.zeros(0, np.int64)

    def reset():
        nonlocal known
        known = np.zeros(0, np.int64)

    for batch in batches:
        tokens = np.zeros(len(batch), np.int64)
        for row, to, words in blocks(batch.column(1), NOT_SPACE):
            if len(words):
                slot, new = slots.find(words, reset)
                known = np.concatenate([known, model.count(words.strings(new))])
                sums = np.concatenate([[0], np.cumsum(known[slot])])
                tokens[row:to] = np.diff(sums[words.first])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens)], ["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).

    NULL and empty texts have no bytes and no tokens. Repeated rows are counted each, NULL ids stay,
    and other columns of ``docs``, whatever their names, are not read.
    """
    text = tokenizer_text(docs.sparkSession, tokenizer)
    id_type = docs.schema[id_column].dataType.simpleString()
    whole = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    counted = whole.mapInArrow(lambda batches: _count_batches(text, batches), f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2,048 tokens."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
