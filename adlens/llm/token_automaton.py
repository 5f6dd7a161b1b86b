"""Encode texts with a tokenization automaton compiled from byte-pair merges, and decode them again.

The automaton reads tokens. It starts with one state in which any letter may follow any other. The merges are
then taken in rank order, and each adds one gadget: where the merge's left token could be followed by its right
one, an arc for the merged token leads to a state like that after the right token, and the right token may no
longer follow the left. What is left in the end are exactly the token sequences that merging gives, so a word
has one path, and its state is the last token read. Equal states are kept once.

Almost every token may follow almost every other, so a state keeps the arcs that it lacks. Tokens are numbered
so that a merge takes one run of numbers from a state: a token, and everything that later begins with it.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.token_counts import tokenizer_text
from adlens.llm.words import NOT_SPACE, Words, WordSlots, blocks

BITS = 32
#: Letters of words, and ids of texts, that are worked on at once.
LETTERS = IDS = 1 << 17
BLOCK_BYTES = 1 << 19


class TokenAutomaton:
    """The token sequences that a list of merges can give, as tables for all words of a block at once.

    Tokens are known by their letters. ``suffix`` marks those that end a word; without one any token may.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        made = {w: rank for rank, (_, _, w) in enumerate(rules)}
        if len(made) < len(rules) or any(max(made.get(u, -1), made.get(v, -1)) >= rank for rank, (u, v, _) in enumerate(rules)):
            raise ValueError("only merges that make each token once, from earlier ones, are supported")
        # How many tokens begin with each token, itself included.
        size = [1] * (max(vocab.values()) + 1)
        for u, _, w in reversed(rules):
            size[u] += size[w]
        # A token's number is followed by those of the tokens that begin with it, the last made first.
        number, end = [0] * len(size), 0
        for letter in set(vocab.values()) - made.keys():
            number[letter], end = end, end + size[letter]
        later = [n - 1 for n in size]  # of the tokens that begin with a token, those not yet made
        # For each token, the runs of numbers that may not follow it, as ``first << BITS | end``.
        closed: list[list[int]] = [[] for _ in size]
        dead = set()
        for u, v, w in rules:
            run = bisect_right(closed[u], number[v] << BITS | (1 << BITS) - 1)
            if u in dead or v in dead or (run and closed[u][run - 1] & (1 << BITS) - 1 > number[v]):
                dead.add(w)  # an earlier merge always takes one of the parts
            else:
                closed[w] = closed[v]
                closed[u] = [*closed[u][:run], number[v] << BITS | number[v] + 1 + later[v], *closed[u][run:]]
            later[u] -= size[w]
            number[w] = number[u] + 1 + later[u]
        self.number = np.array(number)
        # Tokens with the same list share a state. All runs lie in one sorted array, state by state.
        states = {id(runs): runs for runs in closed}
        index = {key: i for i, key in enumerate(states)}
        self.state = np.array([index[id(runs)] for runs in closed])
        runs = np.fromiter((run for runs in states.values() for run in runs), np.int64)
        self.run_ends = np.append(runs & (1 << BITS) - 1, 0)
        self.runs = np.repeat(np.arange(len(states)), [len(runs) for runs in states.values()]) << BITS | runs >> BITS
        self._name_tokens({text: i for text, i in vocab.items() if i not in dead}, suffix)

    def _name_tokens(self, live: dict[str, int], suffix: str) -> None:
        """Tables that find tokens letter by letter: from a node (what was read) and a letter to the next node,
        and the token that each node names within a word and at its end."""
        final = {text.removesuffix(suffix): i for text, i in live.items() if text.endswith(suffix)}
        inner = {text: i for text, i in live.items() if not suffix or not text.endswith(suffix)}
        letters = sorted({c for text in [*final, *inner] for c in text})
        self.letter = np.full(ord(letters[-1]) + 1, -1)
        self.letter[[ord(c) for c in letters]] = np.arange(len(letters))
        nodes = {"": 0}
        for text in [*final, *inner]:
            for n in range(1, len(text) + 1):
                nodes.setdefault(text[:n], len(nodes))
        self.inner, self.final = (np.array([names.get(text, -1) for text in nodes], np.int32) for names in (inner, final))
        steps = np.array([nodes[text[:-1]] << BITS | self.letter[ord(text[-1])] for text in nodes if text])
        order = np.argsort(steps)
        self.steps, self.leads = steps[order], (order + 1).astype(np.int32)

    def follows(self, last: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether an arc for each ``token`` leaves the state after the token ``last``."""
        key = self.state[last] << BITS | self.number[token]
        run = np.searchsorted(self.runs, key, "right") - 1
        return (run < 0) | (self.runs[run] >> BITS != self.state[last]) | (self.run_ends[run] <= self.number[token])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The labels of all words' paths, one after another, and how many each (non-empty) word has."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + LETTERS, LETTERS))) if words else []
        found = [self._encode(words[low:high]) for low, high in zip(cuts, [*cuts[1:], len(words)], strict=True) if high > low]
        ids, counts = zip(*found, strict=True) if found else ((), ())
        return np.concatenate([np.zeros(0, np.int32), *ids]), np.concatenate([np.zeros(0, np.int64), *counts])

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        length = np.fromiter(map(len, words), np.int64, len(words))
        codes = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(length) - length
        stop, offset = np.repeat(starts + length, length), np.arange(len(codes)) - np.repeat(starts, length)
        # Every token that stands anywhere: where it begins, its last letter, and itself.
        at, node, depth, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0, []
        while len(at):
            step = node << BITS | codes[at + depth]
            to = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[to] == step
            at, node = at[known], self.leads[to[known]].astype(np.int64)
            ends = at + depth + 1 == stop[at]
            token = np.where(ends, self.final[node], self.inner[node])
            found.append(np.stack([at, at + depth, token])[:, token >= 0])
            at, node, depth = at[~ends], node[~ends], depth + 1
        begin, end, token = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        order = np.argsort(offset[begin], kind="stable")
        begin, end, token = begin[order], end[order], token[order]
        # All words read on together. A word's beginning has at most one path, so each letter ends one token
        # at most: ``last``, which began at ``came``.
        last, came = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        bounds = np.searchsorted(offset[begin], np.arange(length.max(initial=0) + 1))
        for place, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            b, e, t = begin[low:high], end[low:high], token[low:high]
            if place:
                reached = last[b - 1] >= 0
                b, e, t = b[reached], e[reached], t[reached]
                open_ = self.follows(last[b - 1], t)
                b, e, t = b[open_], e[open_], t[open_]
            last[e], came[e] = t, b
        path, at = np.zeros(len(codes), bool), starts + length - 1
        while len(at):
            path[at] = True
            at = came[at]
            at = at[offset[at] > 0] - 1
        return last[path].astype(np.int32), np.add.reduceat(path, starts, dtype=np.int64)


class AutomatonTokenizer:
    """Splits words as a tokenizer file says, and keeps the ids of the words it has met."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        content = json.loads(text)
        model, library = content["model"], Tokenizer.from_str(text)
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix") or len(self.split(" a")[0][0]) > 1:
            raise ValueError("only byte-pair files whose tokens hold no white space are supported")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # A special token is a word of one letter that no text can hold (texts are in a byte alphabet here).
        self.special = {text: chr(0xE000 + i) for i, text in enumerate(special)}
        self.special_text = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})")
        self.automaton = TokenAutomaton(model["vocab"] | {self.special[s] + suffix: i for s, i in special.items()}, merges, suffix)
        self.slots = WordSlots(500_000)
        self._reset()

    def _reset(self) -> None:
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words without ASCII white space, one after another, and how many each word has."""
        pieces, owner, plain = [], [], []
        for i, word in enumerate(words):
            parts = self.special_text.split(word) if "<" in word else [word]
            if parts == word.split():  # no other white space and no special token either
                plain.append(i)
                continue
            for part in parts:
                found = [self.special[part]] if part in self.special else [p for p, _ in self.split(self.normalize(part))] if part else []
                pieces += found
                owner += [i] * len(found)
        if plain:  # one call splits them all, joined by spaces
            joined = self.normalize(" ".join([words[i] for i in plain]))
            spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 0x20)
            found = self.split(joined)
            pieces += [p for p, _ in found]
            begins = np.fromiter((at for _, (at, _) in found), np.int64, len(found))
            owner = np.concatenate([np.array(owner, np.int64), np.array(plain)[np.searchsorted(spaces, begins)]])
        ids, lengths = self.automaton.encode(pieces)
        owner = np.repeat(np.asarray(owner, np.int64), lengths)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text begins and the last one ends."""
        slot, new = self.slots.find(words, self._reset) if len(words) else (np.zeros(0, np.int64), [])
        if len(new):
            found, lengths = self.word_ids(words.strings(new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, found])
        lengths = self.lengths[slot]
        begins = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(self.starts[slot] - begins[:-1], lengths) + np.arange(begins[-1])], begins[words.first]


tokenizer = lru_cache(maxsize=1)(AutomatonTokenizer)


@lru_cache(maxsize=1)
def arc_labels(text: str) -> pa.Array:
    """The text of each id. The file must have no decoder of its own: its tokens are joined by spaces."""
    content = json.loads(text)
    if content["decoder"]:
        raise ValueError("only files without a decoder are supported")
    labels = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    by_id = dict(zip(labels.values(), labels, strict=True))
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)])


def decode_lists(lists: pa.ListArray, labels: pa.Array) -> Iterator[pa.Array]:
    """The texts of lists of ids, some lists at a time."""
    ends, row = lists.offsets.to_numpy(), 0
    while row < len(lists):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + IDS, "right")) - 1)
        found = labels.take(lists.slice(row, to - row).flatten())
        yield pc.binary_join(pa.ListArray.from_arrays(pa.array(ends[row : to + 1] - ends[row]), found), " ")
        row = to


def _encode_batches(text, with_text: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, to, words in blocks(batch.column(1), NOT_SPACE, block_bytes=BLOCK_BYTES):
            ids, begins = tokenizer(text.value).encode(words)
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids))
            columns = {"id": batch.column(0).slice(row, to - row), "token_ids": lists}
            if with_text:
                columns["decoded"] = pa.concat_arrays(decode_lists(lists, arc_labels(text.value)))
            yield pa.RecordBatch.from_pydict(columns)


def encode_texts(docs: DataFrame, with_text: bool = False, id_column: str = "doc_id", text_column: str = "text", file: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its id and ``token_ids``, those of the whole text, and on request ``decoded``,
    the text that they stand for (see ``decode_ids``).

    NULL and empty texts have no ids. Repeated rows are encoded each, NULL ids stay, and other columns of
    ``docs``, whatever their names, are not read. ``file`` is the tokenizer file.
    """
    text = tokenizer_text(docs.sparkSession, file)
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, token_ids array<int>" + ", decoded string" * with_text
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(lambda batches: _encode_batches(text, with_text, batches), schema).withColumnRenamed("id", id_column)


def _decode_batches(text, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for texts in decode_lists(batch.column(1), arc_labels(text.value)):
            columns = [c.slice(row, len(texts)) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([*columns, texts], [*batch.schema.names, "decoded"])
            row += len(texts)


def decode_ids(encoded: DataFrame, id_column: str = "doc_id", file: str | None = None) -> DataFrame:
    """The rows of ``encoded`` with the text that their ``token_ids`` (none NULL) stand for, as ``decoded``:
    the labels of the ids, joined by spaces."""
    text = tokenizer_text(encoded.sparkSession, file)
    kind = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("id"), "token_ids")
    decoded = rows.mapInArrow(lambda batches: _decode_batches(text, batches), f"id {kind}, token_ids array<int>, decoded string")
    return decoded.withColumnRenamed("id", id_column)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the number of its tokens, and digests of its ids and of the text they decode to."""
    decoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_text=True)
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
