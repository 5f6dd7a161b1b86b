"""Toxicity scores from the nearest labelled examples by TF-IDF cosine, with those as evidence.

The terms are words and their first bytes (which catch unseen forms of a word) that occur much more
often under one label than chance allows. Every labelled example is a TF-IDF vector over them; examples
with one vector are one entry that carries their votes. An inverted index over the entries also holds
the largest weight of each term in each block of entries. Queries visit blocks in the order of the
cosines they could reach at most and pass over those that cannot improve their nearest ones, so the
result is exact. The nearest entries vote, weighted by cosine; examples stand for all labelled rows of their
label. The examples judge each other first, which shows from which vote on a text is more likely toxic than not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.language_id import held_out
from adlens.llm.sampling import bounded_sample
from adlens.llm.words import LETTERS, Words, blocks, mix
from adlens.session import work_folder, write_and_reload

#: Terms of a word: the whole, and its first bytes.
PREFIXES = (None, 4, 5, 6, 7)
#: Entries in a block, blocks visited before the nearest entries are updated, and queries looked up at once.
BLOCK, VISIT, QUERIES = 32, 32, 256


def term_hashes(words: Words) -> np.ndarray:
    """One row for each of ``PREFIXES``, one column for each word."""
    return np.stack([mix(words.hashes(most) + np.uint64(most or 0)) for most in PREFIXES])


class Terms:
    """Finds the chosen terms in texts: a bit for the low bits of each hash rules most words out."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``text, term, times`` for each chosen term of each text, ordered by text."""
        hashes = term_hashes(words)
        _, word = likely = np.nonzero(self.seen[hashes & np.uint64((1 << 20) - 1)])
        values = hashes[likely]
        term = np.minimum(np.searchsorted(self.hashes, values), max(len(self.hashes) - 1, 0))
        real = self.hashes[term] == values if len(self.hashes) else np.zeros(0, bool)
        text = np.searchsorted(words.first, word[real], "right") - 1
        pairs, times = np.unique(text * max(len(self.hashes), 1) + term[real], return_counts=True)
        return pairs // max(len(self.hashes), 1), pairs % max(len(self.hashes), 1), times


def vectors(terms: tuple[np.ndarray, np.ndarray, np.ndarray], idf: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(text, terms, weights)`` of length one for each text with a chosen term."""
    text, term, times = terms
    cuts = np.flatnonzero(np.diff(text)) + 1
    for own, which, n in zip(np.split(text, cuts), np.split(term, cuts), np.split(times, cuts), strict=True):
        if len(own):
            weights = (1 + np.log(n)) * idf[which]
            yield int(own[0]), which, weights / np.sqrt((weights**2).sum())


@dataclass
class Entry:
    terms: np.ndarray
    weights: np.ndarray
    example: int
    toxic: float
    all: float


class BlockMaxIndex:
    """Inverted index over entries in blocks of ``BLOCK``: for each block the terms that occur in it, the
    largest weight of each, and their postings (which of these terms, which entry of the block, weight)."""

    def __init__(self, entries: list[Entry], n_terms: int):
        # Entries with the same heaviest term stand together, so that few blocks matter to a query.
        entries = sorted(entries, key=lambda e: (int(e.terms[np.argmax(e.weights)]), e.terms.tolist()))
        self.examples = np.array([e.example for e in entries], np.int64)
        self.toxic, self.all = np.array([e.toxic for e in entries]), np.array([e.all for e in entries])
        self.n_terms = n_terms
        self.blocks = []
        for i in range(0, len(entries), BLOCK):
            own = entries[i : i + BLOCK]
            terms, term = np.unique(np.concatenate([e.terms for e in own]), return_inverse=True)
            entry, weights = np.repeat(np.arange(len(own)), [len(e.terms) for e in own]), np.concatenate([e.weights for e in own])
            most = np.zeros(len(terms))
            np.maximum.at(most, term, weights)
            self.blocks.append((terms, most, term, entry, weights))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` entries of largest cosine with a query (fewer if fewer share a term) and their cosines."""
        return self.nearest_to_each([(terms, weights)], k)[0]

    def nearest_to_each(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for some queries at once."""
        spread = np.zeros((self.n_terms, len(queries)))
        for i, (terms, weights) in enumerate(queries):
            spread[terms, i] = weights
        bounds = np.array([most @ spread[terms] for terms, most, *_ in self.blocks]).reshape(-1, len(queries))
        order = np.argsort(-bounds.sum(axis=1), kind="stable")
        cosines = np.zeros((len(queries), len(self.blocks) * BLOCK))
        # The k largest cosines so far of each query, and the least of them.
        top, least = np.zeros((len(queries), k)), np.zeros(len(queries))
        for i in range(0, len(order), VISIT):
            new = np.zeros((len(queries), VISIT, BLOCK))
            for j, block in enumerate(order[i : i + VISIT].tolist()):
                open_ = np.flatnonzero((bounds[block] > 0) & (bounds[block] >= least - 1e-12))
                if len(open_):
                    terms, _, term, entry, weights = self.blocks[block]
                    dense = np.zeros((len(terms), BLOCK))
                    dense[term, entry] = weights
                    new[open_, j] = sums = (spread[terms].T @ dense)[open_]
                    cosines[open_, block * BLOCK : (block + 1) * BLOCK] = sums
            top = np.partition(np.hstack([top, new.reshape(len(queries), -1)]), -k, axis=1)[:, -k:]
            least = top.min(axis=1)
        result = []
        for own, floor in zip(cosines, least, strict=True):
            found = np.flatnonzero((own > 0) & (own >= floor - 1e-12))
            # Rounded, so that equal cosines do not depend on the order of summation.
            near = own[found].round(12)
            best = np.lexsort((found, -near))[:k]
            result.append((found[best], near[best]))
        return result


@dataclass
class ToxicityModel:
    terms: Terms
    idf: np.ndarray
    index: BlockMaxIndex
    usual: float
    without: float
    k: int
    #: The vote from which on a text counts as toxic; scores are stretched so that it becomes 0.5.
    cut: float = 0.5

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The weighted share of toxic rows among the nearest entries."""
        votes = cosines**4
        return ((votes * self.index.toxic[found]).sum() + self.usual) / ((votes * self.index.all[found]).sum() + 1)

    def fit_cut(self, entries: list[Entry]) -> None:
        """Let each entry be judged by the others, and cut where the toxic ones are told apart best (F1)."""
        votes = []
        for i in range(0, len(entries), QUERIES):
            own = entries[i : i + QUERIES]
            for entry, (found, cosines) in zip(own, self.index.nearest_to_each([(e.terms, e.weights) for e in own], self.k + 1), strict=True):
                others = self.index.examples[found] != entry.example
                votes.append(self.vote(found[others], cosines[others]))
        order = np.argsort(-np.array(votes), kind="stable")
        ranked = np.append(np.array(votes)[order], 0)
        toxic, every = (np.cumsum([getattr(entries[i], name) for i in order]) for name in ("toxic", "all"))
        ends = np.flatnonzero(np.diff(ranked) < 0)
        if len(ends) and toxic[-1] > 0:
            best = ends[np.argmax((toxic / (every + toxic[-1]))[ends])]
            self.cut = float((ranked[best] + ranked[best + 1]) / 2)

    def score(self, words: Words) -> tuple[np.ndarray, list[list[int]]]:
        """For each text the chance of being toxic, and the examples that speak for it, nearest first."""
        votes = np.full(len(words.first) - 1, self.without)
        evidence: list[list[int]] = [[] for _ in votes]
        queries = vectors(self.terms.find(words), self.idf)
        while some := list(islice(queries, QUERIES)):
            nearest = self.index.nearest_to_each([(terms, weights) for _, terms, weights in some], self.k)
            for (text, _, _), (found, cosines) in zip(some, nearest, strict=True):
                votes[text] = self.vote(found, cosines)
                evidence[text] = self.index.examples[found[:3]].tolist()
        return np.interp(votes, [0, self.cut, 1], [0, 0.5, 1]), evidence


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, toxic, clean``: in how many texts of each label a term stands."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        for row, to, words in blocks(batch.column(1), LETTERS, lower=True):
            text = words.text_of_word()
            for hashes in term_hashes(words) if len(words) else ():
                order = np.lexsort((text, hashes))
                hashes, texts = hashes[order], text[order]
                new = np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(texts) != 0)])
                hashes, label = hashes[new], toxic[row:to][texts[new]]
                first = np.flatnonzero(np.diff(hashes, prepend=hashes[0] - np.uint64(1)))
                n, bad = np.diff(first, append=len(hashes)), np.add.reduceat(label.astype(np.int64), first)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(bad), pa.array(n - bad)], ["term", "toxic", "clean"])


def train_toxicity(docs: DataFrame, labels: DataFrame, bound: int = 8000, least_chi2: float = 20.0, k: int = 25, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit on about ``bound`` whole texts of each label; terms' document frequencies are of all ``docs``.

    Every term is used whose chi-square statistic is at least ``least_chi2``. Copies of a text count once
    there, or else all words of a toxic text that is often copied would pass for toxic.

    Ids are whole numbers. Rows of ``labels`` with a NULL id or label are not used; a label other than 0 counts as toxic. With
    one label missing, or no labelled text, every text gets the share of toxic rows.
    """
    spark = docs.sparkSession
    marked = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), (F.col(label_column) != 0).cast("int").alias("toxic"))
    chosen, counts = bounded_sample(marked, "toxic", "id", bound)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample's size is bounded, so its ids and labels can go to every task.
    sample = texts.join(F.broadcast(chosen.distinct()), "id").select("toxic", "text", F.col("id").cast("long").alias("id"))
    total = {x: counts.get(x, 0) for x in (0, 1)}
    usual = total[1] / max(total[0] + total[1], 1)

    sample = write_and_reload(sample, f"{work_folder(spark, 'toxicity')}/sample")
    n = {0: 0, 1: 0} | {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    bad, good = F.sum("toxic"), F.sum("clean")
    expected = (F.col("bad") + F.col("good")) * (n[1] / max(n[0] + n[1], 1))
    chi2 = (F.col("bad") - expected) ** 2 / (expected * (n[0] / max(n[0] + n[1], 1)))
    terms = sample.select("toxic", "text").distinct().mapInArrow(_count_terms, "term long, toxic long, clean long").groupBy("term").agg(bad.alias("bad"), good.alias("good"))
    strong = terms.where((F.col("bad") > expected) & (chi2 >= least_chi2)) if min(n.values()) else terms.limit(0)
    found = Terms(strong.select("term").toArrow()["term"].to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast(found)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(len(shared.value.hashes) + 1, np.int64), 0
        for batch in batches:
            n += len(batch)
            for _, _, words in blocks(batch.column(0), LETTERS, lower=True):
                sums += np.bincount(shared.value.find(words)[1], minlength=len(sums))
        sums[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["term", "n"])

    frequency = np.zeros(len(found.hashes) + 1)
    for term, times in texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequency[term] = times
    idf = np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 1

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in blocks(batch.column(1), LETTERS, lower=True):
                which, weights = [[] for _ in range(row, to)], [[] for _ in range(row, to)]
                for text, own, values in vectors(shared.value.find(words), idf):
                    which[text], weights[text] = own.tolist(), values.round(12).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(which, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.float64())), batch.column(0)[row:to], batch.column(2)[row:to]], ["terms", "weights", "toxic", "id"])

    found_examples = sample.mapInArrow(examples, "terms array<long>, weights array<double>, toxic int, id long")
    groups = found_examples.groupBy("terms", "weights").agg(F.min("id"), F.sum("toxic"), F.count("*")).collect()
    stands_for = {x: total[x] / max(n[x], 1) for x in n}
    entries, without = [], (usual, 1.0)
    for which, weights, example, toxic, every in groups:
        votes = toxic * stands_for[1], toxic * stands_for[1] + (every - toxic) * stands_for[0]
        if which:
            entries.append(Entry(np.array(which), np.array(weights), example, *votes))
        else:
            without = votes[0] + usual, votes[1] + 1
    model = ToxicityModel(found, idf, BlockMaxIndex(entries, len(found.hashes)), usual, without[0] / without[1], k)
    model.fit_cut(entries)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and
    ``evidence``, the ids of the nearest labelled examples.

    Texts without any chosen term, NULL and empty ones included, get the share of toxic rows among such
    examples. Repeated rows are returned each, NULL ids stay, other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, words in blocks(batch.column(1), LETTERS, lower=True):
                scores, evidence = shared.value.score(words)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:to], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["id", "score", "evidence"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scored = texts.mapInArrow(score, f"id {kind}, score double, evidence array<long>")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    apart = held_out("doc_id", 5, 0)
    model = train_toxicity(docs, labels.where(~apart))
    return score_toxicity(docs, model).select("doc_id", apart.alias("held_out"), "score", "predicted", "evidence")
