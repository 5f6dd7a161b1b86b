"""Find benchmark passages in documents, paraphrased ones included, by latent semantic retrieval.

1. Benchmark items are cut into passages. Their TF-IDF vectors (document frequencies are those of all
   documents) go through a distributed randomised singular value decomposition. Its leading directions
   span what tells benchmark passages apart; nothing else of a document could raise a cosine.
2. Every document is read in overlapping windows. A window's latent vector is compared with those of all
   benchmark passages by cosine; pairs above a low threshold are candidates. So are places where a run of
   an item's words stands unchanged, however common these words are.
3. A candidate is confirmed by the longest common subsequence of the item's words and the words around
   the window: nearly all of the item, or a good part of it together with its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import words as text_words
from adlens.llm.words import ALPHANUMERIC, Words

#: Documents are read in steps of so many words; a window has ``STEPS`` steps.
STEP, STEPS = 16, 3
WINDOW = STEP * STEPS
#: Latent directions kept, and further ones that make the random start safer.
DIRECTIONS, SPARE = 64, 16
#: Terms in more than this share of all steps weigh nothing in latent vectors, or only ``LITTLE`` if they are
#: those of an item that has hardly any others.
COMMON, LITTLE = 0.1, 0.1
#: Words in a run that is looked up as it stands; a shorter item is one run.
RUN = 6
SMALL_BLOCK = 1 << 19
#: Pairs of windows and passages that are compared at once.
PAIRS = 1 << 24


def blocks(column: pa.Array, block_bytes: int = text_words.BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Blocks of texts in lower case, letters beyond ASCII included."""
    return text_words.blocks(pc.utf8_lower(column), ALPHANUMERIC, block_bytes=block_bytes)


@dataclass
class Item:
    item_id: object
    terms: np.ndarray
    answer: np.ndarray


def lcs_length(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``item``."""
    places: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    full = open_ = (1 << len(item)) - 1
    for term in words.tolist():
        if here := places.get(term, 0) & open_:
            open_ = (open_ + here | open_ - here) & full
    return len(item) - open_.bit_count()


def run_hashes(terms: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` terms from each place on."""
    n = max(len(terms) - length + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + terms[i : i + n].astype(np.uint64) + np.uint64(1)
    return hashes


@dataclass
class Runs:
    """Runs of one length, ordered by hash: the item of each and where in it the run begins."""

    length: int
    hashes: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, items: list[Item], numbers: list[int], length: int) -> Runs:
        own = [run_hashes(items[i].terms, length) for i in numbers]
        hashes, item = np.concatenate(own), np.repeat(numbers, [len(h) for h in own])
        order = np.argsort(hashes, kind="stable")
        return cls(length, hashes[order], item[order], np.concatenate([np.arange(len(h)) for h in own])[order])

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``item, start, place`` for each run found in ``terms``: where the item would begin, and the run does."""
        known = np.concatenate([[0], np.cumsum(terms >= 0)])
        at = np.flatnonzero(known[self.length :] - known[: -self.length] == self.length)
        hashes = run_hashes(terms, self.length)[at]
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        times = high - low
        run = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        return self.item[run], np.repeat(at, times) - self.offset[run], np.repeat(at, times)


class Benchmark:
    """A bounded set of benchmark items and their latent passages."""

    def __init__(self, ids: list, texts: pa.Array, answers: pa.Array | None, answer_words: int):
        hashed, replies = ([], [])
        for column, lists in ((texts, hashed), (answers, replies)):
            for _, _, words in blocks(column) if column is not None else ():
                lists += np.split(words.hashes(), words.first[1:-1])
        replies = replies or [h[-answer_words:] for h in hashed]
        self.terms = np.unique(np.concatenate([*hashed, *replies, np.zeros(0, np.uint64)]))
        number = lambda hashes: np.searchsorted(self.terms, hashes)
        self.items = [Item(i, number(h), number(r)) for i, h, r in zip(ids, hashed, replies, strict=True) if len(h)]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.terms & np.uint64((1 << 20) - 1)] = True
        #: The item of each passage and where in it the passage begins.
        self.passages = [(i, a) for i, item in enumerate(self.items) for a in range(0, max(len(item.terms) - STEP, 1), WINDOW)]
        lengths = np.array([min(len(item.terms), RUN) for item in self.items])
        self.runs = [Runs.of(self.items, np.flatnonzero(lengths == n).tolist(), n) for n in np.unique(lengths).tolist()]
        self.weights = np.zeros(len(self.terms))
        self.basis = self.latent = np.zeros((len(self.terms), 1), np.float32)

    def find(self, words: Words) -> np.ndarray:
        """The number of each word's term, -1 for words of no item."""
        hashes = words.hashes()
        result = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.seen[hashes & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(self.terms, hashes[likely]), len(self.terms) - 1)
        real = self.terms[at] == hashes[likely]
        result[likely[real]] = at[real]
        return result

    def passage_terms(self, passage: int) -> np.ndarray:
        item, a = self.passages[passage]
        return self.items[item].terms[a : a + WINDOW]


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The step of each word, numbered through the block, and the first step of each text (with the end)."""
    first = np.concatenate([[0], np.cumsum(-(-words.counts // STEP))])
    text = words.text_of_word()
    return first[text] + (np.arange(len(words)) - words.first[text]) // STEP, first


def _inverse_frequencies(docs: DataFrame, shared) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        sums = np.zeros(len(model.terms) + 1, np.int64)
        for batch in batches:
            for _, _, words in blocks(batch.column(0)):
                terms, (step, first) = model.find(words), _steps(words)
                known = np.flatnonzero(terms >= 0)
                # A term that comes again within a step counts again; that hardly moves a logarithm.
                sums[:-1] += np.bincount(terms[known], minlength=len(model.terms))
                sums[-1] += first[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["term", "n"])

    counts = np.zeros(len(shared.value.terms) + 1)
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    steps = max(counts[-1], 1)
    weights = np.where(counts[:-1] > COMMON * steps, 0, np.log((steps + 1) / (counts[:-1] + 1)))
    for item in shared.value.items:
        if (weights[item.terms] > LITTLE).mean() < 0.5:
            weights[item.terms] = np.maximum(weights[item.terms], LITTLE)
    return weights


def _latent_basis(spark: SparkSession, model: Benchmark, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix: random vectors are multiplied by
    the matrix and its transpose in Spark, passage by passage, and made orthogonal in between."""
    shared = spark.sparkContext.broadcast(model)
    passages = spark.range(len(model.passages))

    def multiply(matrix: np.ndarray) -> np.ndarray:
        factor = spark.sparkContext.broadcast(matrix)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, sums = shared.value, {}
            for batch in batches:
                for passage in batch.column(0).to_pylist():
                    terms, times = np.unique(own.passage_terms(passage), return_counts=True)
                    weights = times * own.weights[terms]
                    weights = weights / (np.sqrt((weights**2).sum()) or 1)
                    product = weights @ factor.value[terms]
                    for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                        sums[term] = sums.get(term, 0) + weight * product
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([s.tolist() for s in sums.values()])], ["term", "row"])

        parts = passages.mapInArrow(partial, "term long, row array<double>").select("term", F.posexplode("row"))
        summed = parts.groupBy("term", "pos").agg(F.sum("col").alias("value")).toArrow()
        result = np.zeros_like(matrix)
        result[summed["term"].to_numpy(), summed["pos"].to_numpy()] = summed["value"].to_numpy()
        return result

    width = min(DIRECTIONS + SPARE, len(model.terms))
    start = np.random.default_rng(64).standard_normal((len(model.terms), width))
    for _ in range(rounds):
        start = np.linalg.qr(multiply(start))[0]
    _, turn = np.linalg.eigh(start.T @ multiply(start))
    return start @ turn[:, ::-1][:, :DIRECTIONS]


def prepare_benchmark(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", answer_column: str | None = None, answer_words: int = 5, most_items: int = 20_000) -> list[Benchmark]:
    """Benchmarks of at most ``most_items`` items each, so that each can be held by every task.

    An item's answer is in ``answer_column``, or else its last ``answer_words`` words. Items without
    words are left out; repeated items and NULL ids are kept. Words in over a tenth of all steps of ``docs``
    weigh little or nothing in latent vectors.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    columns = [F.col(item_column).alias("id"), F.col(item_text).alias("text"), *([F.col(answer_column).alias("answer")] if answer_column else [])]
    parts = -(-items.count() // most_items)
    found = []
    for part in range(parts):
        own = items.select(*columns).where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow()
        answers = own["answer"].combine_chunks() if answer_column else None
        model = Benchmark(own["id"].to_pylist(), own["text"].combine_chunks(), answers, answer_words)
        if model.items:
            model.weights = _inverse_frequencies(texts, spark.sparkContext.broadcast(model))
            basis = _latent_basis(spark, model) * model.weights[:, None]
            latent = np.stack([basis[model.passage_terms(p)].sum(axis=0) for p in range(len(model.passages))])
            model.basis = basis.astype(np.float32)
            model.latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)).astype(np.float32)
            found.append(model)
    return found


def _near_passages(model: Benchmark, words: Words, terms: np.ndarray, cosine: float) -> Iterator[tuple[int, int, int, float]]:
    """``text, item, start, cosine`` of each window and passage that are similar enough; ``start`` is the
    word where the item would begin."""
    step, first = _steps(words)
    known = np.flatnonzero(terms >= 0)
    known = known[model.weights[terms[known]] > 0]
    if not len(known):
        return
    steps, begins = np.unique(step[known], return_index=True)
    sums = np.zeros((first[-1] + STEPS - 1, model.basis.shape[1]), np.float32)
    sums[steps] = np.add.reduceat(model.basis[terms[known]], begins)
    text = np.append(np.repeat(np.arange(len(first) - 1), np.diff(first)), np.full(STEPS - 1, -1))
    windows = sums[: first[-1]].copy()
    for j in range(1, STEPS):
        inside = text[j : j + first[-1]] == text[: first[-1]]
        windows[inside] += sums[j : j + first[-1]][inside]
    windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-12)
    part = max(PAIRS // len(model.latent), 1)
    for begin in range(0, len(windows), part):
        near = windows[begin : begin + part] @ model.latent.T
        for window, passage in np.argwhere(near >= cosine).tolist():
            own, (number, offset) = int(text[begin + window]), model.passages[passage]
            yield own, number, int(words.first[own]) + (begin + window - int(first[own])) * STEP - offset, float(near[window, passage])


def _same_runs(model: Benchmark, words: Words, terms: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """The same for each place where a run of an item stands, once for starts within one step,
    with 0 for the cosine."""
    for runs in model.runs:
        item, start, place = runs.find(terms)
        text = np.searchsorted(words.first, place, "right") - 1
        _, one = np.unique(np.stack([text, item, start // STEP]), axis=1, return_index=True)
        yield from zip(text[one].tolist(), item[one].tolist(), start[one].tolist(), [0.0] * len(one), strict=True)


def search(model: Benchmark, words: Words, cosine: float, most: float, some: float) -> Iterator[tuple[int, int, float, float, bool, int]]:
    """``text, item, cosine, share of the item's words in common, answer found, first word`` of each
    confirmed pair of a text and an item, at its best place. The cosine is 0 for pairs that only a run
    of unchanged words led to."""
    terms = model.find(words)
    best: dict[tuple[int, int], tuple] = {}

    def confirm(own: int, number: int, at: int, similar: float) -> None:
        item, start = model.items[number], int(words.first[own])
        low = max(start, at - STEP)
        around = terms[low : min(int(words.first[own + 1]), at + max(len(item.terms), WINDOW) + STEP)]
        share = lcs_length(item.terms, around) / len(item.terms)
        if share >= some:
            n = len(item.answer)
            answered = 0 < n <= len(around) and bool((np.lib.stride_tricks.sliding_window_view(around, n) == item.answer).all(axis=1).any())
            # Too few words to tell a paraphrase from chance must all be there.
            if share >= (most if len(item.terms) >= 8 else 1) or answered and len(item.terms) >= 8:
                best[own, number] = max(best.get((own, number), ()), (share, answered, similar, low - start))

    for candidate in _near_passages(model, words, terms, cosine):
        confirm(*candidate)
    similar_ones = set(best)
    for candidate in _same_runs(model, words, terms):
        if candidate[:2] not in similar_ones:
            confirm(*candidate)
    for (own, number), (share, answered, similar, low) in best.items():
        yield own, number, similar, share, answered, low


def find_contamination(docs: DataFrame, benchmarks: list[Benchmark], cosine: float = 0.65, most: float = 0.6, some: float = 0.45, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item it contains: the document's id, ``item_id`` (as text),
    ``cosine`` (0 if only a run of unchanged words led to the item), ``shared`` (the part of the item's words
    that stand there in order), ``answer`` (whether its answer does) and ``near_word`` (where, in words from 0).

    A pair counts if ``shared`` is at least ``most``, or at least ``some`` with the answer. NULL and
    empty texts contain nothing. Rows of ``docs`` that are repeated give repeated rows; other columns are
    not read.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["id", "item_id", "cosine", "shared", "answer", "near_word"]
    found = spark.createDataFrame([], f"id {kind}, item_id string, cosine double, shared double, answer boolean, near_word long")
    for model in benchmarks:
        shared = spark.sparkContext.broadcast(model)

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, to, words in blocks(batch.column(1), block_bytes=SMALL_BLOCK):
                    rows = list(search(shared.value, words, cosine, most, some))
                    if rows:
                        own, item, *rest = zip(*rows, strict=True)
                        ids = [shared.value.items[i].item_id for i in item]
                        names_of = pa.array([None if i is None else str(i) for i in ids], pa.string())
                        yield pa.RecordBatch.from_arrays([batch.column(0)[row:to].take(pa.array(own)), names_of, *map(pa.array, rest)], names)

        found = found.union(texts.mapInArrow(look, found.schema))
    return found.withColumnRenamed("id", id_column)


def keep_uncontaminated(docs: DataFrame, benchmarks: list[Benchmark], cosine: float = 0.65, most: float = 0.6, some: float = 0.45, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    at = docs.columns.index(text_column)
    for model in benchmarks:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, to, words in blocks(batch.column(at), block_bytes=SMALL_BLOCK):
                    clean = np.ones(to - row, bool)
                    clean[[own for own, *_ in search(shared.value, words, cosine, most, some)]] = False
                    yield batch[row:to].filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_contamination(docs, prepare_benchmark(docs, items))
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))
