"""Language identification with interpolated Kneser-Ney character models.

Each language has a model over the characters of single words, up to five characters long, with a
border before and after each word. Its probabilities and back-off weights lie in sorted arrays of
n-gram hashes. A text gets the language whose model codes it in the fewest nats per character. How many
that usually takes is measured on documents kept apart from the counts; a text that needs far more is
rejected. Words are scored once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.sampling import bounded_sample
from adlens.llm.words import LETTERS, Words, WordSlots, blocks, mix

ORDER = 5
UNKNOWN = "und"
_PLACES = np.random.default_rng(ORDER).integers(1, 1 << 63, ORDER + 1, dtype=np.uint64) | np.uint64(1)
BORDER = ord(" ")


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``ORDER`` code points for each character of the words and for the border after each
    word: the character last, before it what precedes it back to the border before the word, else 0.
    Second, where each word's rows begin."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32)
    borders = np.flatnonzero(codes == BORDER)
    back = np.arange(len(codes)) - borders[np.maximum(np.searchsorted(borders, np.arange(len(codes))) - 1, 0)]
    grams = np.zeros((len(codes), ORDER), np.uint32)
    for j in range(ORDER):
        rows = np.flatnonzero(back >= j)
        grams[rows, ORDER - 1 - j] = codes[np.maximum(rows - j, 0)]
    return grams[1:], borders[:-1]


def gram_hashes(grams: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashes of the last 1, 2, ... code points of each row, and of the same without the very last."""
    sums = np.cumsum(grams[:, ::-1].astype(np.uint64) * _PLACES[:ORDER], axis=1, dtype=np.uint64)
    level = lambda k: np.uint64(k) * _PLACES[ORDER]
    return [mix(sums[:, k] + level(k)) for k in range(ORDER)], [mix(sums[:, k] - sums[:, 0] + level(k)) for k in range(ORDER)]


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


@dataclass
class CharacterModel:
    """Logarithms of interpolated Kneser-Ney probabilities, by n-gram length, in sorted hash arrays."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    floor: float = 0.0

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """``grams`` are distinct rows of ``word_grams``. N-grams that begin at a border, and those of
        full length, keep their counts; shorter ones count the distinct characters before them."""
        lengths = (grams != 0).sum(axis=1)
        tables: list[tuple[np.ndarray, np.ndarray]] = []
        rows, amounts = grams[:0], counts[:0]
        for k in range(ORDER, 0, -1):
            own = lengths == k
            rows = np.concatenate([rows, grams[own]])
            amounts = np.concatenate([amounts, counts[own]])
            _, first, group = np.unique(gram_hashes(rows)[0][k - 1], return_index=True, return_inverse=True)
            rows, amounts = rows[first], np.bincount(group, amounts)
            tables.append((rows, amounts))
            rows, amounts = rows.copy(), np.ones(len(rows))
            rows[:, ORDER - k] = 0
        model = cls(floor=-float(np.log(len(tables[-1][0]) + 1)))
        shorter = np.full(len(tables[-1][0]), np.exp(model.floor))
        for k, (rows, amounts) in enumerate(reversed(tables)):
            keys, contexts = (h[k] for h in gram_hashes(rows))
            once, twice = (amounts == 1).sum(), (amounts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, group = np.unique(contexts, return_inverse=True)
            total = np.bincount(group, amounts)
            back = np.bincount(group, np.minimum(amounts, discount)) / total
            if k:
                shorter = np.exp(model.score_rows(rows, k))
            chance = np.maximum(amounts - discount, 0) / total[group] + back[group] * shorter
            order = np.argsort(keys)
            model.levels.append((keys[order], np.log(chance[order]), context, np.log(back)))
        return model

    def score_rows(self, grams: np.ndarray, most: int = ORDER) -> np.ndarray:
        """Log probability of each row's last character after at most ``most - 1`` others."""
        keys, contexts = gram_hashes(grams)
        lengths = (grams != 0).sum(axis=1)
        result, left = np.zeros(len(grams)), np.ones(len(grams), bool)
        for k in range(min(most, len(self.levels)), 0, -1):
            level_keys, chances, level_contexts, backs = self.levels[k - 1]
            rows = np.flatnonzero(left & (lengths >= k))
            found, chance = _lookup(level_keys, chances, keys[k - 1][rows])
            result[rows[found]] += chance[found]
            left[rows[found]] = False
            rows = rows[~found]
            known, back = _lookup(level_contexts, backs, contexts[k - 1][rows])
            result[rows[known]] += back[known]
        result[left] += self.floor
        return result


@dataclass
class LanguageModels:
    """Models by language; ``usual`` and ``spread``: nats per character of a language's own documents."""

    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    spread: np.ndarray


class Scorer:
    """Sums each text's log probabilities under all models."""

    def __init__(self, models: list[CharacterModel]):
        self.models = models
        self.slots = WordSlots(max(50_000, 2_000_000 // max(len(models), 1)))
        self._reset()

    def _reset(self) -> None:
        self.known = np.zeros((0, len(self.models) + 1), np.float32)

    def sums(self, words: Words) -> np.ndarray:
        """A row for each text: one column for each model, then the number of characters."""
        result = np.zeros((len(words.first) - 1, len(self.models) + 1))
        if not len(words):
            return result
        slot, new = self.slots.find(words, self._reset)
        if len(new):
            # Non-ASCII spaces are the only ones left in words.
            grams, begins = word_grams([w.replace(" ", "_") for w in words.strings(new)])
            _, first, inverse = np.unique(gram_hashes(grams)[0][-1], return_index=True, return_inverse=True)
            scores = [np.add.reduceat(m.score_rows(grams[first])[inverse], begins) for m in self.models]
            self.known = np.concatenate([self.known, np.column_stack([*scores, np.diff(begins, append=len(grams))]).astype(np.float32)])
        full = np.flatnonzero(words.counts)
        result[full] = np.add.reduceat(self.known[slot], words.first[full], axis=0, dtype=np.float64)
        return result


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0)
        for language in languages.unique().to_pylist():
            texts = batch.column(1).filter(pa.compute.equal(languages, language))
            for _, _, words in blocks(texts, LETTERS, lower=True):
                if len(words):
                    _, first, times = np.unique(words.hashes(), return_index=True, return_counts=True)
                    grams, begins = word_grams(words.strings(first))
                    times = np.repeat(times, np.diff(begins, append=len(grams)))
                    _, first, group = np.unique(gram_hashes(grams)[0][-1], return_index=True, return_inverse=True)
                    rows = pa.FixedSizeListArray.from_arrays(pa.array(grams[first].astype(np.int32).ravel()), ORDER).cast(pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(first)), rows, pa.array(np.bincount(group, times).astype(np.int64))], ["language", "gram", "n"])


def train_language_models(docs: DataFrame, bound: int = 1500, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModels:
    """Models of all languages that ``docs`` names, from about ``bound`` whole documents of each.

    One sampled document in five is kept apart to measure the usual nats per character. Rows without a
    language or text are not used.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text")).where("language is not null and text is not null")
    sample, _ = bounded_sample(rows, "language", "id", bound)
    apart = F.pmod(F.xxhash64(F.lit("apart"), "id"), F.lit(5)) == 0
    counted = sample.where(~F.coalesce(apart, F.lit(False))).select("language", "text").mapInArrow(_count_grams, "language string, gram array<int>, n long")
    # Bounded by the sample: the distinct five-character pieces of some thousand documents.
    table = counted.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = table["language"].to_numpy(zero_copy_only=False)
    grams = table["gram"].combine_chunks().flatten().to_numpy().astype(np.uint32).reshape(-1, ORDER)
    counts = table["n"].to_numpy().astype(float)
    languages = sorted(set(names.tolist()))
    models = [CharacterModel.fit(grams[names == x], counts[names == x]) for x in languages]
    trained = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(trained.value)
        for batch in batches:
            for row, to, words in blocks(batch.column(1), LETTERS, lower=True):
                sums = scorer.sums(words)
                own = np.array([languages.index(x) if x in languages else -1 for x in batch.column(0)[row:to].to_pylist()])
                good = np.flatnonzero((own >= 0) & (sums[:, -1] >= 50))
                nats = -sums[good, own[good]] / sums[good, -1]
                yield pa.RecordBatch.from_arrays([pa.array([languages[i] for i in own[good]], pa.string()), pa.array(nats)], ["language", "nats"])

    usual, spread = np.full(len(languages), np.log(30.0)), np.ones(len(languages))
    measured = sample.where(apart).select("language", "text").mapInArrow(measure, "language string, nats double")
    for language, mean, deviation in measured.groupBy("language").agg(F.avg("nats"), F.stddev_pop("nats")).collect():
        usual[languages.index(language)], spread[languages.index(language)] = mean, deviation
    return LanguageModels(languages, models, usual, spread)


def _has_letter(words: Words, texts: pa.Array) -> np.ndarray:
    ascii_letters = np.concatenate([[0], np.cumsum((words.data >= ord("a")) & (words.data <= ord("z")))])[words.offsets]
    found = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~found & (words.counts > 0)).tolist():
        found[i] = any(map(str.isalpha, texts[i].as_py()))
    return found


def identify(models: LanguageModels, words: Words, texts: pa.Array, scorer: Scorer, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the number of its language (-1: none), the score and whether it is accepted."""
    sums = scorer.sums(words)
    sure = _has_letter(words, texts) if models.languages else np.zeros(len(sums), bool)
    if not models.languages:
        return np.full(len(sums), -1), np.zeros(len(sums)), sure
    characters = np.maximum(sums[:, -1], 1)
    nats = -sums[:, :-1] / characters[:, None]
    best = np.argmin(nats, axis=1)
    least = nats[np.arange(len(nats)), best]
    # Neighbouring characters tell the same thing again, so long texts count as 100 characters.
    score = 1 / np.exp(-(nats - least[:, None]) * np.minimum(characters, 100)[:, None] / 4).sum(axis=1)
    most = models.usual[best] + slack + 8 * models.spread[best] + 8 / np.sqrt(characters)
    return np.where(sure, best, -1), np.where(sure, score, 0.0), sure & (least <= most)


def identify_languages(docs: DataFrame, models: LanguageModels, slack: float = 1.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Texts that are NULL or have no letter are ``und`` with score 0 and not accepted. Other texts get the
    best language, and are accepted unless they need over ``slack`` nats per character more than usual,
    beyond chance. Repeated rows are returned each, NULL ids stay, other columns are not read.
    """
    trained = docs.sparkSession.sparkContext.broadcast(models)
    kind = docs.schema[id_column].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, names = Scorer(trained.value.models), np.array([*trained.value.languages, UNKNOWN], object)
        for batch in batches:
            for row, to, words in blocks(batch.column(1), LETTERS, lower=True):
                best, score, accepted = identify(trained.value, words, batch.column(1)[row:to], scorer, slack)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:to], pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], ["id", "lang_pred", "score", "accepted"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(predict, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_column)


def keep_identified(docs: DataFrame, models: LanguageModels, slack: float = 1.0, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the languages, with all their columns."""
    trained, at = docs.sparkSession.sparkContext.broadcast(models), docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(trained.value.models)
        for batch in batches:
            for row, to, words in blocks(batch.column(at), LETTERS, lower=True):
                yield batch[row:to].filter(pa.array(identify(trained.value, words, batch.column(at)[row:to], scorer, slack)[2]))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    apart = held_out("doc_id", 3, 1)
    models = train_language_models(docs.where(~apart))
    return identify_languages(docs, models).select("doc_id", apart.alias("held_out"), "lang_pred", "score", "accepted")
