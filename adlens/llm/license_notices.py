"""Search for short licence notices that may be misspelt.

A notice with at most ``e`` edits is cut into ``e + 1`` pieces: whatever the edits, one piece stands
unchanged (the pigeonhole principle). Exact search for the pieces gives the few places where the
``regex`` library's bounded-error matching then counts the edits and finds the span. A phrase that may
have no edits is its own single piece. The search runs over each text's words joined by single spaces,
so punctuation and line breaks inside a notice do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.words import ALPHANUMERIC, Words, blocks

#: Phrases that must stand word for word, and the licence each names.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Notices that may be misspelt: the licence, and the edits allowed.
NOTICES = {
    "gnu general public license": ("gpl", 3),
    "gnu lesser general public license": ("lgpl", 3),
    "under the apache license": ("apache", 2),
    "under the mit license": ("mit", 2),
    "mozilla public license": ("mpl", 2),
    "creative commons attribution": ("cc-by", 2),
    "redistribution and use in source and binary forms": ("bsd", 4),
    "this is free and unencumbered software released into the public domain": ("unlicense", 5),
}


def pieces(notice: str, edits: int) -> list[tuple[int, bytes]]:
    """``edits + 1`` consecutive pieces of a notice with their places."""
    cuts = np.linspace(0, len(notice), edits + 2).astype(int).tolist()
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False)]


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


class NoticeSearch:
    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, tuple[str, int]]):
        self.phrases = list(phrases.items())
        self.notices = [
            (notice, label, edits, pieces(notice, edits), regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(notice, special_only=True)}){{e<={edits}}}(?![^ ])"))
            for notice, (label, edits) in notices.items()
        ]

    def search(self, words: Words) -> Iterator[tuple[int, int, int, str, int, int]]:
        """``(text, first word, last word, label, edits, length of the notice)`` of every match;
        ``edits`` is -1 for a phrase that stands word for word."""
        if not len(words):
            return
        lengths = words.ends - words.starts
        starts = np.cumsum(lengths + 1) - lengths - 1
        joined = np.full(int(lengths.sum()) + len(words), 0x20, np.uint8)
        inside = np.ones(len(joined), bool)
        inside[starts + lengths] = False
        letters = np.zeros(len(words.data) + 1, np.int8)
        letters[words.starts] += 1
        letters[words.ends] -= 1  # a word may begin where the one before it, in another text, ended
        joined[inside] = words.data[np.cumsum(letters[:-1]).astype(bool)]
        text = joined.tobytes()
        word_at = lambda place: int(np.searchsorted(starts, place, "right")) - 1
        text_at = lambda word: int(np.searchsorted(words.first, word, "right")) - 1
        for phrase, label in self.phrases:
            for at in _places(text, phrase.encode()):
                word, last = word_at(at), word_at(at + len(phrase) - 1)
                if starts[word] == at and text[at + len(phrase)] == 0x20 and text_at(word) == text_at(last):
                    yield text_at(word), word, last, label, -1, len(phrase)
        for notice, label, edits, parts, pattern in self.notices:
            spans = []
            for offset, piece in parts:
                for at in _places(text, piece):
                    word = word_at(at)
                    own = text_at(word)
                    # Characters take up to four bytes, so an edit may move the ends by as many.
                    low = max(at - offset - 4 * edits, int(starts[words.first[own]]))
                    last = words.first[own + 1] - 1
                    high = min(at - offset + len(notice) + 4 * edits, int(starts[last] + lengths[last]))
                    # From a word's start to a word's end.
                    low, end = int(starts[word_at(low)]), word_at(high - 1)
                    spans.append((low, int(starts[end] + lengths[end])))
            covered = -1
            for low, high in sorted(set(spans)):
                for match in pattern.finditer(text[low:high].decode("utf-8", "replace")):
                    begin = low + len(match.string[: match.start()].encode())
                    if begin > covered:
                        covered = begin + len(match[0].encode()) - 1
                        word = word_at(begin)
                        yield text_at(word), word, word_at(covered), label, sum(match.fuzzy_counts), len(notice)


MATCHES = "array<struct<label: string, start: long, end: long, edits: int>>"
_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))


def find_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, tuple[str, int]] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, and of the exact ``phrases`` their number of
    places ``n_base``, ``first_word`` and ``last_word`` (smallest and largest start; else NULL) and
    ``base_labels``; ``labels`` also has those of misspelt ``notices``; ``score`` is 1 for an exact
    phrase, else the best notice's share of unedited characters, else 0; ``matches`` lists every match
    with its span in characters of the text and its edits.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. NULL and
    empty texts have no words and no labels. Repeated rows are returned each, NULL ids stay, other
    columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeSearch(phrases, notices)
        for batch in batches:
            for row, to, words in blocks(batch.column(1), ALPHANUMERIC, lower=True):
                found: list[list] = [[] for _ in range(row, to)]
                for own, *match in finder.search(words):
                    found[own].append(match)
                columns: list[list] = [[] for _ in range(7)]
                for own, matches in enumerate(found):
                    first, offset = int(words.first[own]), int(words.offsets[own])
                    base = [m for m in matches if m[3] < 0]
                    begins = [m[0] - first for m in base]
                    length = lambda place: len(words.data[offset:place].tobytes().decode("utf-8", "replace"))
                    spans = [{"label": m[2], "start": length(int(words.starts[m[0]])), "end": length(int(words.ends[m[1]])), "edits": max(m[3], 0)} for m in matches]
                    score = 1.0 if base else max([1 - m[3] / m[4] for m in matches], default=0.0)
                    values = len(base), min(begins, default=None), max(begins, default=None), ",".join(sorted({m[2] for m in base})), ",".join(sorted({m[2] for m in matches})), score, spans
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), _MATCHES]
                arrays = [batch.column(0).slice(row, to - row), pa.array(words.counts.astype(np.int64)), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, matches {MATCHES}"
    return texts.mapInArrow(search, schema).withColumnRenamed("id", id_column)


def document_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
