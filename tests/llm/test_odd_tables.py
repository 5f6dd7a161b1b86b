"""Every corpus operator on an awkward table, and on the same table without rows.

The table has NULLs in every column, empty and very long texts, repeated rows and
further columns whose names the operators use themselves.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.llm.decontamination import find_contamination, keep_uncontaminated, prepare_benchmark
from adlens.llm.language_id import identify_languages, keep_identified, train_language_models
from adlens.llm.license_notices import find_notices
from adlens.llm.mixing import mix_sources, take_mix
from adlens.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from adlens.llm.token_counts import count_tokens
from adlens.llm.token_files import encode_and_index
from adlens.llm.toxicity import score_toxicity, train_toxicity
from adlens.llm.url_filters import judge_urls

CLASHES = ["id", "score", "size", "kept", "copies", "word", "words", "part", "rank", "tokens", "n_tokens", "component_id", "host", "path", "rule", "target", "item_id"]
TEXTS = [None, "", " \n", "the old house by the river", "the old house by the river", "x" * 300_000, "one two three four five six " * 20_000, "İß ﬀ 漢字 \U0001f600"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, text, None if i % 3 == 0 else f"s{i % 3}", None if i % 2 else "en") for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows + rows[2:5], "doc_id long, text string, source string, lang string")
    return table.select("*", *[F.lit("clash").alias(name) for name in CLASHES])


def per_row(docs):
    """Operators that return one row for each row."""
    labels = docs.sparkSession.createDataFrame([(3, 1), (6, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    return {
        "languages": identify_languages(docs, train_language_models(docs)),
        "notices": find_notices(docs),
        "mix": mix_sources(docs),
        "tokens": count_tokens(docs),
        "toxicity": score_toxicity(docs, train_toxicity(docs, labels)),
        "urls": judge_urls(docs.withColumnRenamed("doc_id", "page_id").withColumnRenamed("text", "url")),
    }


def keeping(docs):
    """Operators that return some of the rows as they are."""
    items = docs.sparkSession.createDataFrame([(None, None, "a"), (1, "", None), (2, "The old house by the river.", None), (3, "one two three four five six one two", None)], "item_id long, text string, answer string")
    return {
        "languages": keep_identified(docs, train_language_models(docs)),
        "near-duplicates": keep_one_of_each_group(docs),
        "decontamination": keep_uncontaminated(docs, prepare_benchmark(docs, items)),
        "mix": take_mix(docs),
    }


def test_awkward_rows(docs):
    n = docs.count()
    assert {name: found.count() for name, found in per_row(docs).items()} == dict.fromkeys(per_row(docs.limit(0)), n)
    kept = keeping(docs)
    assert all(found.columns == docs.columns for found in kept.values())
    ids = {name: {r.doc_id for r in found.select("doc_id").collect()} for name, found in kept.items()}
    assert {3, 4} & ids["near-duplicates"] == {3} and {1, 2, 5, 6, 7} <= ids["near-duplicates"]
    # The third item's words make up nearly the whole table; it is found all the same.
    assert ids["decontamination"] == {None, 1, 2, 5, 7}
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs.where("doc_id is not null")).collect()}
    assert groups[1] == (0, 1) and groups[4] == (2, 3) and groups[6] == (6, 6)
    index = encode_and_index(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    assert [r.doc_id for r in index] == [1, 2, 3, 4, 5, 6, 7] and index[0].n_tokens == 1


def test_tables_without_rows(docs):
    none = docs.limit(0)
    for found in [*per_row(none).values(), *keeping(none).values(), near_duplicate_groups(none), encode_and_index(none)]:
        assert found.isEmpty()
    assert find_contamination(docs, prepare_benchmark(docs, none.select(F.lit(1).alias("item_id"), "text"))).isEmpty()
