from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from adlens.llm.decontamination import find_contamination, keep_uncontaminated, prepare_benchmark
from adlens.llm.language_id import CharacterModel, held_out, identify_languages, keep_identified, train_language_models, word_grams
from adlens.llm.license_notices import find_notices
from adlens.llm.sampling import bounded_sample
from adlens.llm.toxicity import BlockMaxIndex, Entry, score_toxicity, train_toxicity
from adlens.llm.url_filters import judge_urls


def test_character_model_is_a_distribution():
    rng = np.random.default_rng(1)
    grams, _ = word_grams(["".join(rng.choice(list("abcd"), rng.integers(1, 6))) for _ in range(200)])
    rows, counts = np.unique(grams, axis=0, return_counts=True)
    model = CharacterModel.fit(rows, counts.astype(float))
    for context in ([0, 0, 0, 32], [32, 97, 98, 99], [100, 100, 100, 100]):
        every = np.array([[*context, c] for c in (32, 97, 98, 99, 100, 9999)], np.uint32)
        assert np.isclose(np.exp(model.score_rows(every)).sum(), 1)


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    apart = held_out("doc_id", 3, 1)
    models = train_language_models(docs.where(~apart))
    found = identify_languages(docs, models).join(docs.where(apart & F.col("lang").isNotNull()).select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 - 3 …"), (None, "the")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(odd, models).where("doc_id is not null").collect()] == ["und", "und"]
    assert keep_identified(odd, models).count() == 1


def test_small_samples_of_many_rows_are_not_empty(spark):
    rows = spark.range(20_000_010).select("id", F.when(F.col("id") < 10, "few").otherwise("many").alias("label"))
    sample, counts = bounded_sample(rows, "label", "id", 15)
    found = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    assert counts == {"few": 10, "many": 20_000_000} and found["few"] == 10 and 5 <= found.get("many", 0) <= 30


def test_block_max_index_is_exact():
    rng = np.random.default_rng(3)
    entries, dense = [], np.zeros((500, 40))
    for i in range(500):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms)) + 0.1
        dense[i, terms] = weights = weights / np.linalg.norm(weights)
        entries.append(Entry(terms, weights, i, 0, 1))
    index = BlockMaxIndex(entries, 40)
    for entry in entries[:100]:
        best = np.sort(dense @ dense[entry.example])[::-1][:10]
        assert np.allclose(index.nearest(entry.terms, entry.weights, 10)[1], best[best > 0])


def test_toxicity_on_held_out_documents(spark):
    # Texts made up for the test; "grubble" and "snark" stand for insults.
    choose = random.Random(5)
    rows = [(i, " ".join([choose.choice(["red", "blue", "tree", "house", "river"]) for _ in range(30)] + ["grubble snark"] * (i % 5 == 0))) for i in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(500, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert got == {i: int(i % 5 == 0 and i < 900) for i, _ in rows}
    nothing = train_toxicity(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, nothing).collect()} == {0.0}


def test_every_telling_word_counts_for_toxicity(spark):
    # Texts made up for the test; each of 400 made-up insults marks two labelled texts and one other.
    choose = random.Random(6)
    insults = ["".join(choose.choice("bcdfgklmnprstvz") for _ in range(9)) for _ in range(400)]
    usual = lambda: [choose.choice(["red", "blue", "tree", "house", "river"]) for _ in range(10)]
    marked = [" ".join([*usual(), word]) for word in insults * 3]
    docs = spark.createDataFrame(list(enumerate(marked + [" ".join(usual()) for _ in range(9000)])), "doc_id long, text string")
    labels = docs.where(~F.col("doc_id").between(800, 1199)).select("doc_id", (F.col("doc_id") < 800).cast("int").alias("toxic"))
    found = score_toxicity(docs, train_toxicity(docs, labels)).where(F.col("doc_id").between(800, 1199))
    assert found.agg(F.sum("predicted")).first()[0] == 400


def test_benchmark_items_and_paraphrases_are_found(spark):
    # Texts made up for the test.
    choose = random.Random(7)
    vocabulary = ["".join(choose.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    some = lambda n: [choose.choice(vocabulary) for _ in range(n)]
    items = [some(30) for _ in range(20)]
    changed = [[choose.choice(vocabulary) if i % 7 == 3 else w for i, w in enumerate(item)] for item in items]
    texts = [some(50) + item + some(70) for item in items + changed] + [some(200) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(texts)] + [(900, None)], "doc_id long, text string")
    benchmark = prepare_benchmark(docs, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string"))
    assert {(r.doc_id, int(r.item_id)) for r in find_contamination(docs, benchmark).collect()} == {(i, i % 20) for i in range(40)}
    assert keep_uncontaminated(docs, benchmark).count() == 61


def test_items_in_often_copied_texts_are_found(spark):
    # Texts made up for the test; a third of them are copies of one that holds the item.
    choose = random.Random(8)
    some = lambda n: [choose.choice("abcdefgh") + str(choose.randrange(400)) for _ in range(n)]
    item = some(20)
    leak = " ".join(some(14) + item + some(14))
    docs = spark.createDataFrame([(i, leak if i % 3 == 0 else " ".join(some(48))) for i in range(300)], "doc_id long, text string")
    benchmark = prepare_benchmark(docs, spark.createDataFrame([(1, " ".join(item)), (2, " ".join(some(20)))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()} == {(i, "1") for i in range(0, 300, 3)}
    assert keep_uncontaminated(docs, benchmark).count() == 200


def test_notices_with_and_without_edits(spark):
    rows = [(1, "Relesed undr the MIT Lisense."), (2, "A GNU  General\nPublic-License, CC BY 4.0"), (3, "permit license"), (4, None)]
    got = {r.doc_id: r for r in find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].base_labels, got[1].labels, got[1].n_base) == ("", "mit", 0)
    assert rows[0][1][got[1].matches[0].start : got[1].matches[0].end] == "undr the MIT Lisense"
    assert (got[2].base_labels, got[2].n_base, got[2].first_word, got[2].last_word) == ("cc-by,gpl", 2, 1, 5)
    assert got[3].labels == got[4].labels == "" and got[4].n_words == 0


def test_url_rules(spark):
    rows = [(1, "HTTP://A.Example.NET/en/x?y", "example.net/en/"), (2, None, None), (3, "a/b", None), (4, "x://net", None), (5, "x://net/?", "net/"), (6, "x://foonet/", None), (7, "x://u.org/fr/#z", "org/fr/")]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert {i: got[i].rule for i in got} == {i: rule for i, _, rule in rows}
    assert (got[1].host, got[1].path, got[1].verdict, got[5].verdict, got[3].host) == ("a.example.net", "/en/x", "allow", "block", "")


def test_mined_filters_decide_and_deep_paths_are_mined_quickly(spark):
    # Addresses made up for the test. All pages of "shop" that a rule decides are blocked; its others follow.
    deep = "/".join(f"part{i}" for i in range(20))
    urls = [f"http://shop{i}.net/{deep}/{i}" for i in range(300)] + [f"http://a{i}.example.net/en/{i}" for i in range(300)]
    urls += [f"http://b{i}.com/x/part7/{i}" for i in range(5)] + [f"http://c{i}.com/en/{i}" for i in range(5)] + ["http://d.com/other"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.verdict, r.rule, r["filter"]) for r in judge_urls(pages, default="none").collect()}
    assert all(got[i] == ("block", None, got[600][2]) and "part7|" in got[i][2] for i in range(600, 605))
    assert all(got[i] == ("allow", None, "host:example|path:en") for i in range(605, 610)) and got[610] == ("none", None, None)


def test_paraphrases_made_of_common_words_are_found_and_ids_may_be_null(spark):
    # Texts made up for the test; the twelve words of the item stand in most parts of every text.
    choose = random.Random(9)
    common = [f"w{c}" for c in "abcdefghijkl"]
    item = [choose.choice(common) for _ in range(40)]
    changed = [w if i % 5 else "other" for i, w in enumerate(item)]
    rare = lambda n: [choose.choice("xyz") + str(choose.randrange(10_000)) for _ in range(n)]
    texts = [" ".join(w for pair in zip(rare(60), choose.choices(common, k=60), strict=True) for w in pair) for _ in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, " ".join(rare(40) + changed + rare(40))])], "doc_id long, text string")
    benchmark = prepare_benchmark(docs, spark.createDataFrame([(None, " ".join(item)), (2, " ".join(rare(30)))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in find_contamination(docs, benchmark).collect()] == [(80, None)]
