"""A corpus from raw documents to training tokens.

Each stage takes the documents that the one before it kept and returns those that go on, with the same
columns; the last writes the token table and returns its index. Between stages the documents are written
as Parquet, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm.decontamination import keep_uncontaminated, prepare_benchmark
from adlens.llm.language_id import keep_identified, train_language_models
from adlens.llm.mixing import take_mix
from adlens.llm.near_duplicates import keep_one_of_each_group
from adlens.llm.token_files import encode_and_index
from adlens.session import work_folder, write_and_reload


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents written in one of the languages that the corpus names."""
    return keep_identified(docs, train_language_models(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return keep_uncontaminated(docs, prepare_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target asks for."""
    return take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into a token table and return its index."""
    return encode_and_index(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = work_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
