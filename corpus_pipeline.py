"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: drop documents of poor
quality, keep one of each group of near-duplicates, replace personal data, mix
the sources to their weights, and pack the result into sequences.  A stage's
result is written as Parquet and read back, so a lost executor costs part of
one stage and no plan grows over several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstar.llm import jobs
from roadstar.llm.mixing import mix_documents
from roadstar.llm.packing import pack_documents
from roadstar.llm.pseudonyms import pseudonymise_documents
from roadstar.llm.quality_rules import keep_good_documents
from roadstar.llm.simhash import drop_near_duplicates
from roadstar.sources.tables import new_run_dir, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs, new_run_dir(spark, "pipeline-quality"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, new_run_dir(spark, "pipeline-simhash"), shingle_words=3, radius=2)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonymise_documents(docs, jobs.pseudonym_key(spark))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some more than once."""
    return mix_documents(docs, new_run_dir(spark, "pipeline-mix"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return pack_documents(docs, jobs.tokenizer_definition(), jobs.SEQUENCE_END, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{new_run_dir(spark, 'pipeline')}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
