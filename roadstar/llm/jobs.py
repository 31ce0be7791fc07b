"""The operators as jobs over whole tables, each a function of (spark, input folder).

A job reads the tables it needs, runs one operator with the parameters used in
production, and returns one row per document, vector, page or piece.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.labelled import sample_texts, score_documents
from roadstar.llm.mixing import mix_words
from roadstar.llm.packing import pack_documents
from roadstar.llm.phrases import mine_phrases
from roadstar.llm.pseudonyms import pseudonyms
from roadstar.llm.quality_rules import judge, measures
from roadstar.llm.simhash import near_duplicates
from roadstar.llm.text_quality import train_quality
from roadstar.llm.token_files import read_token_files, write_token_files
from roadstar.llm.tokens import read_definition
from roadstar.llm.toxicity import train_toxicity
from roadstar.llm.url_reputation import judge_urls
from roadstar.llm.vector_links import vector_links
from roadstar.llm.word_tokens import decode_documents, encode_documents
from roadstar.sources.tables import new_run_dir, read_table

#: Labelled documents that a classifier learns from at most, and their largest size in bytes.
TRAINING_ROWS, TRAINING_BYTES = 8000, 1 << 16
#: Score from which a document is predicted to have label 1.
PREDICTED_FROM = 0.3
#: Ids that close a document in token files and in packed sequences.
FILE_END, SEQUENCE_END = 2, 1
SEQUENCE_TOKENS = 2048
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
#: Session setting that holds the secret key of pseudonyms; a public default serves trials only.
KEY_SETTING, TRIAL_KEY = "spark.roadstar.pseudonymKey", "trial"

log = logging.getLogger(__name__)


def tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, byte-level BPE by default, in the folder that TOKENIZER_DIR names."""
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of pseudonyms from the session's settings."""
    if spark.conf.get(KEY_SETTING, None) is None:
        log.warning("%s is not set: anyone can undo pseudonyms made with the public trial key", KEY_SETTING)
    return spark.conf.get(KEY_SETTING, TRIAL_KEY).encode()


def _fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _classified(spark: SparkSession, folder: str, label: str, train, held_out: Column) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    usable = F.coalesce(~held_out, F.lit(False))
    model = train(*sample_texts(docs, read_table(spark, folder, "labels"), label, usable, TRAINING_ROWS, TRAINING_BYTES))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be toxic, learned from three of four folds of labels."""
    return _classified(spark, folder, "toxic", train_toxicity, _fold(4) == 2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be of good quality, learned from four of five folds of labels."""
    return _classified(spark, folder, "quality", train_quality, _fold(5) == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_words(read_table(spark, folder, "documents"), new_run_dir(spark, "source-mix"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links at a cosine of 0.9 or more, and the component they make."""
    return vector_links(read_table(spark, folder, "embeddings"), new_run_dir(spark, "vectors"), 0.9)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    work_dir = new_run_dir(spark, "quality")
    read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", measures(F.col("text")).alias("measures")
    ).write.parquet(f"{work_dir}/measured")
    return judge(spark.read.parquet(f"{work_dir}/measured"), work_dir).select(
        "doc_id", *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept"
    )


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced, and how many values were."""
    changed = pseudonyms(F.col("text"), pseudonym_key(spark))
    return read_table(spark, folder, "documents").select("doc_id", changed.alias("changed")).select("doc_id", "changed.*")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to packed files; return where each document's lie, and their CRC-32, as read back."""
    work_dir = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), f"{work_dir}/ids", tokenizer_definition(), FILE_END)
    read_token_files(spark, f"{work_dir}/ids").select(
        "file", "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    ).write.parquet(f"{work_dir}/index")
    index = spark.read.parquet(f"{work_dir}/index")
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    # One row per file takes part in this sum.
    before = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return index.join(bases, "file").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL parts and whether rules or its host's reputation let it pass."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES, new_run_dir(spark, "urls"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"), new_run_dir(spark, "simhash"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences, each with the CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_definition(), SEQUENCE_END, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def word_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by its words and decode it again; return digests of the ids and of the decoded text."""
    definition = tokenizer_definition("word_bpe_49k.json")
    encoded = encode_documents(read_table(spark, folder, "documents"), definition)
    decoded = decode_documents(encoded, definition)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words stand together most."""
    return mine_phrases(read_table(spark, folder, "documents"), new_run_dir(spark, "phrases"))
