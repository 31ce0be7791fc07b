"""Ids and decoded texts of whole documents against the library itself."""

import hashlib
import os
import random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from comparing import data_dir
from roadstar.llm import jobs, word_tokens
from roadstar.llm.tokens import read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
DEFINITION = read_definition(PATH)


def expected(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return ids, LIBRARY.decode(ids, skip_special_tokens=False)


def test_documents_equal_the_library(spark):
    rng = random.Random(5)
    letters = list("abZÉé’'sΣς9½_.,!-~") + ["́", "ͅ", "\xa0", "\x85", " ", "\x1f", "‍", "漢", "😀", "ﬁ", "İ", " ", " ", "\n", "\t\r", "\x0b", "<|endoftext|>", "'ll", "가", "ᆨ"]
    texts = [None, "", " \n ", "it's  we'll x<|startoftext|>y", "word " * 40_000, "x" * 20_000, "The end.\n\nThe END"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(400)]
    rows = [(i or None, t, "x") for i, t in enumerate(texts)] + [(3, "again", "y"), (3, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = word_tokens.encode_documents(docs, DEFINITION)
    got = [(r.doc_id, r.ids, r.text) for r in word_tokens.decode_documents(encoded, DEFINITION).collect()]
    assert sorted(got, key=repr) == sorted(((i, *expected(t)) for i, t, _ in rows), key=repr)


def test_tables_without_words(spark):
    for rows in ([], [(1, None), (2, " ")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        encoded = word_tokens.encode_documents(docs, DEFINITION)
        assert sorted(tuple(r) for r in word_tokens.decode_documents(encoded, DEFINITION).collect()) == [(i, [], "") for i, _ in rows]


def test_digests_of_all_documents(spark):
    folder = f"{data_dir()}/odd"
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = []
    for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist():
        ids, text = expected(r["text"])
        rows.append((r["doc_id"], len(ids), sha(" ".join(map(str, ids))), sha(text)))
    assert sorted(map(tuple, jobs.word_token_round_trip(spark, folder).collect()), key=repr) == sorted(rows, key=repr)
