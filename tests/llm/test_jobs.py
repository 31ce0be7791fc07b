"""Jobs over whole tables against the tokenizers library and hand-counted folds."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from comparing import data_dir
from roadstar.llm import jobs, token_files

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/odd"


@pytest.fixture(scope="module")
def rows(folder):
    return pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()


def ids_of(text, end):
    return np.array([*LIBRARY.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_token_files_count_on_from_file_to_file(spark, folder, rows, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 50_000)
    got, at = [], 0
    for r in sorted(jobs.token_file_index(spark, folder).collect(), key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
        got.append((r.doc_id, r.n_tokens, r.ids_crc32))
    expected = [(r["doc_id"], len(ids), zlib.crc32(ids.tobytes())) for r in rows for ids in [ids_of(r["text"], 2)]]
    assert sorted(got) == sorted(expected) and [g[0] for g in got] == sorted(g[0] for g in got)


def test_packed_pieces_hold_each_document(spark, folder, rows):
    tokens = {}
    for r in jobs.packed_pieces(spark, folder).collect():
        tokens.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    assert tokens.keys() == {r["doc_id"] for r in rows}
    for r in rows:
        ids = ids_of(r["text"], 1)
        for start, length, crc, whole in tokens[r["doc_id"]]:
            assert whole == len(ids) and crc == zlib.crc32(ids[start:start + length].tobytes())


def test_folds_are_held_out(spark, folder, rows):
    for job, folds, out in ((jobs.toxicity_scores, 4, 2), (jobs.quality_scores, 5, 0)):
        got = job(spark, folder).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == out)
            assert 0 <= r.score <= 1 and r.predicted == (r.score >= jobs.PREDICTED_FROM)
