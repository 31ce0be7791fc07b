"""Token ids against the library itself, and exact round trips through files and sequences."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadstar.llm import packing, token_files
from roadstar.llm.balance import balanced_parts
from roadstar.llm.tokens import encoder, read_definition
from roadstar.sources.tables import new_run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
DEFINITION = read_definition(PATH)
ROWS = [
    (3, "Plain words, and more words."), (1, ""), (2, None), (9, "it's  two\n\n spaces \t x"), (7, "long text " * 3000),
    (7, "the same id"), (None, "no id"), (4, "<|endoftext|> inside, x"), (5, "é" * 5000), (3, "Plain words, and more words."),
]


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list("ab Zé9_'.,!s\n\t\r\x1f\xa0 ́ßж中²")) | st.characters(codec="utf-8"), max_size=40))
def test_ids_equal_the_library(text):
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(DEFINITION).encode([text, "x", text])] == [library_ids(t) for t in (text, "x", text)]


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=50), st.data())
def test_bit_packing_round_trip(bits, values, data):
    ids = np.array(values, np.uint64) & np.uint64((1 << bits) - 1)
    packed = token_files.pack(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    first = data.draw(st.integers(0, len(ids)))
    assert token_files.unpack(packed, bits, first, len(ids) - first).tolist() == ids[first:].tolist()


def test_fewest_bits():
    assert [token_files.bits_for(n) for n in (1, 2, 3, 256, 257, 50257)] == [1, 1, 2, 8, 9, 16]


def test_files_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id long, text string, ids int").repartition(3)
    path = f"{new_run_dir(spark, 'tokens-test')}/ids"
    token_files.write_token_files(docs, path, DEFINITION, 2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: (r.file, r.position))
    expected = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == [(i, library_ids(t) + [2]) for i, t in expected]
    base = {}
    for r in got:
        assert r.start == base.get(r.file, 0)
        base[r.file] = r.start + len(r.ids) // 4


def test_random_access(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").coalesce(1).where("doc_id > 4")
    path = f"{new_run_dir(spark, 'tokens-test')}/ids"
    token_files.write_token_files(docs, path, DEFINITION, 2)
    for row in spark.read.format("binaryFile").load(path).where("length > 0").collect():
        file = token_files.TokenFile(bytes(row.content))
        whole = file.ids(0, file.n_ids)
        for i in range(len(file.starts)):
            assert file.document(i).tolist() == whole[file.starts[i]:file.ends[i]].tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = f"{new_run_dir(spark, 'tokens-test')}/ids"
    token_files.write_token_files(docs, path, DEFINITION, 2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(docs, DEFINITION, 1).count() == 0


@pytest.mark.parametrize(("sizes", "ways", "totals"), [([8, 7, 6, 5, 4], 2, [14, 16]), ([5], 3, [5]), ([], 2, []), ([1, 1, 1], 3, [1, 1, 1])])
def test_differencing(sizes, ways, totals):
    parts = balanced_parts(sizes, ways)
    assert sorted(i for p in parts for i in p) == list(range(len(sizes)))
    assert sorted(sum(sizes[i] for i in p) for p in parts) == totals


def test_window_count_rises_beyond_capacity():
    assert len(packing.windows([6, 6, 6], 10)) == 3


def test_sequences_hold_every_id_once(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, length string").repartition(2)
    rows = packing.pack_documents(docs, DEFINITION, 1, capacity=256).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and len(r.ids) == 4 * r.length > 0
            at += r.length
        assert at <= 256
    expected = {}
    for i, t in ROWS:
        ids = np.array([*library_ids(t), 1], "<u4")
        expected.setdefault((i, len(ids)), []).append(zlib.crc32(ids.tobytes()))
    for key, pieces in by_doc.items():
        copies = len(expected[key])
        pieces.sort(key=lambda r: r.start)
        assert zlib.crc32(b"".join(r.ids for r in pieces[::copies])) == expected[key][0]
        assert sum(r.length for r in pieces) == copies * key[1]
    assert by_doc.keys() == expected.keys()
