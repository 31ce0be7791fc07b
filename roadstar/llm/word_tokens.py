"""Token ids by way of a table of distinct words, and back to text.

A word-level BPE tokenizer never merges across white space, so what stands
between white space can be encoded on its own.  Texts are cut into words, each
different word of a block of texts is encoded once by the ``tokenizers``
library, and its ids are joined back to all places where the word stands.
Decoding joins each id with its piece, by position in the vocabulary.

A table of distinct words for the whole corpus would save little: most words
that differ between blocks are rare ones, and joining them back through a
shuffle takes twice the room of the texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadstar.llm.words import parts, split_words

#: Bytes of texts that share a table of words; a longer text has its own.
BLOCK_BYTES = 1 << 22
#: Words handed to the library in one call, whose result is far larger than the ids.
CALL_WORDS = 1 << 12


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The worker's tokenizer, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


def _check(definition: str) -> None:
    parsed = json.loads(definition)
    splits = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if splits.get("type") != "Split" or r"\s" not in splits["pattern"].get("Regex", "") or not splits["invert"] or parsed["decoder"]:
        raise ValueError("a tokenizer is needed that drops white space between words and has no decoder")


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``, as the tokenizer encodes the whole text without adding special tokens.

    ``definition`` is the content of a ``tokenizers`` JSON file.  A NULL text
    has no ids.  Repeated and NULL doc_ids keep a row each; other columns are
    not returned.
    """
    _check(definition)
    found = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for at, texts in parts(batch["text"], BLOCK_BYTES):
                cut = split_words(texts)
                words = cut.words.dictionary_encode()
                calls = (words.dictionary[i:i + CALL_WORDS].to_pylist() for i in range(0, len(words.dictionary), CALL_WORDS))
                table = pa.chunked_array([
                    pa.array([e.ids for e in tokenizer.encode_batch_fast(call, add_special_tokens=False)], pa.list_(pa.int32())) for call in calls
                ], pa.list_(pa.int32())).combine_chunks()
                placed = table.take(words.indices)
                ids = pa.ListArray.from_arrays(placed.offsets.take(pa.array(cut.bounds)), placed.values)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][at:at + len(texts)], ids], names=["doc_id", "ids"])

    return found.mapInArrow(encode, T.StructType([found.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``text`` to rows of (doc_id, ids): the pieces of all ids, special ones too, as the tokenizer's ``decode`` joins them."""
    _check(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.large_string())
        for batch in batches:
            ids = batch["ids"]
            places = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy()))).astype(np.int32)
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(places), pieces.take(ids.flatten())), pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, text.cast(pa.string())], names=["doc_id", "ids", "text"])

    found = encoded.select("doc_id", "ids")
    return found.mapInArrow(decode, T.StructType([*found.schema.fields, T.StructField("text", T.StringType())]))
