"""Byte-level BPE token ids at a few times the library's own speed.

A byte-level BPE tokenizer cuts a text into pieces before it merges bytes, and
never merges across pieces.  Most pieces are words that come again and again,
so Arrow cuts many texts into words and numbers the different ones, each of
which is encoded once by the ``tokenizers`` library.  Words of letters, marks
and digits are easily cut into pieces, so they all go to the library in one
call that skips its search for pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space before a visible character always starts a new piece; HELD stands for the others while texts are cut.
OTHER_SPACE, HELD = re.compile(r" (?!\S)"), "\0"
#: Words that open with a letter and hold only letters, digits, marks and single line feeds, and what are pieces of their own in them.
#: An apostrophe may belong to the letters after it, so words with one are left to the library.
SIMPLE_WORD, TWO_LINES = r"^[A-Za-zÀ-ÖØ-öø-ÿ][A-Za-zÀ-ÖØ-öø-ÿ0-9!-&(-/:-@\[-`{-~\n]*\z", "\n\n"
INNER_PIECE = re.compile(r"[!-&(-/:-@\[-`{-~]+|[0-9]+|\n")
#: Characters from which on texts are encoded together, unless a caller says otherwise: more take less time and more memory.
BLOCK_CHARACTERS = 1 << 23
#: Words handed to the library in one call, whose result is far larger than the ids.
CALL_WORDS = 1 << 14


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell a byte: visible Latin-1 characters stand for themselves, the rest follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)}


class Encoder:
    """Encodes texts to ids as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``definition`` is the content of a ``tokenizers`` JSON file whose
    pre-tokenizer is ``ByteLevel`` with its regular expression and no prefix
    space, and which has no normalizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        parsed = json.loads(definition)
        before = parsed["pre_tokenizer"] or {}
        if parsed["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError("a byte-level tokenizer without normalizer and prefix space is needed")
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [t["content"] for t in parsed["added_tokens"]]
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._pieces_only = Tokenizer(self._tokenizer.model)
        self._pieces_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._letters = _byte_letters()
        space = self._letters[32]
        self._letters[ord(HELD)] = " "
        self._opens = np.zeros(self.vocabulary, bool)
        self._opens[[i for token, i in self._tokenizer.get_vocab().items() if token[0] == space]] = True

    def _library(self, texts: list[str]) -> list[bytes]:
        calls = (texts[at:at + CALL_WORDS] for at in range(0, len(texts), CALL_WORDS))
        found = (e for call in calls for e in self._tokenizer.encode_batch_fast(call, add_special_tokens=False))
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _simple(self, words: list[str]) -> pa.LargeBinaryArray:
        """Ids of simple words, each with a space before it: a word starts where a token starts with a space."""
        pieces = INNER_PIECE.sub(rf"{HELD}\g<0>{HELD}", f"{HELD} ".join(["", *words]))
        spelt = pieces.encode().decode("latin-1").translate(self._letters)
        ids = np.array(self._pieces_only.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, "<u4")
        bounds = 4 * np.append(np.flatnonzero(self._opens[ids]), len(ids))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        # Special tokens may stand inside words; the library finds them.
        whole = [HELD in t or any(a in t for a in self._added) for t in texts]
        held = ["" if w else OTHER_SPACE.sub(HELD, t) for t, w in zip(texts, whole)]
        cut = pc.split_pattern(pa.array(held, pa.large_string()), " ")
        words, bounds = cut.values.dictionary_encode(), cut.offsets.to_pylist()
        different = words.dictionary
        simple = pc.and_not(pc.match_substring_regex(different, SIMPLE_WORD), pc.match_substring(different, TWO_LINES))
        others = [" " + w.replace(HELD, " ") for w in different.filter(pc.invert(simple)).to_pylist()]
        plain = different.filter(simple)
        known = pa.concat_arrays([
            *(self._simple(plain[at:at + CALL_WORDS].to_pylist()) for at in range(0, len(plain), CALL_WORDS)),
            pa.array(self._library(others), pa.large_binary()),
        ])
        # Simple words come first among the known ones.
        place = np.empty(len(different), np.int64)
        place[np.argsort(~simple.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(different))
        _, places, data = known.take(pa.array(place[words.indices.to_numpy()])).buffers()
        places, data = np.frombuffer(places, np.int64), memoryview(data or b"")
        # No space stands before a text's first word.
        firsts = self._library([t if w else h.partition(" ")[0].replace(HELD, " ") for t, h, w in zip(texts, held, whole)])
        for first, start, end in zip(firsts, bounds, bounds[1:]):
            yield first + data[places[start + 1]:places[end]]

    def encode(self, texts: list[str], block_characters: int = BLOCK_CHARACTERS) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size >= block_characters:
                yield from self._block(some)
                some, size = [], 0
        if some:
            yield from self._block(some)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The content of a tokenizer's JSON file, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()
