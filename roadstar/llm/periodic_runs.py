"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words in which words one period apart are identical,
that goes on for several periods and can't be made longer.  It is found with a
dictionary of basic factors: equal stretches of 1, 2, 4, ... words get equal
names, each made from two names of half the length.  Where a name comes again
so soon that both stretches overlap or touch, its occurrences form an
arithmetic progression whose step is the period of the text there; the
progression's ends give the run's.  A stretch that comes only once can't be
part of a longer repeat, so it is dropped from the next lengths, which leaves
little work in ordinary prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadstar.llm.words import Words, parts, split_words

#: Shortest run in words, and in periods.
MIN_WORDS, MIN_PERIODS = 6, 4
RUN = T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")])
_RUN_ARROW = pa.struct([pa.field(n, pa.int64(), nullable=False) for n in ("start", "length", "period")])


def find_runs(cut: Words, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs, start counted over all texts, by start and period.

    ``min_periods`` is 3 or more: shorter runs need not hold a repeat at the
    lengths looked at here.
    """
    bounds = cut.bounds
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes = cut.words.dictionary_encode()
    # The text is part of a word's name, so no repeat reaches from one text into the next.
    names = text_of * len(codes.dictionary) + codes.indices.to_numpy()
    places = np.arange(len(names))
    found, size = [np.zeros((0, 3), np.int64)], 1
    longest = int(np.diff(bounds).max(initial=0))
    # A period taken at this length exceeds half of it.
    while len(places) and (size // 2 + 1) * min_periods <= longest:
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        step = np.zeros(len(places), np.int64)
        step[order[:-1][again]] = (places[order[1:]] - places[order[:-1]])[again]
        near = np.flatnonzero((step > size // 2) & (step <= size))
        if len(near):
            goes_on = (np.diff(places[near]) == 1) & (np.diff(step[near]) == 0)
            first, last = near[np.append(True, ~goes_on)], near[np.append(~goes_on, True)]
            period = step[first]
            length = places[last] - places[first] + size + period
            enough = length >= np.maximum(min_words, min_periods * period)
            found.append(np.stack([places[first], length, period], 1)[enough])
        # Names for twice the length, where both halves come more than once.
        often = np.zeros(len(places), bool)
        often[order[1:][again]] = often[order[:-1][again]] = True
        numbered = np.empty(len(places), np.int64)
        numbered[order] = np.cumsum(np.append(True, ~again))
        half = np.zeros(len(text_of) + size, np.int64)
        half[places[often]] = numbered[often]
        places = places[often]
        places = places[half[places + size] > 0]
        names, size = half[places] * (len(often) + 1) + half[places + size], 2 * size
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(cut: Words, runs: np.ndarray) -> pa.Array:
    """Per text its words joined by a space, without those that follow a run's first period inside the run."""
    change = np.zeros(len(cut.words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    places = np.concatenate(([0], np.cumsum(kept)))[cut.bounds]
    lists = pa.ListArray.from_arrays(pa.array(places, pa.int32()), cut.words.filter(pa.array(kept)))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string()))


def with_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Every row's doc_id, n_words, ``runs`` and the text without its repeats.

    ``runs`` is an array of (start, length, period) in words, start from 0, by
    start and then period; runs may overlap.  ``collapsed`` joins the words by
    one space and keeps the first period of each run.  Words are separated by
    ASCII white space; a NULL or empty text has no words, no runs and an empty
    ``collapsed``.  Rows are looked at one by one, so repeated and NULL ids
    stay as they are; other columns are not returned.
    """
    found = docs.select("doc_id", "text")
    schema = T.StructType([
        found.schema["doc_id"], T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(RUN, False)), T.StructField("collapsed", T.StringType()),
    ])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in parts(batch["text"]):
                cut = split_words(texts)
                runs = find_runs(cut, min_words, min_periods)
                text_of = np.searchsorted(cut.bounds, runs[:, 0], "right") - 1
                starts = runs[:, 0] - cut.bounds[text_of]
                rows = pa.StructArray.from_arrays([pa.array(c) for c in (starts, runs[:, 1], runs[:, 2])], fields=list(_RUN_ARROW))
                places = np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][at:at + len(texts)], pa.array(np.diff(cut.bounds)),
                    pa.ListArray.from_arrays(pa.array(places), rows), _collapsed(cut, runs).cast(pa.string()),
                ], names=schema.names)

    return found.mapInArrow(look, schema)
