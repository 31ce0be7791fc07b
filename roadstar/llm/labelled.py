"""Learning from labelled documents and scoring all of them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Model(Protocol):
    """Anything that scores a UTF-8 text from 0 to 1."""

    def score(self, text: bytes) -> float: ...


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, max_bytes: int) -> tuple[list[bytes], list[int]]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents, for a model fitted in one place.

    The sample is the first ``rows`` labelled documents for which ``usable``
    holds, in the order of a hash of their doc_id, less those over
    ``max_bytes``, and never more than ``rows`` where ids repeat; so ``rows`` times ``max_bytes`` bounds its size, and reruns
    take the same.  Missing labels are left out; a NULL text is empty.
    """
    chosen = labels.where(usable & F.col(label).isin(0, 1)).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label")
    ).orderBy(F.xxhash64("_id"), "_id", "_label").limit(rows)
    text = F.coalesce(docs["text"].cast("binary"), F.lit(b""))
    found = docs.where(F.length(text) <= max_bytes).join(F.broadcast(chosen), docs["doc_id"] == F.col("_id")).select(
        text.alias("text"), "_label", "_id"
    ).orderBy("_id", "text", "_label").limit(rows).toArrow()
    return found["text"].to_pylist(), found["_label"].to_pylist()


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) per row of ``docs``, from its whole text alone; a NULL text counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py() or b"") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
