"""Toxicity scores from a bag of subword vectors.

A text is the average of its character n-gram vectors, and a linear softmax
over that average gives the chance that it is toxic.  Vectors and softmax are
learned together.  A misspelt word shares most n-grams with the word it stands
for, so it scores alike without having been seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roadstar.llm.ngrams import ngrams, parts

BITS, SIZES = 18, range(3, 7)
DIMENSIONS, EPOCHS, BATCH, RATE = 8, 15, 64, 0.5
#: An n-gram gets a vector if its share of documents differs between the classes by so many standard errors.
TELLING = 4.0


@dataclass
class ToxicityModel:
    """``weights``: per n-gram, its vector's pull towards toxic through the softmax."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """The chance, from 0 to 1, that a UTF-8 text is toxic; an empty text gets the chance of no evidence."""
        total = count = 0.0
        for part in parts(text.lower()):
            found = ngrams(part, SIZES, BITS, within_words=True)
            total += float(self.weights[found].sum(dtype=np.float64))
            count += len(found)
        return float(1 / (1 + np.exp(-(total / max(count, 1) + self.bias))))


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's n-grams and their shares of all its n-grams."""
    found = np.concatenate([ngrams(part, SIZES, BITS, within_words=True) for part in parts(text.lower())])
    which, counts = np.unique(found, return_counts=True)
    return which, counts / max(len(found), 1)


def _telling(bags: list, labels: np.ndarray) -> np.ndarray:
    """Whether each n-gram occurs in clearly different shares of the two classes."""
    seen = np.zeros((2, 1 << BITS))
    for (which, _), label in zip(bags, labels):
        seen[label, which] += 1
    totals = np.bincount(labels, minlength=2)
    share = seen.sum(0) / totals.sum()
    error = np.sqrt(share * (1 - share) * (1 / totals[0] + 1 / totals[1]))
    return np.abs(seen[1] / totals[1] - seen[0] / totals[0]) > TELLING * error + 1e-9


def _step(value: np.ndarray, gradient: np.ndarray, seen: np.ndarray) -> None:
    """One Adagrad step in place."""
    seen += gradient ** 2
    value -= RATE * gradient / np.sqrt(seen)


def train_toxicity(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Fit vectors and softmax to texts labelled 0 or 1.

    Without examples of both classes every text gets the share of toxic
    examples (half, if there are none at all).
    """
    truth = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))))
    bags = [_bag(t) for t in texts]
    chosen = np.flatnonzero(_telling(bags, truth))
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    bags = [(place[w][place[w] >= 0], c[place[w] >= 0]) for w, c in bags]

    rng = np.random.default_rng(0)
    vectors, softmax, bias = rng.normal(0, 0.01, (len(chosen), DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    seen = [np.full_like(x, 1e-8) for x in (vectors, softmax, bias)]
    order = np.arange(len(bags))
    for _ in range(EPOCHS):
        rng.shuffle(order)
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            shares = np.zeros((len(batch), len(chosen)))
            for row, i in enumerate(batch):
                shares[row, bags[i][0]] = bags[i][1]
            average = shares @ vectors
            logits = average @ softmax + bias
            off = np.exp(logits - logits.max(1, keepdims=True))
            off /= off.sum(1, keepdims=True)
            off[np.arange(len(batch)), truth[batch]] -= 1
            gradients = shares.T @ (off @ softmax.T), average.T @ off, off.sum(0)
            for value, gradient, past in zip((vectors, softmax, bias), gradients, seen):
                _step(value, gradient, past)
    weights = np.zeros(1 << BITS, np.float32)
    weights[chosen] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0]))
