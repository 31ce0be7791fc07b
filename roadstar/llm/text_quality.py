"""Text quality scores from a linear classifier on Naive Bayes features.

A text is the set of its character n-grams, and marks for how much of it
repeats.  Each indicator counts as much as the log ratio of its frequencies in
good and bad texts; a linear hinge-loss model on these features is fitted by
dual coordinate descent, and its margin turned into a chance on texts kept
aside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from roadstar.llm.ngrams import ngrams, parts

BITS, SIZES = 18, range(1, 5)
#: Bytes that must come again for a place to count as repeated, and marks for its share.
REPEATED_BYTES, MARKS = 16, 11
COST, EPOCHS, SETTLED = 1.0, 20, 1e-3
#: One labelled text in so many is kept aside to turn margins into chances.
ASIDE = 5


def indicators(text: bytes) -> np.ndarray:
    """Numbers of the features that a UTF-8 text has."""
    present = np.zeros((1 << BITS) + MARKS, bool)
    runs, count = np.empty(len(text), np.uint32), 0
    for part in parts(text):
        present[ngrams(part, SIZES, BITS, within_words=True)] = True
        found = ngrams(part, range(REPEATED_BYTES, REPEATED_BYTES + 1), 32, within_words=False)
        runs[count:count + len(found)] = found
        count += len(found)
    # A passage may come again in another part.
    runs = runs[:count]
    runs.sort()
    repeated = int((runs[1:] == runs[:-1]).sum())
    marks = (MARKS - 1) * repeated // max(count, 1) + 1
    present[1 << BITS:(1 << BITS) + marks] = True
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    """``ratios``: log-count ratio of each feature; ``weights``: the linear model on them; ``slope``, ``shift``: margin to chance."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def _margin(self, found: np.ndarray) -> float:
        scaled = self.ratios[found]
        return float(self.weights[found] @ scaled / np.sqrt(scaled @ scaled + 1e-9)) + self.bias

    def score(self, text: bytes) -> float:
        """The chance, from 0 to 1, that a UTF-8 text is good; also for empty texts."""
        return float(1 / (1 + np.exp(-(self.slope * self._margin(indicators(text)) + self.shift))))


def _chances(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, drawn slightly towards one half."""
    good = labels == 1
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, fit = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ fit))
        change = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * fit)
        fit = fit + np.clip(change, -2, 2)
    return max(float(fit[0]), 0.0), float(fit[1])


def train_quality(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Fit the classifier to texts labelled 1 (good) or 0.

    Without at least ASIDE examples of each class every text gets the share of
    good examples (half, if there are none at all).
    """
    truth, n = np.array(labels, np.int64), (1 << BITS) + MARKS
    if min((truth == 0).sum(), (truth == 1).sum()) < ASIDE:
        none = np.zeros(n, np.float32)
        return QualityModel(none, none, 0.0, 0.0, float(np.log((truth.sum() + 1) / (len(truth) - truth.sum() + 1))))
    bags = [indicators(t) for t in texts]
    aside = np.zeros(len(truth), bool)
    for label in (0, 1):
        aside[np.flatnonzero(truth == label)[::ASIDE]] = True

    counts = np.ones((2, n))
    for i in np.flatnonzero(~aside):
        counts[truth[i], bags[i]] += 1
    shares = counts / counts.sum(1, keepdims=True)
    ratios = np.log(shares[1] / shares[0]).astype(np.float32)

    model = QualityModel(ratios, np.zeros(n, np.float32), 0.0, 1.0, 0.0)
    scaled = [ratios[b] / np.sqrt(ratios[b] @ ratios[b] + 1e-9) for b in bags]
    sign, support = 2.0 * truth - 1, np.zeros(len(truth))
    order, rng = np.flatnonzero(~aside), np.random.default_rng(0)
    for _ in range(EPOCHS):
        rng.shuffle(order)
        largest = 0.0
        for i in order:
            short = 1 - sign[i] * (model.weights[bags[i]] @ scaled[i] + model.bias)
            # Features have length one and the bias is one more feature, hence the two.
            moved = min(max(support[i] + short / 2, 0.0), COST) - support[i]
            support[i] += moved
            model.weights[bags[i]] += np.float32(moved * sign[i]) * scaled[i]
            model.bias += float(moved * sign[i])
            largest = max(largest, abs(moved))
        if largest < SETTLED:
            break
    margins = np.array([model._margin(bags[i]) for i in np.flatnonzero(aside)])
    model.slope, model.shift = _chances(margins, truth[aside])
    return model
