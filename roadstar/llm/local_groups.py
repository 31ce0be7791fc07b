"""Groups among a bounded number of items, inside one task."""

from __future__ import annotations

import numpy as np


def merge_groups(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of ``left[i]`` and ``right[i]`` for every i.

    ``label[x]`` is the smallest item of x's group; so is the result.
    """
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up
    return label
