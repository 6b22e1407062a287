"""Fast similarity sketches of sets of 64-bit hashes.

Every coordinate of a sketch holds the least value that any element was given
there.  In each of the first ``size`` rounds an element falls into one hashed
coordinate; in round ``size + i`` every element falls into coordinate ``i``.  A
value carries its round in its upper bits, so later rounds only fill what is
still empty, and after ``2 * size`` rounds at the latest nothing is.  Most sets
are done after one or two rounds.  Two sketches agree in a coordinate with a
probability equal to the Jaccard similarity of the sets, and the share of equal
coordinates is concentrated as if the coordinates were drawn without replacement.
"""

from __future__ import annotations

import numpy as np

from hashpulse.llm.words import join_hashes, mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch_sets(elements: np.ndarray, owner: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Sketches (``n_sets`` rows, ``size`` columns) of sets whose ``elements`` belong to set ``owner``.

    A set without elements keeps the largest 64-bit value in every coordinate.
    """
    least = np.full(n_sets * size, _EMPTY)
    round_shift, value_shift = np.uint64(64 - (2 * size).bit_length()), np.uint64((2 * size).bit_length())
    for step in range(2 * size):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((step + 1) * 0xA0761D6478BD642F % 2**64))
        if step < size:
            place = ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            drawn = mix(drawn)
        else:
            place = step - size
        value = (np.uint64(step) << round_shift) | (drawn >> value_shift)
        np.minimum.at(least, owner * size + place, value)
        open_sets = (least.reshape(n_sets, size) == _EMPTY).any(axis=1)
        going_on = open_sets[owner]
        elements, owner = elements[going_on], owner[going_on]
    return least.reshape(n_sets, size)


def band_hashes(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` neighbouring coordinates."""
    n, size = sketches.shape
    bands = sketches.reshape(n, size // rows, rows)
    out = mix(bands[:, :, 0] + np.arange(size // rows, dtype=np.uint64))
    for k in range(1, rows):
        out = join_hashes(out, bands[:, :, k])
    return out
