"""Sparse samples of token windows: every window is filed under one anchor.

A window of ``length`` tokens has an anchor, the ``k``-gram in it with the
smallest hash. The choice depends on the window's own tokens alone, so equal
windows have equal anchors at the same place, wherever they occur. Windows
that follow each other mostly share their anchor, which leaves one row for
many windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tokoflow.llm.columns import mix, span_hashes

_PLACE = np.uint64((1 << 32) - 1)


class Anchors(NamedTuple):
    """One row for each run of windows ``first..last`` (starts) with one anchor."""

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    gram: np.ndarray
    context: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def find_anchors(sums: np.ndarray, offsets: np.ndarray, length: int, k: int) -> Anchors:
    """Anchors of all windows of the texts ``offsets[i]..offsets[i + 1]``.

    ``sums`` are the prefix sums of the tokens' codes. ``gram`` hashes an
    anchor's tokens and ``context`` all tokens of its run of windows, with the
    anchor's place among them.
    """
    tokens = len(sums) - 1
    if tokens < length:
        none = np.zeros(0, np.int64)
        return Anchors(none, none, none, none, none.view(np.uint64), none.view(np.uint64))
    starts = np.arange(tokens - k + 1)
    grams = span_hashes(sums, starts, starts + k)
    # On equal hashes the first in the window is the smallest.
    smallest = sliding_minimum((grams & ~_PLACE) | starts.astype(np.uint64), length - k + 1)
    windows = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= length] or [np.zeros(0, np.int64)])
    anchor = (smallest[windows] & _PLACE).astype(np.int64)
    begins = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, position = windows[begins], anchor[begins]
    last = windows[np.append(begins[1:], len(windows)) - 1] if len(begins) else first
    context = mix(span_hashes(sums, first, last + length) + (position - first).astype(np.uint64))
    return Anchors(np.searchsorted(offsets, first, "right") - 1, position, first, last, grams[position], context)
