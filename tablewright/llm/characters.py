"""Places of characters in UTF-8 text, kept only where they differ from places of bytes."""

from __future__ import annotations

import numpy as np


class MultibyteIndex:
    """Turns places counted in characters into places counted in bytes, and back.

    Only characters of two bytes or more are recorded, with the bytes that they
    and those before them have in excess of one. Between them the two places
    differ by a constant, so plain ASCII text needs no entry at all. ``data``
    starts and ends between characters.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        leads = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (leads >= 0xE0) + (leads >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]
        self.n_bytes = len(data)
        self.n_characters = len(data) - int(self.excess[-1])

    def to_bytes(self, characters: np.ndarray) -> np.ndarray:
        return characters + self.excess[np.searchsorted(self.characters, characters)]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.bytes, places)]


def next_character(data: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that isn't inside a character."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at
