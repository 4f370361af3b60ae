"""Texts as arrays of code points."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np


@cache
def in_categories(letters: str) -> np.ndarray:
    """By code point: whether its general category starts with one of ``letters``."""
    return np.fromiter((unicodedata.category(chr(c))[0] in letters for c in range(0x110000)), bool, 0x110000)


def codes(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
