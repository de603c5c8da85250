"""Bounded memory of what was computed for a word."""

from __future__ import annotations

from itertools import islice


def make_room(known: dict, size: int, wanted: int) -> bool:
    """Drop the newer half of the entries if `wanted` more would exceed `size`; tells whether it did.

    Frequent words are met early, so the older half is the one that saves most work.
    """
    if len(known) + wanted <= size:
        return False
    for key in list(islice(reversed(known), len(known) - size // 2 if len(known) > size // 2 else 0)):
        del known[key]
    return True
