from __future__ import annotations

from kwhflow.llm.caches import make_room


def test_the_older_half_stays():
    known = dict.fromkeys(range(10))
    assert not make_room(known, 12, 2) and len(known) == 10
    assert make_room(known, 12, 3) and list(known) == list(range(6))
    assert make_room(known, 12, 50) and list(known) == list(range(6))
