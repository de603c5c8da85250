"""Words of a text as runs of ASCII letters and digits and of all non-ASCII characters, in lower case."""

from __future__ import annotations

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text; only A-Z are lower-cased, all else separates."""
    return text.lower().translate(_WORD_BYTES).split()
