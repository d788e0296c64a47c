"""Words of a text as UTF-8 bytes; only the letters A-Z are lower-cased."""

from __future__ import annotations

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# ASCII letters and digits and all bytes of non-ASCII characters make words; the rest separates them.
_ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWER)


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased words between white space (space, tab, line feed, vertical tab, form feed, return)."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_ALNUM).split()
