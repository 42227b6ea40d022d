"""Splitting texts into words."""

from __future__ import annotations


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text`` in UTF-8; splitting bytes knows ASCII white space only."""
    return text.encode().lower().split() if text else []
