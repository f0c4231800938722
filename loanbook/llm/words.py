"""The words of whole texts, however long: runs of characters other than ASCII white space."""

from __future__ import annotations

import re
from collections.abc import Iterator

GAP = re.compile(rb"[ \t-\r]")


def word_lists(text: str, lower: bool = False, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All words of a text in order, as lists of about `size` bytes each; `lower` takes A-Z for small letters."""
    data, start = text.encode(), 0
    while start < len(data):
        gap = GAP.search(data, start + size)
        end = gap.start() if gap else len(data)
        yield (data[start:end].lower() if lower else data[start:end]).split()
        start = end
