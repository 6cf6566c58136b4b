"""Byte-pair encoding (BPE) merges and tokenizer file lookup."""

import heapq
import os
from collections.abc import Callable
from typing import AnyStr

from dailybars.errors import ConfigError


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def apply_bpe_merges(
    word: AnyStr, get_rank: Callable[[AnyStr, AnyStr], float | None]
) -> list[AnyStr]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains."""
    size = len(word)
    symbols = [word[index : index + 1] for index in range(size)]
    previous = list(range(-1, size))
    ranks = enumerate(map(get_rank, symbols, symbols[1:]))
    heap = [
        (rank, left, left + 1, left + 2) for left, rank in ranks if rank is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if (
            not symbols[left]
            or not symbols[right]
            or right + len(symbols[right]) != end
        ):
            continue
        symbols[left], symbols[right], previous[end] = word[left:end], None, left
        if (
            left
            and (rank := get_rank(symbols[previous[left]], symbols[left])) is not None
        ):
            heapq.heappush(heap, (rank, previous[left], left, end))
        if end < size and (rank := get_rank(symbols[left], symbols[end])) is not None:
            heapq.heappush(heap, (rank, left, end, end + len(symbols[end])))
    return [symbol for symbol in symbols if symbol]
