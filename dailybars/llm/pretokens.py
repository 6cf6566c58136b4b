"""Pre-tokenization: split texts into the words within which byte-level BPE merges apply.

A word is a contraction, a run of whitespace, or a run of letters, numbers or other symbols with an
optional leading space. Boundaries are computed for all texts in a batch at once.
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from dailybars.llm.batches import is_utf8_start_byte

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


class WordSplitter:
    """Finds word boundaries, always treating each of ``special_tokens`` as a single word."""

    def __init__(self, special_tokens: Collection[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = np.zeros(0, np.uint8)

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of words in concatenated UTF-8 texts, including the end offset."""
        text = data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.append(is_utf8_start_byte(data), True))
        text_bounds = np.searchsorted(byte_offsets, text_offsets).tolist()
        special_spans = [
            match.span()
            for start, end in zip(text_bounds, text_bounds[1:])
            for match in self._special.finditer(text, start, end)
        ]
        is_hard_boundary = np.zeros(len(text) + 1, bool)
        is_hard_boundary[
            text_bounds + [offset for span in special_spans for offset in span]
        ] = True

        classes = self._classify(code_points)
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
        )
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (classes[:-1] != classes[1:]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= is_last_space
        for start, end in map(re.Match.span, _CONTRACTION_PATTERN.finditer(text)):
            if is_boundary[start] and not (
                is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return byte_offsets[np.flatnonzero(is_boundary)]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        n_missing = int(code_points.max(initial=0)) + 1 - len(self._classes)
        self._classes = np.pad(self._classes, (0, max(n_missing, 0)))
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNKNOWN]):
            self._classes[code_point] = _classify_character(chr(code_point))
        return self._classes.take(code_points)


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example_char in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenize(example_char + character)) == 1:
            return char_class
    return _SPACE
