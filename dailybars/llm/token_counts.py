"""Exact token counts for every prefix of a text.

Truncating a text changes its last tokens, so a prefix's count cannot be derived from the full
encoding. However, a prefix's encoding equals that of a shorter prefix plus one piece: the only one
that ends at that position and does not merge with the preceding piece. A single pass therefore
builds a table of all counts, and any truncation or token budget query becomes a table lookup.
"""

from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    lit,
    octet_length,
    reverse,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from dailybars.errors import ConfigError
from dailybars.llm.batches import (
    WordCache,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_column,
    broadcast_function,
    is_utf8_start_byte,
)
from dailybars.llm.documents import doc_id, whole_text
from dailybars.llm.merging import apply_bpe_merges

_SPACE_MARK = "▁"
_MAX_CACHED_PAIRS = 1 << 19


def count_prefix_tokens(docs: DataFrame, tokenizer: "PieceBpe") -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the ``prefix_tokens`` array for each row.

    ``prefix_tokens[k]`` is the token count of the first k code points, encoded on their own and
    without BOS or EOS tokens. A null or empty text yields [0]. Duplicate rows and rows with a null
    ID are counted as usual.
    """
    cache = WordCache(
        lambda words: [tokenizer.count_steps(word.decode()) for word in words]
    )

    def count_batch(batch: pa.Array) -> list[pa.Array]:
        # Every text is encoded with a leading space, which occupies index 0 of its counts.
        padded = pc.binary_replace_slice(
            pc.replace_substring(batch, _SPACE_MARK, " "), 0, 0, " "
        )
        data, text_offsets = flatten_bytes(padded)
        word_offsets = tokenizer.word_offsets(data, text_offsets)
        deltas, delta_offsets = cache.look_up(to_binary_array(data, word_offsets))
        offsets = delta_offsets[np.searchsorted(word_offsets, text_offsets)]
        starts = offsets[:-1]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        return [
            counts[offsets[1:] - 1].astype(np.int64),
            to_list_array(counts, offsets),
        ]

    texts = docs.select(doc_id(), whole_text())
    with_sizes = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    count_fn = broadcast_function(docs.sparkSession, count_batch)
    return map_column(
        with_sizes, "text", count_fn, "n_tokens long, prefix_tokens array<int>"
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to at most ``n_chars`` code points."""
    return get(prefix_tokens, least(greatest(n_chars, lit(0)), size(prefix_tokens) - 1))


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix that fits in ``budget`` tokens.

    Counts are not monotonic, as an extra character can merge two tokens, so search from the end.
    """
    within_budget = transform(prefix_tokens, lambda count: count <= budget)
    position_from_end = when(element_at(prefix_tokens, -1) <= budget, 1).otherwise(
        array_position(reverse(within_budget), True)
    )
    return when(budget >= 0, size(prefix_tokens) - position_from_end)


class PieceBpe:
    """A SentencePiece BPE vocabulary with byte fallback. Lower-ranked pieces are merged first."""

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = dict(ranks)
        self._endings = {
            piece[start:] for piece in ranks for start in range(len(piece))
        }
        self._apart: dict[tuple[str, str], bool] = {}
        self._never_joined = np.tile(is_utf8_start_byte(np.arange(256)), (256, 1))
        for piece in ranks:
            piece_bytes = list(piece.encode())
            self._never_joined[piece_bytes[:-1], piece_bytes[1:]] = False

    @classmethod
    def load(cls, path: str) -> "PieceBpe":
        """Load a ``.model`` file, rejecting models that normalise text or are not BPE."""
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        ranks = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): -model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        tokenizer = cls(ranks)
        probe = " A  ﬁ\n\U0010fffd" + "".join(list(ranks)[::50])
        if (
            any(map(model.is_unused, piece_ids))
            or model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or sum(array("i", tokenizer.count_steps(f" {probe}")))
            != len(model.encode(probe))
        ):
            raise ConfigError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return tokenizer

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return safe split offsets: at text boundaries and between bytes adjacent in no piece."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def count_steps(self, word: str) -> bytes:
        """Return the change in prefix token count at each character, packed as int32 values."""
        last_pieces = [""]
        counts = [0]
        deltas = array("i")
        for end in range(1, len(word) + 1):
            piece = self._last_piece(word, end, last_pieces)
            n_tokens = 1 if piece in self._ranks else len(piece.encode())
            last_pieces.append(piece)
            counts.append(counts[end - len(piece)] + n_tokens)
            deltas.append(counts[end] - counts[end - 1])
        return deltas.tobytes()

    def _last_piece(self, word: str, end: int, last_pieces: list[str]) -> str:
        for start in range(end - 2, -1, -1):
            piece = word[start:end]
            if piece not in self._endings:
                break
            if piece in self._ranks and self._stay_apart(last_pieces[start], piece):
                return piece
        return word[end - 1]

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        stays_separate = self._apart.get((prev_piece, piece))
        if stays_separate is None:
            if len(self._apart) >= _MAX_CACHED_PAIRS:
                self._apart.clear()
            merged = apply_bpe_merges(
                prev_piece + piece, lambda a, b: self._ranks.get(a + b)
            )
            stays_separate = self._apart[prev_piece, piece] = merged[-1] == piece
        return stays_separate
