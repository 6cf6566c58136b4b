"""Byte-level BPE tokenization using speculative greedy matching with verification.

A token sequence is a word's encoding if and only if every adjacent pair, encoded in isolation,
yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder therefore takes the longest match at each step, validates all adjacent pairs at once, and
falls back to the slower merge algorithm only for words with an invalid pair. No shuffle is
needed, as the vocabulary is broadcast to the executors.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2

from dailybars.errors import ConfigError
from dailybars.llm.batches import (
    WordCache,
    to_binary_array,
    flatten_bytes,
    map_column,
    broadcast_function,
)
from dailybars.llm.documents import doc_id, whole_text
from dailybars.llm.merging import apply_bpe_merges
from dailybars.llm.pretokens import WordSplitter

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_MAX_MATRIX_WIDTH = 48


def encode(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``token_ids`` packed as little-endian int32.

    No special tokens are added, but any that appear in the text map to their ids. Null or empty
    text produces no ids. Duplicate rows and rows with a null ``doc_id`` are encoded as usual.
    """
    encoder = broadcast_function(docs.sparkSession, tokenizer.encoder())
    df = docs.select(doc_id(), whole_text())
    return map_column(
        df, "text", lambda batch: [to_binary_array(*encoder(batch))], "token_ids binary"
    )


def decode(encoded: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Decode each row, returning ``doc_id``, ``token_ids`` and the decoded ``text``.

    Null ``token_ids`` decode to an empty string. Unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    decoder = broadcast_function(encoded.sparkSession, tokenizer.spell)
    df = encoded.select(doc_id(), "token_ids")
    return map_column(
        df, "token_ids", lambda batch: [decoder(batch)], "text string", keep_input=True
    )


def round_trip(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Return the ``encode`` output with ``n_tokens`` and the SHA-256 of the ids and decoded text.

    Encoding and decoding run in the same Python worker.
    """
    encoder = tokenizer.encoder()

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = to_binary_array(*encoder(texts))
        return [token_ids, tokenizer.spell(token_ids)]

    df = docs.select(doc_id(), whole_text())
    round_trip_func = broadcast_function(docs.sparkSession, encode_and_decode)
    return map_column(
        df, "text", round_trip_func, "token_ids binary, text string"
    ).select(
        "doc_id",
        expr("octet_length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


class ByteBpe:
    """Byte-level BPE tokenizer backed by lookup arrays. The vocabulary must have all 256 bytes."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[str, int],
    ):
        self.special_ids = dict(special_ids)
        self._ids = {**ids, **{text.encode(): id_ for text, id_ in special_ids.items()}}
        self.size = max(self._ids.values()) + 1
        id_to_token = {id_: token for token, id_ in self._ids.items()}
        self._spellings = pa.array(
            [id_to_token.get(id_, b"") for id_ in range(self.size + 1)]
        )

        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)])
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        merge_table = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64
        )
        self._lefts, self._rights, self._made = merge_table.reshape(-1, 3).T
        self._pairs = pd.Index(self._lefts * self.size + self._rights)
        self._made_at = np.full(self.size, -1)
        self._made_at[self._made] = ranks = np.arange(len(merges))
        max_child_ranks = np.maximum(
            self._made_at[self._lefts], self._made_at[self._rights]
        )
        if (self._made_at[self._made] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ConfigError(
                "each token must come from one merge, listed after its parts"
            )

        # Tokens always pre-empted by an earlier merge are unreachable, so omit them from the trie.
        reachable = {bytes([byte]) for byte in range(256)}
        for (a, b), is_compatible in zip(
            merges, self._compatible(self._lefts, self._rights, ranks)
        ):
            if is_compatible and a in reachable and b in reachable:
                reachable.add(a + b)
        nodes = sorted(
            {token[:end] for token in reachable for end in range(len(token) + 1)}
        )
        node_indices = {node: index for index, node in enumerate(nodes)}
        self._edges = pd.Index(
            [-1, *(node_indices[node[:-1]] * 256 + node[-1] for node in nodes[1:])]
        )
        self._node_ids = np.array(
            [ids[node] if node in reachable else -1 for node in nodes], np.int32
        )

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a Hugging Face ``tokenizers`` JSON file, rejecting all but plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ConfigError(f"{path} is not a plain byte-level BPE tokenizer")

        # The file represents space and non-printable bytes as code points starting at U+0100.
        remapped_bytes = (
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        )
        unicode_to_byte = dict(enumerate(remapped_bytes, 256))

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        ids = {
            to_bytes(text): id_
            for text, id_ in model["vocab"].items()
            if text not in special_ids
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(ids, [(to_bytes(a), to_bytes(b)) for a, b in pairs], special_ids)

    def encoder(self) -> Encoder:
        """Return a function that encodes texts into flattened token ids and per-text offsets."""
        splitter = WordSplitter(self.special_ids)
        cache = WordCache(self._encode_words)

        def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, text_offsets = flatten_bytes(texts)
            word_offsets = splitter.word_offsets(data, text_offsets)
            ids, id_offsets = cache.look_up(to_binary_array(data, word_offsets))
            return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

        return encode_texts

    def spell(self, token_ids: pa.Array) -> pa.Array:
        """Decode packed token id sequences into strings."""
        data, offsets = flatten_bytes(token_ids.fill_null(b""))
        if (offsets % 4).any():
            raise ValueError("token_ids must hold whole 32-bit integers")
        tokens = self._spellings.take(np.minimum(data.view("<u4"), self.size))
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets // 4, tokens), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def speculate(self, words: Sequence[bytes]) -> tuple[list[bytes], np.ndarray]:
        """Return each word's greedy longest-match ids and the indices of words failing validation."""
        data, offsets = flatten_bytes(pa.array(words, pa.large_binary()))
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        match_ids, match_ends = self._longest_matches(data, word_ends)
        is_token_start = np.zeros(len(data), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions][
                match_ends[positions] < word_ends[positions]
            ]

        starts = np.flatnonzero(is_token_start)
        pair_starts = starts[match_ends[starts] < word_ends[starts]]
        no_rank_limit = np.full(len(pair_starts), len(self._ranks))
        is_compatible = self._compatible(
            match_ids[pair_starts], match_ids[match_ends[pair_starts]], no_rank_limit
        )
        candidates = to_binary_array(
            match_ids[starts], np.searchsorted(starts, offsets)
        )
        invalid_indices = np.unique(
            np.searchsorted(offsets, pair_starts[~is_compatible], "right") - 1
        )
        return candidates.to_numpy(zero_copy_only=False).tolist(), invalid_indices

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded, invalid_indices = self.speculate(words)
        for index, ids in zip(
            invalid_indices, self._merge([words[index] for index in invalid_indices])
        ):
            encoded[index] = ids
        for text, id_ in self.special_ids.items():
            if text.encode() in words:
                encoded[words.index(text.encode())] = np.int32(id_).tobytes()
        return encoded

    def _merge(self, words: list[bytes]) -> np.ndarray:
        """Encode words with exact BPE merges, vectorized across words with the same token count."""
        data, offsets = flatten_bytes(pa.array(words, pa.large_binary()))
        lengths = np.diff(offsets)
        merged = np.empty(len(words), object)
        for index in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
            tokens = apply_bpe_merges(words[index], lambda *pair: self._ranks.get(pair))
            merged[index] = np.array(
                [self._ids[token] for token in tokens], np.int32
            ).tobytes()

        max_width = min(lengths.max(initial=0), _MAX_MATRIX_WIDTH)
        word_indices = np.zeros(0, np.int64)
        ids = np.zeros((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            word_indices = np.append(word_indices, new_indices)
            ids = np.vstack(
                [ids, self._byte_ids[data[offsets[new_indices, None] + columns]]]
            )
            pairs = ids[:, :-1] * self.size + ids[:, 1:]
            ranks = np.full(ids.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.view(np.uint64).argmin(axis=1)[:, None]
            min_rank = np.take_along_axis(ranks, merge_pos, axis=1)
            done = min_rank[:, 0] < 0
            merged[word_indices[done]] = (
                ids[done].astype(np.int32).view(f"V{4 * width}")[:, 0]
            )
            ids = np.where(columns == merge_pos, self._made[min_rank], ids)
            word_indices = word_indices[~done]
            ids = ids[(columns != merge_pos + 1) & (min_rank >= 0)].reshape(
                len(word_indices), width - 1
            )
        return merged

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the id and end offset of the longest token starting at each byte."""
        match_ids = np.zeros(len(data), np.int32)
        match_ends = np.zeros(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + length])
            length += 1
            is_token = (nodes >= 0) & (self._node_ids[nodes] >= 0)
            match_ids[starts[is_token]] = self._node_ids[nodes[is_token]]
            match_ends[starts[is_token]] = starts[is_token] + length
            is_active = (nodes >= 0) & (starts + length < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
        return match_ids, match_ends

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses each token pair's boundary.

        Merges are undone one at a time, most recent first. The two tokens at the boundary must
        never have a merge that precedes the one that consumed either of them.
        """
        is_compatible, pending = np.ones(len(left), bool), np.arange(len(left))
        while len(pending):
            rank = self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
            is_compatible[pending] = (rank < 0) | (rank >= rank_limit)
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            is_active = is_compatible[pending] & (last_rank >= 0)
            pending, left, right, last_rank = (
                a[is_active] for a in (pending, left, right, last_rank)
            )
            splits_right = self._made_at[right] == last_rank
            left = np.where(splits_right, left, self._rights[last_rank])
            right = np.where(splits_right, self._lefts[last_rank], right)
            rank_limit = last_rank + splits_right
        return is_compatible
