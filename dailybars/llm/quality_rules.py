"""Quality filters for documents that are short, repetitive or mostly host-level boilerplate.

A single pass over the texts builds a small profile per document, with one hash per line. Line
frequencies are computed from those profiles, so evaluating the rules never shuffles the text.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from dailybars.functions.names import column
from dailybars.llm.batches import Words, to_list_array, map_column
from dailybars.llm.documents import (
    ROW_KEY,
    join_decisions,
    row_key,
    unpack_rows,
    whole_text,
)
from dailybars.operators.frames import join_skewed
from dailybars.scratch import materialize

_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOL_PATTERN = "[#*$%&|<>]"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
_PUNCTUATION = string.punctuation.encode()


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality and boilerplate line detection.

    A line is boilerplate if it appears in more than ``line_share`` of a host's documents. That
    document count is clamped between ``least_line_limit`` and ``greatest_line_limit``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_share: float = 0.005
    least_line_limit: int = 5
    greatest_line_limit: int = 1000
    min_words_left: int = 30
    min_percent_left: int = 30


def evaluate_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``row_hash``, text statistics and a ``kept`` flag for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts the words in 3-grams that occur more than once. ``base_failed`` flags documents with too
    few words, including null or empty texts, or too many repeated words.

    Boilerplate detection ignores case, digit values, spacing and ASCII punctuation.
    ``removed_lines`` holds the zero-based indices of lines whose document frequency exceeds the
    host's limit, and a document with too few ``words_left`` is rejected. Identical texts count as
    one document, so duplicates do not inflate line frequencies. Null hosts form their own group.
    """
    host_name = column(host_col).cast("string").alias("host")
    texts = docs.select(*row_key("text", host_col), host_name, whole_text())
    schema = "".join(f"{name} long, " for name in _STATISTIC_COLUMNS)
    profiles = materialize(
        map_column(
            texts,
            "text",
            _profile_texts,
            f"{schema}hashes array<long>, sizes array<long>",
        )
    )
    joined = join_skewed(
        profiles, _find_boilerplate_lines(profiles, thresholds), ROW_KEY, "left"
    )

    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    removed_lines = coalesce("removed", array().cast("array<int>"))
    words_left = aggregate(removed_lines, n_words, lambda acc, i: acc - get("sizes", i))
    too_few_words_left = (words_left < n_words) & (
        (words_left < thresholds.min_words_left)
        | (100 * words_left < thresholds.min_percent_left * n_words)
    )
    return joined.select(
        "doc_id",
        *_STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        removed_lines.alias("removed_lines"),
        words_left.alias("words_left"),
        "row_hash",
    )


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the full rows that pass ``evaluate_quality_rules``, with boilerplate lines removed."""
    passed = (
        evaluate_quality_rules(docs, thresholds, host_col)
        .filter("kept")
        .select(*ROW_KEY, "removed_lines")
    )
    joined = join_decisions(docs, ("text", host_col), passed.distinct())
    return unpack_rows(joined, _remove_lines(col("row.text"), col("removed_lines")))


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    cleaned_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(size(line_indices) == 0, text).otherwise(cleaned_text)


def _find_boilerplate_lines(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the indices of lines over the host's frequency limit, for documents that have any."""
    line_limit = count_distinct("row_hash") * thresholds.line_share
    line_limit = greatest(line_limit, lit(thresholds.least_line_limit))
    host_limits = profiles.groupBy("host").agg(
        least(line_limit, lit(thresholds.greatest_line_limit)).alias("allowed")
    )
    indexed_hashes = posexplode("hashes").alias("number", "line")
    lines = profiles.select(*ROW_KEY, "host", indexed_hashes).filter(col("line") != 0)
    counts = lines.groupBy("host", "line").agg(
        count_distinct("row_hash").alias("documents")
    )
    min_limit = min(thresholds.least_line_limit, thresholds.greatest_line_limit)
    candidates = join_skewed(
        counts.filter(col("documents") > min_limit), host_limits, ["host"]
    )
    boilerplate = materialize(
        candidates.filter(col("documents") > col("allowed")).select("host", "line")
    )
    matched = join_skewed(lines, boilerplate, ["host", "line"], "left_semi")
    return matched.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("number")).alias("removed")
    )


def _profile_texts(texts: pa.Array) -> list[pa.Array | np.ndarray]:
    """Compute text statistics and each line's hash and word count (both 0 for a blank line)."""
    line_hashes = []
    word_counts = []
    offsets = [0]
    dup_line_counts = []
    for text in texts.to_pylist():
        lines = text.split("\n")
        for line in lines:
            line_hash, n_words = _line_hash_and_word_count(line)
            line_hashes.append(line_hash)
            word_counts.append(n_words)
        non_blank = [
            line for line, n_words in zip(lines, word_counts[offsets[-1] :]) if n_words
        ]
        dup_line_counts.append(len(non_blank) - len(set(non_blank)))
        offsets.append(len(line_hashes))

    words = Words.of(texts)
    return [
        words.counts,
        words.sums(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        words.sums(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN).to_numpy()[
                words.ids
            ]
        ),
        np.array(dup_line_counts, np.int64),
        words.in_repeated_windows(3),
        to_list_array(
            np.array(line_hashes, np.uint64).view(np.int64), np.array(offsets)
        ),
        to_list_array(np.array(word_counts, np.int64), np.array(offsets)),
    ]


def _line_hash_and_word_count(line: str) -> tuple[int, int]:
    line_bytes = line.lower().encode()
    words = line_bytes.split()
    normalized_words = line_bytes.translate(_DIGITS_AS_ZERO, _PUNCTUATION).split()
    return xxh3_64_intdigest(b" ".join(normalized_words or words)) if words else 0, len(
        words
    )
