"""Synthetic text data for tests, including edge cases."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' internal columns.
CLASHING_NAMES = (
    *(
        "row",
        "row_hash",
        "size",
        "spans",
        "host",
        "kept",
        "label",
        "first",
        "epoch",
        "whole",
    ),
    *(
        "removed_lines",
        "digest",
        "shard",
        "token_ids",
        "n_tokens",
        "features",
        "score",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "  two  words \n",
    "It's they'LL we've!'s ''t 'm\n'd",
    "no\u00a0break\u2003em\x85next\x1cfile\u2028line",
    "日本語のテキスト 🙂🙂 e\u0301 ﬁ İ ẞ \x00 \ufeff \U0010ffff",
    "a<|endoftext|> b <|endoftext|><|endoftext|>'s <s> </s> <unk> ▁x <0x41>",
    " " * 70 + "x" + "a" * 301 + "." * 97 + "1234567890" * 7,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int | str, n_words: int) -> str:
    """Generate random pronounceable words with few repeats."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_fuzz_strings(seed: int, count: int) -> list[str]:
    """Generate short random strings from characters that tokenizers often handle differently."""
    rng = random.Random(seed)
    fragments = [*"ab e'st\n\t\r  1!;é日\u00a0\u2003\x1c\x85🙂▁²", "'ll", "'re", "the"]
    fragments += ["aaaa", "    ", "<|endoftext|>", "....", "<s>"]
    random_chars = [
        chr(code_point) for code_point in rng.sample(range(0xE000, 0x32000), 40)
    ]
    return [
        "".join(rng.choices(fragments * 4 + random_chars, k=rng.randrange(24)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples or texts, whose ID is their index."""
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, [*(*row, "web")[:3], len(row[1] or "")]))
        for row in tuples
    ]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(rows)))
    return spark.createDataFrame(table)
