"""Column expressions and joins shared by the document operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from dailybars.functions.names import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc_id", "row_hash")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def whole_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit(""))).alias(name)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_key(*content_columns: str) -> list[Column]:
    """Return ``doc_id`` and a ``row_hash`` that distinguishes rows with duplicate or null ids."""
    values = (column(name).cast("string") for name in content_columns)
    null_flags = (column(name).isNull() for name in content_columns)
    return [doc_id(), xxhash64(*values, *null_flags).alias("row_hash")]


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid column name collisions."""
    return struct(*map(column, docs.columns)).alias("row")


def join_decisions(
    docs: DataFrame,
    content_columns: Sequence[str],
    decisions: DataFrame,
    once: bool = False,
) -> DataFrame:
    """Join each document's ``row_struct`` to ``decisions`` on its ``row_key``.

    The join key includes the id, so duplicate texts do not cause skew. If ``once`` is set, rows
    are deduplicated by key. Either way, the texts are shuffled at most once.
    """
    # If the keys differed in nullability, the join would cast one and reshuffle that side.
    key_type = "struct<doc_id: long, row_hash: long>"
    keyed_docs = docs.select(
        struct(*row_key(*content_columns)).cast(key_type).alias("key"), row_struct(docs)
    )
    keyed_decisions = decisions.withColumn("key", struct(*ROW_KEY).cast(key_type)).drop(
        *ROW_KEY
    )
    return (keyed_docs.dropDuplicates(["key"]) if once else keyed_docs).join(
        keyed_decisions, "key"
    )


def unpack_rows(df: DataFrame, new_text: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing ``text`` with ``new_text``.

    If present, ``n_chars`` is recomputed for rows whose text changed.
    """
    updated = df.select("row", new_text.alias("text"))
    fields = {name: col("row")[name] for name in df.schema["row"].dataType.names}
    if "n_chars" in fields:
        is_unchanged = col("text").eqNullSafe(fields["text"])
        n_chars = when(is_unchanged, fields["n_chars"]).otherwise(
            length("text").cast(df.schema["row"].dataType["n_chars"].dataType)
        )
        fields["n_chars"] = n_chars
    fields["text"] = col("text")
    return updated.select(*(value.alias(name) for name, value in fields.items()))
