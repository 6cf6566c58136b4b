"""Mix sources to target weights in fixed-length blocks, using only DataFrame functions.

Each source's documents are concatenated in pseudorandom order and split into blocks. The number of
blocks that each output shard takes from each source is multinomial, conditioned on the totals so
that every source meets its target word count exactly. A source's draws are numbered across shards,
and a permutation keyed by source and epoch maps each number to a block. No block is therefore
repeated until every block in its source has been used.

All planning uses word counts only. Running totals within a source are computed in slices, so only
the table with one row per source is ever processed in a single task. Texts are joined once, at the
end.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dailybars.errors import ConfigError
from dailybars.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    join_decisions,
    row_key,
    unpack_rows,
    whole_text,
    word_count,
)
from dailybars.operators.frames import join_skewed
from dailybars.operators.ranking import with_running_totals
from dailybars.scratch import materialize

_CONTENT_COLUMNS = ("text", "source")
_TICKETS_PER_ROW = 4096
_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``total_share`` of the corpus's words, up to ``max_epochs`` per source."""

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 512
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.max_epochs, self.block_words, self.shard_blocks) < 1
            or self.total_share < 0
        ):
            raise ConfigError(
                "a mix needs positive epochs and sizes, and no negative share"
            )


class CorpusMixture:
    """A weighted mixture of documents, deterministic for the same rows and settings.

    ``weights`` is either a DataFrame with ``source`` and ``weight`` columns, or a list of numbers
    assigned round-robin to the sources in code point order. Sources without a positive weight are
    excluded. Null is a valid source and sorts last. Texts without words are never sampled. Rows
    are deduplicated on id, source and text; a shared or null id alone does not make a duplicate.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame | Sequence[float],
        config: MixtureConfig = MixtureConfig(),
    ):
        self._docs, self._mixing = docs, config
        source = col("source").cast("string").alias("source")
        row_sizes = docs.select(
            *row_key(*_CONTENT_COLUMNS), source, word_count(whole_text()).alias("size")
        )
        doc_sizes = materialize(row_sizes.distinct())
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self.targets = materialize(
            _compute_source_targets(_with_source_weights(source_sizes, weights), config)
        )

        random_order = [xxhash64(*ROW_KEY, lit(config.seed)), *ROW_KEY]
        running_sizes = with_running_totals(
            doc_sizes, ["source"], random_order, {"size": col("size")}
        )
        start = (col("running_size") - col("size")).alias("start")
        self._layout = running_sizes.select(*doc_sizes.columns, start)

    def shard_counts(self) -> DataFrame:
        """Return the number of ``blocks`` drawn for each ``shard`` and ``source``.

        Each draw gets a global index (``ticket``), which is permuted to assign it to a shard.
        """
        preceding_window = Window.orderBy("source").rowsBetween(
            Window.unboundedPreceding, -1
        )
        draw_ranges = self.targets.filter(col("draws") > 0).select(
            "source",
            "draws",
            zeroifnull(F.sum("draws").over(preceding_window)).alias("first"),
            F.sum("draws").over(Window.partitionBy()).alias("tickets"),
        )
        last = col("first") + col("draws") - 1
        chunks = draw_ranges.withColumn(
            "run", explode(sequence("first", last, lit(_TICKETS_PER_ROW)))
        )
        chunk_indices = sequence("run", least(col("run") + _TICKETS_PER_ROW - 1, last))
        draws = _repartition_for_explode(chunks, "run").withColumn(
            "ticket", explode(chunk_indices)
        )
        position = permute_index(col("ticket"), col("tickets"), lit(self._mixing.seed))
        shard = _div(position, self._mixing.shard_blocks).alias("shard")
        assignments = draws.select(shard, "source")
        return assignments.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def slots(self) -> DataFrame:
        """Return ``source``, ``epoch``, ``block`` and ``length`` for each ``shard`` and ``slot``.

        Only the last block of an epoch or of a source's target can be partial.
        """
        block_words = self._mixing.block_words
        seed = lit(self._mixing.seed)
        blocks = col("blocks")
        draw_end = col("running_blocks")
        counts = with_running_totals(
            self.shard_counts(), ["source"], ["shard"], {"blocks": blocks}
        )
        draw_ranges = _repartition_for_explode(counts, "shard")
        draw = explode(sequence(draw_end - blocks, draw_end - 1))
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64("source", "draw", seed), "source"
        )
        slots = draw_ranges.select("shard", "source", draw.alias("draw")).withColumn(
            "slot", row_number().over(shard_window) - 1
        )

        size = col("source_size")
        blocks_per_epoch = _div(size + block_words - 1, block_words)
        full_blocks = _div(size, block_words)
        epoch = _div(col("draw"), blocks_per_epoch)
        index = col("draw") % blocks_per_epoch
        key = xxhash64("source", epoch, seed)
        block = when(
            index < full_blocks, permute_index(index, full_blocks, key)
        ).otherwise(index)
        remaining_words = least(size, col("words") - epoch * size) - index * block_words
        return join_skewed(slots, self.targets, ["source"]).select(
            "shard",
            "slot",
            "source",
            epoch.alias("epoch"),
            block.alias("block"),
            least(remaining_words, lit(block_words)).alias("length"),
        )

    def spans(self) -> DataFrame:
        """Return each slot's document spans: ``n_words`` from ``first_word``, placed at ``position``."""
        block_words = self._mixing.block_words
        doc_start = col("start")
        doc_end = doc_start + col("size")
        blocks = explode(
            sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
        )
        doc_blocks = self._layout.filter(col("size") > 0).withColumn("block", blocks)
        block_start = col("block") * block_words
        span_start = greatest(doc_start, block_start)
        span_end = least(doc_end, block_start + col("length"))
        spans = join_skewed(doc_blocks, self.slots(), ["source", "block"]).filter(
            span_start < span_end
        )
        return spans.select(
            "shard",
            "slot",
            "source",
            "epoch",
            *ROW_KEY,
            (span_start - block_start).alias("position"),
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
            "size",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, source ``target`` and words ``taken``."""
        sampled_counts = (
            self.spans().groupBy(*ROW_KEY).agg(F.sum("n_words").alias("taken"))
        )
        doc_usage = join_skewed(self._layout, sampled_counts, ROW_KEY, "left").fillna(
            0, "taken"
        )
        return join_skewed(doc_usage, self.targets, ["source"]).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``source`` and ``words`` for each ``shard`` and ``slot``."""
        span = struct("shard", "slot", "source", "position", "first_word", "n_words")
        doc_spans = (
            self.spans().groupBy(*ROW_KEY).agg(collect_list(span).alias("spans"))
        )
        words = regexp_extract_all("row.text", lit(WORD_PATTERN), 0)
        spans_with_words = _map_word_spans(
            words, lambda span, span_words: span.withField("words", span_words)
        )
        span_rows = join_decisions(
            self._docs, _CONTENT_COLUMNS, doc_spans, once=True
        ).select(inline(spans_with_words))
        sorted_spans = sort_array(collect_list(struct("position", "words")))
        by_slot = span_rows.groupBy("shard", "slot", "source")
        return by_slot.agg(flatten(sorted_spans.words).alias("words"))

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per sampled document and epoch.

        If an epoch samples only some of a document's blocks, the text contains only their words.
        """
        doc_spans = self.spans().groupBy(*ROW_KEY, "epoch")
        doc_spans = doc_spans.agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("spans"),
            (F.sum("n_words") == F.max("size")).alias("whole"),
        )
        spaced_words = regexp_extract_all(
            "row.text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        excerpt = array_join(
            flatten(_map_word_spans(spaced_words, lambda _, span_words: span_words)), ""
        )
        text = when(col("whole"), col("row.text")).otherwise(excerpt)
        return unpack_rows(
            join_decisions(self._docs, _CONTENT_COLUMNS, doc_spans, once=True), text
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``[0, size)``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _with_source_weights(
    source_sizes: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = join_skewed(source_sizes, source_weights, ["source"], "left")
    else:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weighted = source_sizes.withColumn(
            "weight", lit(list(weights))[source_index % len(weights)]
        )
    return weighted.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )


def _compute_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's word ``target``, rounded target (``words``) and block count (``draws``).

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Capping the next
    source raises the remaining words per unit of weight if and only if it would exceed its cap,
    so the final level is the maximum.
    """
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * config.max_epochs).otherwise(0)
    cap_ratio_window = Window.orderBy(try_divide(cap, weight), "source")
    full_window = cap_ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum(size).over(full_window) * config.total_share
    remaining_words = budget - zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(full_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    target = least(
        cap.cast("double"), zeroifnull(F.max("level").over(full_window)) * weight
    )

    words = col("words")
    block_words = config.block_words
    full_epoch_draws = _div(words, size) * _div(size + block_words - 1, block_words)
    draws = full_epoch_draws + _div(words % size + block_words - 1, block_words)
    return (
        levels.select("source", "weight", "source_size", target.alias("target"))
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("draws", when(size > 0, draws).otherwise(0))
    )


def _map_word_spans(words: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(span, span_words)`` to each of a row's ``spans``, splitting the text only once."""

    def map_spans(word_array: Column) -> Column:
        return transform(
            "spans",
            lambda span: func(
                span, F.slice(word_array, span.first_word + 1, span.n_words)
            ),
        )

    return transform(array(words), map_spans)[0]


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition before an explode, with an explicit count so Spark won't coalesce the small input."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )
