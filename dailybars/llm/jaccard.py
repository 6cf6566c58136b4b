"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Prune documents with too many unique shingles to match anything. This removes most documents.
2. Deduplicate the remaining shingle sets.
3. Sort each set's shingles by frequency and emit prefix signatures.
4. Compute the exact similarity of sets that share a signature.

When grouping, step 4 starts with one pivot per signature, then compares only sets that are not yet
connected. A large group of near duplicates therefore costs only a few comparisons per member.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dailybars.llm.batches import slice_batches
from dailybars.llm.documents import ROW_KEY, doc_id, join_decisions, row_key, whole_text
from dailybars.llm.shingles import (
    SimilarityConfig,
    compute_prefix_signatures,
    build_shingle_sets,
)
from dailybars.operators.components import find_component_roots
from dailybars.operators.frames import empty_frame, join_skewed
from dailybars.scratch import Materializer, materialize, temporary_tables

_ENTRY_COLUMNS = ("own_share", "set", "size", "overlap", "label")
_TILE_SIDE = 1024
_MAX_BROADCAST_IDS = 1_000_000
_SHINGLES_PER_SLICE = 1 << 16
# Pick new pivots while unresolved pairs per entry exceed _PAIRS_PER_ENTRY and the last round
# reduced the pair count to less than _WORTHWHILE_SHARE of its previous value.
_PAIRS_PER_ENTRY = 4
_WORTHWHILE_SHARE = 0.8


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    Null texts and texts without words match nothing. Rows with duplicate or null ids are compared
    like any other; ``component_id`` is null only if every id in the group is null.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    representative_keys = (
        _assign_groups(docs, similarity)
        .filter(col("first") == _id_sort_key())
        .select(*ROW_KEY)
    )
    return join_decisions(
        docs, ["text"], representative_keys.distinct(), once=True
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

    The first DataFrame has ``digest``, ``other_digest`` (the greater of the two) and ``jaccard``;
    the second has ``doc_id`` and ``digest``. Unlike the grouped output, the number of pairs can
    grow quadratically with group size.
    """
    doc_summaries = materialize(_summarize_shingle_sets(docs, similarity))
    with temporary_tables(docs.sparkSession) as store:
        sets = store(_find_candidate_sets(docs, doc_summaries, similarity, store))
        entries = store(
            _filter_unresolved_entries(store(_build_signature_index(sets, similarity)))
        )
        matches = _verify_pairs(
            _generate_unresolved_pairs(entries), sets, similarity, store
        )
        digest_cols = ("digest", "other_digest")
        ordered = matches.select(
            least(*digest_cols), greatest(*digest_cols), "jaccard"
        ).toDF(*digest_cols, "jaccard")
        return materialize(ordered), doc_summaries.select("doc_id", "digest")


def _id_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last."""
    return struct(col("doc_id").isNull().alias("anonymous"), *ROW_KEY)


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, shingle set ``size`` and ``first``, its group's minimum sort key."""
    with temporary_tables(docs.sparkSession) as store:
        doc_summaries = store(_summarize_shingle_sets(docs, similarity))
        sets = store(_find_candidate_sets(docs, doc_summaries, similarity, store))
        roots = _find_set_roots(
            store(_build_signature_index(sets, similarity)), sets, similarity, store
        )

        labels = _with_component_labels(sets.select("set", "digest"), roots)
        rows = store(
            join_skewed(doc_summaries, labels, ["digest"], "left").drop("digest", "set")
        )
        singletons = rows.filter("label IS NULL")
        grouped = rows.filter("label IS NOT NULL")
        representatives = grouped.groupBy("label").agg(
            F.min(_id_sort_key()).alias("first")
        )
        assigned = join_skewed(grouped, representatives, ["label"])
        return materialize(
            assigned.unionByName(singletons.withColumn("first", _id_sort_key())).drop(
                "label"
            )
        )


def _summarize_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(*row_key("text"), whole_text())
    return build_shingle_sets(texts, similarity.words, share=0).drop("shingles")


def _find_candidate_sets(
    docs: DataFrame,
    doc_summaries: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return the distinct shingle sets that may have a match, each with a numeric ``set`` id.

    Sets are pruned by counting shingles that occur in no other row. For typical text, it suffices
    to sample the hash space at twice the fraction of unique shingles that a matching set may have.
    Any set that the sample fails to prune simply proceeds to the exact search.
    """
    texts = docs.select(doc_id(), whole_text())
    sampled_sets = build_shingle_sets(
        texts, similarity.words, share=(100 - similarity.percent) / 50
    )
    by_shingle = sampled_sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    frequencies = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_shingles = frequencies.filter("holders = 1").select(
        "doc_id", lit(-1).alias("shared")
    )
    sizes = doc_summaries.filter("size > 0").select(
        "doc_id", col("size").alias("shared"), "size"
    )
    by_doc = sizes.unionByName(unique_shingles, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    may_match = 100 * F.sum("shared") >= similarity.percent * F.min("size")
    candidate_ids = store(
        by_doc.agg(may_match.alias("may_link")).filter("may_link").select("doc_id")
    )

    sets = build_shingle_sets(_filter_by_ids(texts, candidate_ids), similarity.words)
    # A text without words can pass the filter if it shares its id with another row.
    distinct_sets = sets.filter("size > 0").drop("doc_id").dropDuplicates(["digest"])
    return distinct_sets.withColumn("set", monotonically_increasing_id())


def _filter_by_ids(rows: DataFrame, materialized_ids: DataFrame) -> DataFrame:
    """Semi-join wide rows to ids, broadcasting the ids when small enough to avoid a shuffle."""
    can_broadcast = materialized_ids.count() <= _MAX_BROADCAST_IDS
    ids = broadcast(materialized_ids) if can_broadcast else materialized_ids
    return join_skewed(rows, ids, materialized_ids.columns, "left_semi")


def _build_signature_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``signature`` and ``set``, bounding its ``overlap`` with other sets."""
    exploded = sets.select("set", "size", explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy("shingle").agg(count("*").alias("frequency"))
    shared = join_skewed(exploded, frequencies.filter("frequency > 1"), ["shingle"])
    shared_per_set = shared.groupBy("set", "size").agg(
        collect_list(struct("frequency", "shingle")).alias("shared"),
        count("*").alias("n_shared"),
    )
    candidates = shared_per_set.filter(
        100 * col("n_shared") >= similarity.percent * col("size")
    )

    def compute_signatures(size: int, shared_shingles: pa.ListScalar) -> dict[int, int]:
        frequency, shingle = (
            field.to_numpy() for field in shared_shingles.values.flatten()
        )
        order = np.lexsort((shingle, frequency))
        classes = np.searchsorted(sorted(similarity.class_limits), frequency[order]) + 1
        return compute_prefix_signatures(
            size, shingle[order].tolist(), classes.tolist(), similarity
        )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shared", _SHINGLES_PER_SLICE):
            signatures = list(
                map(compute_signatures, batch["size"].to_pylist(), batch["shared"])
            )
            bounds = pa.array(signatures, pa.map_(pa.int64(), pa.int64()))
            yield batch.drop_columns("shared").append_column("bounds", bounds)

    with_signatures = candidates.mapInArrow(
        add_signatures, "set long, size long, n_shared long, bounds map<long, long>"
    )
    return with_signatures.select(
        explode("bounds").alias("signature", "overlap"),
        "set",
        "size",
        (1 - col("n_shared") / col("size")).cast("float").alias("own_share"),
        col("set").alias("label"),
    )


def _find_set_roots(
    entries: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find the sets' connected-component roots. An entry's ``label`` is its set's current root."""

    def merge_components(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = _verify_pairs(pairs, sets, similarity, store).select(
            "label", "other_label"
        )
        return find_component_roots(roots.union(edges))

    roots = empty_frame(sets.sparkSession, "node: long, root: long")
    entries = entries.withColumn("outside", lit(True))
    prev_n_pairs = math.inf
    while True:
        pivot_pairs = _pair_with_pivots(entries, similarity)
        roots = merge_components(roots, pivot_pairs)
        non_pivots = pivot_pairs.filter("set != other.set").select(
            "signature", *_ENTRY_COLUMNS
        )
        entries = store(
            _filter_unresolved_entries(store(_with_component_labels(non_pivots, roots)))
        )
        unresolved_pair_count = zeroifnull(F.sum(when(col("outside"), col("n_all"))))
        n_entries, n_pairs = entries.agg(count("*"), unresolved_pair_count).first()
        if (
            not _PAIRS_PER_ENTRY * n_entries
            < n_pairs
            < _WORTHWHILE_SHARE * prev_n_pairs
        ):
            return (
                merge_components(roots, _generate_unresolved_pairs(entries))
                if n_pairs
                else roots
            )
        prev_n_pairs = n_pairs


def _pair_with_pivots(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Join each entry to its signature's pivot, returned in the ``other`` column.

    The pivot is the ``outside`` entry with the lowest fraction of unique shingles. Entries that
    could not match even the smallest set with their signature are dropped.
    """
    pivot = F.min(when(col("outside"), struct(*_ENTRY_COLUMNS))).alias("other")
    pivots = entries.groupBy("signature").agg(pivot, F.min("size").alias("least_size"))
    may_match = similarity.suffices(col("overlap"), col("size"), col("least_size"))
    return join_skewed(entries, pivots, ["signature"]).filter(may_match)


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = join_skewed(
        rows, roots.withColumnRenamed("node", "set"), ["set"], "left"
    )
    return with_roots.withColumn("label", coalesce("root", "set")).drop("root")


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep entries whose signature has multiple labels.

    ``outside`` flags entries that do not have their signature's most frequent label.
    """
    label_counts = entries.groupBy("signature", "label").count()
    signature_stats = label_counts.groupBy("signature").agg(
        F.sum("count").alias("n_all"),
        F.max(struct("count", "label")).alias("commonest"),
    )
    signature_stats = signature_stats.withColumn(
        "n_outside", expr("n_all - commonest.count")
    )
    unresolved = join_skewed(
        entries, signature_stats.filter("n_outside > 0"), ["signature"]
    )
    return unresolved.withColumn("outside", expr("label != commonest.label")).drop(
        "commonest"
    )


def _generate_unresolved_pairs(entries: DataFrame) -> DataFrame:
    """Pair each ``outside`` entry with every ``other`` entry that shares its signature.

    The join is split into tiles of bounded size.
    """

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_tiles, n_other_tiles = (
            ceil(col(f"n_{name}") / _TILE_SIDE) for name in (side, other_side)
        )
        salted = df.withColumn(f"{side}_tile", pmod(xxhash64("set"), n_tiles) + 1)
        return salted.withColumn(
            f"{other_side}_tile", explode(sequence(lit(1), n_other_tiles))
        )

    join_keys = ["signature", "outside_tile", "all_tile"]
    outside_entries = assign_tiles(entries.filter("outside"), "outside", "all").select(
        *join_keys, *_ENTRY_COLUMNS
    )
    other = struct(*_ENTRY_COLUMNS, "outside").alias("other")
    all_entries = assign_tiles(entries, "all", "outside").select(*join_keys, other)
    return outside_entries.join(all_entries, join_keys).filter(
        "NOT other.outside OR set < other.set"
    )


def _candidates(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Reduce entry pairs to distinct set pairs that have different labels and may match."""
    max_overlap = least("overlap", "other.overlap")
    may_match = similarity.suffices(max_overlap, col("size"), col("other.size"))
    endpoints = struct("set", "label"), struct("other.set", "other.label")
    low = least(*endpoints)
    high = greatest(*endpoints)
    candidates = pairs.filter("label != other.label").filter(may_match)
    ordered = candidates.select(low.set, low.label, high.set, high.label).distinct()
    return ordered.toDF("set", "label", "other_set", "other_label")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    candidates = store(_candidates(pairs, similarity))
    candidate_ids = candidates.select(explode(array("set", "other_set")).alias("set"))
    sets = _filter_by_ids(sets, store(candidate_ids.distinct()))
    other_sets = sets.toDF(*(f"other_{name}" for name in sets.columns))
    with_left_set = join_skewed(candidates, sets, ["set"])
    with_both_sets = join_skewed(with_left_set, other_sets, ["other_set"])
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
    size = col("size")
    other_size = col("other_size")
    matches = with_both_sets.filter(similarity.suffices(overlap, size, other_size))
    return matches.withColumn("jaccard", overlap / (size + other_size - overlap))
