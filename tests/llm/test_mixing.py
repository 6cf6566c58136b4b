import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import lit, sequence, transform

from dailybars.llm import queries
from dailybars.llm.mixing import CorpusMixture, MixtureConfig, permute_index
from tests.compare import rows
from tests.llm.made_up import documents, split_words

SMALL_CONFIG = MixtureConfig(block_words=8, shard_blocks=16)


def reference_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate words by weight, iteratively redistributing any excess over the three-epoch cap."""
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            w for source, w in weights.items() if source not in capped
        )
        targets = {
            s: capped.get(s, remaining * w / (uncapped_weight or 1))
            for s, w in weights.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_follows_weights(usage, given: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in given:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = reference_allocation(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    result = usage.collect()
    expected = Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in given
    )
    assert Counter((row.doc_id, row.size, row.source) for row in result) == expected
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = round(row.target) / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5001
        for source, target in targets.items()
    )


def make_numbered_text(doc_id: int, n_words: int) -> str:
    return " \n".join(f"{doc_id}:{index}" for index in range(n_words))


@pytest.fixture(scope="module")
def given():
    sizes = {
        "Z": [3],
        "a": [40, 0, 9, 8],
        "empty": [0],
        "é": [4000, 100],
        "\uff5e": [700] * 2,
    }
    sizes |= {"🙂": [300, 1, 16], None: [90] * 9}
    doc_specs = [
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    ]
    return [
        (n, make_numbered_text(n, size) or None, source)
        for n, (source, size) in enumerate(doc_specs)
    ]


@pytest.fixture(scope="module")
def mix(spark, given):
    return CorpusMixture(documents(spark, given), [5, 2, 1], SMALL_CONFIG)


def test_query_meets_targets_without_python_udfs(spark, corpus_dir, corpus):
    usage = queries.source_mix(spark, corpus_dir)
    assert_follows_weights(
        usage, [(doc["doc_id"], doc["text"], doc["source"]) for doc in corpus]
    )
    plan = usage._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_mixture_caps_small_sources_at_three_epochs_and_is_deterministic(
    spark, given, mix
):
    assert_follows_weights(mix.usage(), given)
    reordered_mix = CorpusMixture(
        documents(spark, given[::-1]).repartition(3), [5, 2, 1], SMALL_CONFIG
    )
    assert rows(reordered_mix.spans()) == rows(mix.spans())


def test_blocks_and_documents_contain_sampled_words(given, mix):
    blocks = mix.blocks().collect()
    mixed_docs = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mixed_docs for word in split_words(row.text)
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == +Counter(dict(rows(mix.usage(), "doc_id", "taken")))
    assert (
        max(Counter(block.source for block in blocks if len(block.words) != 8).values())
        <= 3
    )
    for row in mixed_docs:
        original = given[row.doc_id][1]
        assert row.text == original or len(split_words(row.text)) < len(
            split_words(original)
        )
        assert (row.n_chars, row.size, row.epoch) == (len(row.text), "extra", "extra")


def test_shards_are_full_and_epochs_are_ordered(mix):
    slots = defaultdict(list)
    epochs = defaultdict(list)
    for shard, epoch, source, slot in rows(
        mix.slots(), "shard", "epoch", "source", "slot"
    ):
        slots[shard].append(slot)
        epochs[source].append(epoch)
    assert all(
        sorted(slots[shard]) == list(range(16)) for shard in range(len(slots) - 1)
    )
    assert all(
        source_epochs == sorted(source_epochs) for source_epochs in epochs.values()
    )


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    docs = documents(
        spark, [(n, "w " * 12_000, source) for n, source in enumerate("abc")]
    )
    weights = spark.createDataFrame(
        [("a", 3), ("b", 1), ("absent", 9)], ["source", "weight"]
    )
    counts = (
        CorpusMixture(docs, weights, MixtureConfig(block_words=1, shard_blocks=100))
        .shard_counts()
        .toPandas()
    )
    assert set(counts.source) == {"a", "b"}
    block_counts = counts[counts.source == "a"].blocks
    assert block_counts.mean() == 75 and block_counts.var() == pytest.approx(
        100 * 0.75 * 0.25, rel=0.25
    )


def test_deduplicates_identical_rows_but_keeps_distinct_rows_with_same_id(spark):
    distinct = [(1, "a b c", "s"), (1, "d e", "s"), (1, "a b c", "t"), (None, "f", "s")]
    assert_follows_weights(
        CorpusMixture(documents(spark, distinct * 2), [5, 2, 1], SMALL_CONFIG).usage(),
        distinct,
    )


def test_permute_index_is_bijective_and_key_dependent(spark):
    def build_permutation(size, key):
        indexes = sequence(lit(0), lit(size - 1))
        return transform(
            indexes, lambda index: permute_index(index, lit(size), lit(key))
        )

    permutations = (
        spark.range(1)
        .select(*(build_permutation(n, k) for n in (1, 2, 37) for k in (1, 2)))
        .first()
    )
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert sorted(permutations[-1]) != permutations[-1] != permutations[-2]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_empty_mixture(spark, texts):
    mix = CorpusMixture(documents(spark, texts), [5, 2, 1])
    assert rows(mix.usage(), "doc_id", "target", "taken") == [
        (n, 0, 0) for n in range(len(texts))
    ]
