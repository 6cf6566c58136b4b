import random
from collections import Counter
from itertools import combinations

import pytest

from dailybars.llm import jaccard, queries
from dailybars.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from dailybars.llm.shingles import SimilarityConfig, compute_prefix_signatures
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose, split_words


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], percent: int = 80
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= percent * len(a | b) > 0
    ]


def reference_clusters(texts: list, width: int = 5, percent: int = 80) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    labels = list(range(len(sets)))
    for edge in brute_force_similar_pairs(sets, percent):
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]


def generate_near_duplicates(
    seed: int, count: int, lengths=(8, 13, 30, 45, 70, 140)
) -> list[str]:
    """Generate texts by single-word edits, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(seed + length, length).split() for length in lengths]
    while len(texts) < count:
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words) - 1, len(words), rng.randrange(len(words))])
        words[pos : pos + rng.randrange(2)] = rng.choices("xyz", k=rng.randrange(2))
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    texts = [doc["text"] for doc in sorted(corpus, key=lambda doc: doc["doc_id"])]
    assert rows(queries.near_duplicates(spark, corpus_dir)) == reference_clusters(texts)


def test_handles_edge_case_texts_and_exact_threshold(spark):
    long_text = generate_prose(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n B ",
        "b a",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    texts += ["a a a a a", "a a a a a a a", "a a a a", long_text, f"{long_text} end"]
    texts += [
        generate_prose(2, 8),
        generate_prose(2, 9),
        generate_prose(3, 83),
        generate_prose(3, 104),
        generate_prose(4, 84),
        generate_prose(4, 104),
    ]
    assert rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == reference_clusters(texts)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(class_limits=(3, 12)), SimilarityConfig(2, 60, (2,))],
)
def test_finds_all_similar_pairs_near_threshold(spark, similarity, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 7)
    texts = generate_near_duplicates(similarity.percent, 300)
    docs = documents(spark, texts)
    expected = reference_clusters(texts, similarity.words, similarity.percent)
    assert rows(find_near_duplicate_groups(docs, similarity)) == expected

    pairs, members = find_similar_pairs(docs, similarity)
    digests = dict(rows(members))
    sets = [shingles(text, similarity.words) for text in texts]
    assert rows(pairs) == sorted(
        {
            (
                *sorted([digests[i], digests[j]]),
                len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
            )
            for i, j in brute_force_similar_pairs(sets, similarity.percent)
            if sets[i] != sets[j]
        }
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 95])
@pytest.mark.parametrize("limits", [(), (4,), (2, 20), (0, 0, 0)])
def test_similar_sets_share_signature_with_valid_overlap_bound(percent, limits):
    sets = list(
        {
            shingles(text, 1)
            for text in generate_near_duplicates(percent, 150, (9, 16, 33, 60))
        }
    )
    doc_freq = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    hashes = {
        shingle: random.Random(shingle[0]).getrandbits(62) for shingle in doc_freq
    }

    def compute_signatures(shingle_set):
        shared = sorted(
            (doc_freq[s], hashes[s]) for s in shingle_set if doc_freq[s] > 1
        )
        classes = [1 + sum(count > limit for limit in limits) for count, _ in shared]
        similarity = SimilarityConfig(1, percent, limits)
        return compute_prefix_signatures(
            len(shingle_set), [shingle for _, shingle in shared], classes, similarity
        )

    signatures = list(map(compute_signatures, sets))
    for i, j in brute_force_similar_pairs(sets, percent):
        bounds = [
            min(signatures[i][s], signatures[j][s])
            for s in signatures[i].keys() & signatures[j].keys()
        ]
        assert max(bounds, default=0) >= len(sets[i] & sets[j])


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark, monkeypatch):
    words = generate_prose(1, 120).split()
    texts = [
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]])
        for n in range(900)
    ]
    shared_prefix = generate_prose(2, 70)
    texts += [f"{shared_prefix} {generate_prose(n, 14)}" for n in range(10, 310)]
    candidate_counts = []
    original_candidates = jaccard._candidates

    def spy_candidates(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(jaccard, "_candidates", spy_candidates)
    actual = rows(find_near_duplicate_groups(documents(spark, texts)), "component_id")
    assert actual == [(0,)] * 900 + [(n,) for n in range(900, 1200)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(1, 60)
    other = generate_prose(2, 60)
    expected = [
        (None, "nobody's"),
        (2, f"{text} more"),
        (3, other),
        (4, None),
        (5, ""),
        (7, "seven"),
    ]
    duplicates = [(None, text), (7, text), (3, other), (9, other.upper()), (4, None)]
    docs = documents(spark, duplicates + expected)
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert rows(result, "doc_id", "text", "label") == [
        (*row, "extra") for row in expected
    ]


def test_blank_texts_are_not_grouped_when_one_shares_id_with_duplicate(spark):
    text = generate_prose(1, 20)
    docs = documents(spark, [(1, text), (1, ""), (2, text), (3, None), (4, " ")])
    actual = rows(find_near_duplicate_groups(docs))
    assert actual == [(1, 0, 1), (1, 16, 1), (2, 16, 1), (3, 0, 3), (4, 0, 4)]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
