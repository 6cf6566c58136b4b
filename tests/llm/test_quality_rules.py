import re
from collections import Counter

from dailybars.llm import queries
from dailybars.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    evaluate_quality_rules,
)
from tests.compare import rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_strings,
    generate_prose,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_statistics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_query_matches_reference_statistics_and_keeps_clean_text(
    spark, corpus_dir, corpus
):
    result = queries.quality_verdicts(spark, corpus_dir)
    assert result.columns[:8] == [*BASE_COLUMNS, "kept"]
    expected = sorted(
        reference_statistics(doc["doc_id"], doc["text"]) for doc in corpus
    )
    assert rows(result, *BASE_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_statistics_match_reference_on_edge_cases(spark):
    repeated_text = generate_prose(1, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_strings(3, 300),
        "a a a a",
        "a b c",
        "a b c",
        "x\n\n \n \nx\nx \nX\n<#>",
    ]
    texts += [
        f"{repeated_text} {generate_prose(2, n)} {repeated_text}" for n in (49, 50)
    ] + [generate_prose(3, n) for n in (49, 50)]
    input_rows = [
        (None, "nobody's"),
        *enumerate(texts),
        *[(999, generate_prose(4, 200_000))] * 2,
    ]
    assert rows(
        evaluate_quality_rules(documents(spark, input_rows)), *BASE_COLUMNS
    ) == [reference_statistics(*r) for r in input_rows]


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    banner = generate_prose("banner", 80)
    footers = [
        f"Copyright {2000 + n}{'.' * n}  {'ÄCME' if n % 2 else 'äcme'}"
        for n in range(6)
    ]
    input_rows = [
        (n, f"{generate_prose(n, 60)}\n\n{footers[n]}\n{banner}", None)
        for n in range(6)
    ]
    input_rows += [
        (6, f"{banner}\n{generate_prose(6, 29)}", None),
        (7, f"{banner}\n{generate_prose(7, 32)}", None),
    ]
    input_rows += [
        (10 + n, f"{generate_prose(10 + n, 5)}\n{banner}", "small") for n in range(5)
    ]
    docs = documents(spark, input_rows)

    assert rows(
        evaluate_quality_rules(docs), "doc_id", "removed_lines", "words_left", "kept"
    ) == [
        *((n, [2, 3], 60, True) for n in range(6)),
        (6, [0], 29, False),
        (7, [0], 32, False),
        *((10 + n, [], 85, True) for n in range(5)),
    ]
    filtered_docs = apply_quality_rules(docs)
    assert filtered_docs.dtypes == docs.dtypes
    expected = [(n, f"{generate_prose(n, 60)}\n") for n in range(6)] + [
        row[:2] for row in input_rows[8:]
    ]
    assert rows(filtered_docs, "doc_id", "text", "n_chars", "kept") == [
        (doc_id, text, len(text), "extra") for doc_id, text in expected
    ]


def test_line_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    footers = ["menu"] * 11 + ["legal"] * 10 + [""] * 79
    docs = documents(
        spark, [f"{generate_prose(n, 60)}\n{line}" for n, line in enumerate(footers)]
    )

    def count_cleaned_docs(thresholds):
        return (
            evaluate_quality_rules(docs, thresholds)
            .filter("size(removed_lines) > 0")
            .count()
        )

    assert count_cleaned_docs(QualityThresholds(line_share=0.1)) == 11
    assert (
        count_cleaned_docs(QualityThresholds(line_share=0.5, greatest_line_limit=9))
        == 21
    )


def test_duplicate_texts_and_rows_are_not_treated_as_boilerplate(spark):
    text = generate_prose(1, 60)
    input_rows = [(None, text), *((n, text) for n in range(20)), (19, text)]
    filtered_docs = apply_quality_rules(documents(spark, [*input_rows, (19, "short")]))
    assert rows(filtered_docs, "doc_id", "text") == input_rows


def test_empty_input_returns_no_rows(spark):
    assert rows(apply_quality_rules(documents(spark, []))) == []
