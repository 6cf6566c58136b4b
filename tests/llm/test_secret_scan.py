"""All keys and passwords in this module are dummy test values."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dailybars.llm import queries, secret_scan
from dailybars.llm.secret_scan import (
    SecretModel,
    find_secrets,
    fit_secret_model,
    redact_secrets,
)
from dailybars.sources.dataset import load_table
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
]
HEX = "0123456789abcdef"


def pattern_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    docs = load_table(spark, corpus_dir, "documents")
    return fit_secret_model(secret_scan.build_training_samples(docs))


def test_query_matches_reference_patterns_and_does_not_flag_prose(
    spark, corpus_dir, corpus
):
    result = queries.secret_spans(spark, corpus_dir)
    texts = {doc["doc_id"]: doc["text"] for doc in corpus}
    result_rows = result.collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(texts)
    for row in result_rows:
        text = texts[row.doc_id]
        expected_spans = [
            ":".join(map(str, span)) for span in pattern_spans(text, whole_matches=True)
        ]
        kind_counts = Counter(kind for kind, _, _ in pattern_spans(text))
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex)[:\d]+", row.spans) == expected_spans
        for start, end in re.findall(r"random:(\d+):(\d+)", row.spans):
            assert not text[int(start) : int(end)].isalpha()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'🙂 Token = "{HEX}" é': "assign:2:27,hex:11:27",
        "password = short, API_KEY: twelve.chars": "assign:18:39",
        "password = eleven.char": "",
        None: "",
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(cases.values())
    ]


def test_pattern_spans_match_reference_on_edge_cases(spark):
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "🙂",
    ]
    parts += ["AKIA", "abcdef01", "0123456", "XYZ12345", "é", "secret="]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmnop",
        HEX,
        HEX[1:],
        f"🙂 {HEX} " * 5000,
    ]
    input_rows = [
        (None, HEX),
        *enumerate(texts),
        *[(999, f"{generate_prose(1, 100_000)} token={HEX * 999}")] * 2,
    ]
    result = rows(find_secrets(documents(spark, input_rows), SecretModel()))
    assert result == [(doc_id, pattern_spans(text)) for doc_id, text in input_rows]
    assert {span.kind for _, spans in result for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_unseen_keys_and_ignores_unseen_identifiers(spark, model):
    rng = random.Random(2)
    alnum = string.ascii_letters + string.digits
    alphabets = [alnum, alnum + "+/", alnum + "-_", alnum[26:], HEX.upper()]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 40
    ]
    identifiers = """
        getElementsByClassName AbstractSingletonProxyFactoryBean XMLHttpRequestUpload
        MAXIMUM_RETRY_ATTEMPTS calculate_monthly_revenue internationalization
        src/main/resources/static how-to-bake-sourdough-bread-2021
        Donaudampfschifffahrtsgesellschaft convertUtf8ToBase64String
        -------------------------------- ________________________ xxxxxxxxxxxxxxxxxxxxxxxx
    """.split()
    spans_by_id = dict(
        rows(
            find_secrets(
                documents(spark, [f"é {x}, so" for x in keys + identifiers]), model
            )
        )
    )
    hits = [
        spans_by_id[doc_id] == [("random", 2, 2 + len(key))]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(hits) >= 0.98 * len(keys)
    assert [
        name
        for doc_id, name in enumerate(identifiers, len(keys))
        if spans_by_id[doc_id]
    ] == []


def test_log_ratio_matches_smoothed_bigram_counts(spark):
    samples = [("abab", True), ("aab", False), (None, True), ("ab", None), ("", False)]
    fitted_model = fit_secret_model(
        spark.createDataFrame(samples, "sample string, is_secret boolean")
    )
    expected = math.log(2.5 / (2 + 33.5)) - math.log(1.5 / (2 + 33.5))
    assert spark.range(1).select(fitted_model.log_ratio(lit("ab"))).first()[0] == round(
        expected, 2
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    cases = {
        f'🙂 token = "{HEX}" é': '🙂 token = "[SECRET]" é',
        f"{HEX}\ufeff and {HEX}": "[SECRET]\ufeff and [SECRET]",
        f"\ufeffsecret:x.{HEX}.y.{HEX}.z!": "\ufeffsecret:[SECRET]!",
        "use q7Zk2LxV9pB4wN8sYd3HfJ6u== here": "use [SECRET] here",
        f"{HEX} " * 3000: "[SECRET] " * 3000,
        **{text: text for text in EDGE_CASE_TEXTS[:-1]},
    }
    input_rows = [(None, "nobody's"), *enumerate(cases), *[(99, "twice")] * 2]
    docs = documents(spark, input_rows)
    redacted = redact_secrets(docs, model)
    assert redacted.dtypes == docs.dtypes
    expected = [(doc_id, cases.get(text, text)) for doc_id, text in input_rows]
    actual = rows(redacted, "doc_id", "n_chars", "text", "spans")
    for row, (doc_id, text) in zip(actual, expected, strict=True):
        assert row == (doc_id, len(text or ""), text, "extra")


def test_empty_input_returns_default_model_and_no_rows(spark):
    docs = documents(spark, [])
    assert fit_secret_model(secret_scan.build_training_samples(docs)) == SecretModel()
    assert rows(find_secrets(docs, SecretModel())) == []
