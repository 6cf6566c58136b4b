import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from dailybars.llm import queries
from dailybars.llm.url_filter import UrlRule, classify_urls, label_pages
from tests.compare import rows
from tests.llm.made_up import generate_prose


def pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.withColumns({name: lit(0) for name in ("host", "site", "rule", "bad")})


def make_host_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build synthetic page labels from a mapping of host to (bad pages, total pages)."""
    labelled = [
        (f"http://{host}/", n < n_bad)
        for host, (n_bad, total) in counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame(
        [*labelled, ("http://a.test/", None)], "url string, bad boolean"
    )


def test_query_applies_longest_matching_rule(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/pages.parquet")
    urls = {page["page_id"]: page["url"] for page in table.to_pylist()}
    result = queries.url_verdicts(spark, corpus_dir).collect()
    assert sorted(row.page_id for row in result) == sorted(urls)
    for row in result:
        assert f"://{row.host}{row.path}" in urls[row.page_id]
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        fallback = None, "block" if row.bad_rate_bound > 0.3 else "allow"
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda r: len(r[0]), default=fallback
        )


def test_edge_case_urls_and_rules_without_page_labels(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://EXAMPLE.com/en/A?b#c": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://u@É.net:80/es/": ("u@É.net:80", "/es/", None, "allow"),
        "http://net/fr/\n://x/": ("net", "/fr/\n://x/", "net/fr/", "block"),
        "://a.net?/es/": ("a.net", "", None, "allow"),
        f"http://{'a.' * 20_000}net/es/": (
            f"{'a.' * 20_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    }
    rules = (*queries.URL_RULES, UrlRule("allow", "net", "/fr/"))
    duplicated_pages = pages(spark, cases).union(pages(spark, cases))
    result = classify_urls(duplicated_pages, make_host_outcomes(spark, {}), rules).drop(
        "bad_rate", "bad_rate_bound"
    )
    assert rows(result) == sorted(
        [(n, *case) for n, case in enumerate(cases.values())] * 2
    )


def get_host_verdicts(spark, hosts, extra_counts) -> dict[str, str]:
    counts = {f"h{n}.good{n % 4}.co.uk": (n % 3, 30) for n in range(16)}
    counts |= {f"h{n}.farm.co.uk": (26 + n, 30) for n in range(4)}
    urls = pages(spark, [f"https://{host}/" for host in hosts])
    return dict(
        rows(
            classify_urls(urls, make_host_outcomes(spark, counts | extra_counts)),
            "host",
            "verdict",
        )
    )


def test_domain_prior_dominates_for_hosts_with_few_pages(spark):
    expected = {
        "once.good0.co.uk": "allow",
        "ok.farm.co.uk": "block",
        "new.farm.co.uk": "block",
        "new.other.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    small_host_counts = {"once.good0.co.uk": (1, 1), "ok.farm.co.uk": (0, 1)}
    assert get_host_verdicts(spark, expected, small_host_counts) == expected


def test_observed_rate_dominates_for_hosts_with_many_pages(spark):
    expected = {
        "h1.good1.co.uk": "allow",
        "rogue.good1.co.uk": "block",
        "me@rogue.good1.co.uk.:8080": "block",
        "ok.farm.co.uk": "allow",
    }
    large_host_counts = {"rogue.good1.co.uk": (36, 40), "ok.farm.co.uk": (0, 40)}
    assert get_host_verdicts(spark, expected, large_host_counts) == expected


def test_single_host_posterior_matches_manual_calculation(spark):
    outcomes = make_host_outcomes(spark, {"a.test": (7, 8)})
    result = classify_urls(pages(spark, ["http://a.test/"]), outcomes).first()
    assert result.bad_rate == pytest.approx(8 / 10)
    assert result.bad_rate_bound == pytest.approx(
        0.8 - 1.645 * (8 * 2 / (100 * 11)) ** 0.5
    )


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng, true_rates = random.Random(1), {}
    for domain in range(20):
        domain_mean = rng.uniform(0.05, 0.8)
        rates = (
            rng.betavariate(30 * domain_mean, 30 * (1 - domain_mean)) for _ in range(15)
        )
        true_rates |= {f"h{n}.d{domain}.test": rate for n, rate in enumerate(rates)}
    counts = {
        h: (sum(rng.random() < rate for _ in range(6)), 6)
        for h, rate in true_rates.items()
    }
    result = classify_urls(
        pages(spark, [f"http://{h}" for h in true_rates]),
        make_host_outcomes(spark, counts),
    )
    shrinkage_sse = sum(
        (rate - true_rates[host]) ** 2
        for host, rate in rows(result, "host", "bad_rate")
    )
    raw_sse = sum(
        (n_bad / total - true_rates[host]) ** 2
        for host, (n_bad, total) in counts.items()
    )
    assert shrinkage_sse < raw_sse / 3


def test_thin_and_noisy_pages_are_labelled_bad(spark):
    text = generate_prose(1, 60)
    input_rows = [
        ("good", f"<p class='#|#'>{text} &#169;</p><!-- {'$' * 99} -->"),
        ("none", None),
        ("noisy", text.replace(" ", "!! ")),
        ("thin", f"<p>few words</p><SCRIPT>'</p>{text}'</script><style>{text}"),
    ]
    labelled = label_pages(spark.createDataFrame(input_rows, "url string, html string"))
    assert rows(labelled) == [("good", False), ("noisy", True), ("thin", True)]


def test_empty_input_returns_no_rows(spark):
    assert rows(classify_urls(pages(spark, []), make_host_outcomes(spark, {}))) == []
