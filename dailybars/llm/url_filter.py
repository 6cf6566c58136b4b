"""Allow or block URLs using explicit rules and host reputation.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on
the rate of the rest of its registered domain, the domain's on the rest of its suffix, and the
suffix's on all other pages. Each prior's strength is estimated from the overdispersion at that
level. Hosts with few pages shrink towards their domain, while hosts with many rely on their own data.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from dailybars.errors import ConfigError
from dailybars.llm.documents import whole_text, word_count
from dailybars.operators.frames import join_skewed
from dailybars.scratch import materialize

_LEVELS = ("suffix", "domain", "site")
_LEAST_STRENGTH, _GREATEST_STRENGTH = 2.0, 200.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching on the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ConfigError(f"a rule must allow or block, not {self.verdict}")


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts by reputation.

    A host is blocked if its bad-page rate minus ``deviations`` standard deviations exceeds
    ``max_bad_rate``. ``long_suffixes`` lists the multi-label public suffixes.
    """

    max_bad_rate: float = 0.3
    deviations: float = 1.645
    long_suffixes: Sequence[str] = (
        *("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "org.au", "co.nz", "co.za"),
        *("co.jp", "co.kr", "co.in", "com.cn", "com.tw", "com.br", "com.mx", "com.tr"),
    )


def label_pages(
    pages: DataFrame, min_words: int = 50, max_symbol_percent: int = 5
) -> DataFrame:
    """Return ``url`` and a heuristic ``bad`` label for unlabelled pages.

    A page is bad if it has too few words or too many symbols. Pages with null ``html`` are dropped.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,8};"
    )
    visible_text = regexp_replace(whole_text("html"), markup_pattern, " ").alias("text")
    texts = pages.filter(col("html").isNotNull()).select("url", visible_text)
    n_symbols = regexp_count("text", lit("[#*$%|!]"))
    is_noisy = 100.0 * n_symbols > max_symbol_percent * length("text").cast("long")
    return texts.select(
        "url", ((word_count(col("text")) < min_words) | is_noisy).alias("bad")
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    The longest matching rule applies, with ties broken by list order. If none matches, the verdict
    falls back to host reputation, learned from ``outcomes`` (``url`` and boolean ``bad``; every row
    with a non-null ``bad`` counts). ``bad_rate`` is the posterior mean and ``bad_rate_bound`` its
    lower bound. A host without outcomes uses its prior. URLs that are null or lack ``://`` get an
    empty host and path and share one reputation. With no outcomes at all, only rules can block.
    """
    parsed_pages = _with_host_levels(pages.select("page_id", *_host_and_path()), config)
    labelled = outcomes.filter(col("bad").isNotNull()).select("bad", *_host_and_path())
    site_counts = materialize(
        _with_host_levels(labelled, config)
        .groupBy(*_LEVELS)
        .agg(count("*").alias("pages"), count_if("bad").alias("bad"))
    )
    total_pages, total_bad = site_counts.agg(
        *(zeroifnull(F.sum(c)) for c in ("pages", "bad"))
    ).first()
    strengths = _estimate_prior_strengths(site_counts)

    hosts = parsed_pages.select(*_LEVELS).distinct()
    for depth, level in enumerate(_LEVELS, 1):
        counts = _aggregate_by_level(site_counts, depth).toDF(
            *_LEVELS[:depth], f"{level}_pages", f"{level}_bad"
        )
        hosts = join_skewed(hosts, counts, _LEVELS[:depth], "left")
    rate, concentration = _posterior(total_pages, total_bad, strengths)
    stddev = sqrt(rate * (1 - rate) / (concentration + 1))
    lower_bound = greatest(lit(0.0), rate - config.deviations * stddev)
    site_rates = materialize(
        hosts.select(
            "site", rate.alias("bad_rate"), lower_bound.alias("bad_rate_bound")
        )
    )

    joined = join_skewed(parsed_pages, site_rates, ["site"]).withColumn(
        "rule", _match_longest_rule(rules)
    )
    host_verdict = when(col("bad_rate_bound") > config.max_bad_rate, "block").otherwise(
        "allow"
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", host_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def _host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(whole_text("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    lowercase_host = translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return [lowercase_host.alias("host"), path.alias("path")]


def _with_host_levels(df: DataFrame, config: ReputationConfig) -> DataFrame:
    """Add the ``site``, registered ``domain`` and public ``suffix`` columns.

    ``site`` is the host without user info, port or trailing dot. An IP address is its own domain
    and has an empty suffix.
    """
    with_site = df.withColumn(
        "site", regexp_replace("host", r"(?s)\A.*@|\.?(:\d*)?\z", "")
    )
    suffix = "|".join([*map(re.escape, config.long_suffixes), "[^.]*"])
    domain_pattern = rf"(?<![^.])(?:[^.]+\.)?({suffix})\z"
    is_ip = col("site").rlike(r"\A(\[.*|[\d.]+)\z")
    domain = when(is_ip, col("site")).otherwise(
        regexp_extract("site", domain_pattern, 0)
    )
    suffix = when(is_ip, "").otherwise(regexp_extract("site", domain_pattern, 1))
    return with_site.withColumns({"domain": domain, "suffix": suffix})


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(matches_host & col("path").startswith(rule.path), struct(*fields))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _aggregate_by_level(site_counts: DataFrame, depth: int) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("pages", "bad"))
    return site_counts.groupBy(*_LEVELS[:depth]).agg(*sums)


def _estimate_prior_strengths(site_counts: DataFrame) -> list[float]:
    """Estimate each level's prior strength, as a pseudo-count of pages, by the method of moments.

    Under a beta-binomial with correlation r, the chi-square statistic of a parent's k children,
    with n pages each and N in total, is about (k - 1) + r * (N - sum(n * n) / N - (k - 1)). The
    prior strength is 1 / r - 1. If no parent has children to compare, the minimum strength is used.
    """
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    rate = F.sum(bad) / F.sum(pages)
    dof = count("*") - 1
    chi_square = try_divide(
        F.sum(bad * bad / pages) - F.sum(bad) * rate, rate * (1 - rate)
    )
    scale = F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof

    strengths = []
    for depth in range(len(_LEVELS)):
        by_parent = _aggregate_by_level(site_counts, depth + 1).groupBy(
            *_LEVELS[:depth]
        )
        moments = by_parent.agg(
            (chi_square - dof).alias("excess"), scale.alias("scale")
        )
        valid_moments = moments.filter(col("excess").isNotNull() & (col("scale") > 0.5))
        correlation = valid_moments.agg(F.sum("excess") / F.sum("scale")).first()[0]
        strength = 0 if correlation is None else 1 / max(correlation, 1e-9) - 1
        strengths.append(min(max(strength, _LEAST_STRENGTH), _GREATEST_STRENGTH))
    return strengths


def _posterior(
    total_pages: int, total_bad: int, strengths: Sequence[float]
) -> tuple[Column, Column]:
    """Return a site's posterior mean rate and concentration. Each page counts at only one level."""
    pages = [
        lit(total_pages),
        *(zeroifnull(f"{level}_pages") for level in _LEVELS),
        lit(0),
    ]
    bad = [lit(total_bad), *(zeroifnull(f"{level}_bad") for level in _LEVELS), lit(0)]
    rate = lit(0.5)
    for level, strength in enumerate([_LEAST_STRENGTH, *strengths]):
        concentration = strength + pages[level] - pages[level + 1]
        rate = (strength * rate + bad[level] - bad[level + 1]) / concentration
    return rate, concentration
