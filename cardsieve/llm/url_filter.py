"""URL filtering with allow and block rules, falling back to host reputation.

A host's bad-page rate gets a beta prior from the other hosts in its registered domain. Likewise, a
domain's prior comes from the other domains under its suffix, and a suffix's from the rest of the
corpus. Each level's prior strength is estimated from the variance between its members by the method
of moments (Kleinman, "Proportions with extraneous variance", 1973). A host with few labelled pages
is therefore shrunk towards its siblings, while one with many is scored mostly on its own data.

Page counts are pre-aggregated per host before any shuffle. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    cbrt,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from cardsieve.functions.once import let
from cardsieve.operators.skew import join_lookup
from cardsieve.runtime import materialize, materialize_and_clean_up

ALLOW = "allow"
BLOCK = "block"

# Common two-label public suffixes. For all other hosts, the last label is used as the suffix.
MULTI_LABEL_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "github.io gov.uk ne.jp net.au org.au org.uk".split()
)
# URL keywords that indicate gambling, pornography, drug sales or spam.
SPAM_WORDS = tuple(
    "adult bets betting casino jackpot pills poker porn spam viagra xxx".split()
)

# Bounds on prior strength, as page pseudo-counts, and the default when it cannot be estimated.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1000.0
_UNMEASURED_STRENGTH = 2.0
# Maximum pseudo-count that a single sibling contributes to a prior.
_PAGES_PER_RELATIVE = 2
_HOST_LEVELS = ("suffix", "domain", "site")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host and its subdomains, with `path` as the path prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BlockPolicy:
    """Block a host when its bad-page rate exceeds `max_bad_share` at the given `confidence`."""

    max_bad_share: float = 0.5
    confidence: float = 0.95
    long_suffixes: tuple[str, ...] = MULTI_LABEL_SUFFIXES


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    policy: BlockPolicy = BlockPolicy(),
) -> DataFrame:
    """Classify each page (`page_id`, `url`). `is_bad` is the page's label, or null if unlabelled.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict`, and the host's
    posterior `bad_share` with its lower bound, `bad_share_bound`. A matching rule takes precedence
    over the policy. Ties between rules of equal length go to the first.

    URLs that are null or lack `://` get an empty host and path, and all share one reputation.
    Duplicate rows are each counted, null `page_id`s are passed through, and other columns are
    ignored. If there are no labels, every page is allowed unless a rule blocks it.
    """

    def compute() -> DataFrame:
        host, path = parse_host_and_path(col("url").cast("string"))
        label = is_bad.cast("boolean").alias("is_bad")
        parsed_df = pages.select(
            "page_id", host.alias("host"), path.alias("path"), label
        )
        parsed_df = materialize(
            parsed_df.withColumn("site", _normalize_host(col("host")))
        )
        reputations_df = materialize(compute_site_reputations(parsed_df, policy))
        reputation_verdict = when(col("bad_share_bound") > policy.max_bad_share, BLOCK)
        rule = _match_longest_rule(rules)
        return join_lookup(parsed_df, reputations_df, ["site"], "page_id").select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            coalesce(rule["verdict"], reputation_verdict, lit(ALLOW)).alias("verdict"),
            "bad_share",
            "bad_share_bound",
        )

    return materialize_and_clean_up(pages.sparkSession, compute)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and the path that follow the first `://`."""
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def looks_like_spam(url: Column, html: Column) -> Column:
    """Return a heuristic spam label for unlabelled crawls, or null if there is no content to check.

    A page is spam if its URL contains one of the `SPAM_WORDS`, or if less than 70% of its visible
    characters are alphanumeric.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"

    def has_high_symbol_ratio(text: Column) -> Column:
        n_visible = length(replace(text, lit(" ")))
        n_symbols = length(text) - length(
            regexp_replace(text, r"[^\p{L}\s\p{M}\p{N}]+", "")
        )
        return when(n_visible > 0, n_symbols > 0.3 * n_visible)

    has_spam_word = lower(url).rlike(f"(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return when(has_spam_word, True).otherwise(
        let(regexp_replace(html, markup_pattern, " "), has_high_symbol_ratio)
    )


def compute_site_reputations(
    pages: DataFrame, policy: BlockPolicy = BlockPolicy()
) -> DataFrame:
    """Compute each site's posterior `bad_share` and `bad_share_bound` from (`site`, `is_bad`) rows."""
    suffix, domain = _parse_suffix_and_domain(col("site"), policy.long_suffixes)
    sites_df = materialize(
        pages.groupBy("site")
        .agg(count("is_bad").alias("n"), count_if("is_bad").alias("bad"))
        .withColumns({"corpus": lit(0), "suffix": suffix, "domain": domain})
    )
    sum_exprs = [F.sum(name).cast("double").alias(name) for name in ("n", "bad")]
    n, n_bad = col("n"), col("bad")

    # Each level holds its counts and its prior: `prior_bad` bad pages out of `strength` in total.
    level_df = sites_df.groupBy("corpus").agg(*sum_exprs, lit(0.5), lit(1.0))
    for parent_key, child_key in zip(("corpus", *_HOST_LEVELS), _HOST_LEVELS):
        parents_df = level_df.toDF(
            parent_key, "all_n", "all_bad", "all_prior_bad", "all_strength"
        )
        page_counts_df = sites_df.groupBy(parent_key, child_key).agg(*sum_exprs)
        child_counts_df = page_counts_df.groupBy(parent_key).agg(
            count_if(n > 0).alias("n_labelled")
        )
        parents_df = materialize(parents_df.join(child_counts_df, parent_key))
        children_df = materialize(
            join_lookup(page_counts_df, parents_df, [parent_key], spread_by=child_key)
        )
        # Use a leave-one-out prior to avoid double-counting a child's own pages. Its strength is
        # capped by both the level's concentration and the number of labelled siblings, so one
        # large bad domain cannot get a whole suffix blocked.
        leave_one_out_n = col("all_n") - n + col("all_strength")
        prior_mean = (col("all_bad") - n_bad + col("all_prior_bad")) / leave_one_out_n
        concentration = _estimate_concentration(children_df)
        n_siblings = col("n_labelled") - (n > 0).cast("int")
        effective_n = least(
            leave_one_out_n, _PAGES_PER_RELATIVE * n_siblings + col("all_strength")
        )
        strength = concentration * effective_n / (concentration + effective_n + 1)
        prior_columns = (prior_mean * strength).alias("prior_bad"), strength.alias(
            "strength"
        )
        level_df = children_df.select(child_key, n, n_bad, *prior_columns)

    alpha = n_bad + col("prior_bad")
    total = n + col("strength")
    lower_bound = beta_lower_bound(alpha, total - alpha, policy.confidence)
    return level_df.select(
        "site", (alpha / total).alias("bad_share"), lower_bound.alias("bad_share_bound")
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the `1 - confidence` quantile of a beta distribution, to within about 0.02.

    A beta variable is a ratio of gamma variables, whose cube roots are nearly normal (Paulson, 1942).
    This requires shapes of at least 0.5, which also prevents overconfidence from a few bad pages.
    """
    z = NormalDist().inv_cdf(confidence)
    shapes = [greatest(shape, lit(0.5)) for shape in (alpha, beta)]
    mean_a, mean_b = (cbrt(shape) * (1 - 1 / (9 * shape)) for shape in shapes)
    var_a, var_b = (1 / (9 * cbrt(shape)) for shape in shapes)
    sqrt_discriminant = sqrt(
        mean_a**2 * var_b + mean_b**2 * var_a - z * z * var_a * var_b
    )
    numerator = mean_a**2 - z * z * var_a
    odds = (numerator / (mean_a * mean_b + z * sqrt_discriminant)) ** 3
    return when(numerator > 0, odds / (1 + odds)).otherwise(0.0)


def _estimate_concentration(children_df: DataFrame) -> float:
    """Estimate the beta-binomial concentration from how child rates vary around parent rates."""
    n, parent_n = col("n"), col("all_n")
    parent_rate = col("all_bad") / parent_n
    variance = parent_rate * (1 - parent_rate)
    observed_sum_sq, expected_sum_sq, correlation_weight = (
        children_df.filter(n > 0)
        .agg(
            F.sum(n * (col("bad") / n - parent_rate) ** 2),
            F.sum(variance * (1 - n / parent_n)),
            F.sum(variance * (1 - n / parent_n) * (n - 1)),
        )
        .first()
    )
    if not correlation_weight:
        return _UNMEASURED_STRENGTH
    correlation = max(
        (observed_sum_sq - expected_sum_sq) / correlation_weight,
        1 / (_MAX_STRENGTH + 1),
    )
    # Round so that results do not depend on Spark's floating-point summation order.
    return round(max(1 / correlation - 1, _MIN_STRENGTH), 6)


def _normalize_host(host: Column) -> Column:
    """Strip the credentials, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _parse_suffix_and_domain(
    site: Column, multi_label_suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Extract the public suffix and domain. An IP address has no suffix and is its own domain."""
    n_labels = lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        candidates = [
            suffix for suffix in multi_label_suffixes if suffix.count(".") + 1 == n
        ]
        n_labels = when(substring_index(site, ".", -n).isin(candidates), n).otherwise(
            n_labels
        )
    suffix, domain = (
        call_function("substring_index", site, lit("."), -n)
        for n in (n_labels, n_labels + 1)
    )
    is_ip_address = site.rlike(r"^(\[|[0-9.]+\z)")
    return when(is_ip_address, "").otherwise(suffix), when(
        is_ip_address, site
    ).otherwise(domain)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
