"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate is shrunk towards that
of its registered domain, the domain's towards its suffix's, and the suffix's towards the global
rate. The prior strength at each level is estimated from the variance between its members. A host
is blocked only if the lower bound of its rate exceeds the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from tillflow.llm.text import lower_ascii
from tillflow.operators.skew import Lookup
from tillflow.workspace import materialize

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *(
        "co.in",
        "co.jp",
        "co.kr",
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
    ),
    *("blogspot.com", "github.io", "wordpress.com"),
)
LEVELS = ("suffix", "domain", "site")
# Minimum, default and maximum prior strength, as pseudo-counts of labelled pages.
_WEAKEST_PRIOR = 1.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for a host and its subdomains under a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as text, like `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches `host` and `path`."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Reputation:
    """Beta posteriors for the bad-page rate, as fitted by `fit_reputation`.

    For each of `LEVELS`, `posteriors` holds the labelled members with their posterior mean
    (`<level>_share`) and page count (`<level>_pages`). `prior_weights` holds the strength of the
    prior from the parent level, as a pseudo-count of pages.
    """

    overall_share: float
    prior_weights: dict[str, float]
    posteriors: dict[str, Lookup]
    suffixes: tuple[str, ...]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return lower_ascii(_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host to `?` or `#`; empty if the URL has no `://`."""
    return _url_part(url, 2)


def fit_reputation(
    outcomes: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> Reputation:
    """Fit host reputations on all rows of `outcomes`, which has `url` and the boolean label `bad`.

    Rows with a null label or no host are ignored. Rows are not deduplicated.
    """
    sites = outcomes.select(
        _normalize_host(extract_host(col("url"))).alias("site"), "bad"
    )
    site_counts = materialize(
        sites.filter(col("bad").isNotNull() & (col("site") != ""))
        .groupBy("site")
        .agg(count("*").alias("pages"), count_if("bad").alias("bad"))
        .withColumns(_domain_and_suffix(col("site"), suffixes))
    )
    total_pages, bad_pages = site_counts.agg(F.sum("pages"), F.sum("bad")).first()
    global_rate = ((bad_pages or 0) + 1) / ((total_pages or 0) + 2)

    prior_weights: dict[str, float] = {}
    posteriors: dict[str, Lookup] = {}
    for parent, level in zip((None, *LEVELS), LEVELS):
        level_counts = site_counts.groupBy(*filter(None, (parent, level))).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if parent:
            level_counts = posteriors[parent].join(level_counts, parent)
        prior = col(f"{parent}_share") if parent else lit(global_rate)
        parent_pages = col(f"{parent}_pages") if parent else lit(total_pages or 0)
        weight = prior_weights[level] = _estimate_prior_concentration(
            level_counts, prior, parent_pages
        )
        posterior_mean = (col("bad") + weight * prior) / (col("pages") + weight)
        posteriors[level] = Lookup.of(
            level_counts.select(
                level,
                posterior_mean.alias(f"{level}_share"),
                col("pages").alias(f"{level}_pages"),
            )
        )
    return Reputation(global_rate, prior_weights, posteriors, tuple(suffixes))


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    z_score: float = 1.645,
) -> DataFrame:
    """Classify each row of `pages` as `allow` or `block`, reading only `page_id` and `url`.

    The longest matching rule takes precedence, with ties going to the earlier rule. If none
    matches, a page is blocked when `bad_share_bound`, its host's posterior mean minus `z_score`
    standard deviations, exceeds `max_bad_share`. An unlabelled host uses the prior of its nearest
    labelled ancestor; a null or hostless URL uses the global prior. Duplicate rows are kept and get
    the same verdict. URLs are never truncated. Empty input returns no rows, and if the reputation
    was fitted on no outcomes, only the rules apply.

    Returns `page_id`, `host`, `path`, `rule` (null if none matches), `verdict`, `bad_share` and
    `bad_share_bound`.
    """
    url = col("url")
    host = col("host")
    path = col("path")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    enriched = parsed.withColumn("site", _normalize_host(host))
    enriched = enriched.withColumns(
        _domain_and_suffix(col("site"), reputation.suffixes)
    )
    for level in LEVELS:
        enriched = reputation.posteriors[level].join(enriched, level, "left")

    level_means = (col(f"{level}_share") for level in reversed(LEVELS))
    posterior_mean = coalesce(*level_means, lit(reputation.overall_share))
    concentration = coalesce("site_pages", lit(0)) + reputation.prior_weights["site"]
    stddev = sqrt(posterior_mean * (1 - posterior_mean) / (concentration + 1))
    lower_bound = greatest(posterior_mean - z_score * stddev, lit(0.0))
    reputation_verdict = when(lower_bound > max_bad_share, "block").otherwise("allow")

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = (when(rule.fits(host, path), rule.name) for rule in sorted_rules)
    rule_verdicts = (when(rule.fits(host, path), rule.verdict) for rule in sorted_rules)
    return enriched.select(
        "page_id",
        "host",
        "path",
        coalesce(*rule_names, lit(None).cast("string")).alias("rule"),
        coalesce(*rule_verdicts, reputation_verdict).alias("verdict"),
        posterior_mean.alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )


def _estimate_prior_concentration(
    level_counts: DataFrame, prior: Column, parent_pages: Column
) -> float:
    """Estimate the concentration of the beta prior by the method of moments.

    The Pearson statistic of a member with n pages has mean `1 + (n - 1) * rho`, reduced by the
    member's own contribution to its parent's estimate. The concentration is `1 / rho - 1`.
    """
    pages = col("pages")
    pearson = (col("bad") - pages * prior) ** 2 / (pages * prior * (1 - prior))
    degrees_of_freedom = 1 - pages / parent_pages
    overdispersion, scale = (
        level_counts.filter(degrees_of_freedom > 0)
        .agg(
            F.sum(pearson - degrees_of_freedom), F.sum((pages - 1) * degrees_of_freedom)
        )
        .first()
    )
    if not scale:
        return _DEFAULT_PRIOR
    concentration = (
        scale / overdispersion - 1 if overdispersion > 0 else _STRONGEST_PRIOR
    )
    # Round so the result does not depend on floating-point summation order.
    return round(min(max(concentration, _WEAKEST_PRIOR), _STRONGEST_PRIOR), 3)


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")


def _domain_and_suffix(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return the registered domain and public suffix. An IP address is its own domain."""
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    last_one, last_two, last_three = (substring_index(site, ".", -n) for n in (1, 2, 3))
    has_two_label_suffix = last_two.isin(list(suffixes))
    return {
        "domain": when(is_ip_address, site)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "suffix": when(is_ip_address, "(address)")
        .when(has_two_label_suffix, last_two)
        .otherwise(last_one),
    }
