"""URL filtering by explicit rules and empirical-Bayes host reputation, using only DataFrame operations.

Bad-page rates use hierarchical beta priors, each centred on the estimate for the level above: host, registered
domain, public suffix, then the whole crawl. The prior strength at each level is estimated from the variance between
its members. A host is blocked only when the lower bound of its posterior exceeds the threshold, so a few bad pages
are not enough to block it, while an unseen host on a consistently bad domain inherits that domain's reputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    expr,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from candlemill.functions.formulas import (
    Layer,
    derive,
    to_named_columns,
    select_layered,
)
from candlemill.llm.documents import lower_ascii, with_row_ids
from candlemill.operators.skew import salted_join
from candlemill.storage.scratch import leaving_only_result, materialise

HOST_EXPR = lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")
PATH_EXPR = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1)"

# Common multi-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.nz co.uk co.za com.au com.br com.cn github.io gov.uk org.uk".split()
)

# Prior strength as a pseudo-count of pages. The default applies when a level has no siblings to compare.
PRIOR_STRENGTH_RANGE = (2.0, 200.0)
DEFAULT_PRIOR_STRENGTH = 10.0

# A page is bad if its visible text has fewer words or a higher symbol ratio than these thresholds.
MIN_WORDS = 50
MAX_SYMBOL_SHARE = 0.1


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rule table of `verdict` (allow or block), `host` and `path`. Read large rule sets from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def label_pages(pages: DataFrame) -> DataFrame:
    """Label unreviewed pages: `is_bad` if `html` has too few words or too many symbols, null if `html` is null."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"
    visible_text = pages.selectExpr(
        "url", f"regexp_replace(html, r'{markup_pattern}', ' ') AS shown"
    )
    too_few_words = rf"NOT shown RLIKE r'^(?:\s*+\S++){{{MIN_WORDS}}}'"
    too_many_symbols = (
        f"regexp_count(shown, '[!#$%&*|]') > {MAX_SYMBOL_SHARE}D * length(shown)"
    )
    return visible_text.selectExpr(
        "url", f"{too_few_words} OR {too_many_symbols} AS is_bad"
    )


@leaving_only_result
def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of `pages` (`page_id`, `url`), given labelled `outcomes` (`url`, `is_bad`).

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, and block wins
    ties. A page with no matching rule is blocked if its host's bad-page rate exceeds `max_bad_share` at the given
    `confidence`. Returns `page_id`, `host`, `path`, the matched `rule` or null, the `verdict`, and the posterior
    mean and lower bound as `bad_share` and `bad_share_bound`.

    A URL that is null or lacks `://` gets an empty host and path, and the empty host is scored like any other. Null
    outcomes and rules with a null field are ignored; with no outcomes, every host is allowed by default. URLs are
    never truncated. Rows are evaluated independently, so IDs may be null or duplicated. Extra columns are ignored,
    and empty `pages` yields an empty result.
    """
    parsed_pages = with_row_ids(
        pages.select("page_id", *to_named_columns(host=HOST_EXPR, path=PATH_EXPR))
    )
    observations = outcomes.selectExpr(f"{HOST_EXPR} AS host", "is_bad").union(
        parsed_pages.selectExpr("host", "NULL")
    )
    hosts = materialise(
        observations.groupBy("host").agg(
            *to_named_columns(n="count(is_bad)", bad="count_if(is_bad)")
        )
    )
    scored_hosts = compute_host_reputation(hosts, confidence, suffixes).join(
        _collect_rules_by_host(hosts, rules), "host", "left"
    )

    joined = salted_join(
        parsed_pages, materialise(scored_hosts), ["host"], spread_by="serial"
    )
    with_best_rule = derive(
        joined, best="array_max(filter(rules, rule -> startswith(path, rule.path)))"
    )
    verdict = f"coalesce(best.verdict, if(bad_share_bound > {max_bad_share}D, 'block', 'allow'))"
    return with_best_rule.select(
        "page_id",
        "host",
        "path",
        *to_named_columns(rule="best.name", verdict=verdict),
        "bad_share",
        "bad_share_bound",
    )


def compute_host_reputation(
    hosts: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each host's posterior `bad_share` and `bad_share_bound`, given `bad` out of `n` labelled pages."""
    hosts = _with_domains(hosts, suffixes)
    n_labelled, n_bad = hosts.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(bad), 0)"
    ).first()
    counts = to_named_columns(n="sum(n)", bad="sum(bad)")
    # The crawl-wide rate uses a uniform prior.
    posteriors = derive(
        hosts.groupBy("suffix").agg(*counts),
        crawl="0",
        prior=f"{(n_bad + 1) / (n_labelled + 2)}D",
    )
    posteriors = _shrink_to_prior(posteriors, "crawl")
    for parent_key, members in (
        ("suffix", hosts.groupBy("suffix", "domain").agg(*counts)),
        ("domain", hosts),
    ):
        priors = posteriors.selectExpr(parent_key, "bad_share AS prior")
        posteriors = _shrink_to_prior(
            salted_join(members, priors, [parent_key], spread_by="*"), parent_key
        )
    return select_layered(
        posteriors,
        _build_lower_bound_layers(confidence),
        ["host", "bad_share", "bad_share_bound"],
    )


def _build_lower_bound_layers(confidence: float) -> list[Layer]:
    """Approximate a beta quantile (Paulson, 1942): the odds are a ratio of two gammas with near-normal cube roots."""
    z = f"{NormalDist().inv_cdf(confidence)}D"
    sqrt_term = f"sqrt(mean_a * mean_a * var_b + mean_b * mean_b * var_a - {z} * {z} * var_a * var_b)"
    root = (
        f"(mean_a * mean_a - {z} * {z} * var_a) / (mean_a * mean_b + {z} * {sqrt_term})"
    )
    return [
        {"a": "weight * bad_share", "b": "greatest(weight * (1 - bad_share), 1 / 9)"},
        {
            "mean_a": "1 - 1 / (9 * a)",
            "var_a": "1 / (9 * a)",
            "mean_b": "1 - 1 / (9 * b)",
            "var_b": "1 / (9 * b)",
        },
        {"odds": f"if(mean_a > {z} * sqrt(var_a), a / b * pow({root}, 3), 0)"},
        {"bad_share_bound": "odds / (1 + odds)"},
    ]


def _shrink_to_prior(members: DataFrame, parent_key: str) -> DataFrame:
    """Add each member's posterior mean (`bad_share`) and effective sample size in pages (`weight`).

    The prior strength is estimated by the method of moments. With intraclass correlation r between a member's pages,
    its bad-page count has mean n * p and variance n * p * (1 - p) * (1 + (n - 1) * r), and the strength is 1 / r - 1.
    A member with no siblings equals its parent by construction, so it is excluded when estimating r.
    """
    members = materialise(members)
    variance = "double(n) * prior * (1 - prior)"
    moments = to_named_columns(
        excess=f"sum(pow(bad - n * prior, 2) - {variance})",
        scale=f"sum((n - 1) * {variance})",
    )
    group_moments = (
        members.filter("n > 0")
        .groupBy(parent_key)
        .agg(*moments, count("*").alias("size"))
        .filter("size > 1")
    )
    correlation = group_moments.selectExpr(
        "try_divide(sum(excess), sum(scale))"
    ).first()[0]
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    strength = (
        DEFAULT_PRIOR_STRENGTH
        if correlation is None
        else max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)
    )
    posterior_mean = f"(bad + {strength}D * prior) / (n + {strength}D)"
    return derive(
        members,
        weight=f"n + {strength}D",
        bad_share=f"least(greatest({posterior_mean}, 1e-12), 1 - 1e-12)",
    )


def _with_domains(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add public `suffix` and registered `domain`, without userinfo, port or trailing dot. An IP is its own domain."""
    hostname = expr(
        r"regexp_replace(substring_index(host, '@', -1), r'\.?(:[0-9]*)?\z', '')"
    )
    is_ip = hostname.rlike(r"^(\[.*\]|[0-9.]+)\z")
    suffix = substring_index(hostname, ".", -1)
    domain = substring_index(hostname, ".", -2)
    for n_labels in sorted({known_suffix.count(".") + 1 for known_suffix in suffixes}):
        candidate = substring_index(hostname, ".", -n_labels)
        is_known = candidate.isin(
            [
                known_suffix
                for known_suffix in suffixes
                if known_suffix.count(".") + 1 == n_labels
            ]
        )
        suffix = when(is_known, candidate).otherwise(suffix)
        domain = when(
            is_known, substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
    return hosts.withColumns(
        {
            "suffix": when(is_ip, "").otherwise(suffix),
            "domain": when(is_ip, hostname).otherwise(domain),
        }
    )


def _collect_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each `host` and its parent domains, as structs that sort by precedence."""
    rules = derive(
        rules.select("verdict", "host", "path").dropna(), host=lower_ascii("host")
    ).distinct()
    rules = materialise(
        rules.selectExpr(
            "host AS ending",
            "struct(length(host || path) AS length, verdict, host || path AS name, path) AS rule",
        )
    )
    max_labels = rules.selectExpr(
        r"coalesce(max(size(split(ending, r'\.'))), 1)"
    ).first()[0]
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    matches = salted_join(
        hosts.selectExpr("host", f"explode({suffixes}) AS ending"),
        rules,
        ["ending"],
        "host",
    )
    return matches.groupBy("host").agg(*to_named_columns(rules="collect_list(rule)"))
