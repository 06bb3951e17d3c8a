"""All hosts and pages in these tests are synthetic."""

from collections import Counter

import numpy as np
import pytest

from candlemill.llm.queries import URL_RULES
from candlemill.llm.url_reputation import (
    compute_host_reputation,
    judge_urls,
    label_pages,
    create_rule_table,
)
from tests.llm.support import collect_row_counts, make_df, generate_text

PAGES = "page_id long, url string"
OUTCOMES = "url string, is_bad boolean"
HOSTS = "host string, n long, bad long"


def make_url_outcomes(host, n_bad, n_good):
    return [(f"http://{host}/{page}", page < n_bad) for page in range(n_bad + n_good)]


def test_rule_matching_and_url_edge_cases(spark, split_everything):
    expected = [
        (
            1,
            "HTTP://Blog.Example.NET/en/x?u=http://a/#b",
            "blog.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (3, "http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        (4, "http://example.net?/en/", "example.net", "", None, "allow"),
        (5, "http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            6,
            "x://a.example.com/de/#?",
            "a.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        (7, "://org/fr/\n", "org", "/fr/\n", "org/fr/", "allow"),
        (
            8,
            "http://É.internet/" + "x" * 200_000,
            "É.internet",
            "/" + "x" * 200_000,
            None,
            "allow",
        ),
        (9, "example.net/", "", "", None, "allow"),
        (10, "http://tie.test/a", "tie.test", "/a", "tie.test/a", "block"),
        *[(None, None, "", "", None, "allow")] * 2,
    ]
    rules = [
        *URL_RULES,
        ("allow", "tie.test", "/a"),
        ("block", "TIE.test", "/a"),
        ("block", None, "/"),
    ]
    result = judge_urls(
        make_df(spark, expected, PAGES),
        make_df(spark, [], OUTCOMES),
        create_rule_table(spark, rules),
    )
    assert collect_row_counts(
        result, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((row[0], *row[2:]) for row in expected)


def test_falls_back_to_host_and_domain_reputation_when_no_rule_matches(spark):
    outcomes = [
        row for n in range(6) for row in make_url_outcomes(f"s{n}.spam.co.uk", 38, 2)
    ]
    outcomes += [
        row
        for n in range(30)
        for row in make_url_outcomes(f"h{n}.fine{n % 6}.co.uk", 2, 38)
    ]
    outcomes += make_url_outcomes("hacked.fine0.co.uk", 45, 1) + make_url_outcomes(
        "unlucky.fine1.co.uk", 2, 0
    )
    outcomes += [(None, True), ("http://unlucky.fine1.co.uk/", None)]
    expected_verdicts = {
        "s0.spam.co.uk/": "block",
        "user@new.spam.co.uk:8080/": "block",
        "s0.spam.co.uk/vetted": "allow",
        "hacked.fine0.co.uk/": "block",
        "unlucky.fine1.co.uk/": "allow",
        "unseen.co.uk/": "allow",
        "192.0.2.7/": "allow",
    }
    pages = make_df(
        spark,
        [
            (n, f"http://{host_and_path}")
            for n, host_and_path in enumerate(expected_verdicts)
        ],
        PAGES,
    )
    result = judge_urls(
        pages,
        make_df(spark, outcomes, OUTCOMES),
        create_rule_table(spark, [("allow", "spam.co.uk", "/vetted")]),
    )
    assert (
        dict(result.selectExpr("host || path", "verdict").collect())
        == expected_verdicts
    )


def test_single_host_posterior_matches_manual_calculation(spark):
    expected_rate = (3 + 1) / (4 + 2)
    for _ in ("suffix", "domain", "host"):
        expected_rate = (3 + 10 * expected_rate) / (4 + 10)
    (reputation,) = compute_host_reputation(
        make_df(spark, [("a.example.com", 4, 3)], HOSTS)
    ).collect()
    assert reputation.bad_share == pytest.approx(expected_rate)
    posterior_samples = np.random.default_rng(0).beta(
        14 * expected_rate, 14 * (1 - expected_rate), 100_000
    )
    assert reputation.bad_share_bound == pytest.approx(
        np.quantile(posterior_samples, 0.05), abs=0.01
    )


def test_shrinkage_estimates_true_rates_better_than_raw_proportions(spark):
    rng = np.random.default_rng(0)
    domain_means = rng.beta(2, 6, 40).repeat(25)
    true_rates = rng.beta(30 * domain_means, 30 * (1 - domain_means))
    bad_counts = rng.binomial(8, true_rates)
    hosts = [
        (f"h{n:04}.d{n // 25}.test", 8, int(count))
        for n, count in enumerate(bad_counts)
    ]
    reputation = (
        compute_host_reputation(make_df(spark, hosts, HOSTS)).orderBy("host").toPandas()
    )
    assert np.mean((reputation.bad_share - true_rates) ** 2) < 0.4 * np.mean(
        (bad_counts / 8 - true_rates) ** 2
    )
    assert 0.88 < np.mean(true_rates > reputation.bad_share_bound) < 0.99


def test_labels_pages_by_visible_text(spark):
    pages = {
        "full": f"<p>{generate_text(60, 1)}</p>",
        "thin": f"<script>{generate_text(60, 1)}</script><p>few words</p>",
        "cluttered": generate_text(60, 1).replace(" ", "$$$ "),
        "long": "<" * 100_000 + generate_text(50_000, 2),
        "none": None,
    }
    labels = label_pages(make_df(spark, pages.items(), "url string, html string"))
    assert dict(labels.collect()) == {
        "full": False,
        "thin": True,
        "cluttered": True,
        "long": False,
        "none": None,
    }


def test_empty_input(spark):
    assert (
        judge_urls(
            make_df(spark, [], PAGES),
            make_df(spark, [], OUTCOMES),
            create_rule_table(spark, []),
        ).collect()
        == []
    )
