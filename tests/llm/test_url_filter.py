"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries, queries_sql
from tallyworks.llm.host_reputation import (
    beta_lower_bound,
    compute_host_reputation,
    estimate_prior_strength,
)
from tallyworks.llm.url_filter import classify_urls, label_pages, build_rule_table
from tests.llm.support import (
    assert_no_python_execution,
    documents,
    run_duckdb_query,
    with_conflicting_columns,
)


def run_url_filter(spark, rows, url_labels=(), rules=queries.URL_RULES):
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    labels_df = spark.createDataFrame(url_labels, "url string, bad boolean")
    return classify_urls(pages, build_rule_table(spark, rules), labels_df).collect()


def test_edge_case_urls_use_longest_matching_rule(spark):
    long_host = "a." * 20_000 + "net"
    cases = {
        "http://A.B.Example.NET/en/x?y#z": (
            "a.b.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://net/a://b\n/c": ("net", "/a://b\n/c", "net/", "block"),
        "://É.example.com/de/": ("É.example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://.org/fr/#": (".org", "/fr/", "org/fr/", "allow"),
        f"http://{long_host}/": (long_host, "/", "net/", "block"),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(index or None, url) for index, url in enumerate(cases)] * 2
    expected = Counter((page_id, *cases[url]) for page_id, url in rows)
    assert Counter(row[:5] for row in run_url_filter(spark, rows)) == expected


def test_hosts_inherit_domain_reputation(spark, like_a_cluster):
    host_counts = {f"www.site{n}.com": (30, n % 4) for n in range(30)}
    host_counts |= {f"m{n}.farm.co.uk": (20, 18 + n % 3) for n in range(5)}
    host_counts |= {"new.site1.com": (1, 1), "hacked.site2.com": (400, 390)}
    url_labels = [
        (f"http://{h}/", k < n_bad)
        for h, (n, n_bad) in host_counts.items()
        for k in range(n)
    ]
    expected_verdicts = {
        "www.site3.com/": "allow",
        "new.site1.com/": "allow",
        "unheard-of.example/": "allow",
        "neighbour.co.uk/": "allow",
        "m0.farm.co.uk/about/": "allow",
        "m0.farm.co.uk/": "block",
        "user@unseen.farm.co.uk:8080/": "block",
        "hacked.site2.com/": "block",
    }
    rows = [
        (page_id, f"https://{url}") for page_id, url in enumerate(expected_verdicts)
    ]
    result = run_url_filter(
        spark, rows, [*url_labels, (None, None)], {"farm.co.uk/about/": "allow"}
    )
    assert [row.verdict for row in sorted(result)] == list(expected_verdicts.values())


def test_shrinkage_matches_manual_calculation(spark):
    rows = [("a.example.org", 8, 6), ("b.example.org", 0, 0), ("10.0.0.1", 0, 0)]
    host_counts = spark.createDataFrame(rows, "host string, labelled long, bad long")
    effective_sizes = [8.0]
    for _ in range(3):
        effective_sizes.append(3 * effective_sizes[-1] / (2 + effective_sizes[-1]))
    rates, rate, prior_strength = [], 0.5, 2.0
    for size in reversed(effective_sizes):
        rate = (0.75 * size + prior_strength * rate) / (size + prior_strength)
        prior_strength = 2 * (size + prior_strength) / (size + prior_strength + 3)
        rates.append(rate)
    actual = {
        row.host: (row.domain, row.bad_rate)
        for row in compute_host_reputation(host_counts).collect()
    }
    assert actual == {
        "a.example.org": ("example.org", pytest.approx(rates[3])),
        "b.example.org": ("example.org", pytest.approx(rates[2])),
        "10.0.0.1": ("10.0.0.1", pytest.approx(rates[0])),
    }


def test_prior_strength_is_recovered_from_simulated_hosts(spark):
    rng = np.random.default_rng(1)
    sample_sizes = rng.integers(1, 80, 3000)
    bad_counts = rng.binomial(sample_sizes, rng.beta(0.3 * 12, 0.7 * 12, 3000))
    hosts = spark.createDataFrame(
        zip(sample_sizes.tolist(), bad_counts.tolist()), "labelled long, bad long"
    )
    hosts_with_domain = hosts.withColumn("domain", F.col("labelled") % 5)
    assert estimate_prior_strength(hosts_with_domain, ["domain"]) == pytest.approx(
        12, rel=0.1
    )


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5])
def test_beta_quantiles_match_simulation(spark, probability):
    shapes = [
        (a, b)
        for a in (1e-6, 0.2, 1.0, 3.0, 40.0, 900.0)
        for b in (1.0, 2.5, 40.0, 900.0)
    ]
    shapes_df = spark.createDataFrame(
        shapes + [(50.0, 1e-6), (30.0, 0.3)], "a double, b double"
    )
    bounds_df = shapes_df.withColumn(
        "bound", beta_lower_bound(1 - probability, F.col("a"), F.col("b"))
    )
    for a, b, quantile in bounds_df.collect():
        draws = np.random.default_rng(2).beta(a, b, 200_000)
        assert quantile == pytest.approx(np.quantile(draws, probability), abs=0.02)


def test_pages_inherit_label_of_matching_document(spark):
    docs = documents(
        spark, ['Tom & "Jerry"\n<3', "rude", "unlabelled", None, "unknown"]
    )
    label_rows = [(0, 1, None), (1, 1, 0), (1, 1, 1), (3, 0, 0), (4, None, None)]
    bodies = [
        "<p>Tom &amp; <b>&quot;Jerry&quot;</p><p>&lt;3",
        "rude",
        "unlabelled",
        "",
        "unknown",
    ]
    rows = [
        (str(n), f"<article><h1>Title</h1>{body}</article>")
        for n, body in enumerate(bodies)
    ]
    pages = spark.createDataFrame([*rows, ("5", None)], "url string, html string")
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    assert dict(label_pages(pages, docs, labels).collect()) == {"0": False, "1": True}


def test_accepts_empty_input_and_rejects_invalid_rule_action(spark):
    assert run_url_filter(spark, [], rules={}) == []
    with pytest.raises(ValueError, match="allow or block"):
        build_rule_table(spark, {"net/": "deny"})


def test_sample_pages(spark, sample):
    result = queries.filter_urls(spark, sample)
    rows = sorted(result.collect())
    assert [row[:4] for row in rows] == run_duckdb_query(
        queries_sql.LONGEST_URL_RULES, sample
    )
    for row in rows:
        reputation_verdict = "block" if row.bad_rate_low > 0.5 else "allow"
        assert row.verdict == queries.URL_RULES.get(row.rule, reputation_verdict)
        assert 0 <= row.bad_rate_low < row.bad_rate != 0.5
    assert_no_python_execution(result)
