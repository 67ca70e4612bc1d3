"""Allow or block web pages based on URL rules and host reputation, without Python UDFs."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.host_reputation import PUBLIC_SUFFIXES, compute_host_reputation
from tallyworks.llm.texts import WHITESPACE_CHARS, doc_id, literal_table, text
from tallyworks.operators.frames import skew_join

ALLOW, BLOCK = "allow", "block"

_ARTICLE_PATTERN = r"(?s)<article[^>]*+>(?:<h1.*?</h1>)?(.*?)</article>"
_MARKUP_PATTERN = r"<[^<>]*+>|&(?:amp|quot|lt|gt|apos|#39|#x27);"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    page_labels: DataFrame,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's rates per row.

    A rule (``host``, ``path``, ``verdict``) matches pages on its host and all subdomains by path
    prefix. The longest match takes precedence, with ties resolved to block. If no rule matches,
    a page is blocked when its host's share of bad pages exceeds ``max_bad_rate`` at the given
    confidence level. ``page_labels`` has one row per labelled page, with its ``url`` and a
    ``bad`` flag; null flags are ignored.

    A URL that is null or lacks ``://`` has an empty host and path, and all such pages are treated
    as a single host.
    """
    parsed_pages = pages.select(
        "page_id", extract_host(F.col("url")), extract_path(F.col("url"))
    )
    labelled = page_labels.select(extract_host(F.col("url")), "bad")
    host_counts = (
        labelled.unionByName(parsed_pages.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    )
    hosts = compute_host_reputation(host_counts, confidence, public_suffixes)
    hosts = hosts.join(_rules_by_host(hosts, rules), "host", "left")

    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return skew_join(parsed_pages, hosts, ["host"], "left").select(
        *parsed_pages.columns,
        best_rule["name"].alias("rule"),
        F.coalesce(best_rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Rules from a few entries such as ``{"example.com/de/": "block"}``."""
    if not set(verdicts.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    rules = literal_table(spark, verdicts.items(), "rule", "verdict")
    host, path = (F.regexp_extract("rule", "([^/]*)(.*)", group) for group in (1, 2))
    return rules.select(host.alias("host"), path.alias("path"), "verdict")


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` and ``bad`` flag of each page whose article matches a labelled document.

    A document is bad if it, or a duplicate of it, is labelled toxic or low quality. Pages and
    documents share no id, so the join key is a hash of their text without markup or whitespace.
    """
    is_bad = (F.col("quality") == 0).eqNullSafe(True) | (
        F.col("toxic") == 1
    ).eqNullSafe(True)
    valid_labels = labels.dropna(how="all", subset=["quality", "toxic"])
    doc_labels = valid_labels.groupBy(doc_id()).agg(F.max(is_bad).alias("bad"))
    labelled = skew_join(
        docs.select(doc_id(), _content_hash(text())), doc_labels, ["doc_id"], "inner"
    )
    content_labels = labelled.groupBy("content").agg(F.max("bad").alias("bad"))

    article = F.regexp_replace(
        F.regexp_extract("html", _ARTICLE_PATTERN, 1), _MARKUP_PATTERN, ""
    )
    articles = pages.select("url", _content_hash(F.coalesce(article, F.lit(""))))
    matched = skew_join(articles, content_labels, ["content"], "left")
    has_text = F.col("content") != _content_hash(F.lit(""))
    return matched.select("url", F.when(has_text, F.col("bad")).alias("bad")).dropna(
        subset="bad"
    )


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return _ascii_lower(host).alias("host")


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit("")).alias(
        "path"
    )


def _ascii_lower(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def _content_hash(value: Column) -> Column:
    normalised = F.regexp_replace(
        F.replace(value, F.lit(" ")), f"[{WHITESPACE_CHARS}&<>\"']+", ""
    )
    return F.xxhash64(normalised).alias("content")


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains by joining on domain suffixes."""
    normalised_rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(F.col("host")).alias("ending"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    name = F.concat("ending", "path")
    sortable_rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("name"), "path"
    )
    rules_by_suffix = normalised_rules.groupBy("ending").agg(
        F.collect_set(sortable_rule).alias("rules")
    )

    max_depth = (
        normalised_rules.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
    )
    domain_labels = F.split("host", r"\.")
    depths = F.sequence(F.lit(1), F.least(F.size(domain_labels), F.lit(max_depth)))
    suffixes = F.transform(
        depths, lambda depth: F.array_join(F.slice(domain_labels, -depth, depth), ".")
    )
    host_suffixes = hosts.select("host", F.explode(suffixes).alias("ending"))
    matched = skew_join(host_suffixes, rules_by_suffix, ["ending"], "inner")
    return matched.groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("rules")
    )
