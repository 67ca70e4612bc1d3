"""Empirical-Bayes reputation of web hosts, using DataFrame operations.

Hosts roll up to registered domains, then to public suffixes, then to the whole web. Each node's
bad-page rate has a beta prior centred on its parent's estimate and is updated with the node's own
labelled pages. A host with few labels is thus shrunk towards its parent, while one with many stays
close to its observed rate. The prior strength at each level is estimated from the overdispersion
among siblings (Kleinman, 1973).
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.frames import skew_join
from tallyworks.sources.scratch import materialize

# Common multi-label public suffixes. Top-level domains are always treated as suffixes.
PUBLIC_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr edu.au github.io gov.uk net.au org.au org.uk"
).split()

_LEVELS = ("host", "domain", "suffix", "web")

# Minimum and maximum prior strength, as a pseudo-count of pages.
_WEAKEST, _STRONGEST = 2.0, 1000.0


def compute_host_reputation(
    host_counts: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add ``domain``, ``suffix``, ``bad_rate`` and ``bad_rate_low`` to per-host label counts.

    ``host_counts`` has one row per ``host`` with its counts of ``labelled`` (possibly zero) and
    ``bad`` pages. ``bad_rate`` is the posterior mean and ``bad_rate_low`` is the lower credible
    bound at the given confidence. If there are no labels at all, the mean is 0.5.
    """
    nodes = materialize(
        host_counts.withColumns(_get_parent_domains(F.col("host"), public_suffixes))
    )
    levels = []
    for depth in range(1, len(_LEVELS)):
        parent_cols = _LEVELS[depth:]
        strength = estimate_prior_strength(nodes, parent_cols)
        levels.append((nodes, parent_cols, strength))
        # Downweight large children so the prior strength bounds their contribution to the parent.
        weight = (strength + 1) / (strength + F.col("labelled"))
        weighted_sums = [
            F.sum(weight * F.col(name)).alias(name) for name in ("labelled", "bad")
        ]
        nodes = materialize(nodes.groupBy(*parent_cols).agg(*weighted_sums))

    estimates = _add_posterior(nodes, F.lit(0.5), F.lit(_WEAKEST))
    for nodes, parent_cols, strength in reversed(levels):
        # A child's prior reflects both sibling variance and uncertainty in the parent's estimate.
        weight = strength * F.col("pages") / (strength + F.col("pages") + 1)
        priors = estimates.select(
            *parent_cols, F.col("bad_rate").alias("prior"), weight.alias("worth")
        )
        joined = skew_join(nodes, priors, parent_cols, "left")
        estimates = _add_posterior(joined, F.col("prior"), F.col("worth"))

    alpha = F.col("bad_rate") * F.col("pages")
    beta = (1 - F.col("bad_rate")) * F.col("pages")
    lower_bound = beta_lower_bound(confidence, alpha, beta).alias("bad_rate_low")
    return estimates.select(
        "host", "domain", "suffix", "labelled", "bad", "bad_rate", lower_bound
    )


def estimate_prior_strength(nodes: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the strength, in pages, of the siblings' shared prior by the method of moments.

    Under a beta-binomial with correlation r = 1 / (strength + 1), Pearson's statistic over k
    siblings with sizes n totalling N has expectation (k - 1) + r (N - sum(n^2) / N - (k - 1)).
    Falls back to the minimum strength if there are no siblings to compare.
    """
    size = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    rate = F.sum(bad) / F.sum(size)
    dof = F.count("*") - 1
    pearson = F.try_divide(
        F.sum(bad * bad / size) - rate * F.sum(bad), rate * (1 - rate)
    )
    scale = F.sum(size) - F.sum(size * size) / F.sum(size) - dof
    sibling_groups = nodes.filter(size > 0).groupBy(*parent_cols)
    group_stats = sibling_groups.agg(
        (pearson - dof).alias("excess"), scale.alias("scale")
    ).dropna()
    total_excess, total_scale = group_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if (total_scale or 0) < 1:
        return _WEAKEST
    correlation = min(
        max(total_excess / total_scale, 1 / (_STRONGEST + 1)), 1 / (_WEAKEST + 1)
    )
    return round(1 / correlation - 1, 3)


def beta_lower_bound(confidence: float, a: Column, b: Column) -> Column:
    """Return a one-sided lower bound for Beta(a, b) using Paulson's (1942) approximation.

    The cube roots of the two underlying gamma variables are treated as normal. If a shape
    parameter is too small for a solution to exist, the bound is 0 (for ``a``) or 1 (for ``b``).
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least a half and below 1.")
    z = NormalDist().inv_cdf(confidence)
    p, q = (1 / F.greatest(9 * shape, F.lit(1e-12)) for shape in (a, b))
    denominator = F.when(1 - p > z * F.sqrt(p), (1 - p) ** 2 - z * z * p)
    numerator = F.greatest(
        (1 - p) * (1 - q) + z * F.sqrt(q * denominator + (1 - q) ** 2 * p), F.lit(0.0)
    )
    return F.coalesce(1 / (1 + b / a * (numerator / denominator) ** 3), F.lit(0.0))


def _add_posterior(
    nodes: DataFrame, prior_mean: Column, prior_strength: Column
) -> DataFrame:
    """Add the posterior mean (``bad_rate``) and effective sample size (``pages``)."""
    pages = F.col("labelled") + prior_strength
    return nodes.withColumns(
        {
            "pages": pages,
            "bad_rate": (F.col("bad") + prior_strength * prior_mean) / pages,
        }
    )


def _get_parent_domains(
    host: Column, public_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Return a host's parent levels, ignoring user info, port and trailing dot. IPs have no suffix."""
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*+)?\z", "")
    is_ip_address = hostname.rlike(r"\A(\[|[\d.]++\z)")
    suffix = F.substring_index(hostname, ".", -1)
    domain = F.substring_index(hostname, ".", -2)
    for depth in sorted({entry.count(".") + 1 for entry in public_suffixes}):
        candidate = F.substring_index(hostname, ".", -depth)
        is_public = candidate.isin(
            [entry for entry in public_suffixes if entry.count(".") + 1 == depth]
        )
        suffix = F.when(is_public, candidate).otherwise(suffix)
        domain = F.when(
            is_public, F.substring_index(hostname, ".", -depth - 1)
        ).otherwise(domain)
    return {
        "domain": F.when(is_ip_address, hostname).otherwise(domain),
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "web": F.lit(""),
    }
