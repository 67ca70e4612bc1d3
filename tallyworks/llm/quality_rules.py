"""Rule-based quality filtering: two fixed rules, then robust outlier detection per group.

Uses only DataFrame operations. Texts are scanned once and reduced to a few counts, which are used
to fit a minimum covariance determinant (MCD) estimate for each language and source.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import holds
from tallyworks.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tallyworks.llm.text_statistics import compute_text_statistics
from tallyworks.llm.texts import ROW_KEY_COLUMNS, doc_id, text, text_hash, with_row_key
from tallyworks.operators.frames import skew_join
from tallyworks.sources.scratch import materialize

# Thresholds for the fixed rules.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Minimum standard deviation of each transformed statistic, even in groups where it is constant.
# This prevents a single address, heading or repeated line from making a text an outlier.
MIN_SPREADS = {
    "word_length": 0.12,
    "symbols": 0.1,
    "repeated_lines": 0.3,
    "repeated_words": 0.25,
    "capitals": 0.1,
    "non_letters": 0.12,
}

# Number of quantisation steps per minimum spread.
_STEPS_PER_SPREAD = 100


def evaluate_documents(
    docs: DataFrame,
    false_positive_rate: float = 1e-4,
    support: float = 0.5,
    min_spreads: Mapping[str, float] = MIN_SPREADS,
) -> DataFrame:
    """Return each row's text statistics along with ``base_failed``, ``distance`` and ``kept``.

    Texts that are too short (including null and empty ones) or too repetitive fail the fixed rules,
    are excluded from the fit and have a null distance. Other texts are kept unless their Mahalanobis
    distance exceeds the threshold that gives ``false_positive_rate`` on normally distributed data.
    The keys of ``min_spreads`` select the statistics to use.

    Rows are grouped by ``lang`` and ``source``, with null treated as a regular value. Duplicate rows
    are counted separately, and the only document in a group is never an outlier.
    """
    group = F.struct("lang", "source").alias("group")
    stats = docs.select(
        doc_id(), text_hash(), group, F.inline(F.array(compute_text_statistics(text())))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    features = F.when(~base_failed, _build_feature_vector(min_spreads))
    rows = materialize(
        stats.withColumns({"base_failed": base_failed, "point": features})
    )

    dimensions = len(min_spreads)
    estimates = fit_robust_covariance(
        rows.filter("NOT base_failed"), dimensions, _STEPS_PER_SPREAD, support
    )
    distance = F.when(
        ~F.col("base_failed"), F.sqrt(squared_mahalanobis_distance(dimensions))
    )
    threshold = chi_square_quantile(1 - false_positive_rate, dimensions) ** 0.5
    result_cols = (
        distance.alias("distance"),
        holds(distance <= threshold).alias("kept"),
    )
    return skew_join(rows, estimates, ["group"], "left").select(
        *rows.drop("point").columns, *result_cols
    )


def drop_outliers(docs: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows rejected by ``evaluate_documents``, preserving all columns."""
    rejected = evaluate_documents(docs, **kwargs).filter("NOT kept")
    rejected_keys = rejected.select(
        F.struct(*ROW_KEY_COLUMNS).alias("key"), "group"
    ).distinct()
    rows = with_row_key(docs).withColumn("group", F.struct("row.lang", "row.source"))
    return skew_join(rows, rejected_keys, ["key", "group"], "left_anti").select("row.*")


def _build_feature_vector(min_spreads: Mapping[str, float]) -> Column:
    """Transform the statistics towards normality and quantise them relative to their minimum spread."""

    def arcsine_sqrt(count: Column, total: Column) -> Column:
        return F.asin(F.sqrt(count / total))

    word_count = F.col("n_words")
    char_count = F.col("word_chars")
    transformed = {
        "word_length": F.log(char_count / word_count),
        "symbols": F.sqrt(F.log1p(F.col("n_symbols") / word_count)),
        "repeated_lines": arcsine_sqrt(F.col("n_dup_lines"), F.col("n_lines")),
        "repeated_words": arcsine_sqrt(F.col("n_repeat_words"), word_count),
        "capitals": arcsine_sqrt(F.col("n_capitals"), char_count),
        "non_letters": arcsine_sqrt(F.col("n_non_letters"), char_count),
    }
    scaled = [
        transformed[name] * (_STEPS_PER_SPREAD / spread)
        for name, spread in min_spreads.items()
    ]
    return F.array(*[F.rint(value).cast("int") for value in scaled])
