"""Licence detection by digest of normalised text, using DataFrame operations.

Normalisation ignores case, punctuation, whitespace, list numbers, copyright lines and spelling
variants, broadly following the SPDX matching guidelines. The digest of the full text is joined to
the digests of known licences. Paragraph and line digests are joined too, to detect a header or
notice inside a longer document. Matching is otherwise exact: any other change in wording prevents
a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import license_texts
from tallyworks.llm.texts import ROW_KEY_COLUMNS, doc_id, literal_table, text, text_hash
from tallyworks.operators.frames import skew_join
from tallyworks.sources.scratch import materialize

# Maps each spelling variant to its canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}

# Require a copyright symbol, year or placeholder so that "copyright notice" does not match.
_COPYRIGHT_LINE = r"(?:copyright\h*+(?:\(c\)|©|[\[<{]|\d{4})|\(c\)\h*+\d{4}|©).*"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)](?=\h)"
_COMMENT_MARKS = r"[\h#*/;%!>-]*+"
_IGNORED_PATTERN = f"(?m)^{_COMMENT_MARKS}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"

# Broadcast up to this many digests (about 100 MB); use a shuffle join above that.
_MAX_BROADCAST_DIGESTS = 1_000_000


def load_known_licenses(
    spark: SparkSession, license_dir: str | None = None
) -> DataFrame:
    """Return ``license`` and ``digest`` for the built-in texts and each file in ``license_dir``.

    Files are named after their licence, with an optional ``.txt``, as in the SPDX licence list.
    """
    aliases = literal_table(
        spark, license_texts.build_license_aliases(), "license", "name"
    )
    prefixed = aliases.withColumn(
        "opening", F.explode(F.lit(license_texts.build_notice_prefixes()))
    )
    notices = prefixed.select("license", F.concat_ws(" ", "opening", "name"))
    texts = literal_table(
        spark, license_texts.build_short_texts(), "license", "text"
    ).union(notices)
    if license_dir is not None:
        license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
        texts = texts.union(
            spark.read.text(license_dir, wholetext=True).select(license_id, "value")
        )
    long_text_digests = literal_table(
        spark, license_texts.LONG_TEXT_DIGESTS, "license", "digest"
    )
    return compute_license_digests(texts).union(long_text_digests)


def compute_license_digests(texts: DataFrame) -> DataFrame:
    """Return ``license`` and ``digest`` for each ``text`` that is non-empty after normalisation."""
    normalized = F.replace(normalize_lines(text()), F.lit("\n"))
    non_empty = texts.select("license", normalized.alias("unit")).filter("unit != ''")
    return non_empty.select("license", _digest())


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``text_license`` and ``licenses`` for each document.

    ``text_license`` is the entry in ``known_licenses`` that matches the full text, or the first by
    name if several match. ``licenses`` is the sorted list of matches for the full text or any
    paragraph or line. Null, empty and copyright-only texts match nothing. Rows are deduplicated by
    id and text.
    """
    digests = materialize(
        known_licenses.select("license", "digest").dropna().distinct()
    )
    if digests.count() <= _MAX_BROADCAST_DIGESTS:
        digests = F.broadcast(digests)

    # Wrap the normalised text in a generator (explode) so Spark does not compute it three times.
    normalized = docs.select(
        doc_id(), text_hash(), F.explode(F.array(normalize_lines(text())))
    )
    paragraphs = F.transform(
        F.split("col", "\n\n"), lambda part: F.replace(part, F.lit("\n"))
    )
    full_text = F.array(F.replace("col", F.lit("\n")))
    distinct_units = F.array_distinct(
        F.concat(full_text, paragraphs, F.split("col", "\n"))
    )
    units = normalized.select(
        *ROW_KEY_COLUMNS, F.posexplode(distinct_units).alias("place", "unit")
    )
    is_full_text = F.col("place") == 0
    hashed = units.select(*ROW_KEY_COLUMNS, "place", _digest())
    return (
        skew_join(hashed, digests, ["digest"], "left")
        .filter(is_full_text | F.isnotnull("license"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.min(F.when(is_full_text, F.col("license"))).alias("text_license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .drop("text_hash")
    )


def normalize_lines(value: Column) -> Column:
    """Normalise text for matching, keeping only lowercased letters, digits and newlines."""
    normalized = F.regexp_replace(F.lower(value), _IGNORED_PATTERN, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(F.replace(normalized, F.lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _digest() -> Column:
    return F.sha2("unit", 256).alias("digest")
