"""Small corpora and shared test helpers. All texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading and trailing  ",
    "tab\tline\nreturn\r\nfeed\x0cend",
    "no break em　wide\x85next\x1cfile",
    "ÀÉÎ Straße İstanbul ΟΔΟΣ ǅ é ́e ﬁn ÿŸ µ ª ×÷",
    "日本語のテキスト、句読点。 한국어 🙂👩‍👩‍👧 \U0001fae8",
    "it's DON'T we'll 'quoted' ''s o'clock a1b22 3.14 x_y",
    "nul\x00byte ▁mark▁ � <s></s> <unk> <0x41> word<|endoftext|>more <|ENDOFTEXT|>",
    "a" * 700,
    "ab" * 400 + " " * 333 + "=" * 290,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row node count score ids text_hash others words root kept repeats first partition "
    "_route label bucket host path rule verdict a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words, a few of which occur with high frequency."""
    syllables = "ka lo mi ne su ta ri po ve da".split()
    words = []
    for position in range(num_words):
        word_id = rng.randrange(20) if rng.random() < 0.3 else rng.randrange(vocabulary)
        word = "".join(syllables[int(digit)] for digit in str(word_id))
        ends_sentence = rng.random() < 0.08 or position == num_words - 1
        starts_sentence = not words or words[-1].endswith((". ", ".\n"))
        separator = rng.choice([". ", ". ", ".\n"]) if ends_sentence else " "
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).rstrip()


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples or plain texts, which are numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return [find(node) for node in range(num_nodes)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_execution(df: DataFrame) -> None:
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(df))


def run_duckdb_query(sql: str, corpus_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the corpus in ``corpus_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return sorted(connection.sql(sql).fetchall())


def corrupt_text(rng: random.Random, text: str, mode: int) -> str:
    """Return the text corrupted in one of four ways, selected by ``mode``."""
    words = text.split()
    variants = (
        " | ".join(words),
        " ".join(word + rng.choice("#*$%&") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[: len(words) // 9 + 3] for _ in range(9)),
    )
    return variants[mode % 4]


def compute_roc_auc(scores_and_labels: list[tuple[float, int]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (1, 0)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )
