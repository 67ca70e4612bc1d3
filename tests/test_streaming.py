"""Streaming results must match batch results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks import schemas
from tallyworks.operators import (
    risk_features,
)
from tallyworks.plans.books import Books
from tests.support import assert_same_rows, ledger

NUM_FILES = 3


@pytest.fixture(scope="module")
def books(spark, awkward) -> Books:
    return Books(spark, awkward)


@pytest.fixture(scope="module")
def landing(awkward, tmp_path_factory) -> Path:
    """Return a landing directory with each ledger randomly split into NUM_FILES Parquet files."""
    landing_dir = tmp_path_factory.mktemp("landing")
    rng = random.Random(8)
    for name in schemas.LEDGERS:
        table = pq.read_table(f"{awkward}/{name}.parquet")
        indices = rng.sample(range(len(table)), len(table))
        (landing_dir / name).mkdir()
        for i in range(NUM_FILES):
            pq.write_table(
                table.take(indices[i::NUM_FILES]), landing_dir / name / f"{i}.parquet"
            )
    return landing_dir


def test_scoring_features_from_history_totals_match_full_history(books):
    customers = books.ledger("customers")
    is_recent = "invoice_date >= '2025-02-01'"
    batch_df = books.trusted.filter(is_recent)
    totals = risk_features.history_totals(books.split)
    assert_same_rows(
        risk_features.scoring_features(
            batch_df, books.split.filter(is_recent), customers, totals
        ),
        risk_features.scoring_features(batch_df, books.split, customers),
    )
