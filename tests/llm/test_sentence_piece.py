import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyworks.llm import queries, sentence_piece
from tallyworks.llm.arrays import TOKEN_DTYPE, Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model() -> sentence_piece.SentencePieceModel:
    return sentence_piece.SentencePieceModel(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )


@given(
    st.lists(
        st.text(st.sampled_from("the ing  ▁\r\n=-.*é") | st.characters(codec="utf-8"))
    )
)
@settings(deadline=None)
def test_encode_matches_reference_library(library, model, texts):
    ids = model.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert ids == [library.encode(text, add_bos=True, add_eos=True) for text in texts]


@given(
    st.lists(st.lists(st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999)))
)
@settings(deadline=None, max_examples=300)
def test_decode_matches_reference_library(library, model, rows):
    # The three UTF-8 bytes of a euro sign: complete, truncated, and split by a control token.
    rows += [
        [229, 133, 175],
        [229, 133],
        [229, 1, 133, 175],
        [1, 28705, 28705, 264],
        [35, 264],
    ]
    decoded = model.decode(Ragged.of_lists(rows, TOKEN_DTYPE)).to_pylist()
    assert decoded == [library.decode(ids) for ids in rows]


def test_long_word_merge_order_matches_reference_library(library, model):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("etaoinsh", k=60_000)),
        " " * 50_001 + "x",
        "=" * 40_000,
    ]
    assert model.encode(
        pa.array(texts), False
    ).to_lists().to_pylist() == library.encode(texts)


def test_decode_rejects_out_of_range_token_id(model):
    with pytest.raises(ValueError, match="32000"):
        model.decode(Ragged.of_lists([[32_000]], TOKEN_DTYPE))


def test_edge_case_rows_round_trip(spark, library, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 200_000)]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    encoded = sentence_piece.encode(
        with_conflicting_columns(documents(spark, rows)), model
    )
    result = sentence_piece.decode(encoded, model).collect()
    assert len(result) == len(rows)
    for actual, (doc_id, text) in zip(result, rows):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (actual.doc_id, np.frombuffer(actual.ids, "<u4").tolist()) == (
            doc_id,
            ids,
        )
        assert actual.text == library.decode(ids)


def test_null_ids_and_empty_tables(spark, model):
    null_ids_df = spark.createDataFrame([(None, "replaced")], "ids binary, text string")
    assert sentence_piece.decode(null_ids_df, model).first().text == ""
    encoded = sentence_piece.encode(documents(spark, []), model)
    assert sentence_piece.decode(encoded, model).count() == 0


def test_sample_corpus_digests_match_reference_library(spark, sample, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    result = queries.round_trip_sentencepiece(spark, sample)
    assert "Exchange" not in get_physical_plan(result)
    docs = queries.read_table(spark, sample, "documents").collect()
    assert sorted(map(tuple, result.collect())) == [
        (d.doc_id, *compute_digests(d.text)) for d in docs
    ]
