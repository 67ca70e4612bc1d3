import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import packing, queries
from tallyworks.llm.differencing import balance, fit
from tallyworks.llm.word_bpe import WordTokenizer, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.get_tokenizer_path(queries.PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return load_tokenizer(queries.get_tokenizer_path(queries.PACKING_VOCABULARY))


def reference_token_ids(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_partition_loads(sizes: list[int], num_bins: int) -> list[int]:
    """Compute bin loads with the largest differencing method (Karmarkar-Karp) on dense load lists."""
    partitions = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40])
def test_differencing_matches_reference_implementation(count):
    sizes = random.Random(count).sample(range(1, 10**9), 60)
    assert sorted(
        load for load, _ in balance(sizes, count)
    ) == reference_partition_loads(sizes, count)


def test_window_count_increases_when_capacity_is_exceeded():
    assert len(fit([6, 6, 6], 10)) == 3
    assert len(fit([6, 6, 4, 4], 10)) == 2
    with pytest.raises(ValueError):
        fit([11], 10)


@given(
    st.lists(st.integers(1, 20), max_size=60), st.sampled_from([0, 0.05, float("inf")])
)
@settings(deadline=None)
def test_windows_contain_every_token_exactly_once(sizes, slack):
    windows = fit(sizes, 20, slack)
    assert all(0 < sum(part.length for part in parts) <= 20 for parts in windows)
    packed_tokens = [
        (item, start + k)
        for parts in windows
        for item, start, length in parts
        for k in range(length)
    ]
    assert sorted(packed_tokens) == [
        (item, k) for item, size in enumerate(sizes) for k in range(size)
    ]
    assert slack < 1 or sum(map(len, windows)) == len(sizes)


@given(
    st.lists(
        st.text(st.sampled_from("aAsStéÉß'.1 \n ́İΣ<|>") | st.characters(codec="utf-8"))
    )
)
@settings(deadline=None)
def test_token_ids_match_reference_tokenizer(library, tokenizer, texts):
    texts += [text or "" for text in EDGE_CASE_TEXTS[:-2]]
    assert isinstance(tokenizer, WordTokenizer)
    token_ids = tokenizer.encode(pa.array(texts)).to_lists().to_pylist()
    assert token_ids == [reference_token_ids(library, text) for text in texts]


def test_other_vocabularies_fall_back_to_tokenizers_library():
    path = queries.get_tokenizer_path("byte_bpe_50k.json")
    [token_ids] = (
        load_tokenizer(path).encode(pa.array(["Two  Words"])).to_lists().to_pylist()
    )
    assert token_ids == reference_token_ids(Tokenizer.from_file(path), "Two  Words")


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, library, tokenizer):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(80)) for _ in range(80)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (4, texts[4]),
        (5, "another text under one id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sequences = packing.pack_sequences(
        docs, tokenizer, end_id=1, capacity=96, pad_id=7, block_bytes=4000
    )

    token_counts, sequence_ids = Counter(), []
    for sequence in sequences.collect():
        token_ids, packed_length = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == packed_length and length > 0
            packed_length += length
            token_counts.update(
                (doc_id, doc_tokens, start + k, token_ids[offset + k])
                for k in range(length)
            )
        assert packed_length == sequence.n_tokens <= 96
        assert token_ids[packed_length:] == (
            [] if packed_length.bit_count() == 1 else [7] * (96 - packed_length)
        )
        sequence_ids.append(sequence.sequence_id)

    encoded = [
        (doc_id, [*reference_token_ids(library, text), 1]) for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert len(set(sequence_ids)) == len(sequence_ids)


def test_empty_input_produces_no_sequences(spark, tokenizer):
    assert (
        packing.explode_pieces(
            packing.pack_sequences(documents(spark, []), tokenizer, 1)
        ).count()
        == 0
    )


def test_sample_corpus_is_packed_tightly_without_a_shuffle(spark, sample, library):
    result = queries.pack_documents(spark, sample)
    assert "Exchange" not in get_physical_plan(result)
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids_by_doc = {
        doc_id: np.array([*reference_token_ids(library, text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = defaultdict(int)
    for piece in result.collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048
