"""Batched SentencePiece BPE encoding and decoding without a shuffle.

Token ids and decoded text match the ``sentencepiece`` package, which is used only to read the model.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tallyworks.llm.arrays import (
    TOKEN_DTYPE,
    Ragged,
    add_affixes,
    distinct,
    lengths_to_offsets,
)
from tallyworks.llm.merge_rounds import MergeTable
from tallyworks.llm.texts import select_id_and_text, map_batches

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

# BPE merges run once per distinct word in a batch, so larger batches save work.
_BATCH_BYTES = 4 << 20

# Detects unsupported models: other normalisers, unigram models and models without byte fallback
# all encode this text differently.
_PROBE_TEXT = "  Ｗide ﬁ\tunbelievably   thermodynamics, 1234 Straße é \U0001fae8\n"

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieceModel:
    """A BPE model with byte fallback, a leading space and no other normalisation."""

    def __init__(self, path: str):
        """Load a model file. Raises ``ValueError`` if the model type is unsupported."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.size = len(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        ids = range(self.size)
        self._surfaces = Ragged.of_lists(
            [_piece_to_bytes(processor, piece_id) for piece_id in ids], np.uint8
        )
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._opens_word = np.array(
            [processor.id_to_piece(i).startswith(_SPACE_MARK) for i in ids]
        )

        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        self._character_ids = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in ids], return_inverse=True
        )
        self._merges = self._merge_table(vocab, ranks.tolist())

        crosses_words = any(" " in text.lstrip(" ") for text in vocab)
        probe_ids = self.encode(pa.array([_PROBE_TEXT]), add_ends=False).values.tolist()
        if (
            crosses_words
            or processor.unk_id() in self._byte_ids
            or probe_ids != processor.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{path} is not a byte-fallback BPE model without normalisation."
            )

    def encode(self, texts: pa.Array, add_ends: bool = True) -> Ragged:
        """Encode each text as token ids, adding BOS and EOS tokens if ``add_ends`` is set."""
        normalised = pc.replace_substring(
            add_affixes(texts, before=" "), _SPACE_MARK, " "
        )
        data = Ragged.of_binary(pc.if_else(pc.equal(texts, ""), texts, normalised))
        # A word is a run of spaces plus the text up to the next space; pieces never span words.
        is_space = data.values == 0x20
        is_word_start = np.append(is_space & np.diff(is_space, prepend=False), True)
        is_word_start[data.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words, word_indices = distinct(Ragged(data.values, word_offsets).to_strings())
        merged = self._merges.merge(self._characters(words))
        ids = (
            self._spell(merged)
            .take(word_indices)
            .regroup(np.searchsorted(word_offsets, data.offsets))
        )
        if not add_ends:
            return ids
        bos_eos_ids = np.tile(
            np.array([self.begin_id, self.end_id], TOKEN_DTYPE), len(ids)
        )
        with_bos_eos = np.insert(
            ids.values, np.repeat(ids.offsets, 2)[1:-1], bos_eos_ids
        )
        return Ragged(with_bos_eos, lengths_to_offsets(ids.lengths + 2))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids. Byte pieces that form invalid UTF-8 become U+FFFD."""
        if ids.values.max(initial=0) >= self.size:
            raise ValueError(
                f"The id {ids.values.max()} is not among the model's {self.size}."
            )
        piece_bytes = self._surfaces.take(ids.values)
        data = piece_bytes.regroup(ids.offsets)
        # Strip the leading space added during encoding from the first non-empty piece.
        non_empty = np.flatnonzero(data.lengths)
        first_pieces = (
            np.searchsorted(piece_bytes.offsets, data.offsets[non_empty], "right") - 1
        )
        starts = data.offsets[:-1].copy()
        starts[non_empty] += self._opens_word[ids.values[first_pieces]]

        # Control tokens emit no bytes, but a multi-byte character cannot span one.
        breaks = piece_bytes.offsets[:-1][piece_bytes.lengths == 0]
        raw, texts = data.values.tobytes(), []
        lows = breaks.searchsorted(starts, "right")
        highs = breaks.searchsorted(data.offsets[1:])
        for start, stop, low, high in zip(starts, data.offsets[1:], lows, highs):
            bounds = [start, *breaks[low:high], stop]
            texts.append(
                "".join(
                    _decode_with_replacement(raw[a:b])
                    for a, b in zip(bounds, bounds[1:])
                )
            )
        return pa.array(texts, pa.large_string())

    def _merge_table(self, vocab: dict[str, int], ranks: list[int]) -> MergeTable:
        """Build the merge table: any symbol pair that forms a piece merges at that piece's rank."""

        def get_symbol_id(text: str) -> int | None:
            return self.size + ord(text) if len(text) == 1 else vocab.get(text)

        merge_rules = {
            (get_symbol_id(text[:split]), get_symbol_id(text[split:])): (
                ranks[piece_id],
                piece_id,
            )
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
        }
        return MergeTable(
            {pair: rule for pair, rule in merge_rules.items() if None not in pair}
        )

    def _characters(self, words: pa.Array) -> Ragged:
        """Map each character to a symbol id: its code point plus the vocabulary size."""
        utf32_bytes = (
            Ragged.of_binary(words).values.tobytes().decode().encode("utf-32-le")
        )
        symbols = np.frombuffer(utf32_bytes, "<u4") + self.size
        return Ragged(symbols, lengths_to_offsets(pc.utf8_length(words).to_numpy()))

    def _spell(self, merged: Ragged) -> Ragged:
        """Map unmerged characters to piece ids, with byte fallback for out-of-vocabulary ones."""
        is_unmerged = merged.values >= self.size
        code_points, inverse = np.unique(
            merged.values[is_unmerged] - self.size, return_inverse=True
        )
        char_encodings = [
            (
                [self._character_ids[code_point]]
                if code_point in self._character_ids
                else [self._byte_ids[byte] for byte in chr(code_point).encode()]
            )
            for code_point in code_points.tolist()
        ]
        piece_ids = Ragged(
            np.arange(self.size, dtype=TOKEN_DTYPE), np.arange(self.size + 1)
        )
        indices = merged.values.copy()
        indices[is_unmerged] = self.size + inverse
        lookup = Ragged.stack([piece_ids, Ragged.of_lists(char_encodings, TOKEN_DTYPE)])
        return lookup.take(indices).regroup(merged.offsets)


def encode(
    docs: DataFrame, model: SentencePieceModel, add_ends: bool = True
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` (little-endian unsigned 32-bit integers) for each row.

    Null or empty text yields only the BOS and EOS tokens, or no tokens if ``add_ends`` is false.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], model.encode(batch["text"], add_ends).to_binary()]

    schema = "doc_id long, ids binary"
    return map_batches(
        select_id_and_text(docs), encode_batch, schema, size=_BATCH_BYTES
    )


def decode(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode ``ids``, adding or replacing the ``text`` column. Null ids decode to an empty string.

    Fails on an out-of-vocabulary id.
    """

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns,
            model.decode(Ragged.of_binary(batch["ids"].fill_null(b""), TOKEN_DTYPE)),
        ]

    without_text = encoded.drop("text")
    schema = StructType([*without_text.schema, StructField("text", StringType())])
    return map_batches(without_text, decode_batch, schema, column="ids")


def _piece_to_bytes(
    processor: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    """Return the bytes that a piece decodes to."""
    if processor.is_byte(piece_id):
        return bytes.fromhex(processor.id_to_piece(piece_id)[3:5])
    if processor.is_control(piece_id) or processor.is_unknown(piece_id):
        return processor.decode([piece_id]).encode()
    return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()


def _decode_with_replacement(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
