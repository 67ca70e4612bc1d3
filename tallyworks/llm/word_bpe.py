"""Batch encoding of texts into token ids with a ``tokenizers`` vocabulary.

The library spends most of its time tracking offsets, which sequence packing does not need. If a
tokenizer lowercases, drops whitespace and uses an end-of-word suffix, a word's ids do not depend on
its neighbours. Each distinct word in a batch is then encoded once: its leading letters by
vectorised BPE merge rounds, and the remainder by the library. The ids match the library's output.
"""

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyworks.llm.arrays import (
    TOKEN_DTYPE,
    Ragged,
    Words,
    distinct,
    lengths_to_offsets,
    concat_ranges,
)
from tallyworks.llm.merge_rounds import MergeTable

# Normaliser and pre-tokenizer settings under which a run of letters is encoded independently.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters, whose case and composition are the same in every Unicode version.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


class TextTokenizer:
    """Generic tokenizer that encodes whole texts with the library, adding no special tokens."""

    def __init__(self, config: dict):
        self._library = Tokenizer.from_str(json.dumps(config))
        self._library.no_truncation()
        self._library.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        token_ids = [
            self._library.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return Ragged.of_lists(token_ids, TOKEN_DTYPE)


class WordTokenizer(TextTokenizer):
    """Fast path for lowercasing BPE tokenizers with an end-of-word suffix."""

    def __init__(self, config: dict):
        super().__init__(config)
        model = config["model"]
        vocab = model["vocab"]
        end_suffix = model["end_of_word_suffix"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self._inner_ids, self._final_ids = np.zeros((2, 256), TOKEN_DTYPE)
        for letter in _LETTERS.lower():
            [(byte_tokens, _)] = self._library.pre_tokenizer.pre_tokenize_str(letter)
            for byte, token in zip(letter.encode(), byte_tokens):
                self._inner_ids[byte], self._final_ids[byte] = (
                    vocab[token],
                    vocab[token + end_suffix],
                )

    @staticmethod
    def suits(config: dict) -> bool:
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALISERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _SPLITTERS}
            and bool(model.get("end_of_word_suffix"))
            and not any(model.get(option) for option in unsupported_options)
            and not any(token["single_word"] for token in config["added_tokens"])
            and all(
                token.startswith("<") and token.split() == [token]
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> Ragged:
        words = Words(texts)
        unique_words, word_indices = distinct(words.strings())
        # A following non-ASCII character could extend the letters or combine with the last one.
        suffixes = pc.utf8_ltrim(unique_words, _LETTERS)
        suffixes = pc.if_else(
            pc.string_is_ascii(pc.utf8_slice_codeunits(suffixes, 0, 1)),
            suffixes,
            unique_words,
        )
        data = Ragged.of_binary(unique_words)
        prefix_lengths = data.lengths - pc.binary_length(suffixes).to_numpy()
        prefixes = Ragged(
            data.values[concat_ranges(data.offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        )

        prefixes, prefix_indices = distinct(pc.utf8_lower(prefixes.to_strings()))
        suffixes, suffix_indices = distinct(suffixes)
        token_ids = Ragged.side_by_side(
            self._encode_letters(prefixes).take(prefix_indices),
            super().encode(suffixes).take(suffix_indices),
        )
        return token_ids.take(word_indices).regroup(words.offsets)

    def _encode_letters(self, letter_runs: pa.Array) -> Ragged:
        data = Ragged.of_binary(letter_runs)
        symbols = self._inner_ids[data.values]
        last_positions = data.offsets[1:][data.lengths > 0] - 1
        symbols[last_positions] = self._final_ids[data.values[last_positions]]
        merged = self._merges.merge(Ragged(symbols, data.offsets))
        return Ragged(merged.values.astype(TOKEN_DTYPE), merged.offsets)


def load_tokenizer(path: str) -> TextTokenizer:
    """Load a tokenizer from a ``tokenizers`` JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return (WordTokenizer if WordTokenizer.suits(config) else TextTokenizer)(config)
