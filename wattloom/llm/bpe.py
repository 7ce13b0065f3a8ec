"""Byte-pair encoding (BPE) and decoding from a ``tokenizers`` vocabulary file, matching that library's output.

Text is pre-tokenized with the rules defined in the file. ``merge_tree`` then applies the merges once per distinct word
in a batch. Neither encoding nor decoding triggers a shuffle.
"""

import base64
import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from wattloom.llm.batches import (
    to_list_array,
    get_utf8_bytes,
    flat_map_distinct,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
)
from wattloom.llm.frames import select_id_and_text
from wattloom.llm.merge_tree import TOMBSTONE, MergeRules, merge_words

# Tokenizer settings that identify a vocabulary which lowercases words and drops the whitespace between them.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its byte-level BPE character: itself if visible, else the next free code point from U+0100."""
    free_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(free_code_points)
        )
        for byte in range(256)
    ]


class BytePairCodec:
    """Byte-level BPE encoder and decoder. The vocabulary is loaded once and shipped to executors with the job.

    Truncation, padding and BOS/EOS tokens are never applied. Special tokens that appear in the text are encoded as
    their own ids.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if model["type"] != "BPE" or any(
            model[option] for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"{path} is not a BPE vocabulary without {', '.join(_UNSUPPORTED_OPTIONS)}"
            )
        if (
            pre_tokenizers[-1].get("type") != "ByteLevel"
            or pre_tokenizers[-1]["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level vocabulary without a prefix space"
            )
        non_literal_options = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        )
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in non_literal_options
        ):
            raise ValueError(
                f"{path} has special tokens that are not matched literally"
            )

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        word_suffix = model["end_of_word_suffix"] or ""
        self._rules = MergeRules(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in model["merges"]
            ]
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._final_ids = np.array([vocab[char + word_suffix] for char in alphabet])
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        normalizers = (config["normalizer"] or {}).get("normalizers")
        self._drops_space = normalizers == _WORD_NORMALIZERS and pre_tokenizers[
            :-1
        ] == [_WORD_SPLIT]
        self._drops_space &= not pre_tokenizers[-1]["use_regex"]
        self._path = path

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self._drops_space:
            return flat_map_distinct(
                pc.ascii_split_whitespace(texts), self._encode_runs
            )
        words = pa.array(
            [self._words(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        return flat_map_distinct(words, self._encode_words)

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        """Encode runs of text that contain no ASCII whitespace."""
        # Fast path: Latin-1 letters are stable across Unicode versions and unchanged by NFC, so the regex alone is
        # enough to split them into words.
        fast_path_mask = pc.match_substring_regex(runs, r"^[!-~\x{C0}-\x{FF}]*$")
        for token in self._special_ids:
            fast_path_mask = pc.and_not(fast_path_mask, pc.match_substring(runs, token))
        find_words = regex.compile(_WORD_PATTERN).findall
        flagged_runs = zip(
            runs.to_numpy(zero_copy_only=False),
            fast_path_mask.to_numpy(zero_copy_only=False).tolist(),
        )
        words = [
            find_words(run.lower()) if use_fast_path else self._words(run)
            for run, use_fast_path in flagged_runs
        ]
        return flat_map_distinct(
            pa.array(words, pa.list_(pa.string())), self._encode_words
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for chunk in self._special_pattern.split(text):
            if chunk in self._special_ids:
                words.append(chunk)
                continue
            chunk = self._normalizer.normalize_str(chunk) if self._normalizer else chunk
            words += [
                chunk[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(chunk)
            ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, lengths = get_utf8_bytes(words)
        offsets = lengths_to_offsets(lengths)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        for token, token_id in self._special_ids.items():
            match_indices = np.flatnonzero(
                pc.equal(words, token).to_numpy(zero_copy_only=False)
            )
            symbols[concat_ranges(offsets[match_indices], lengths[match_indices])] = (
                TOMBSTONE
            )
            symbols[offsets[match_indices]] = token_id
        merged = merge_words(symbols, lengths, self._rules)
        is_token = merged != TOMBSTONE
        return to_list_array(
            merged[is_token].astype(np.int32),
            np.diff(lengths_to_offsets(is_token)[offsets]),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens.

        Null and unknown ids are skipped, and a null array returns null. With a byte-level decoder, the original bytes
        are restored and invalid UTF-8 is replaced with U+FFFD. If the file defines no decoder, the raw vocabulary
        tokens are joined with spaces.
        """
        tokenizer = Tokenizer.from_file(self._path)
        decoder = type(tokenizer.decoder).__name__ if tokenizer.decoder else None
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"{self._path} has the unsupported decoder {decoder}")
        char_to_byte = (
            {char: byte for byte, char in enumerate(_build_byte_alphabet())}
            if decoder
            else {}
        )

        def to_base64(token: str) -> str:
            data = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            return base64.b64encode(data).decode()

        id_to_base64 = {
            token_id: to_base64(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        vocab_json = json.dumps(
            [id_to_base64.get(token_id) for token_id in range(max(id_to_base64) + 1)]
        )
        token_lookup = F.from_json(F.lit(vocab_json), "array<binary>").cast(
            "array<string>"
        )
        tokens = F.transform(ids, lambda token_id: F.get(token_lookup, token_id))
        return (
            F.make_valid_utf8(F.array_join(tokens, ""))
            if decoder
            else F.array_join(tokens, " ")
        )


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize documents into one ``doc_id``, ``ids`` row per input row, including rows with null or duplicate keys.

    Texts are never truncated. A null or empty text produces no token ids. Other columns are ignored, and an empty
    input returns an empty DataFrame.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            )

    texts = select_id_and_text(documents, key, text)
    return map_text_batches(
        texts,
        encode,
        StructType([texts.schema["doc_id"]]).add("ids", ArrayType(IntegerType())),
    )
