"""Encode batches of texts to token ids using a tokenizer file from the `tokenizers` library.

Words repeat heavily within a corpus, so each worker caches token ids per word and calls the
tokenizer only on a cache miss. The result is identical to encoding each text as a whole.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from itertools import compress, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from careerlake.llm.arrays import flatten_bytes, flat_values

TOKEN_ID_DTYPE = np.dtype("<u4")
# Size limit of each worker's word cache, and the number of slots in its hash table.
MAX_KNOWN_BYTES = 3 * 2**24
WORD_SLOTS = 2**23

# Split patterns, besides the byte-level default, under which a token never crosses from a word
# into whitespace or from a letter into punctuation.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
# Normalizers whose output for a word does not depend on the surrounding text.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The pre-tokenizer never splits a word of Latin-1 letters, so it can be passed directly to the model.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTE_CODEPOINTS = dict(
    zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100))
)
_BYTE_LEVEL_ALPHABET = "".join(
    chr(_UNPRINTABLE_BYTE_CODEPOINTS.get(byte, byte)) for byte in range(256)
)

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_file(name: str) -> str:
    """Resolve `name` relative to `TOKENIZER_DIR`. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def select_token_id_dtype(path: str, end_id: int) -> np.dtype:
    """Return uint16 if `end_id` and all token ids fit in it, otherwise `TOKEN_ID_DTYPE`."""
    config = json.loads(Path(path).read_bytes())
    vocabulary = config["model"]["vocab"]
    # Unigram models store a list of pieces ordered by id; other models map pieces to ids.
    token_ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    max_id = max(end_id, *token_ids, *(token["id"] for token in config["added_tokens"]))
    return np.dtype("<u2") if max_id < 2**16 else TOKEN_ID_DTYPE


def prepare_for_encoding(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` with invalid UTF-8 replaced by U+FFFD."""
    return documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )


def make_document_encoder(spark: SparkSession, path: str, end_id: int) -> EncodeFn:
    """Build an executor-side function that encodes texts to flattened token ids and offsets.

    `end_id` is appended to every text, and null texts are treated as empty. The tokenizer file only
    needs to exist on the driver. A special token's string within a text is encoded as that token,
    matching the `tokenizers` default.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = MemoizingEncoder(worker_state["definition"])
        token_ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    return encode


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether splitting text with `_find_word_offsets` is known to preserve its token ids."""
    match _steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = pattern in _WORD_PATTERNS
        case _:
            splits_words = False
    added_tokens = config["added_tokens"]
    data, offsets = flatten_bytes(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        splits_words
        and all(
            step in _WORD_NORMALIZERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_find_word_offsets(data, offsets)) == len(offsets)
    )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split UTF-8 texts into words.

    Texts are split where a space, `.` or `,` follows a word, and on both sides of a single newline.
    """
    is_letter = ((data | 0x20) - ord("a")) < 26
    can_end_word = (data - ord("!")) < 94
    # Two-byte characters at or above U+00C0 are never whitespace.
    can_end_word[1:] |= (data[:-1] - 0xC3) < 29
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class MemoizingEncoder:
    """Encodes texts word by word with a cache, or whole if tokens may span word boundaries."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        self.word_by_word = _supports_wordwise_encoding(config)
        self._lowers = {"type": "Lowercase"} in _steps(
            config["normalizer"], "normalizers"
        )
        self._drops_spaces = len(_steps(config["pre_tokenizer"], "pretokenizers")) > 1
        self._forget()

    def _forget(self) -> None:
        """Reset the cache. All slots point to row 0, an empty-string sentinel that matches no word."""
        self._row_at = np.zeros(WORD_SLOTS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        if self._words.nbytes + self._ids.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        word_offsets = (
            _find_word_offsets(data, text_offsets)
            if self.word_by_word
            else np.unique(text_offsets)
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        dict_encoded = words.dictionary_encode()
        cache_rows = self._rows(dict_encoded.dictionary)
        token_ids, token_offsets = flat_values(
            self._ids.take(cache_rows).take(dict_encoded.indices)
        )
        return (
            token_ids.astype(TOKEN_ID_DTYPE, copy=False),
            token_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _rows(self, words: pa.Array) -> np.ndarray:
        """Return the cache row for each of the distinct `words`, encoding and caching any misses.

        On a slot collision the later word evicts the earlier one, which is re-encoded if it recurs.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        slots = np.fromiter(map(hash, word_list), np.int64, len(word_list)) % WORD_SLOTS
        cache_rows = self._row_at[slots]
        is_miss = pc.not_equal(self._words.take(cache_rows), words).to_numpy(
            zero_copy_only=False
        )
        if misses := list(compress(word_list, is_miss.tolist())):
            encoded = pa.array(
                map(self._encode_word, misses), self._ids.type, size=len(misses)
            )
            cache_rows[is_miss] = self._row_at[slots[is_miss]] = len(
                self._ids
            ) + np.arange(len(misses))
            # Use the system allocator: Arrow's default pool would retain the replaced arrays' memory.
            pool = pa.system_memory_pool()
            self._words = pa.concat_arrays([self._words, words.filter(is_miss)], pool)
            self._ids = pa.concat_arrays([self._ids, encoded], pool)
        return cache_rows

    def _encode_word(self, word: str) -> list[int]:
        if not (self.word_by_word and _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower() if self._lowers else word
        word = word.lstrip(" ") if self._drops_spaces else word
        byte_level_word, _ = codecs.charmap_decode(
            word.encode(), "strict", _BYTE_LEVEL_ALPHABET
        )
        return [token.id for token in self._model.tokenize(byte_level_word)]
