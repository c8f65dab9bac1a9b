"""Encode text to token ids using a Hugging Face `tokenizers` file.

Ids are packed into a binary column as little-endian unsigned 32-bit integers, so Spark serializes
them as a single value rather than element by element.
"""

import os
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickertone.llm.batches import (
    byte_pairs,
    from_binary,
    lengths_to_offsets,
    slices,
    to_binary,
    to_list,
)

ID = np.dtype("<u4")
REMEMBERED_BYTES = 80 << 20
# Second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = (
    "It's one of the  42 cafés, \n in the U.S.\n\nIs it\xa0 so?\n(I don't know) !\t x "
)
_WORDS_PER_CALL = 200
# Space and line feed as represented in byte-level vocabularies.
_WORD_OPENERS = ("Ġ", "Ċ")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_model[Model](
    spark: SparkSession, file: str, load: Callable[[bytes], Model]
) -> Callable[[], Model]:
    """Broadcast a local model file and return a getter that lazily loads it on the executors.

    Python workers retain a broadcast value while their tasks use it. Caching the loaded model in
    that value lets later tasks on the same worker reuse the model and its internal cache.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(file).read_bytes()})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = load(broadcast.value["content"])
        return broadcast.value["model"]

    return get_model


class UnitEncoder:
    """Caching encoder for texts split into independent units. Each distinct unit is encoded once.

    `encode_units` maps a binary column of units to a ragged array of ids. Results are cached up to
    `REMEMBERED_BYTES`; the limit only affects performance.
    """

    def __init__(
        self, encode_units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    ):
        self._encode_units = encode_units
        self._units = self._ids = pa.array([], pa.large_binary())

    def encode(
        self, values: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ragged texts into units at `split_points` and return token ids and per-text offsets."""
        is_boundary = np.zeros(len(values) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = to_binary(values, boundaries).dictionary_encode()
        cache_indices = self._remember(units.dictionary.cast(pa.large_binary()))
        ids, id_offsets = from_binary(
            self._ids.take(cache_indices).take(units.indices), ID
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _remember(self, distinct_units: pa.Array) -> np.ndarray:
        """Encode and cache any missing units, then return the cache index of each unit."""
        if self._units.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half, since frequent units tend to be cached first.
            half = len(self._units) // 2
            self._units, self._ids = self._units[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._units, value_set=distinct_units).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_units), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(cache_misses := distinct_units.filter(cache_indices < 0)):
            ids = to_binary(*self._encode_units(cache_misses)).cast(pa.large_binary())
            cache_indices[cache_indices < 0] = len(self._units) + np.arange(
                len(cache_misses)
            )
            self._units = pa.concat_arrays([self._units, cache_misses])
            self._ids = pa.concat_arrays([self._ids, ids])
        return cache_indices


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


class TextEncoder:
    """Tokenizer wrapper that matches the library's ids for full texts, without adding special tokens.

    Most tokenizers never merge a word with trailing punctuation or whitespace, so each distinct word
    is encoded only once. Falls back to encoding whole texts if splitting changes a probe text's ids.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        added_token_chars = "".join(
            map(str, tokenizer.get_added_tokens_decoder().values())
        )
        is_delimiter = _build_byte_mask(string.punctuation) & ~_build_byte_mask(
            added_token_chars
        )
        # Lookup table of unit boundaries between two bytes, indexed by the pair as a little-endian integer.
        self._ends_unit = (
            np.outer(is_delimiter, _build_byte_mask(string.ascii_letters))
            | np.outer(_build_byte_mask(" \n"), np.arange(256) > ord(" "))
        ).ravel()

        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._marks_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks_word[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_WORD_OPENERS)
            )
            for token in vocabulary
        ]

        self._words = UnitEncoder(self._encode_units)
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(
            self.encode(probe)[0], from_binary(self._encode_each(probe), ID)[0]
        ):
            self._words = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. Null texts produce no ids."""
        if self._words is None:
            return from_binary(self._encode_each(texts), ID)
        text, offsets = from_binary(texts)
        return self._words.encode(text, offsets, self._word_ends(text))

    def _word_ends(self, text: np.ndarray) -> np.ndarray:
        ends = np.flatnonzero(self._ends_unit[byte_pairs(text)]) + 1
        after_multibyte = np.flatnonzero(text[ends - 1] >= 0x80)
        return np.delete(
            ends,
            after_multibyte[
                np.isin(text[ends[after_multibyte] - 2], _WIDE_SPACE_BYTES)
            ],
        )

    def _encode_units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_word = pc.match_substring_regex(
            units.view(pa.large_string()), r"^[ \n]\pL+$"
        )
        words = units.filter(is_word)
        non_words = units.filter(pc.invert(is_word))
        parts = [
            encode(subset[start : start + _WORDS_PER_CALL])
            for encode, subset in (
                (self._encode_each, non_words),
                (self._encode_together, words),
            )
            for start in range(0, len(subset), _WORDS_PER_CALL)
        ]
        order = np.argsort(is_word.to_numpy(zero_copy_only=False), kind="stable")
        return from_binary(pa.concat_arrays(parts).take(np.argsort(order)), ID)

    def _encode_each(self, units: pa.Array) -> pa.Array:
        units = to_list(units.cast(pa.large_binary()).fill_null(b""))
        texts = [unit.decode(errors="replace") for unit in units]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        rows = [encoding.ids for encoding in encodings]
        return to_binary(
            np.fromiter(chain.from_iterable(rows), ID),
            lengths_to_offsets([*map(len, rows)]),
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one string (2x faster), or separately if word boundaries are lost."""
        ids, _ = from_binary(
            self._encode_each(pa.array([from_binary(words)[0].tobytes()])), ID
        )
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )
        return to_binary(ids, offsets)


def map_token_ids(
    docs_df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    build_batch: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and apply `build_batch(doc_ids, ids, offsets)` per slice."""
    get_encoder = broadcast_model(docs_df.sparkSession, tokenizer_file, TextEncoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, offsets = get_encoder().encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield build_batch(
                batch["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
            )

    return docs_df.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_batches, schema
    )
