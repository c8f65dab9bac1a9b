"""Open vocabulary for the n-gram model, encoding words and n-grams as 64-bit keys.

Each word, including its case and punctuation, is a distinct token, so no word list is needed. A
token is the word's hash with the lowest byte replaced by its word shape: case, character class
and trailing punctuation.
"""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.batches import mix64
from tickertone.llm.word_hashes import hashed_words

START = 1
# Token for a word that continues a repetition loop: a phrase of up to `MAX_REPEAT_PERIOD` words
# that has just occurred twice. The model is never trained on this token; otherwise repetitive
# text would score as the most predictable.
REPEAT_SHAPE = 3
MAX_REPEAT_PERIOD = 32
END = 5
_FIRST_SHAPE = 7
_CASES, _KINDS, _ENDINGS = 4, 4, 5
SHAPE_MASK = 255
# The shapes of all tokens that can follow another token.
SHAPES = range(REPEAT_SHAPE, _FIRST_SHAPE + 2 * _CASES * _KINDS * _ENDINGS, 2)


def _first_true_index(*conditions: pa.Array) -> np.ndarray:
    """Return the index of the first true condition per element, or `len(conditions)` if none."""
    masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
    return np.select(masks, list(range(len(masks))), len(masks))


def _classify_word_shapes(words: pa.Array) -> np.ndarray:
    # Fast path: most words contain only lowercase ASCII letters and need no further checks.
    is_other = ~pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
        False
    )
    shapes = np.full(len(words), _FIRST_SHAPE)
    words = words.filter(is_other)
    stem = pc.ascii_rtrim(words, string.punctuation)
    n_punct = pc.subtract(pc.binary_length(words), pc.binary_length(stem))
    case = _first_true_index(
        pc.utf8_is_lower(stem), pc.utf8_is_title(stem), pc.utf8_is_upper(stem)
    )
    char_class = _first_true_index(
        pc.utf8_is_alpha(stem), pc.utf8_is_alnum(stem), pc.equal(stem, "")
    )
    ending = _first_true_index(
        pc.equal(n_punct, 0),
        pc.greater(n_punct, 1),
        pc.ends_with(words, "."),
        pc.ends_with(words, ","),
    )
    shapes[is_other] += 2 * ((case * _KINDS + char_class) * _ENDINGS + ending)
    return shapes


def _detect_repetition_loops(word_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    in_loop = np.zeros(len(word_ids), bool)
    for period in range(1, MAX_REPEAT_PERIOD + 1):
        matches = word_ids[period:] == word_ids[:-period]
        # Use repeated bigrams as candidates, since they are much rarer than repeated words.
        bigrams = period + 1 + np.flatnonzero(matches[1:] & matches[:-1])
        ends = bigrams[period - 1 :]
        loop_idx = ends[ends - bigrams[: len(ends)] == period - 1]
        in_loop[loop_idx[positions[loop_idx] >= 2 * period]] = True
    return in_loop


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `numbers` indexes `dictionary`; `lengths` counts tokens per text.

    Each text is encoded as `START`, its words and `END`. A text with no words has no tokens.
    """

    dictionary: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize an array of texts."""
        unique_words, hashes, word_ids, offsets = hashed_words(texts)
        dictionary = np.append(
            hashes & ~SHAPE_MASK | _classify_word_shapes(unique_words),
            [START, END, REPEAT_SHAPE],
        )
        start_id, end_id, repeat_id = range(len(hashes), len(dictionary))
        word_counts = np.diff(offsets)
        positions = np.arange(len(word_ids)) - np.repeat(offsets[:-1], word_counts)
        token_ids = np.where(
            _detect_repetition_loops(word_ids, positions), repeat_id, word_ids
        )
        bounds = np.column_stack((offsets[:-1], offsets[1:]))[word_counts > 0]
        delimited = np.insert(
            token_ids, bounds.ravel(), np.tile([start_id, end_id], len(bounds))
        )
        return cls(dictionary, delimited, word_counts + 2 * (word_counts > 0))

    def ngrams(self, order: int, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the n-grams ending at `positions` (default: all) as columns, last token first."""
        positions = np.arange(len(self.numbers)) if positions is None else positions
        ngrams = np.empty((order, len(positions)), np.int64)
        for row in ngrams:
            row[:] = self.dictionary.take(self.numbers.take(positions))
            positions = positions - (row != START)
        return ngrams

    def keys(self, order: int) -> np.ndarray:
        """Return the `suffix_keys` of the dictionary, then of each position's bigram, and so on."""
        dictionary = self.dictionary.view(np.uint64)
        keys_by_order = [mix64(dictionary)]
        context = dictionary.take(self.numbers)
        keys = keys_by_order[0].take(self.numbers)
        starts = np.flatnonzero(context == START)
        for _ in range(1, order):
            context = np.roll(context, 1)
            context[starts] = START
            keys = mix64(keys + context)
            keys_by_order.append(keys)
        return np.concatenate(keys_by_order).view(np.int64)


def suffix_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return hash keys for each n-gram's suffixes: its last token, its last two, and so on."""
    keys = ngrams.astype(np.uint64, order="C")
    keys[0] = mix64(keys[0])
    for lag in range(1, len(keys)):
        keys[lag] = mix64(keys[lag - 1] + keys[lag])
    return keys.view(np.int64)
