import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tickertone.llm.ngram_shards import SortedKeys
from tickertone.llm.vocabulary import TokenizedTexts, suffix_keys
from tickertone.llm.word_hashes import distinct, hashed_words

PIECES = ["a", "b", "\0", "é", "aaaaaa", " ", "\t", "\r", "\x0b", "\x1f", "\xa0"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=40).map("".join)
)
NEAR_IDENTICAL_WORDS = " ".join(
    "a" * length + last for length in range(40) for last in "ab\0"
)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
@example([NEAR_IDENTICAL_WORDS, "x" * 100_000, None, NEAR_IDENTICAL_WORDS], pa.string())
def test_words_match_whitespace_split_and_have_unique_ids(texts, arrow_type):
    words = hashed_words(pa.array(["skipped", *texts], arrow_type)[1:])
    vocabulary = words.spellings.to_pylist()
    actual = [
        [vocabulary[i] for i in words.numbers[a:b]] for a, b in pairwise(words.offsets)
    ]
    assert actual == [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert len(set(vocabulary)) == len(vocabulary) == len(set(words.hashes.tolist()))


def test_word_hash_is_independent_of_context():
    words = hashed_words(pa.array([NEAR_IDENTICAL_WORDS]))
    isolated_hashes = [
        hashed_words(pa.array([word])).hashes[0] for word in words.spellings.to_pylist()
    ]
    assert isolated_hashes == words.hashes.tolist()


@settings(deadline=None)
@given(TEXTS, st.integers(2, 4))
def test_scoring_lookup_keys_match_training_keys(texts, order):
    tokens = TokenizedTexts.of(pa.array(texts, pa.string()))
    unigram_keys, higher_order_keys = np.split(
        tokens.keys(order), [len(tokens.dictionary)]
    )
    lookup_keys = np.concatenate((unigram_keys[tokens.numbers], higher_order_keys))
    assert lookup_keys.tolist() == suffix_keys(tokens.ngrams(order)).ravel().tolist()


@pytest.mark.parametrize("bits", [3, 12, 47])
def test_deduplication_and_lookup_handle_clustered_keys(bits):
    keys, lookup_keys = (
        np.random.default_rng(bits).integers(-(2**bits), 2**bits, (2, 900)) << 16
    )
    lookup_keys[::3] = keys[::3]
    unique_indices, inverse = distinct(keys)
    sorted_keys = keys[unique_indices]
    assert (
        sorted_keys.tolist() == sorted(set(keys.tolist()))
        and (sorted_keys[inverse] == keys).all()
    )

    matched_rows, key_indices = SortedKeys(sorted_keys).find(lookup_keys)
    assert matched_rows.tolist() == np.flatnonzero(np.isin(lookup_keys, keys)).tolist()
    assert (sorted_keys[key_indices] == lookup_keys[matched_rows]).all()
