"""Exact frequent phrase counts using the Savasere-Omiecinski-Navathe (SON) algorithm.

1. Split the corpus into shards and mine each one with a support threshold proportional to its
   size. A globally frequent phrase must be locally frequent in at least one shard.
2. Count the candidates (the union of the locally frequent phrases) in every shard.

If the number of shards reached the support threshold, every phrase would be a candidate. The shard
count is therefore kept low, and each shard is hash-partitioned by phrase into cells of bounded
size. Each cell is mined independently and cogrouped only with the candidates that hash to it, so
no broadcast is needed. Phrases are compared bytewise.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickertone.functions.sql import alias_columns
from tickertone.llm.batches import (
    from_binary,
    hash_rows,
    release_memory,
    run_starts,
    mix64,
    slices,
    to_binary,
)
from tickertone.llm.lineage import settled
from tickertone.session import task_count

# Each cell covers roughly this many bytes of input text, and each task processes a few cells.
CELL_BYTES = 4 << 20
CELLS_PER_TASK = 4
UNKNOWN_LANGUAGE = "und"

# Byte classes: word character, whitespace between words, or phrase delimiter.
_LETTER, _BLANK, _MARK = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(b" \t")] = _BLANK
_BYTE_CLASSES[list(b".,;:!?\n\v\f\r")] = _MARK

_CELL_KEY = ("lang", "shard", "cell")
# Partial counts for one text slice and cell: newline-delimited phrases and their 32-bit counts.
_PARTIAL_COUNTS_SCHEMA = (
    "lang string, shard int, cell long, phrases binary, counts binary"
)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return ASCII-lowercased words, their row indices, and whether a phrase can extend past each."""
    data, offsets = from_binary(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord("."))
    offsets = offsets + np.arange(len(offsets))
    byte_classes = _BYTE_CLASSES[data]
    bounds = np.flatnonzero(np.diff(byte_classes == _LETTER, prepend=False))
    words = to_binary(data, np.append(bounds, len(data))).take(
        np.arange(0, len(bounds), 2)
    )
    row_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds[::2], offsets))
    )
    return (
        words.dictionary_encode(),
        row_idx,
        np.maximum.reduceat(byte_classes, bounds[::2]) != _MARK,
    )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each key and the index of one occurrence of each code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[codes] = np.arange(len(keys))
    return codes.astype(np.int64), indices


def _count_batch_phrases(
    batch: pa.RecordBatch, max_words: int, cells: int
) -> Iterator[pa.RecordBatch]:
    words, row_idx, can_extend = _words(batch["text"])
    vocab = words.dictionary
    word_ids = words.indices.to_numpy()
    hashes = hash_rows(vocab)
    lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
    group_ids, _ = _factorize(
        batch["shard"].to_numpy().astype(np.int64) * len(batch) + lang_ids
    )

    def group_by_cell(
        starts: np.ndarray, length: int, counts: np.ndarray
    ) -> pa.RecordBatch:
        phrase_hashes = np.zeros(len(starts), np.uint64)
        for i in range(length):
            phrase_hashes = mix64(phrase_hashes ^ hashes[word_ids[starts + i]])
        cell_keys = group_ids[row_idx[starts]] * cells + (phrase_hashes % cells).astype(
            np.int64
        )
        order = np.argsort(
            cell_keys.astype(np.min_scalar_type(cell_keys.max())), kind="stable"
        )
        starts, cell_starts = starts[order], run_starts(cell_keys[order])
        columns = [vocab.take(word_ids[starts + i]) for i in range(length)]
        phrases = pc.binary_join_element_wise(
            *columns or [pa.repeat(b"", len(starts))], b" "
        )
        lines, offsets = from_binary(pc.binary_join_element_wise(phrases, b"", b"\n"))
        cell_offsets = np.append(cell_starts, len(starts))
        rows = row_idx[starts[cell_starts]]
        return pa.record_batch(
            {
                "lang": batch["lang"].take(rows),
                "shard": batch["shard"].take(rows),
                "cell": cell_keys[order[cell_starts]] % cells,
                "phrases": to_binary(lines, offsets[cell_offsets]),
                "counts": to_binary(counts[order].astype(np.int32), cell_offsets),
            }
        )

    # Derive each n-gram's key from the code of its (n-1)-gram prefix and the ID of its last word.
    starts, keys = np.arange(len(word_ids)), group_ids[row_idx]
    for length in range(max_words + 1):
        if length > 1:
            extend_mask = can_extend[starts + length - 2]
            starts, keys = starts[extend_mask], keys[extend_mask]
        if not len(starts):
            return
        if length:
            keys = keys * len(vocab) + word_ids[starts + length - 1]
        keys, indices = _factorize(keys)
        yield group_by_cell(starts[indices], length, np.bincount(keys))


def _count_partition_phrases(
    batches: Iterator[pa.RecordBatch], max_words: int, cells: int
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield from _count_batch_phrases(batch, max_words, cells)


def _decode_partial_counts(tallies: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Decode a cell's partial counts into arrays of phrases and counts."""
    lines, _ = from_binary(tallies["phrases"].combine_chunks())
    phrases = pc.split_pattern(
        to_binary(lines, np.array([0, len(lines) - 1])), b"\n"
    ).flatten()
    return phrases, from_binary(tallies["counts"].combine_chunks(), np.int32)[0]


def _find_locally_frequent(
    thresholds: Mapping[int, int], tallies: pa.Table
) -> pa.Table:
    phrases, counts = _decode_partial_counts(tallies)
    phrases = phrases.dictionary_encode()
    totals = np.bincount(phrases.indices.to_numpy(), counts)
    frequent = phrases.dictionary.filter(
        totals >= thresholds[tallies["shard"][0].as_py()]
    )
    key_columns = {
        name: pa.repeat(tallies[name][0], len(frequent)) for name in ("lang", "cell")
    }
    return pa.table({**key_columns, "phrase": frequent})


def _candidate_counts(tallies: pa.Table, candidates: pa.Table) -> pa.Table:
    totals = np.zeros(len(candidates) + 1)
    if len(tallies) and len(candidates):
        phrases, counts = _decode_partial_counts(tallies)
        indices = pc.index_in(phrases, candidates["phrase"].combine_chunks())
        totals = np.bincount(
            indices.fill_null(len(candidates)).to_numpy(), counts, len(totals)
        )
    count_column = pa.array(totals[:-1].astype(np.int64))
    return candidates.select(["lang", "phrase"]).append_column("count", count_column)


def local_supports(shard_sizes: Mapping[int, int], support: int) -> dict[int, int]:
    """Return each shard's support threshold, proportional to its size.

    A phrase below the local threshold in every shard is also below the global threshold.
    """
    total_size = sum(shard_sizes.values())
    return {
        shard: -(-support * size // total_size) for shard, size in shard_sizes.items()
    }


def frequent_phrases(
    docs: DataFrame, support: int = 10, max_words: int = 3, shards: int = 3
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `support` times.

    Returns the columns `lang`, `phrase` and `count`. The result does not depend on `shards`.

    Texts are ASCII-lowercased and split into segments at `. , ; : ! ?` and line breaks. A phrase
    consists of consecutive words within one segment, joined by single spaces. Overlapping
    occurrences are all counted. The empty phrase occurs once per word, so its count is the total
    word count for the language.

    Null or empty texts have no words, and a null `lang` defaults to 'und'. Duplicate rows are
    counted separately, other columns are ignored, and empty input produces an empty result.
    """
    if min(support, max_words, shards) < 1:
        raise ValueError("support, max_words and shards must be positive")
    texts = docs.filter("text != ''").selectExpr(
        f"nvl(lang, '{UNKNOWN_LANGUAGE}') AS lang",
        f"pmod(hash(text), {shards}) AS shard",
        "text",
    )
    shard_sizes = dict(
        texts.groupBy("shard")
        .agg(*alias_columns(size="sum(octet_length(text))"))
        .collect()
    )
    thresholds = local_supports(shard_sizes, support)
    cells = max(shard_sizes.values(), default=0) // CELL_BYTES + 1

    def find_candidates(tallies: pa.Table) -> pa.Table:
        frequent = _find_locally_frequent(thresholds, tallies)
        release_memory()
        return frequent

    num_partitions = max(
        task_count(docs.sparkSession), shards * cells // CELLS_PER_TASK
    )
    partial_counts = texts.mapInArrow(
        partial(_count_partition_phrases, max_words=max_words, cells=cells),
        _PARTIAL_COUNTS_SCHEMA,
    )
    # Both SON phases reuse this shuffle.
    by_cell = partial_counts.repartition(num_partitions, *_CELL_KEY).groupBy(*_CELL_KEY)
    candidates = by_cell.applyInArrow(
        find_candidates, "lang string, cell long, phrase binary"
    ).distinct()
    shard_candidates = candidates.selectExpr(
        "*", f"explode(sequence(0, {shards - 1})) AS shard"
    )
    shard_counts = by_cell.cogroup(shard_candidates.groupBy(*_CELL_KEY)).applyInArrow(
        _candidate_counts, "lang string, phrase binary, count long"
    )
    by_phrase = shard_counts.groupBy("lang", *alias_columns(phrase="string(phrase)"))
    return settled(
        by_phrase.agg(*alias_columns(count="sum(count)")).filter(f"count >= {support}")
    )
