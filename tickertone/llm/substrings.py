"""Exact substring deduplication of long passages using content-defined chunking.

1. Split texts into chunks with a gear hash and match the chunks by digest. A passage produces the
   same chunks at any position, so a duplicate passage cannot contain a unique chunk.
2. Check the remaining regions around duplicate chunks. Chunk boundaries do not align with passage
   boundaries, so each minimum-length word window in these regions is matched exactly against its
   first occurrence.
3. Remove every word covered by a duplicate window.

Duplicates within a slice are resolved locally. Each slice therefore shuffles only one row under a
given digest, however common the passage is, and the result is independent of input partitioning.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickertone.functions.sql import with_columns, alias_columns
from tickertone.llm.batches import (
    from_binary,
    hash_rows,
    run_starts,
    mix64,
    slices,
    to_binary,
)
from tickertone.llm.chunking import CONTEXT, RADIUS, anchored_edges, chunk_edges
from tickertone.llm.lineage import settled
from tickertone.llm.word_windows import (
    coverage_mask,
    find_true_runs,
    window_digests,
    find_word_ranges,
)

_CHUNK_SCHEMA = "digest long, doc_id long, start int, shared boolean"
# Each row is a run of `windows` starting at index `word`. `variant` distinguishes texts that share an id.
_WINDOW_SCHEMA = "high long, low long, doc_id long, variant int, word int, windows int, repeated boolean"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE)), ("words", pa.int64())]
)
_VARIANT_SHIFT = 33

Batches = Iterator[pa.RecordBatch]


def _synthetic_digests(doc_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Generate placeholder digests for locally resolved rows so they do not skew the shuffle."""
    return mix64(mix64(doc_ids.astype(np.uint64)) ^ positions.astype(np.uint64))


def _hash_chunks(batches: Batches) -> Batches:
    for batch in slices(batches, "text"):
        data, offsets = from_binary(batch["text"])
        edges = chunk_edges(data, offsets)
        digests = hash_rows(to_binary(data, edges))
        row_indices = np.searchsorted(offsets, edges[:-1], "right") - 1
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        starts = edges[:-1] - offsets[row_indices]
        _, first_indices, inverse, counts = np.unique_all(digests)
        is_first = first_indices[inverse] == np.arange(len(digests))
        yield pa.record_batch(
            {
                "digest": np.where(
                    is_first, digests, _synthetic_digests(doc_ids, starts)
                ).astype(np.int64),
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "shared": counts[inverse] > 1,
            }
        )


def find_shared_chunks(texts_df: DataFrame) -> DataFrame:
    """Return the starting byte offsets of non-unique chunks for each `doc_id` that has any."""
    is_shared = "shared OR count(*) OVER (PARTITION BY digest) > 1"
    chunks_df = with_columns(
        texts_df.mapInArrow(_hash_chunks, _CHUNK_SCHEMA), shared=is_shared
    ).where("shared")
    return chunks_df.groupBy("doc_id").agg(*alias_columns(shared="collect_set(start)"))


def _find_candidate_windows(
    batch: pa.RecordBatch, n_words: int
) -> dict[str, np.ndarray]:
    """Return the windows that do not fully contain a unique chunk and its boundary context bytes."""
    data, offsets = from_binary(batch["text"])
    edges, is_anchored = anchored_edges(data, offsets)
    shared = batch["shared"]
    shared_rows = np.repeat(np.arange(len(batch)), shared.value_lengths().fill_null(0))
    is_unique = is_anchored & ~np.isin(
        edges[:-1], offsets[shared_rows] + shared.flatten().to_numpy()
    )
    unique_starts = edges[:-1][is_unique] - CONTEXT
    unique_ends = edges[1:][is_unique] + RADIUS

    words = find_word_ranges(data, offsets)
    word_offsets = np.searchsorted(words[:, 0], offsets)
    ends = words[n_words - 1 :, 1]
    row_indices = np.repeat(np.arange(len(batch)), np.diff(word_offsets))[: len(ends)]
    end_limits = np.append(unique_ends, len(data) + 1)[
        np.searchsorted(unique_starts, words[: len(ends), 0])
    ]
    window_starts = np.flatnonzero(
        (ends <= offsets[row_indices + 1]) & (ends < end_limits)
    )
    row_indices, (high, low) = row_indices[window_starts], window_digests(
        data, words, window_starts, n_words
    )
    return {
        "high": high,
        "low": low,
        "doc_id": batch["doc_id"].to_numpy()[row_indices],
        "variant": (hash_rows(batch["text"].fill_null("")) >> _VARIANT_SHIFT).astype(
            np.int32
        )[row_indices],
        "word": (window_starts - word_offsets[row_indices]).astype(np.int32),
    }


def _emit_window_rows(batches: Batches, n_words: int) -> Batches:
    """Emit a row for each window's first occurrence in a slice, and run-length encode the duplicates."""
    unwrapped = (b.append_column("text", b["row"].field("text")) for b in batches)
    for batch in slices((b.filter(b["doc_id"].is_valid()) for b in unwrapped), "text"):
        windows = _find_candidate_windows(batch, n_words)
        window_batch, (*digest, doc_ids, variants, word_indices) = (
            pa.record_batch(windows),
            windows.values(),
        )
        order = np.lexsort((word_indices, variants, doc_ids, *digest))
        starts = run_starts(digest[0][order] ^ digest[1][order])
        first_indices = np.empty_like(order)
        first_indices[order] = np.repeat(
            order[starts], np.diff(starts, append=len(order))
        )
        positions = np.stack((doc_ids, variants, word_indices))
        duplicates = np.flatnonzero(
            (positions != positions[:, first_indices]).any(axis=0)
        )
        # Gaps and islands: word index minus duplicate index is constant within a run.
        run_keys = positions[:, duplicates] - np.outer(
            [0, 0, 1], np.arange(len(duplicates))
        )
        runs = np.flatnonzero(
            np.diff(run_keys, prepend=run_keys[:, :1] + 1).any(axis=0)
        )
        run_lengths = np.diff(runs, append=len(duplicates))
        for rows, count, is_repeated in (
            (order[starts], 1, False),
            (duplicates[runs], run_lengths, True),
        ):
            output = window_batch.take(rows).append_column(
                "windows", np.full(len(rows), count, np.int32)
            )
            if is_repeated:
                placeholder_digests = _synthetic_digests(
                    doc_ids[rows], word_indices[rows]
                ).astype(np.int64)
                output = output.set_column(0, "high", placeholder_digests)
            yield output.append_column("repeated", np.full(len(rows), is_repeated))


def _find_repeated_windows(rows: DataFrame, n_words: int) -> DataFrame:
    """Return the `runs` of windows that duplicate earlier text, for each `doc_id` that has any."""
    shared_df = settled(find_shared_chunks(rows.select("doc_id", "row.text").dropna()))
    # Select the whole row so this join and the final join reuse the same shuffle of the documents.
    windows_df = rows.join(shared_df.hint("merge"), "doc_id", "left").mapInArrow(
        partial(_emit_window_rows, n_words=n_words), _WINDOW_SCHEMA
    )
    is_duplicate = (
        "rank() OVER (PARTITION BY high, low ORDER BY doc_id, variant, word) > 1"
    )
    duplicates_df = with_columns(
        windows_df, repeated=f"repeated OR {is_duplicate}"
    ).where("repeated")
    return duplicates_df.groupBy("doc_id").agg(
        *alias_columns(runs="collect_set(struct(variant, word, windows))")
    )


def _remove_spans(text: bytes, runs: pa.StructArray, n_words: int) -> dict:
    """Remove the words covered by `runs`; return the text, removed spans and removed word count."""
    variants, starts, n_windows = (field.to_numpy() for field in runs.flatten())
    is_match = variants == xxhash.xxh3_64_intdigest(text) >> _VARIANT_SHIFT
    words = find_word_ranges(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    is_removed = coverage_mask(
        starts[is_match], (starts + n_windows + n_words - 1)[is_match], len(words)
    )
    removed_ranges = find_true_runs(is_removed)
    edges = np.stack(
        (words[removed_ranges[:, 0], 0], words[removed_ranges[:, 1] - 1, 1]), axis=1
    ).ravel()
    parts = [
        text[start:end].decode(errors="replace")
        for start, end in pairwise([0, *edges, len(text)])
    ]
    spans = (
        np.cumsum([len(part) for part in parts[:-1]], dtype=int).reshape(-1, 2).tolist()
    )
    return {
        "text": "".join(parts[::2]),
        "spans": list(map(tuple, spans)),
        "words": is_removed.sum(),
    }


def remove_repeated_passages(docs_df: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of `min_words` words in `text` that duplicates an earlier sequence.

    Occurrences are ordered by `doc_id`, then by position in the document. The first is kept, so
    back-to-back repetitions collapse to one copy. Matching uses 128-bit digests of the exact bytes.
    Words are delimited by ASCII whitespace, and whitespace around a removed span is preserved.
    Adds `removed_spans`, the `[start, end)` character ranges in the original text, and
    `removed_words`.

    The row count is preserved, including for empty input. Rows with a null text or id are unchanged.
    Identical rows get the same result and are not matched against each other. Different texts that
    share an id are ordered by hash. Other columns are kept unless they clash with an added column.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = [
            (
                _remove_spans(text.as_py(), doc_runs.values, min_words)
                if text.is_valid
                else None
            )
            for text, doc_runs in zip(texts, runs, strict=True)
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    # Wrap the row in a struct to avoid name collisions between input and internal columns.
    wrapped_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    affected_text = F.when(F.col("runs").isNotNull(), F.col("row.text").cast("binary"))
    cleaned_row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("removed_spans", F.coalesce("cut.spans", F.array()))
        .withField("removed_words", F.coalesce("cut.words", F.lit(0)))
    )
    return (
        wrapped_df.join(
            _find_repeated_windows(wrapped_df, min_words).hint("merge"),
            "doc_id",
            "left",
        )
        .select("row", remove_spans_udf(affected_text, "runs").alias("cut"))
        .select(F.inline(F.array(cleaned_row)))
    )
