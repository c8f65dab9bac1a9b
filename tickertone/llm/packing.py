"""Pack tokenized documents into training sequences of a fixed capacity, with little padding."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.llm.batches import enumerate_rows, to_binary
from tickertone.llm.packing_plan import Pattern, plan_sequences
from tickertone.llm.tokenization import map_token_ids
from tickertone.operators.skew import SLICE, with_salt
from tickertone.session import checkpointed
from tickertone.sources.tables import create_small_dataframe

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = "length long, _from_rank long, _to_rank long, _copies long, _sequence long, _offset long"


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result every `capacity` tokens.

    Returns `doc_id`, `piece` (from 0), `start` (token offset in the document), `length` and `ids`.
    Null or empty text produces one piece containing only `end_id`. Duplicate rows and null ids are
    split like any other row, other columns are ignored, and empty input returns no pieces.
    """

    def split_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        row, piece = enumerate_rows(-(-np.diff(offsets) // capacity))
        piece_offsets = np.append(offsets[row] + piece * capacity, len(token_ids))
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(row),
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary(token_ids, piece_offsets),
            }
        )

    return map_token_ids(docs, tokenizer_file, end_id, split_batch, _PIECES_SCHEMA)


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and the target position for each run of each pattern."""
    ranks, sequence_id = Counter(), 0
    for runs, num_sequences in patterns:
        offset = 0
        for length, copies in runs:
            start_rank = ranks[length]
            ranks[length] += copies * num_sequences
            yield length, start_rank, ranks[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += num_sequences


def _rank_within_length(salted: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, using a salted window as lengths may be skewed."""
    length_window = Window.partitionBy("length").orderBy(SLICE)
    start_ranks = counts.select(
        "length",
        SLICE,
        (F.sum("count").over(length_window) - F.col("count")).alias("_rank"),
    )
    salted_window = Window.partitionBy("length", SLICE).orderBy("doc_id", "piece")
    return salted.join(start_ranks.hint("shuffle_hash"), ["length", SLICE]).withColumn(
        "_rank", F.col("_rank") + F.row_number().over(salted_window) - 1
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. A single plan is built for
    the whole corpus from its length histogram. Each piece is assigned a slot by its rank among
    pieces of equal length, so pieces are shuffled only once.

    Each duplicate row gets its own slot. Other columns are preserved unless a new column has the
    same name. Raises `ValueError` if a length is null or outside the range 1 to `capacity`.
    """
    input_df = pieces.drop("sequence_id", "offset")
    rows = input_df.select("doc_id", "piece", "length", F.struct("*").alias("_row"))
    salted = checkpointed(with_salt(rows, "doc_id", "piece"))
    counts = checkpointed(salted.groupBy("length", SLICE).count())
    if not counts.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    histogram = dict(counts.groupBy("length").sum("count").collect())
    plan = list(_generate_slots(plan_sequences(histogram, capacity)))
    slots = create_small_dataframe(
        pieces.sparkSession, plan, StructType.fromDDL(_SLOTS_SCHEMA)
    )
    return (
        _rank_within_length(salted, counts)
        .join(F.broadcast(slots), "length")
        .filter("_from_rank <= _rank AND _rank < _to_rank")
        .selectExpr(
            "_row.*",
            "_sequence + (_rank - _from_rank) div _copies AS sequence_id",
            "_offset + (_rank - _from_rank) % _copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build a training row per sequence: `length`, `ids`, and per-piece `doc_ids` and `offsets`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
