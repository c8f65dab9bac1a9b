import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_text
from tests.support import table
from tickertone.llm import jobs, packing
from tickertone.llm.packing_plan import plan_sequences
from tickertone.llm.tokenization import ID, tokenizer_path


def expand_patterns(patterns):
    return Counter(
        tuple(length for length, count in runs for _ in range(count))
        for runs, num_sequences in patterns
        for _ in range(num_sequences)
    )


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
@settings(max_examples=300, deadline=None)
def test_plan_assigns_every_piece_exactly_once(histogram):
    sequences = list(expand_patterns(plan_sequences(histogram, 40)).elements())
    assert Counter(length for sequence in sequences for length in sequence) == histogram
    assert all(sum(sequence) <= 40 for sequence in sequences)
    assert sum(sum(sequence) <= 20 for sequence in sequences) <= 1


def optimal_sequence_count(lengths, capacity, bin_loads=()):
    """Return the minimum number of sequences, found by exhaustive search."""
    if not lengths:
        return len(bin_loads)
    length, *rest = lengths
    feasible_bins = (i for i, load in enumerate(bin_loads) if load + length <= capacity)
    choices = [
        (*bin_loads[:i], bin_loads[i] + length, *bin_loads[i + 1 :])
        for i in feasible_bins
    ]
    return min(
        optimal_sequence_count(rest, capacity, choice)
        for choice in [*choices, (*bin_loads, length)]
    )


def test_plans_are_near_optimal():
    cases = np.random.default_rng(0).integers(1, 31, (300, 8)).tolist()
    planned_counts = (
        expand_patterns(plan_sequences(Counter(case), 40)).total() for case in cases
    )
    optimality_gaps = Counter(
        count - optimal_sequence_count(case, 40)
        for count, case in zip(planned_counts, cases)
    )
    assert set(optimality_gaps) <= {0, 1} and optimality_gaps[0] >= 0.97 * len(cases)


def test_singles_pairs_and_triples_fill_gaps_exactly():
    histogram = {100: 1, 71: 2, 29: 2, 58: 1, 23: 1, 19: 1, 52: 1, 16: 3}
    expected = {(100,): 1, (71, 29): 2, (58, 23, 19): 1, (52, 16, 16, 16): 1}
    assert expand_patterns(plan_sequences(histogram, 100)) == expected


def test_complement_requires_enough_available_pieces():
    assert expand_patterns(plan_sequences({60: 2, 20: 3}, 100)) == {
        (60, 20, 20): 1,
        (60, 20): 1,
    }


def test_exact_complements_are_optimal_on_best_fit_eleven_ninths_worst_case():
    scale = 10**12
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert (
        sum(pattern.sequences for pattern in plan_sequences(histogram, 100))
        == 9 * scale
    )


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def test_splits_packs_and_assembles_edge_case_rows(spark):
    at_capacity = " ".join(["the"] * 63)
    over_capacity = " ".join(["the"] * 64)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, at_capacity, over_capacity, random_text(60_000, 1)]
        )
    ]
    rows += [
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
        *((i, "tie") for i in range(100, 400)),
    ]
    docs = create_documents_df(spark, rows, ["length", "piece", "ids"])
    pieces_df = packing.split_into_pieces(
        docs, tokenizer_path(jobs.PACKING_TOKENIZER), 1, 64
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "'old' AS offset", "'mine' AS _rank"), 64
    )

    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(expected_pieces(rows, 64))
    assert {row._rank for row in packed_rows} == {"mine"}
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_rows, 64)
    assert all(
        sequences[row.sequence_id].ids.startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )


def test_empty_input_yields_no_pieces(spark):
    pieces_df = jobs.training_pieces(create_documents_df(spark, []))
    assert packing.pack(pieces_df, jobs.SEQUENCE_TOKENS).collect() == []


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack(
            table(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 64
        )


def test_job_packs_all_documents_with_minimal_padding(spark, data_dir):
    docs = (
        jobs.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = jobs.pack_documents(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(docs, 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_gapless_sequences(packed_rows, 4096)
        <= 1.001 * sum(r.length for r in packed_rows) / 4096 + 1
    )
