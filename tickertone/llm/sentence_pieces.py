"""SentencePiece encoding with a max-plus parallel scan, and decoding with SQL expressions.

Long documents are split into chunks and distributed across the cluster. Each chunk produces a small
transfer matrix of best-path weights between the candidate pieces at its two boundaries. Only these
matrices are grouped by document to resolve the boundaries, after which each chunk is backtracked
independently. Documents that fit in one chunk are encoded without a shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickertone.functions.sql import alias_columns
from tickertone.llm.batches import slices, to_list
from tickertone.llm.expressions import collection_literal, let
from tickertone.llm.piece_lattice import SPACE_MARK, PieceLattice, best_entry_states
from tickertone.llm.tokenization import broadcast_model
from tickertone.operators.skew import spread

_DOC_KEY_SCHEMA = "doc_id long, text_hash long"
_CHUNK_SCHEMA = (
    f"{_DOC_KEY_SCHEMA}, document string, chunk long, text string, low long, high long"
)
_MATRIX_SCHEMA = "document string, chunk long, leads array<long>, matrix array<double>"
_BOUNDARY_SCHEMA = "document string, chunk long, lead long, next_lead long"
_MATRIX_SLICE_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]
GetLattice = Callable[[], PieceLattice]


def _normalise_texts(batch: pa.RecordBatch, lattice: PieceLattice) -> list[str]:
    texts = to_list(batch["text"].cast(pa.large_binary()).fill_null(b""))
    return lattice.processor.normalize(
        [text.decode(errors="replace") for text in texts]
    )


def _with_token_ids(
    batch: pa.RecordBatch, lattice: PieceLattice, texts: list[str]
) -> pa.RecordBatch:
    ids, offsets = lattice.encode(texts)
    return batch.append_column(
        "token_ids", pa.ListArray.from_arrays(offsets, ids.view("<i4"))
    )


def _encode_whole_texts(batches: Batches, get_lattice: GetLattice) -> Batches:
    for batch in slices(batches, "text"):
        lattice = get_lattice()
        yield _with_token_ids(
            batch.drop_columns("text"), lattice, _normalise_texts(batch, lattice)
        )


def _split_into_chunks(
    batches: Batches, get_lattice: GetLattice, chunk_chars: int
) -> Batches:
    """Split texts into chunks `text[low:high]`, with the maximum piece length as overlap on each side."""
    for batch in slices(batches, "text"):
        max_piece_len = get_lattice().longest
        row_indices = []
        chunks = []
        step = max(chunk_chars, 2 * max_piece_len)
        for row_idx, text in enumerate(_normalise_texts(batch, get_lattice())):
            for chunk_idx, start in enumerate(range(0, len(text) or 1, step)):
                low = min(start, max_piece_len)
                padded_text = text[start - low : start + step + max_piece_len]
                row_indices.append(row_idx)
                chunks.append(
                    (chunk_idx, padded_text, low, min(low + step, len(padded_text)))
                )
        doc_keys = batch.drop_columns("text").take(row_indices)
        columns = [*doc_keys.columns, *map(pa.array, zip(*chunks, strict=True))]
        yield pa.record_batch(
            columns, [*doc_keys.column_names, "chunk", "text", "low", "high"]
        )


def _compute_transfer_matrices(batches: Batches, get_lattice: GetLattice) -> Batches:
    for batch in slices(batches, "text", _MATRIX_SLICE_BYTES):
        lows = to_list(batch["low"])
        chunks = list(
            zip(to_list(batch["text"]), lows, to_list(batch["high"]), strict=True)
        )
        starts, matrices = zip(*get_lattice().transfer_matrices(chunks), strict=True)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "chunk": batch["chunk"],
                "leads": [low - start for low, start in zip(lows, starts, strict=True)],
                "matrix": [matrix.ravel() for matrix in matrices],
            }
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the distance from each chunk's start and end back to a piece boundary on the best path."""
    chunks = chunks.sort_by("chunk")
    leads = to_list(chunks["leads"])
    flat_matrices = to_list(chunks["matrix"])
    matrices = [
        matrix.reshape(len(lead), -1)
        for matrix, lead in zip(flat_matrices, leads, strict=True)
    ]
    best_leads = [
        lead[state]
        for lead, state in zip(leads, best_entry_states(matrices), strict=True)
    ]
    columns = [
        chunks["document"],
        chunks["chunk"],
        pa.array(best_leads),
        pa.array([*best_leads[1:], 0]),
    ]
    return pa.table(columns, ["document", "chunk", "lead", "next_lead"])


def _encode_normalised_chunks(batches: Batches, get_lattice: GetLattice) -> Batches:
    for batch in slices(batches, "text"):
        yield _with_token_ids(
            batch.drop_columns("text"), get_lattice(), to_list(batch["text"])
        )


def _encode_in_chunks(
    texts_df: DataFrame, get_lattice: GetLattice, chunk_chars: int
) -> DataFrame:
    keyed_df = texts_df.withColumn("document", F.concat_ws(" ", "doc_id", "text_hash"))
    split_fn = partial(
        _split_into_chunks, get_lattice=get_lattice, chunk_chars=chunk_chars
    )
    chunks_df = spread(
        keyed_df.mapInArrow(split_fn, _CHUNK_SCHEMA), "document", "chunk"
    )
    boundaries_df = (
        chunks_df.mapInArrow(
            partial(_compute_transfer_matrices, get_lattice=get_lattice), _MATRIX_SCHEMA
        )
        .dropDuplicates(["document", "chunk"])
        .groupBy("document")
        .applyInArrow(_resolve_chunk_boundaries, _BOUNDARY_SCHEMA)
    )
    aligned_text_expr = (
        "substr(text, int(low - lead + 1), int(high - next_lead - low + lead)) AS text"
    )
    return (
        chunks_df.join(boundaries_df, ["document", "chunk"], "left")
        .selectExpr("doc_id", "text_hash", "chunk", aligned_text_expr)
        .mapInArrow(
            partial(_encode_normalised_chunks, get_lattice=get_lattice),
            f"{_DOC_KEY_SCHEMA}, chunk long, token_ids array<int>",
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            *alias_columns(
                parts="collect_set(struct(chunk, token_ids))",
                copies="count_if(chunk = 0)",
            )
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "flatten(sort_array(parts).token_ids) AS token_ids",
            "explode(sequence(1, copies)) AS copy",
        )
        .drop("copy")
    )


def encode_pieces(
    docs_df: DataFrame, model_file: str, chunk_chars: int = 16_384
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `token_ids` and `text_hash` (the `xxhash64` of `text`).

    The ids match the `sentencepiece` library regardless of `chunk_chars`, with two exceptions: ties
    between unigram paths may be broken differently, and a model without byte fallback emits one
    unknown id per unknown character. Null text is treated as empty and produces no ids. Duplicate
    rows and null ids are encoded normally, extra columns are ignored, and empty input returns no rows.
    """
    get_lattice = broadcast_model(docs_df.sparkSession, model_file, PieceLattice)
    text = "coalesce(text, '')"
    texts_df = docs_df.select(
        *alias_columns(
            doc_id="bigint(doc_id)", text_hash=f"xxhash64({text})", text=text
        )
    )
    short_docs_df = texts_df.filter(f"length(text) <= {chunk_chars}").mapInArrow(
        partial(_encode_whole_texts, get_lattice=get_lattice),
        f"{_DOC_KEY_SCHEMA}, token_ids array<int>",
    )
    long_docs_df = _encode_in_chunks(
        texts_df.filter(f"length(text) > {chunk_chars}"), get_lattice, chunk_chars
    )
    return short_docs_df.union(long_docs_df)


def _piece_to_hex(processor: SentencePieceProcessor, piece_id: int) -> str:
    """Return the bytes of a piece as a hex string, preserving its space markers."""
    piece = processor.id_to_piece(piece_id)
    if processor.is_byte(piece_id):
        return piece[3:5]
    return (
        (piece if SPACE_MARK in piece else processor.decode([piece_id])).encode().hex()
    )


def decode_pieces(token_ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text. Null returns null; out-of-range ids decode as unknown.

    Decoding inverts encoding up to the model's normalisation; the space marker U+2581 becomes a space.
    Implemented as a SQL expression to avoid a second Python worker alongside the encoder's.
    """
    processor = SentencePieceProcessor(model_file=model_file)
    hex_vocab = [
        _piece_to_hex(processor, piece_id) for piece_id in range(processor.vocab_size())
    ]
    hex_pieces = let(
        collection_literal(hex_vocab, "array<string>"),
        lambda lookup: F.transform(token_ids, lambda piece_id: F.get(lookup, piece_id)),
    )
    raw_text = F.unhex(
        F.array_join(hex_pieces, "", hex_vocab[processor.unk_id()])
    ).cast("string")
    dummy_prefix = processor.normalize("a").removesuffix("a")
    unprefixed_text = F.regexp_replace(
        F.make_valid_utf8(raw_text), f"^{dummy_prefix}", ""
    )
    return F.replace(unprefixed_text, F.lit(SPACE_MARK), F.lit(" "))
