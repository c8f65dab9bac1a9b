"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The model consists of n-gram counts and context statistics, each hash-partitioned into shards. Tasks
pre-aggregate their output, so even the most frequent word produces one entry per task, and no
machine has to hold the full vocabulary.

For scoring, each slice of documents sends the shards lookup requests for its distinct n-grams. The
responses are grouped with the slice and interpolated token by token.

N-grams take several times the space of their text. Training and scoring therefore run in waves,
each of which releases its shuffle files before the next begins. The stored model is bucketed by
shard and is never shuffled again.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tickertone.functions.sql import alias_columns
from tickertone.llm import ngram_shards
from tickertone.llm.batches import lengths_to_offsets, run_starts, slices
from tickertone.llm.lineage import released_afterwards, settled
from tickertone.llm.ngram_shards import NUM_COUNT_BINS, MessageKind, filter_by_kind
from tickertone.llm.payloads import pack, unpack
from tickertone.llm.vocabulary import (
    SHAPE_MASK,
    SHAPES,
    START,
    REPEAT_SHAPE,
    TokenizedTexts,
)
from tickertone.llm.word_hashes import distinct
from tickertone.operators.skew import spread
from tickertone.session import make_temp_path, task_count
from tickertone.sources.buckets import BucketSpec
from tickertone.sources.filesystem import join

# A shard holds the n-grams of at most about this many bytes of text.
SHARD_BYTES = 4 << 20
# Maximum wave counts. Smaller inputs use about one wave per `WAVE_BYTES`, with the same result.
TRAINING_WAVES, SCORING_WAVES = 5, 10
WAVE_BYTES = 32 << 20
# Shrink each training wave to offset the disk space used by the previous wave's model output.
_WAVE_SHRINKAGE = 0.85
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(ngram_shards.MESSAGE_SCHEMA)
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
}
_SCORES_SCHEMA = "doc_id long, n_tokens long, in_context double, alone double"

Batches = Iterator[pa.RecordBatch]


class LanguageModel(NamedTuple):
    """The sharded model `table` and the global parameters that every task needs.

    `discounts` is keyed by n-gram order, and `total` is the sum of the unigram counts. `unseen` is
    the base distribution that unigrams back off to: each word shape gets mass in proportion to its
    share of the vocabulary, spread evenly over `vocabulary_size + 1` words. An out-of-vocabulary
    word therefore gets the base probability of one word of its shape.
    """

    order: int
    vocabulary_size: int
    table: DataFrame
    shards: int
    discounts: dict[int, tuple[float, ...]]
    total: int
    unseen: np.ndarray


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the n-gram counts of counts.

    Fall back to the conventional 0.5, 1 and 1.5 if there is too little data for an estimate.
    """
    count_bins = (n1, n2, n3, n4)
    if all(count_bins):
        ratio = n1 / (n1 + 2 * n2)
        estimates = tuple(
            n - (n + 1) * ratio * count_bins[n] / count_bins[n - 1] for n in (1, 2, 3)
        )
        if min(estimates) > 0:
            return estimates
    return 0.5, 1.0, 1.5


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("sum(octet_length(text))").first()[0] or 0


def _count_wave(
    texts: DataFrame, order: int, shards: int, wave: int, num_waves: int
) -> DataFrame:
    """Build the model rows for the n-grams whose last word is assigned to this wave."""
    cumulative_weights = np.cumsum(_WAVE_SHRINKAGE ** np.arange(num_waves))
    wave_lookup = np.searchsorted(
        cumulative_weights, np.linspace(0, cumulative_weights[-1], 1024)
    )

    def count_partition(batches: Batches) -> Batches:
        for batch in slices(batches, "text"):
            tokens = TokenizedTexts.of(batch["text"])
            vocab = tokens.dictionary
            in_wave = (wave_lookup[(vocab >> 8) % len(wave_lookup)] == wave) & ~np.isin(
                vocab, (START, REPEAT_SHAPE)
            )
            ngrams = tokens.ngrams(order, np.flatnonzero(in_wave.take(tokens.numbers)))
            yield from ngram_shards.count_ngrams(ngrams, shards).to_batches()

    def finalize_order(messages: DataFrame, ngram_order: int) -> DataFrame:
        def finalize_shard(shard: pa.Table) -> pa.Table:
            return pa.concat_tables(
                ngram_shards.finalize_order(shard, ngram_order, shards)
            )

        return (
            messages.repartition(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(finalize_shard, _MESSAGE_SPARK_SCHEMA)
        )

    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism, shards // num_waves
    )
    return reduce(
        finalize_order,
        range(order, 0, -1),
        texts.select("text").mapInArrow(count_partition, _MESSAGE_SPARK_SCHEMA),
    )


def train(texts: DataFrame, order: int) -> LanguageModel:
    """Train the model on all n-grams in the `text` column. With no n-grams, it is uniform."""
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = texts.sparkSession
    text_bytes = _total_text_bytes(texts)
    shards = max(task_count(spark), text_bytes // SHARD_BYTES + 1)
    num_waves = min(TRAINING_WAVES, text_bytes // WAVE_BYTES + 1)
    model_dir = make_temp_path(spark)
    bucket_spec = BucketSpec("shard", task_count(spark), "kind")
    for wave in range(num_waves):
        with released_afterwards(
            _count_wave(texts, order, shards, wave, num_waves)
        ) as model_rows:
            writer = model_rows.write.format("parquet").options(
                **_UNCOMPRESSED_WRITE_OPTIONS
            )
            bucket_spec.save(spark, writer, join(model_dir, f"wave-{wave}"))
    table = bucket_spec.load(spark, model_dir, _MESSAGE_SPARK_SCHEMA)

    count_stats = np.zeros((order + 1, NUM_COUNT_BINS + 1 + SHAPE_MASK + 1), np.int64)
    aggregated_stats = (
        table.selectExpr("tag", "posexplode(census)").groupBy("tag", "pos").sum("col")
    )
    for ngram_order, position, value in aggregated_stats.collect():
        count_stats[ngram_order, position] = value
    discounts_by_order = {
        n: discounts(*count_stats[n, :4].tolist()) for n in range(1, order + 1)
    }
    count_bins, (total,), shape_counts = np.split(
        count_stats[1], [NUM_COUNT_BINS, NUM_COUNT_BINS + 1]
    )
    backoff_weight = (
        np.dot(discounts_by_order[1], [*count_bins[:2], count_bins[2:].sum()]) / total
        if total
        else 1
    )
    vocab_size = int(count_bins.sum())
    unseen_probs = (
        backoff_weight
        * (shape_counts + 1)
        / (vocab_size + len(SHAPES))
        / (vocab_size + 1)
    )
    return LanguageModel(
        order, vocab_size, table, shards, discounts_by_order, int(total), unseen_probs
    )


def _build_lookup_requests(batches: Batches, order: int, shards: int) -> Batches:
    """Yield each slice and the per-shard requests for its distinct keys, all with the same tag."""
    for slice_id, batch in enumerate(
        slices(batches, "text"), TaskContext.get().partitionId() << 32
    ):
        tokens = TokenizedTexts.of(batch["text"])
        doc_payload = pack(batch["doc_id"].to_numpy(), tokens.lengths)
        token_payload = pack(tokens.dictionary, tokens.numbers)
        tag = xxhash.xxh3_64_intdigest(doc_payload + token_payload, seed=slice_id) >> 1
        slice_message = ngram_shards.make_message(
            tag % shards, MessageKind.SLICE, tag, keys=doc_payload, values=token_payload
        )
        keys = np.sort(tokens.keys(order))
        keys = keys[run_starts(keys)]
        fingerprints = ngram_shards.fingerprint_bytes(keys)
        yield from slice_message.to_batches()
        yield from ngram_shards.deal(
            keys, shards, MessageKind.REQUEST, tag, keys=fingerprints
        ).to_batches()


def _log_probabilities(messages: pa.Table, model: LanguageModel) -> pa.Table:
    """Compute per-document n-gram and unigram log-probabilities from a slice's lookup responses."""
    (slice_message,) = filter_by_kind(messages, MessageKind.SLICE).to_pylist()
    doc_ids, lengths = unpack(slice_message["keys"])
    tokens = TokenizedTexts(*unpack(slice_message["values"]), lengths)
    unique_keys, inverse_idx = distinct(tokens.keys(model.order))
    response_idx, (discounted_counts, totals, backoff_mass) = (
        ngram_shards.decode_responses(messages)
    )
    if len(response_idx) != len(unique_keys):
        raise RuntimeError(
            "A repeated task read other documents than its first attempt"
        )
    unigram_idx, higher_order_idx = np.split(
        response_idx.take(inverse_idx), [len(tokens.dictionary)]
    )
    doc_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]

    def sum_log_probs(probs: np.ndarray) -> np.ndarray:
        probs[doc_starts] = 1
        return np.add.reduceat(np.log(probs), doc_starts)

    unigram_probs = model.unseen[
        tokens.dictionary & SHAPE_MASK
    ] + discounted_counts.take(unigram_idx) / max(model.total, 1)
    probs = unigram_probs.take(tokens.numbers)
    lower_order_idx = unigram_idx.take(tokens.numbers)
    scores = pa.table({"doc_id": doc_ids, "n_tokens": lengths - 1}).filter(lengths > 0)
    scores = scores.append_column("alone", pa.array(sum_log_probs(probs)))
    # A token's context is the (n-1)-gram that ends at the previous token.
    for ngram_idx in np.split(higher_order_idx, model.order - 1):
        context_idx = lower_order_idx[:-1].astype(np.intp)
        numerators = (
            discounted_counts.take(ngram_idx[1:])
            + backoff_mass.take(context_idx) * probs[1:]
        )
        context_totals = totals.take(context_idx)
        np.divide(numerators, context_totals, out=probs[1:], where=context_totals > 0)
        lower_order_idx = ngram_idx
    return scores.append_column("in_context", pa.array(sum_log_probs(probs)))


def _score_wave(texts: DataFrame, table: DataFrame, model: LanguageModel) -> DataFrame:
    def serve_lookups(shard: pa.Table, messages: pa.Table) -> pa.Table:
        return ngram_shards.serve_lookups(shard, messages, model.discounts)

    def score_slice(messages: pa.Table) -> pa.Table:
        return _log_probabilities(messages, model)

    # Sort deterministically so that a retried task produces the same slices.
    requests = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        partial(_build_lookup_requests, order=model.order, shards=model.shards),
        _MESSAGE_SPARK_SCHEMA,
    )
    cogrouped = table.groupBy("shard").cogroup(
        spread(requests, "shard").groupBy("shard")
    )
    responses = cogrouped.applyInArrow(serve_lookups, _MESSAGE_SPARK_SCHEMA).groupBy(
        "tag"
    )
    return settled(responses.applyInArrow(score_slice, _SCORES_SCHEMA))


def compute_perplexities(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute `n_words` and `perplexity` per `doc_id`. Perplexity includes the end-of-text token.

    `order_gain` is the mean log-probability gain per token over the unigram model, in nats.

    Duplicate rows count once, and different texts with the same id are scored together. Texts
    without words and rows with a null id are dropped.
    """
    texts = texts.selectExpr("bigint(doc_id) AS doc_id", "text").dropna()
    num_waves = min(SCORING_WAVES, _total_text_bytes(texts) // WAVE_BYTES + 1)
    model_params = model._replace(table=None)
    wave_scores = [
        _score_wave(
            texts.where(f"pmod(xxhash64(doc_id), {num_waves}) = {wave}"),
            model.table,
            model_params,
        )
        for wave in range(num_waves)
    ]
    metrics = alias_columns(
        n_words="sum(n_tokens - 1)",
        perplexity="exp(-sum(in_context) / sum(n_tokens))",
        order_gain="sum(in_context - alone) / sum(n_tokens)",
    )
    return (
        reduce(DataFrame.union, wave_scores).distinct().groupBy("doc_id").agg(*metrics)
    )
