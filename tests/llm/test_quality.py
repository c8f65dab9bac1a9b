import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import get_data_path
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, create_documents_df, random_words
from tests.support import executed_plans, table
from tickertone.llm import jobs, joins, kneser_ney, quality
from tickertone.llm.vocabulary import (
    SHAPE_MASK,
    SHAPES,
    START,
    REPEAT_SHAPE,
    TokenizedTexts,
)
from tickertone.operators import skew

LEXICON = list(dict.fromkeys(random_words(400, 0)))


def generate_zipf_text(n_words, seed, vocab_size=len(LEXICON)):
    """Generate Zipf-distributed text from the first `vocab_size` words of the lexicon."""
    weights = [1 / rank for rank in range(3, vocab_size + 3)]
    return " ".join(
        random.Random(seed).choices(LEXICON[:vocab_size], weights, k=n_words)
    )


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram
            for text in texts
            for ngram in self.grams(text)
            if ngram[-1] != REPEAT_SHAPE
        )
        for order in range(self.order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[order] = (
                0,
                *kneser_ney.discounts(*(count_of_counts[n] for n in (1, 2, 3, 4))),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.known = list(self.followers[()])
        self.shapes = Counter(token & SHAPE_MASK for token in self.known)

    def grams(self, text):
        text_tokens = TokenizedTexts.of(pa.array([text], pa.string())).ngrams(1)[0, 1:]
        padded = [START] * (self.order - 1) + text_tokens.tolist()
        return [tuple(padded[i : i + self.order]) for i in range(len(text_tokens))]

    def probability(self, ngram):
        if len(ngram) == 1:
            shape_prob = (self.shapes[ngram[0] & SHAPE_MASK] + 1) / (
                len(self.known) + len(SHAPES)
            )
            lower_order_prob = shape_prob / (len(self.known) + 1)
        else:
            lower_order_prob = self.probability(ngram[1:])
        next_token_counts = self.followers[ngram[:-1]]
        if not next_token_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_token_counts[ngram[-1]]
        discount_mass = sum(discounts[min(n, 3)] for n in next_token_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / next_token_counts.total()

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


def test_discounts_match_hand_computed_values():
    assert kneser_ney.discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert kneser_ney.discounts(100, 0, 0, 0) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(
    "order, shard_bytes, lessons", [(3, 2000, 40), (4, 10**6, 9), (2, 200, 0)]
)
def test_perplexities_match_reference_model(
    spark, monkeypatch, order, shard_bytes, lessons
):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(kneser_ney, "WAVE_BYTES", 10 * shard_bytes)
    train_texts = [generate_zipf_text(150, seed) for seed in range(lessons)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_zipf_text(seed * 9, seed) for seed in range(1, 45, 4)),
        "ka ka ka ka ka",
    ]
    model = kneser_ney.train(create_documents_df(spark, train_texts), order)
    actual = by_id(
        kneser_ney.compute_perplexities(create_documents_df(spark, texts), model)
    )

    reference = ReferenceKneserNeyModel(train_texts, order)
    context = reference.grams(generate_zipf_text(150, 1))[5][:-1]
    total_prob = sum(
        reference.probability((*context, token)) for token in reference.known
    )
    for shape in SHAPES:
        n_unseen = len(reference.known) + 1 - reference.shapes[shape]
        total_prob += n_unseen * reference.probability(
            (*context, SHAPE_MASK + 1 + shape)
        )
    assert total_prob == pytest.approx(1)
    expected = {
        i: value for i, value in enumerate(map(reference.perplexity, texts)) if value
    }
    assert {i: row.perplexity for i, row in actual.items()} == pytest.approx(
        expected, rel=5e-4
    )


@pytest.mark.parametrize("distinct", [600, 60_000])
def test_vocabulary_contains_all_training_words(spark, distinct):
    texts = [
        " ".join(f"w{n}" for n in range(start, distinct, 60)) for start in range(60)
    ] * 3
    texts += [None, "", f"once {'long' * 20}"]
    model = kneser_ney.train(create_documents_df(spark, texts).repartition(5), 3)
    assert model.vocabulary_size == distinct + len(
        ["once", "long", "the end of a text"]
    )
    actual = by_id(
        kneser_ney.compute_perplexities(
            create_documents_df(spark, ["once", "never"]), model
        )
    )
    assert actual[0].perplexity < actual[1].perplexity


def ids(spark, doc_ids):
    return table(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def test_thresholds_are_computed_per_language(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = [(i, generate_zipf_text(300, i, 12), "plain") for i in range(100)]
    rows += [(i, generate_zipf_text(300, i), "rich") for i in range(100, 200)]
    rich_text = generate_zipf_text(3000, 1000)
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [
        rich_text.upper().replace(" ", "!! "),
        rich_text.replace(" ", " | "),
        f"{LEXICON[0]} " * 200,
    ]
    accepted = [
        (200, rich_text, "rich"),
        (201, rich_text, None),
        (202, rich_text, "new"),
        (203, LEXICON[9], "rich"),
    ]
    accepted += [(204, generate_zipf_text(800_000, 1), "rich")]
    rejected = [
        (i, text, "rich")
        for i, text in enumerate([*corrupted_texts, None, "", " "], 301)
    ]
    rejected += [(300, rich_text, "plain")]
    docs = table(
        spark,
        "doc_id long, text string, lang string",
        [*rows, *accepted, accepted[0], *rejected],
    )
    docs = docs.union(spark.sql("SELECT NULL, 'x', 'rich'")).selectExpr(
        "*", "1 trusted", "1 kept"
    )

    actual = by_id(quality.score_quality(docs, ids(spark, [*range(200), 5, None, 999])))
    assert {i for i, row in actual.items() if not row.kept} == {
        row[0] for row in rejected
    }
    assert set(actual) == {row[0] for row in [*rows, *accepted, *rejected]}
    assert (
        actual[200].n_words == 3000 and actual[200].perplexity == actual[300].perplexity
    )
    assert actual[304].perplexity is None


def test_drops_only_empty_documents_without_trusted_text(spark):
    docs = create_documents_df(
        spark, [(1, "some words"), (2, None), (None, "no id")], ["lang", "kept"]
    )
    filtered_df = quality.filter_by_quality(docs, ids(spark, []))
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} == {1, None}


def test_empty_input_returns_no_scores(spark):
    assert (
        quality.score_quality(
            create_documents_df(spark, [], ["lang"]), ids(spark, [1])
        ).collect()
        == []
    )


def test_lower_case_gibberish_is_rejected(spark, data_dir):
    # Synthetic text, deliberately meaningless for this test.
    rng, rows = random.Random(0), []
    for i, lang in enumerate(["en", "fr", "de", "es"], 1):
        words = ("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(200))
        rows.append((-i, " ".join(words), lang))
    gibberish_df = table(spark, "doc_id long, text string, lang string", rows)
    docs = jobs.read_corpus_table(spark, data_dir, "documents").select(
        *gibberish_df.columns
    )
    scores = quality.score_quality(
        docs.union(gibberish_df), jobs.trusted_ids(spark, data_dir)
    )
    assert [row.kept for row in scores.where("doc_id < 0").collect()] == [False] * 4


def test_predictions_match_held_out_labels(spark, data_dir):
    docs, labels = (
        jobs.read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    scores = quality.score_quality(
        docs, jobs.trusted_ids(spark, data_dir).where("doc_id % 2 = 0")
    )
    held_out_df = scores.join(labels, "doc_id").where("doc_id % 2 = 1 AND n_words > 0")
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_tokenization_maps_words_consistently_and_marks_repeats():
    texts = ["a b a b a b c", "c c", "c x y z x y z x y"]
    (tokens,) = TokenizedTexts.of(pa.array(texts)).ngrams(1)
    symbols = {REPEAT_SHAPE: "-", START: "^"}
    rendered = "".join(
        str(symbols.setdefault(token, len(symbols))) for token in tokens.tolist()
    )
    assert rendered == "^2323--45" + "^445" + "^4678678--5"


def test_scoring_batches_do_not_shuffle_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "WAVE_BYTES", 10_000)
    docs = create_documents_df(
        spark, [generate_zipf_text(200, seed) for seed in range(10)]
    )
    model = kneser_ney.train(docs, 3)
    with executed_plans(spark) as plans:
        kneser_ney.compute_perplexities(docs, model)
    batch_plans = [plan.split("Initial Plan")[0] for plan in plans if "CoGroup" in plan]
    assert len(batch_plans) > 1 and {
        plan.count("Exchange") for plan in batch_plans
    } == {2}


def test_thresholds_from_held_out_text_reject_shuffled_and_repetitive_text(spark):
    data_dir = get_data_path("sf0.1")
    rng = random.Random(0)
    docs = jobs.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    trusted_ids = jobs.trusted_ids(spark, data_dir)
    rows = []
    docs = docs.join(trusted_ids, "doc_id")
    # Generate deliberately corrupted text from documents excluded from training.
    for i, doc in enumerate(
        docs.where("doc_id % 5 = 0").orderBy("doc_id").collect(), 1
    ):
        words = doc.text.split()
        rows.append((-2 * i, " ".join(rng.sample(words, len(words))), doc.lang))
        rows.append(
            (1 - 2 * i, " ".join(words[: rng.choice([2, 8, 20])] * 25), doc.lang)
        )
    corrupted_df = table(spark, "doc_id long, text string, lang string", rows)
    scores = quality.score_quality(
        docs.union(corrupted_df), trusted_ids.where("doc_id % 5 > 0")
    )
    scores = scores.where("n_words > 0").toPandas()
    assert scores.query("doc_id >= 0 and doc_id % 5 == 0").kept.mean() >= 0.98
    assert scores.query("doc_id < 0 and doc_id % 2 == 0").kept.mean() < 0.25
    assert scores.query("doc_id < 0 and doc_id % 2 == 1").kept.mean() == 0

    assert scores.role.notna().equals(scores.eval("doc_id >= 0 and doc_id % 5 > 0"))
    for _, lang_scores in scores.groupby("lang"):
        held_out = lang_scores[lang_scores.role == "held_out"]
        sqrt_n_words = np.sqrt(lang_scores.n_words)
        log_perplexity_p90 = np.quantile(np.log(held_out.perplexity).round(2), 0.9)
        base_gain = min(np.quantile(held_out.order_gain.round(2), 0.1) / 2, 0.25)
        np.testing.assert_allclose(
            lang_scores.max_perplexity,
            2 * np.exp(log_perplexity_p90 + 6 / sqrt_n_words),
        )
        np.testing.assert_allclose(
            lang_scores.min_order_gain, base_gain - 2 / sqrt_n_words, atol=1e-9
        )
