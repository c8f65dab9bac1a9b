import math
import random

import pytest

from tests.llm.corpora import random_words
from tests.support import table
from tickertone.llm import jobs, urls

BLOCK_ALL = urls.UrlModel([0.0], 10.0)
# All URLs in this module are synthetic.
CASES = [
    (
        "https://WWW.Example.ORG/es/A?x=/#y",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("x://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("http://Ä.com/de/\n://b", "Ä.com", "/de/\n://b", "com/de/", "block"),
    ("http://example.org?to=/es/", "example.org", "", None, "block"),
    ("http://a.org:80/", "a.org:80", "/", None, "block"),
    ("http://a.org/" + "é" * 300_000, "a.org", "/" + "é" * 300_000, "org/", "allow"),
    ("://", "", "", None, "block"),
    ("example.org/es/", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
    (None, "", "", None, "block"),
]


def labelled_urls(spark, n_pairs, seed):
    rng, rows = random.Random(seed), []
    for name in random_words(n_pairs, seed):
        allowed_url = f"https://{name}-{rng.choice(['news', 'wiki'])}.test/story/{rng.randrange(999)}"
        spam_host_url = f"https://{name}casino.test/story/1"
        spam_path_url = allowed_url.replace("story", "pills")
        blocked_url = rng.choice([spam_host_url, spam_path_url])
        rows += [(allowed_url, "allow"), (blocked_url, "block")]
    return table(spark, "url string, verdict string", rows)


def test_url_parsing_and_rule_matching(spark):
    pages = table(spark, "url string", [case[:1] for case in CASES])
    pages = pages.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS other")
    classified_df = urls.filter_urls(pages, BLOCK_ALL, jobs.URL_RULES)
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "other"
    ).collect()
    assert actual == [(*case, 3) for case in CASES]


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    model = urls.train_url_model(labelled_urls(spark, 300, 1), max_rows=200)
    held_out_df = labelled_urls(spark, 200, 2).withColumnRenamed("verdict", "label")
    classified_df = urls.filter_urls(held_out_df, model)
    assert classified_df.selectExpr("avg(int(verdict = label))").first()[0] >= 0.98


@pytest.mark.parametrize(
    "rows, verdict",
    [
        ([], "allow"),
        (
            [(None, "block"), ("http://a.test/", None), ("http://a.test/", "maybe")],
            "allow",
        ),
        ([("http://a.test/", "block")] * 2, "block"),
    ],
)
def test_training_with_fewer_than_two_classes_returns_constant_model(
    spark, rows, verdict
):
    model = urls.train_url_model(table(spark, "url string, verdict string", rows))
    pages = table(spark, "url string", [("http://b.test/x",), (None,)])
    assert [row.verdict for row in urls.filter_urls(pages, model).collect()] == [
        verdict
    ] * 2
    assert urls.filter_urls(pages.limit(0), model).collect() == []


def test_job_classifies_every_page_without_python_udfs_or_shuffle(spark, data_dir):
    classified_df = jobs.judge_page_urls(spark, data_dir)
    rows = classified_df.collect()
    verdict_by_rule = {rule.name: rule.verdict for rule in jobs.URL_RULES}
    assert len(rows) == jobs.read_corpus_table(spark, data_dir, "pages").count()
    for row in rows:
        prediction = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, prediction)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange", "html"))


def test_verdicts_match_reference_implementation(spark, data_dir):
    def extract_char_ngrams(field, text):
        padded = f"^{text}$"
        return {
            (field, padded[i : i + n])
            for n in (3, 4, 5)
            for i in range(len(padded) - n + 1)
        }

    rng = random.Random(0)
    pages = jobs.read_corpus_table(spark, data_dir, "pages").select("url")
    model = urls.UrlModel([rng.gauss(0, 0.2) for _ in range(512)], 0.1)
    rows = urls.filter_urls(pages, model, jobs.URL_RULES).collect()
    features = [
        extract_char_ngrams("host", row.host) | extract_char_ngrams("path", row.path)
        for row in rows
    ]
    ngrams_df = table(spark, "field string, gram string", [*set().union(*features)])
    buckets = {
        row[:2]: row[2] % 512 for row in ngrams_df.selectExpr("*", "hash(*)").collect()
    }
    for row, ngrams in zip(rows, features):
        address = (
            (row.url or "").partition("://")[2].partition("?")[0].partition("#")[0]
        )
        host = address.partition("/")[0]
        assert (row.host, row.path) == (
            host.encode().lower().decode(),
            address[len(host) :],
        )
        log_odds = model.bias + sum(
            model.weights[i] for i in {buckets[ngram] for ngram in ngrams}
        )
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-log_odds)))
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in jobs.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        model_fallback = (0, None, "block" if log_odds > 0 else "allow")
        assert (row.rule, row.verdict) == max(matching_rules, default=model_fallback)[
            1:
        ]
