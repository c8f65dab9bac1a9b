import random
import textwrap

from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, create_documents_df, random_text
from tests.llm.plain_licenses import detect_licenses
from tickertone.llm import jobs
from tickertone.llm.license_rules import COMMON_LICENSES, LicenseCatalog, LicenseRule
from tickertone.llm.licenses import scan_licenses

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
    "This project is distributed under the terms of the GPLv2 licence": "GPL-2.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Text is available under a Creative Commons Attribution-ShareAlike 4.0 License": "CC-BY-SA-4.0",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */": "GPL-2.0",
    "Foo is licensed under the MIT License.": "MIT",
    "Licensed under the MIT License (see LICENSE file).": "MIT",
    "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    "Copyright 2020 Foo Inc, all rights reserved.": "All-Rights-Reserved",
    "Copyright (c) 2020 Foo, released under the ISC License": "ISC",
}


def build_license_text(*sentence_names):
    return " ".join(
        COMMON_LICENSES.sentences[name][-1] + "." for name in sentence_names
    )


def scan_texts(spark, texts, catalog=COMMON_LICENSES):
    return (
        scan_licenses(create_documents_df(spark, texts), catalog)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_every_rule_in_wrapped_comment(spark):
    rules = COMMON_LICENSES.rules
    comments = [
        textwrap.indent(textwrap.fill(build_license_text(*r.sentences), 50), " * ")
        for r in rules
    ]
    actual = scan_texts(
        spark,
        [
            f"{random_text(30, 1)}\n{text.upper()}\n{random_text(30, 2)}"
            for text in comments
        ],
    )
    assert [row.licenses for row in actual] == [[rule.license] for rule in rules]
    assert [tuple(row.license_sentences) for row in actual] == [
        rule.sentences for rule in rules
    ]
    assert all(row.license_category for row in actual)


def test_detects_common_notice_variants(spark):
    actual = scan_texts(
        spark, [f"menu | no full stop\n{notice}\r\nMore text." for notice in NOTICES]
    )
    assert [row.licenses for row in actual] == [[name] for name in NOTICES.values()]


def test_ignores_mentions_out_of_order_sentences_and_large_gaps(spark):
    texts = [
        "This work is not licensed under the MIT License.",
        "We discuss whether all rights reserved is a phrase from the Apache License, Version 2.0.",
        build_license_text("mit-condition", "mit-grant"),
        build_license_text("mit-grant")
        + " Other sentence." * 60
        + " "
        + build_license_text("mit-condition"),
        "This work is not\nlicensed under the MIT License.",
        " * It is no longer \r\n * available under the MIT License.",
        "Nothing here is licensed under the MIT License.",
    ]
    actual = scan_texts(spark, texts)
    assert [(row.licenses, row.license_category) for row in actual] == [
        ([], None)
    ] * len(texts)
    assert actual[2].license_sentences == ["mit-condition", "mit-grant"]


def test_detects_license_at_any_wrap_width(spark):
    text = build_license_text("mit-grant", "mit-condition")
    wrapped = [
        textwrap.fill(text, width, break_long_words=False) for width in (1, 25, 40)
    ]
    assert [row.licenses for row in scan_texts(spark, wrapped)] == [["MIT"]] * 3


def test_detects_every_license_in_spdx_expression(spark):
    (row,) = scan_texts(
        spark, ["SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\nx or Unlicense"]
    )
    assert row.licenses == ["MIT", "Apache-2.0", "ISC"]


def test_detects_notice_at_end_of_very_long_line(spark):
    (row,) = scan_texts(
        spark,
        [f"Copyright {random_text(100_000, 1)} is licensed under the MIT License"],
    )
    assert row.licenses == ["MIT"]


def test_detects_multiple_licenses_with_named_copyright_holder(spark):
    bsd = build_license_text("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")
    bsd = "Copyright 2020. All rights reserved.\n" + bsd.replace(
        "the copyright holder", "X, Inc."
    )
    bsd_row, mixed_row = scan_texts(
        spark, [bsd, f"{bsd}\nLicensed under CC BY-NC 4.0.\n{bsd}"]
    )
    assert bsd_row.licenses == ["All-Rights-Reserved", "BSD-3-Clause"]
    assert mixed_row.licenses == [*bsd_row.licenses, "CC-BY-NC-4.0"]
    assert (bsd_row.license_category, mixed_row.license_category) == (
        "permissive",
        "restricted",
    )


def test_supports_custom_catalog(spark):
    sentences = {"free": ["Für alle frei."], "name": ["Bitte nennen!"]}
    catalog = LicenseCatalog(
        sentences, [LicenseRule("House", ("free", "name"))], {"ok": ["House"]}
    )
    (row,) = scan_texts(spark, ["FÜR ALLE\nFREI. Etwas. Bitte nennen"], catalog)
    assert (row.licenses, row.license_category) == (["House"], "ok")


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(9, 1)}. " * 40_000 + "All rights reserved."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    actual = scan_licenses(
        create_documents_df(spark, rows, ["licenses", "license_category", "x"])
    ).collect()
    expected = [([], "junk")] * len(EDGE_CASE_TEXTS) + [
        (["All-Rights-Reserved"], "junk")
    ] * 2
    assert [(row.licenses, row.x) for row in actual] == expected
    assert scan_texts(spark, []) == []


def test_job_detects_notices_without_python_udfs_or_shuffle(spark, data_dir):
    result_df = jobs.scan_document_licenses(spark, data_dir)
    rows_by_id = by_id(result_df)
    for doc in jobs.read_corpus_table(spark, data_dir, "documents").collect():
        text = " ".join((doc.text or "").split())
        assert set(rows_by_id[doc.doc_id].licenses) == {
            NOTICES[n] for n in NOTICES if n in text
        }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_negation_requires_whole_word_match(spark):
    trailing_words = ("minor", "knot", "whenever", "ténor")
    actual = scan_texts(
        spark,
        [f"Some {word}\nLicensed under the MIT License." for word in trailing_words],
    )
    assert [row.licenses for row in actual] == [["MIT"]] * len(trailing_words)


def jumbled_notices(seed):
    """Generate randomly wrapped text from full and partial rules, notices, negations and filler."""
    rng, parts = random.Random(seed), []
    for _ in range(rng.randint(1, 4)):
        sentence_names = rng.choice(
            COMMON_LICENSES.rules[: rng.choice([19, None])]
        ).sentences
        for name in (name for name in sentence_names if rng.random() < 0.9):
            parts.append(rng.choice(COMMON_LICENSES.sentences[name]) + ".")
            parts += [f"{random_text(2, seed)}."] * rng.choice([0, 0, 0, 1, 39, 40, 41])
        parts.append(
            rng.choice([*NOTICES, "It is not", "This code is", "Copyright 2001 Kalo"])
        )
    width = rng.choice([15, 40, 80, 1000])
    return "\n".join(
        textwrap.fill(part, width, break_long_words=False) for part in parts
    )


def test_scan_matches_reference_on_full_corpus_and_random_notices(spark, data_dir):
    corpus_df = jobs.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    synthetic_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *map(jumbled_notices, range(400))]
    )
    actual = scan_licenses(corpus_df.union(synthetic_df)).collect()
    for row in actual:
        assert (
            row.license_sentences,
            row.licenses,
            row.license_category,
        ) == detect_licenses(row.text)
    assert len({name for row in actual for name in row.licenses}) > 30
