import runpy
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import by_id
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.llm.test_quality import generate_zipf_text
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus_tables(spark, corpus_dir, texts):
    rows = [
        (i, text, "en" if i else None, None, text and len(text) or None)
        for i, text in texts
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("kept", "removed_words", "document", "length")
    }
    docs = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(conflicting_columns)
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    labels = [(i, 1, None) for i in range(80)]
    labels_df = table(spark, "doc_id long, quality int, toxic int", labels)
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return docs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {i: generate_zipf_text(200, i) for i in range(100)} | {
        100: generate_zipf_text(30_000, 100)
    }
    passage = " ".join(clean[7].split()[50:120])
    # Synthetic test data, deliberately corrupted or duplicated.
    low_quality = {200: clean[1].upper().replace(" ", "$$$ "), 201: None, 202: ""}
    duplicates = {300: clean[2], 301: generate_zipf_text(195, 3)}
    overlapping = {400: f"{generate_zipf_text(150, 400)} 1 {passage} 2", 401: passage}
    texts = [*(clean | low_quality | duplicates | overlapping).items(), (5, clean[5])]
    docs = write_corpus_tables(spark, tmp_path, texts)

    packed_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:3])
    after_quality, after_minhash, after_substring_dedup = map(
        by_id, (stage_dfs[0].distinct(), *stage_dfs[1:3])
    )
    assert set(after_quality) == {*clean, *duplicates, *overlapping}
    assert set(after_minhash) == {*clean, *overlapping}
    expected_texts = clean | {400: overlapping[400].replace(passage, "")}
    assert {
        i: (row.text, row.n_chars, row.removed_words)
        for i, row in after_substring_dedup.items()
    } == {i: (text, len(text), "mine") for i, text in expected_texts.items()}
    assert sorted(row[:5] for row in packed_rows) == sorted(
        expected_pieces(expected_texts.items(), 4096)
    )
    assert count_gapless_sequences(packed_rows, 4096) < len(expected_texts)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_handles_empty_input(spark, tmp_path, name, stage):
    assert (
        stage(spark, write_corpus_tables(spark, tmp_path, []), str(tmp_path)).collect()
        == []
    )


@pytest.mark.parametrize(
    "stage, left",
    [
        *zip(
            dict(corpus_pipeline.STAGES).values(),
            ["3344--", "12344--", "123344--", "123344--"],
        )
    ],
)
def test_every_stage_handles_edge_case_rows(spark, tmp_path, stage, left):
    texts = [
        (1, None),
        (2, ""),
        *[(3, generate_zipf_text(60, 3))] * 2,
        (4, generate_zipf_text(60, 4)),
        (4, generate_zipf_text(60, 5)),
    ]
    docs = write_corpus_tables(
        spark, tmp_path, [*texts, *[(None, generate_zipf_text(60, 3))] * 2]
    )
    rows = stage(spark, docs, str(tmp_path)).select("doc_id").collect()
    assert sorted(str(row.doc_id or "-") for row in rows) == sorted(left)


def test_pipeline_resumes_after_failure_and_restarts_on_changed_input(
    spark, tmp_path, monkeypatch
):
    calls = []

    def fake_stage(name, spark, docs, sf_dir):
        calls.append(name)
        return (
            docs.filter("raise_error('lost power') IS NULL")
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, partial(fake_stage, name)) for name in "ab"]
    )
    docs = write_corpus_tables(spark, tmp_path, [(1, "text")])
    run = partial(corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "out"))
    with pytest.raises(Exception, match="lost power"):
        run()
    assert run().count() == run().count() == 1 and calls == [*"abb"]
    docs.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    assert run().count() == 2 and calls == [*"abbab"]


def test_job_runs_from_command_line(spark, small_data_dir, tmp_path, monkeypatch):
    job = "scan_document_licenses"
    monkeypatch.setattr(
        "sys.argv", ["", job, small_data_dir, "--output-dir", str(tmp_path)]
    )
    runpy.run_module("tickertone.llm", run_name="__main__")
    assert "licenses" in spark.read.parquet(str(tmp_path / job)).columns
