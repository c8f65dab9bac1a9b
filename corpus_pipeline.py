"""Convert raw documents to packed training sequences: `corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All but the last preserve the schema of `documents`, including extra columns with any name. Every
stage returns an empty table for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.sql import quoted
from tickertone.llm import jobs, minhash, packing, quality, substrings
from tickertone.sources.fingerprints import compute_fingerprint, list_input_files
from tickertone.sources.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out garbled or formulaic text using a language model trained on trusted documents.

    Texts are scored in full; null texts and texts without words are dropped. A null `lang` is
    treated as a separate language. Rows sharing an id are kept or dropped together, and rows with
    a null id pass through unscored.
    """
    return quality.filter_by_quality(docs, jobs.trusted_ids(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each near-duplicate group (five-word shingles, Jaccard >= 80%).

    Texts are compared in full. Null texts, texts without words and rows with a null id never match
    and are kept. Duplicate rows collapse to one. If any text of an id is kept, all its texts are.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 50 or more words, and drop documents this leaves blank.

    Texts are searched in full regardless of length. Null texts, empty texts and rows with a null id
    pass through unchanged. Duplicate rows get identical edits and do not match each other.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    nested_df = docs.select(
        "doc_id", "text", F.struct(*map(quoted, other_columns)).alias("document")
    )
    deduplicated_df = substrings.remove_repeated_passages(nested_df)
    is_modified = F.col("removed_words") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in other_columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    filtered_df = deduplicated_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(*(document[name].alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the pieces, with their token `ids`, into 4096-token sequences.

    A null or empty text yields one piece holding only the EOS token; a long text yields several.
    Duplicate rows and rows with a null id each get their own positions. Only `doc_id` and `text`
    are read.
    """
    return packing.pack(jobs.training_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed pieces.

    Each stage's output is written as Parquet under `output_dir` (by default a new subdirectory of
    the shared directory) and read back by the next stage. A rerun with the same directory and input
    files resumes from the first incomplete stage; if the input changed, outputs are overwritten.
    """
    workspace = Workspace(spark, output_dir)
    input_fingerprint = compute_fingerprint(
        list_input_files(spark, sf_dir, "documents", "labels")
    )
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        workspace.ensure(name, input_fingerprint, partial(stage, spark, docs, sf_dir))
        docs = spark.read.parquet(workspace.path(name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="gets a folder per stage")
    folders = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), folders.data_dir, folders.output_dir)
