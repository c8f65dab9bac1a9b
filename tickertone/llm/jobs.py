"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains `documents`, `labels`, `embeddings`, `pages` and `conversations` as
`NAME.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import (
    collocations,
    forest,
    inner_products,
    jaccard_join,
    licenses,
    minhash,
    packing,
    prefix_trie,
    quality,
    sentence_pieces,
    substrings,
    token_files,
    urls,
)
from tickertone.llm.tokenization import tokenizer_path
from tickertone.session import make_temp_path
from tickertone.sources.filesystem import join

__all__ = [
    "scan_document_licenses",
    "cut_repeated_passages",
    "encode_sentence_pieces",
    "score_document_quality",
    "nearest_embeddings",
    "store_token_ids",
    "group_near_duplicates",
    "pack_documents",
    "top_embedding_products",
    "judge_page_urls",
    "conversation_prefixes",
    "mine_collocations",
    "join_similar_documents",
]

PIECE_MODEL = "piece_bpe_32k.model"
STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096
NEAR_DUPLICATE_PERCENT = 85
JOIN_PERCENT, JOIN_SHINGLE_WORDS = 90, 3
SEARCH_QUERY_FILTER = "vec_id % 100 = 0"
URL_RULES = (
    urls.UrlRule("allow", "org", "/"),
    urls.UrlRule("block", "example.org", "/es/"),
    urls.UrlRule("block", "example.org", "/en/1"),
    urls.UrlRule("allow", "com", "/fr/"),
    urls.UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license sentences, licenses and license category."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs.select("doc_id", "text")).drop("text")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from documents and report their spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return substrings.remove_repeated_passages(docs.select("doc_id", "text"))


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether its text round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded = sentence_pieces.decode_pieces("token_ids", model_file)
    return sentence_pieces.encode_pieces(docs, model_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64(decoded) == F.col("text_hash")).alias("round_trip"),
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and flag the documents to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(docs, trusted_ids(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a random-projection forest for the ten nearest neighbours of every hundredth id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = forest.build_forest(embeddings)
    return forest.nearest_neighbours(index, embeddings.filter(SEARCH_QUERY_FILTER))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back and return a manifest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_path = output_dir or make_temp_path(spark)
    tokenizer_file = tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(docs, output_path, tokenizer_file, STORE_END_ID)
    stored = token_files.read_token_files(spark, output_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity and flag the one to keep in each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash.near_duplicate_groups(docs, NEAR_DUPLICATE_PERCENT).drop("n_rows")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with token `ids` and a checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.split_into_pieces(
        docs, tokenizer_file, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token training sequences and return each chunk's position."""
    chunks = training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def top_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top ten inner products of quantised embeddings for every hundredth id."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return inner_products.top_inner_products(
        embeddings, embeddings.filter(SEARCH_QUERY_FILTER)
    )


def judge_page_urls(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    The model is trained on `labelled`, a table of `url` and `verdict`. If omitted, the model is
    trained on the URLs labelled by the rules, which generalizes the rules to similar URLs.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    if labelled is None:
        labelled = urls.apply_url_rules(pages, URL_RULES)
    return urls.filter_urls(pages, urls.train_url_model(labelled), URL_RULES).drop(
        "url"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its last turn and the savings from sharing it."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return prefix_trie.with_texts(prefix_trie.build_trie(turns).nodes, turns)


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 bigram and trigram collocations per language by association score."""
    return collocations.mine_collocations(
        read_corpus_table(spark, data_dir, "documents")
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents using an exact Jaccard join on three-word shingles at 90% similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join.jaccard_join(docs, JOIN_PERCENT, JOIN_SHINGLE_WORDS).groups
