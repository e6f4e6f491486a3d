"""Entry points that run each operator with production settings on a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tallyworks.llm.byte_pairs import BytePairCodec, encode_documents
from tallyworks.llm.chat import format_conversations
from tallyworks.llm.extraction import extract_main_text
from tallyworks.llm.inner_products import quantize, find_top_inner_products
from tallyworks.llm.language_model import score_documents, train_language_model
from tallyworks.llm.mixing import mix_sources
from tallyworks.llm.ngram_ratio import fit_ratio
from tallyworks.llm.quality_rules import evaluate_quality
from tallyworks.llm.resampling import resample_by_importance
from tallyworks.llm.similarity_join import cluster_near_duplicates
from tallyworks.llm.token_counts import UnigramCounter, count_tokens
from tallyworks.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_standard_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_rank_file(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping any that are earlier snapshots of another."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one seventh of the documents held out, then score every document."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs_df.filter(~is_held_out))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product, among all other vectors, for every fiftieth vector."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return find_top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled good as trusted text."""
    docs_df = read_table(spark, data_dir, "documents")
    quality_df = evaluate_quality(
        docs_df, fit_ratio(docs_df, read_table(spark, data_dir, "labels"))
    )
    return quality_df.select(*quality_df.drop("log_ratio").columns, "log_ratio")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    mix_df = mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "times * size AS taken",
        "times",
        "source",
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"),
        load_standard_codec(tokenizer_dir),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, using the 32k SentencePiece vocabulary as a unigram model."""
    counter = UnigramCounter.from_sentencepiece(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    return count_tokens(read_table(spark, data_dir, "documents"), counter)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, with documents labelled good as the target."""
    return resample_by_importance(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)
