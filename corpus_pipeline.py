"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes a session, the output of the previous stage, and the table directory that contains
``labels``. Every stage except the last preserves the schema of ``documents``.

The first stage drops documents with a null id or no words. Duplicate rows are kept or dropped together
by the filters, then collapsed during near-duplicate removal. A null source is mixed like any other. Texts
are never truncated, extra columns pass through regardless of name, and empty input gives empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyworks.llm.byte_pairs import encode_documents
from tallyworks.llm.columns import filter_by_doc_ids
from tallyworks.llm.mixing import mix_sources, repeat_documents
from tallyworks.llm.ngram_ratio import NgramSettings, fit_ratio
from tallyworks.llm.quality_rules import filter_by_quality
from tallyworks.llm.queries import SOURCE_WEIGHTS, read_table, load_standard_codec
from tallyworks.llm.resampling import resample_by_importance
from tallyworks.llm.similarity_join import drop_near_duplicates
from tallyworks.session import build_session
from tallyworks.sources.scratch import materialize

# Quality filters run before deduplication, so they must not reject a clean text just because it is duplicated.
NGRAMS = NgramSettings(borrowed_phrases=0.75)


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use importance resampling to select documents that resemble those labelled good."""
    selection = resample_by_importance(
        docs, read_table(spark, sf_dir, "labels"), settings=NGRAMS
    )
    return filter_by_doc_ids(docs, selection.filter("kept"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or dissimilar to the trusted documents."""
    return filter_by_quality(
        docs, fit_ratio(docs, read_table(spark, sf_dir, "labels"), NGRAMS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return repeat_documents(docs, mix_sources(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, source, ids, n_tokens`` for every row of the mix, including upsampled copies."""
    encoded = encode_documents(docs, load_standard_codec(), keep=["doc_id", "source"])
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("source_mixing", mix),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
