"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the input tables. All but the
last preserve the columns of ``docs``, including extra ones. The first stage drops null and empty
texts, and the second deduplicates repeated rows; each operator documents how it handles these cases
when used on its own. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from promolens.llm import bpe, mixing, near_duplicates, quality, repeated_passages
from promolens.llm.queries import TOKEN_DIGESTS, read_table
from promolens.llm.vocabulary import Vocabulary
from promolens.llm.workspace import Workspace, store

# 50 words of 5 bytes, so duplicate passages over 50 words are removed even if the words are short.
MIN_PASSAGE_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on labelled data."""
    return quality.filter_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that become empty."""
    return repeated_passages.remove_repeats(docs, MIN_PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their document id."""
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    encoded_df = bpe.encode_documents(
        docs, Vocabulary.from_ranks(), offsets=False, decode=True
    )
    return encoded_df.selectExpr("doc_id", *TOKEN_DIGESTS, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
