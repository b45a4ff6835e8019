"""Pipeline from raw documents to training tokens: quality filtering, exact and near dedup, source mixing, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
returns complete rows and preserves the input schema, regardless of column names. Texts are never truncated, any
column may be null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.llm import bpe
from rankfolio.llm.documents import read_corpus
from rankfolio.llm.exact_dedup import drop_exact_duplicates
from rankfolio.llm.jaccard_join import drop_near_duplicates
from rankfolio.llm.mixing import build_cyclic_weights, mix_sources
from rankfolio.llm.quality_rules import drop_low_quality, order_rules
from rankfolio.llm.queries import SOURCE_WEIGHT_CYCLE
from rankfolio.llm.text import null_to_empty
from rankfolio.llm.vocabulary import load_vocabulary
from rankfolio.sources.scratch import frees_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs, order_rules(docs))


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def keep_one_per_similar_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words are never clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled rows keep their id; texts without words are dropped."""
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null text) and flag whether decoding reproduces the text."""
    return bpe.round_trip(docs, load_vocabulary()).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == null_to_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_per_text),
    ("ngram_jaccard_join", keep_one_per_similar_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


@frees_scratch
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Run the stages and return the materialized result. Each intermediate is freed once the next one is written."""
    *upstream, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _run_stages(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``. Each stage writes Parquet that the next one reads."""
    return _run_stages(read_corpus(spark, sf_dir, "documents"), STAGES, sf_dir)
