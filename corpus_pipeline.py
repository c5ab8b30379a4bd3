"""Corpus preprocessing pipeline: quality filtering, three deduplication passes, and sequence packing.

Each stage takes a SparkSession, the previous stage's output, and the input data directory. Its output
is checkpointed to Parquet to truncate lineage, so a failure never recomputes earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from grainhouse.llm.lines import dedup_lines
from grainhouse.llm.packing import pack_documents
from grainhouse.llm.quality_rules import drop_low_quality_documents
from grainhouse.llm.queries import PACKED_END_ID, WORD_BPE
from grainhouse.llm.simhash import drop_near_duplicates
from grainhouse.llm.substrings import dedup_substrings
from grainhouse.sources.scratch import materialise, successive_copies


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including those with null or empty text."""
    return drop_low_quality_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Documents are retained even if left empty."""
    return dedup_lines(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining long duplicate substrings. No documents are dropped."""
    return dedup_substrings(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's token ids into training sequences, returning one row per chunk."""
    return pack_documents(docs, WORD_BPE, PACKED_END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. At most two copies of the corpus exist at a time."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with successive_copies() as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
