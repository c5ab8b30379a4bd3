"""Queries that run each operator with production settings on a folder of tables, hashing large outputs.

The folder contains ``documents.parquet`` and, for the queries that need them, ``embeddings.parquet`` and
``labels.parquet``. Vocabulary files are resolved against ``$TOKENIZER_DIR`` unless a full path is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.llm.byte_bpe import encode_documents
from grainhouse.llm.lines import build_line_dedup_report
from grainhouse.llm.packing import pack_documents
from grainhouse.llm.quality_classifier import classify_quality
from grainhouse.llm.quality_rules import evaluate_quality
from grainhouse.llm.simhash import find_near_duplicate_groups
from grainhouse.llm.substrings import build_substring_dedup_report
from grainhouse.llm.token_counts import count_tokens
from grainhouse.llm.token_files import read_token_files, write_token_files
from grainhouse.llm.vector_search import quantize_embeddings, top_inner_products
from grainhouse.sources.scratch import scratch_path

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKED_END_ID = 1
STREAM_END_ID = 2
TOKEN_LIMIT = 512


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = quantize_embeddings(_read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the counts behind the base requirements."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(_read_table(spark, folder, "documents")).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, holding out the labels of a third of the documents for evaluation."""
    scores = classify_quality(
        _read_table(spark, folder, "documents"),
        _read_table(spark, folder, "labels").filter(~_is_holdout()),
    )
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "log_odds"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate lines and runs of lines removed."""
    return build_line_dedup_report(_read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows, and a digest of the remaining words."""
    report = build_substring_dedup_report(_read_table(spark, folder, "documents"))
    return report.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        _read_table(spark, folder, "documents"), tokenizer, PACKED_END_ID
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", _checksum(), "sequence_id", "offset"
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, rank_file: str = MULTILINGUAL_RANKS
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    decoded = encode_documents(
        _read_table(spark, folder, "documents"), rank_file, round_trip=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return decoded.select("doc_id", "n_tokens", *digests)


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str = BYTE_BPE
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context limit."""
    counts = count_tokens(_read_table(spark, folder, "documents"), tokenizer)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer: str = WORD_BPE,
) -> DataFrame:
    """Write token files (to a scratch folder by default) and read back each document's offset and checksum."""
    output_dir = output_dir or scratch_path(spark)
    write_token_files(
        _read_table(spark, folder, "documents"), output_dir, tokenizer, STREAM_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
