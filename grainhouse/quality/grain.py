"""Validate the inventory grain and measure the rows lost by choosing the wrong key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import trimmed
from grainhouse.models.facts import INVENTORY_GRAIN
from grainhouse.models.lineage import INVENTORY_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.keys import find_greedy_key
from grainhouse.quality.probes import repeated_keys
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import INVENTORY_CODES

# 2^16 registers give a standard error of 0.4% in 32 KB.
_SKETCH_BITS = 16

# The three possible verdicts of the grain proof.
_UNIQUE_MESSAGE = "Timestamp belongs in the grain. Source is unique with it."
_DUPLICATES_REMAIN_MESSAGE = (
    "Timestamp belongs in the grain. Residual rows are genuine source duplicates"
    " -- investigate upstream, do not deduplicate silently."
)
_NO_KEY_MESSAGE = "Neither candidate key is unique. The grain needs another column."


def _candidate_keys(warehouse: Warehouse) -> DataFrame:
    """Select the raw key columns, leaving timestamps unconverted and blank codes as empty strings."""
    return warehouse["inventory_cost_txn"].selectExpr(
        "company_code",
        *[f"trim({code}) AS {code}" for code in INVENTORY_CODES],
        "txn_timestamp",
        "line_seq",
    )


def _all_not_null_sql(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _count_by_date_key(keys_df: DataFrame) -> DataFrame:
    """Count rows and distinct timestamps per key, with the timestamp truncated to ``txn_date``."""
    other_key_cols = [name for name in keys_df.columns if name != "txn_timestamp"]
    return (
        keys_df.groupBy(*keys_df.columns)
        .count()
        .groupBy(*other_key_cols, F.expr("date(txn_timestamp) AS txn_date"))
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS timestamps"))
    )


def prove_the_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether the raw inventory extract's key needs the full timestamp or only the date.

    Rows whose keys differ only by time of day are distinct transactions that a date-level key would
    merge. Any excess rows left with the full timestamp are duplicates or have a null key column.
    """
    key_not_null = _all_not_null_sql(
        "company_code", *INVENTORY_CODES, "txn_date", "line_seq"
    )
    rows_lost_expr = "(source_rows - grain_date_only)"
    return (
        _count_by_date_key(_candidate_keys(Warehouse.for_audit(spark, source)))
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS source_rows"),
            F.expr(f"count_if({key_not_null}) AS grain_date_only"),
            F.expr(
                f"coalesce(sum(timestamps) FILTER (WHERE {key_not_null}), 0) AS grain_with_timestamp"
            ),
        )
        .selectExpr(
            "*",
            f"{rows_lost_expr} AS rows_lost_by_truncating",
            f"round(try_divide(100D * {rows_lost_expr}, source_rows), 2) AS pct_lost_by_truncating",
            "source_rows - grain_with_timestamp AS genuine_source_duplicates",
            f"""CASE WHEN source_rows = grain_with_timestamp THEN '{_UNIQUE_MESSAGE}'
                     WHEN grain_with_timestamp > grain_date_only THEN '{_DUPLICATES_REMAIN_MESSAGE}'
                     ELSE '{_NO_KEY_MESSAGE}' END AS verdict""",
        )
    )


def approx_grain_proof(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each company's distinct key count at date and timestamp grain, to well within 3%.

    Builds HyperLogLog sketches in a single scan and shuffles only the sketches, which suits extracts
    too large for the exact proof.
    """
    key_not_null = _all_not_null_sql(*INVENTORY_CODES, "txn_timestamp", "line_seq")

    def estimate_distinct_keys(time_expr: str):
        key_hash = f"if({key_not_null}, xxhash64({', '.join(INVENTORY_CODES)}, {time_expr}, line_seq), NULL)"
        return F.expr(
            f"coalesce(hll_sketch_estimate(hll_sketch_agg({key_hash}, {_SKETCH_BITS})), 0)"
        )

    return (
        _candidate_keys(Warehouse.for_audit(spark, source))
        .groupBy(F.expr("company_code AS company_key"))
        .agg(
            F.expr("count(*) AS source_rows"),
            estimate_distinct_keys("date(txn_timestamp)").alias("grain_date_only"),
            estimate_distinct_keys("txn_timestamp").alias("grain_with_timestamp"),
        )
    )


def grain_key_search(spark: SparkSession, source: Source) -> DataFrame:
    """Search for the inventory extract's natural key, greedily adding the column that maximises cardinality.

    In the last step, ``surplus_rows`` counts the rows that no combination of these columns distinguishes.
    """
    candidates_df = Warehouse.for_audit(spark, source)["inventory_cost_txn"].select(
        "company_code",
        *[trimmed(code).alias(code) for code in INVENTORY_CODES],
        F.expr("date(txn_timestamp) AS txn_date"),
        "txn_timestamp",
        "line_seq",
    )
    row_count = candidates_df.count()
    steps = [
        (round_no, column, distinct_keys, row_count - distinct_keys)
        for round_no, (column, distinct_keys) in enumerate(
            find_greedy_key(candidates_df), start=1
        )
    ]
    return literal_frame(
        spark,
        steps,
        "round_no int, added_column string, distinct_keys bigint, surplus_rows bigint",
    )


def inventory_grain_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys in the inventory fact, for investigating grain check failures.

    Keys are reported as business codes. Codes missing from the master data all map to the unknown
    member in the fact, so they appear as null here.
    """
    code_exprs = [
        f"if({code.replace('_code', '_key')} >= 0, source_{code}, NULL) AS {code}"
        for code in INVENTORY_CODES
    ]
    keys_df = Warehouse.for_audit(spark, source)[INVENTORY_FACT].selectExpr(
        "company_key", *code_exprs, "txn_timestamp", "line_seq"
    )
    return repeated_keys(keys_df, keys_df.columns)


def date_grain_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Count each company's fact keys and rows that would collide at date grain."""
    keys_df = Warehouse.for_audit(spark, source)[INVENTORY_FACT].select(
        *INVENTORY_GRAIN
    )
    return (
        _count_by_date_key(keys_df)
        .groupBy("company_key")
        .agg(
            F.expr("sum(row_count) AS fact_rows"),
            F.expr("count_if(row_count > 1) AS collapsed_keys"),
            F.expr("sum(if(row_count > 1, row_count, 0)) AS rows_in_collapsed_keys"),
            F.expr("sum(timestamps - 1) AS distinct_transactions_lost"),
        )
    )
