"""The whole batch analysis: clean, roll up, score, segment, break down, write.

Stages are written as tables and read back before the next stage uses them, so the
customer roll-up and the rankings run once, later stages start from stored data
instead of recomputing the lineage, and a lost executor costs only its own stage.
Every output overwrites its folder, so rerunning after a stop gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import breakdowns, cleaning, features, insights, segments, stats
from cartwise.schema import CLEAN_COLUMNS, CUSTOMER_COLUMNS, CUSTOMER_NUMERIC, TX_NUMERIC
from cartwise.sources.csv_export import export_verified

OUTPUTS = (
    "clean_transactions", "enrich_transactions", "customer_features", "rfm_segments", "segment_profiles",
    "segment_counts", "revenue_by_category", "monthly_revenue", "payment_method_share", "gender_counts",
    "frequency_distribution", "category_by_gender", "churn_by_category", "churn_by_return",
    "churn_by_payment_method", "churn_by_age_group", "describe_transactions", "describe_customers",
    "correlation_matrix", "insight_metrics",
)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_analysis(spark: SparkSession, raw: DataFrame, out_root: str) -> DataFrame:
    """Run the analysis over a raw export and write every result under ``out_root``.

    Returns the manifest: one row per written output with its row count.
    """
    out = out_root.rstrip("/")
    clean = _stage(spark, cleaning.clean_transactions(raw).select(*CLEAN_COLUMNS), f"{out}/clean_transactions")
    export_verified(clean, f"{out}/clean_transactions_csv")
    enriched = _stage(spark, cleaning.enrich_transactions(clean), f"{out}/enrich_transactions")
    cust = _stage(spark, features.customer_features(clean, keep_exact=True), f"{out}/_customers")
    seg = _stage(spark, segments.rfm_segments(cust), f"{out}/_scored")
    results = {
        "customer_features": cust.select(*CUSTOMER_COLUMNS),
        "rfm_segments": seg.select(
            "customer_id", "recency", "frequency", "clv", "r_score", "f_score", "m_score", "segment"
        ),
        "segment_profiles": segments.segment_profiles(seg),
        "segment_counts": segments.segment_counts(seg),
        "revenue_by_category": breakdowns.revenue_by_category(clean),
        "monthly_revenue": breakdowns.monthly_revenue(clean),
        "payment_method_share": breakdowns.payment_method_share(clean),
        "gender_counts": breakdowns.gender_counts(clean),
        "frequency_distribution": breakdowns.frequency_distribution(cust),
        "category_by_gender": breakdowns.category_by_gender(clean),
        "churn_by_category": breakdowns.churn_by_category(clean),
        "churn_by_return": breakdowns.churn_by_return(clean),
        "churn_by_payment_method": breakdowns.churn_by_payment_method(clean),
        "churn_by_age_group": breakdowns.churn_by_age_group(cust),
        "describe_transactions": stats.describe(enriched, list(TX_NUMERIC)),
        "describe_customers": stats.describe(cust, list(CUSTOMER_NUMERIC)),
        "correlation_matrix": stats.correlation_matrix(enriched, list(TX_NUMERIC)),
        "insight_metrics": insights.insight_metrics(clean, cust, seg),
    }
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    counts = []
    for name in OUTPUTS:
        counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "output_name string, row_count bigint")
