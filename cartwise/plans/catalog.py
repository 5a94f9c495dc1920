"""Named queries over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the ``purchases``, ``purchase_files`` and
``purchase_events`` Parquet tables. Each function builds its plan from the tables
with the library's operators; plan building collects only bounded statistics
(row counts, ranking bounds, sizes of small join sides).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.bands import band, band_order
from cartwise.functions.text import clean_label, strip_ws
from cartwise.functions.time import month_period as _month_period
from cartwise.functions.time import month_start as _month_start
from cartwise.functions.time import parse_ts
from cartwise.operators import (
    approx, breakdowns, campaigns, churn_effects, cleaning, clusters, feature_store, features, forecast, habits, history, insights, propensity, quality,
    segments, stats)
from cartwise.operators.ranking import add_rank, quantile_bucket as _quantile_bucket
from cartwise.schema import CLEAN_COLUMNS, CSV_HEADER, CUSTOMER_COLUMNS, CUSTOMER_NUMERIC, TX_NUMERIC
from cartwise.session import new_work_dir
from cartwise.plans import analysis, daily
from cartwise.sources import csv_export, file_loader, landed_csv, tables
from cartwise.sources.store import stored
from cartwise.streaming import jobs


# ---------------------------------------------------------------- shared stages
def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.purchases(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_transactions(_raw(spark, root))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.enrich_transactions(_clean(spark, root))


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return features.customer_features(_clean(spark, root), keep_exact=True)


def _stored_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customers as a stored table, for rankings, which read their input several times."""
    return stored(_customers(spark, root), "customers")


def _segmented(spark: SparkSession, root: str) -> DataFrame:
    return segments.rfm_segments(_stored_customers(spark, root))


# ---------------------------------------------------------------- cleaning steps
def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The typed, standardised purchase table; one row per raw row, also written as headed CSV."""
    return export_clean_csv(spark, root)


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean purchases plus spending, calendar parts, month period and age band."""
    return _enriched(spark, root)


def drop_redundant_column(spark: SparkSession, root: str) -> DataFrame:
    """The raw export without its duplicate ``customer_age`` column."""
    return cleaning.drop_redundant_column(_raw(spark, root))


def impute_returns(spark: SparkSession, root: str) -> DataFrame:
    """The return flag as an int with missing as 0."""
    return cleaning.impute_returns(_raw(spark, root)).select("row_id", "returned")


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Text columns without leading and trailing Unicode white space."""
    return cleaning.strip_whitespace(_raw(spark, root)).select(
        "row_id", "product_category", "payment_method", "gender", "customer_name"
    )


def title_case(spark: SparkSession, root: str) -> DataFrame:
    """Category and gender stripped and title-cased."""
    return _raw(spark, root).select("row_id", clean_label("product_category").alias("product_category"),
                                    clean_label("gender").alias("gender"))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Purchase date text as ``timestamp_ntz``; invalid text fails the job."""
    return _raw(spark, root).select("row_id", parse_ts("purchase_date").alias("purchase_ts"))


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year and month of each purchase."""
    return _enriched(spark, root).select("row_id", "purchase_year", "purchase_month")


def month_period(spark: SparkSession, root: str) -> DataFrame:
    """Year-month text bucket and the month's first instant."""
    ts = F.col("purchase_ts")
    return _clean(spark, root).select(
        "row_id", _month_period(ts).alias("purchase_period"), _month_start(ts).alias("month_start")
    )


def total_spending(spark: SparkSession, root: str) -> DataFrame:
    """Unit price times quantity per row."""
    return cleaning.total_spending(_raw(spark, root)).select("row_id", "total_spending")


def age_group(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed age band of each purchase and the band's order."""
    return _raw(spark, root).select("row_id", band("age").alias("age_group"), band_order("age").alias("age_group_order"))


def filter_category(spark: SparkSession, root: str, category: str = "Clothing") -> DataFrame:
    """Clean purchases of one cleaned product category."""
    return _clean(spark, root).where(F.col("product_category") == F.lit(category))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean purchases with exact repeats removed, keeping the first in file order."""
    return cleaning.drop_duplicate_rows(_clean(spark, root))


# ---------------------------------------------------------------- customers
def anchor_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest purchase time of the whole clean table."""
    return features.anchor_date(_clean(spark, root))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: recency, frequency, clv, aov, first attributes, return rate."""
    return _customers(spark, root).select(*CUSTOMER_COLUMNS)


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Latest purchase and whole days from it to the anchor, per customer."""
    return _customers(spark, root).select("customer_id", "last_purchase_ts", "recency")


def customer_frequency(spark: SparkSession, root: str) -> DataFrame:
    return _customers(spark, root).select("customer_id", "frequency")


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return _customers(spark, root).select("customer_id", "clv")


def customer_average_order(spark: SparkSession, root: str) -> DataFrame:
    return _customers(spark, root).select("customer_id", "aov")


def customer_first_attributes(spark: SparkSession, root: str) -> DataFrame:
    return _customers(spark, root).select("customer_id", "age", "gender", "churn")


def customer_return_rate(spark: SparkSession, root: str) -> DataFrame:
    return _customers(spark, root).select("customer_id", "return_rate")


def repeat_flag(spark: SparkSession, root: str) -> DataFrame:
    return _customers(spark, root).select("customer_id", "frequency", "is_repeat")


def dedup_customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Customer features over the clean table with exact repeats removed."""
    clean = _clean(spark, root)
    keys = [c for c in clean.columns if c != "row_id"]
    groups = clean.groupBy(*keys).agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("__n"))
    feats = features.customer_features(groups.select(*CLEAN_COLUMNS))
    removed = (
        groups.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(F.col("__n") - 1).cast("bigint").alias("removed_rows"))
    )
    return feats.join(removed, "customer_id").select(*CUSTOMER_COLUMNS, "removed_rows")


# ---------------------------------------------------------------- ranking and segments
_RANK_METRICS = {"recency": "recency", "frequency": "frequency", "clv": "clv_exact"}


def ordinal_rank(spark: SparkSession, root: str, metric: str = "clv", direction: str = "ascending") -> DataFrame:
    """Rank 1..n of customers by a metric, ties by ascending customer id."""
    cust = _stored_customers(spark, root)
    m = _RANK_METRICS[metric]
    ranked, _ = add_rank(cust, m, "rank", descending=direction == "descending")
    return ranked.where(F.col("rank").isNotNull()).select(
        "customer_id", F.col(metric).cast("double").alias("metric_value"), "rank"
    )


def quantile_bucket(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five equal-as-possible quantile buckets of the default ranking."""
    cust = _stored_customers(spark, root)
    ranked, n = add_rank(cust, "clv_exact", "rank")
    return ranked.where(F.col("rank").isNotNull()).select(
        "customer_id", "rank", _quantile_bucket("rank", n, k).alias("bucket")
    )


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return segments.rfm_scores(_stored_customers(spark, root)).select("customer_id", "r_score", "f_score", "m_score")


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """RFM scores and segment of every customer."""
    return _segmented(spark, root).select(
        "customer_id", "recency", "frequency", "clv", "r_score", "f_score", "m_score", "segment"
    )


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_counts(_segmented(spark, root))


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Size, value and churn profile of each RFM segment."""
    return segments.segment_profiles(_segmented(spark, root))


def segment_profiles_formatted(spark: SparkSession, root: str) -> DataFrame:
    return insights.segment_profiles_formatted(segment_profiles(spark, root))


def segment_contribution(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_contribution(_segmented(spark, root))


def lost_segment_metrics(spark: SparkSession, root: str) -> DataFrame:
    return segments.lost_segment_metrics(_segmented(spark, root))


def segment_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.segment_monthly_revenue(_enriched(spark, root), _segmented(spark, root))


def segment_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.segment_category_mix(_clean(spark, root), _segmented(spark, root))


# ---------------------------------------------------------------- breakdowns
def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.revenue_by_category(_clean(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.monthly_revenue(_clean(spark, root))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.category_monthly_revenue(_enriched(spark, root))


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.payment_method_share(_clean(spark, root))


def gender_counts(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.gender_counts(_clean(spark, root))


def frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.frequency_distribution(_customers(spark, root))


def category_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.category_by_gender(_clean(spark, root))


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.repeat_customer_rate(_customers(spark, root))


def churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.churn_rate(_customers(spark, root))


def churn_by_category(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.churn_by_category(_clean(spark, root))


def churn_by_return(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.churn_by_return(_clean(spark, root))


def churn_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.churn_by_payment_method(_clean(spark, root))


def churn_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.churn_by_age_group(_customers(spark, root))


def churn_driver_table(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.churn_driver_table(_clean(spark, root), _segmented(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.category_revenue_share(_clean(spark, root))


def mean_order_value(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.mean_order_value(_customers(spark, root))


def insight_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The numbers behind the ten business insights, as named metrics."""
    clean = _clean(spark, root)
    cust = _stored_customers(spark, root)
    return insights.insight_metrics(clean, cust, segments.rfm_segments(cust))


# ---------------------------------------------------------------- audit
def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_shape([("raw", _raw(spark, root)), ("clean", _clean(spark, root).select(*CLEAN_COLUMNS))])


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_profile(_raw(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts([("raw", _raw(spark, root)), ("enriched", _enriched(spark, root))])


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_count(_raw(spark, root))


def age_column_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.age_column_check(_raw(spark, root))


def amount_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.amount_reconciliation(_raw(spark, root))


def amount_ratio_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.amount_ratio_summary(_raw(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_counts(_raw(spark, root), ["payment_method", "product_category"])


def value_counts_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_counts(_raw(spark, root), ["returns", "churn"], keep_nulls=True)


def purchase_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.purchase_audit(_raw(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return quality.preview_rows(_raw(spark, root), n)


# ---------------------------------------------------------------- statistics
def describe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(_enriched(spark, root), list(TX_NUMERIC))


def describe_customers(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe(_customers(spark, root), list(CUSTOMER_NUMERIC))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(_enriched(spark, root), list(TX_NUMERIC))


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(_enriched(spark, root), "age", 20)


def age_density(spark: SparkSession, root: str) -> DataFrame:
    return stats.kernel_density(_enriched(spark, root), "age", 200, 20)


def amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    fences = stats.box_fences(clean, "product_category", "total_amount")
    return stats.box_stats(clean, fences, "product_category", "total_amount")


def amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    fences = stats.box_fences(clean, "product_category", "total_amount")
    return stats.outlier_rows(clean, fences, "product_category", "total_amount").select(
        "row_id", "customer_id", "product_category", "total_amount", "side"
    )


def customer_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return stats.seeded_sample(_customers(spark, root), n, seed).select(
        "customer_id", "age", "clv", "frequency", "recency"
    )


def age_clv_regression(spark: SparkSession, root: str) -> DataFrame:
    return stats.linear_fit(_customers(spark, root), "age", "clv")


def age_clv_confidence_band(spark: SparkSession, root: str) -> DataFrame:
    return stats.confidence_band(_customers(spark, root), "age", "clv", 100)


def bootstrap_confidence_band(spark: SparkSession, root: str, resamples: int = 1000) -> DataFrame:
    sample = customer_sample(spark, root)
    return stats.bootstrap_band(sample, "age", "clv", resamples=resamples, points=100)


# ---------------------------------------------------------------- CSV exports and landed CSV files
def load_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """The raw purchase table, written as a headed CSV export and read from its path."""
    path = new_work_dir(spark, "export-csv")
    export = tables.purchases(spark, root).orderBy("row_id").select(*[F.col(name).alias(title) for title, name in CSV_HEADER])
    csv_export.write_csv(export, path)
    return csv_export.read_export(spark, path)


def read_purchase_csv(spark: SparkSession, root: str) -> DataFrame:
    """Text fields of every landed data line, bound by each file's header."""
    return landed_csv.read_purchase_csv(tables.purchase_files(spark, root))


def cast_types(spark: SparkSession, root: str) -> DataFrame:
    """Typed numeric fields of every accepted landed line."""
    return landed_csv.cast_types(tables.purchase_files(spark, root))


def _load_files(spark: SparkSession, root: str) -> str:
    work = new_work_dir(spark, "purchase-files")
    file_loader.load_files(spark, tables.purchase_files(spark, root), work)
    return work


def ingest_purchase_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed files once each and return the clean rows of valid lines."""
    work = _load_files(spark, root)
    return file_loader.loaded_purchases(spark, work).drop("landed_ts")


def purchase_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed files once each and return the quarantined lines."""
    work = _load_files(spark, root)
    return file_loader.quarantine(spark, work)


# ---------------------------------------------------------------- stored outputs
def export_clean_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean table as a headed CSV folder and return the rows read back."""
    return csv_export.export_verified(_clean(spark, root).select(*CLEAN_COLUMNS), new_work_dir(spark, "clean-csv"))


def analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole analysis, writing every result table; returns the manifest."""
    return analysis.run_analysis(spark, _raw(spark, root), new_work_dir(spark, "analysis"))


def _upserted_store(spark: SparkSession, root: str) -> str:
    """A feature store seeded from the export, with the landed files merged in."""
    store_root = new_work_dir(spark, "customer-store")
    feature_store.merge(spark, store_root, features.customer_partials(_clean(spark, root)), "export")
    files_root = _load_files(spark, root)
    rows = file_loader.loaded_purchases(spark, files_root)
    feature_store.merge(
        spark, store_root, features.customer_partials(rows, feature_store.file_row_order()), "files"
    )
    return store_root


def customer_features_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Customer features after merging the landed file purchases into the stored table."""
    return feature_store.customer_table(spark, _upserted_store(spark, root)).select(*CUSTOMER_COLUMNS)


def segment_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Customers by segment before and after the landed file purchases are merged."""
    old = _segmented(spark, root).select("customer_id", F.col("segment").alias("old_segment"))
    new_cust = stored(feature_store.customer_table(spark, _upserted_store(spark, root), keep_exact=True), "merged-customers")
    new = segments.rfm_segments(new_cust).select("customer_id", F.col("segment").alias("new_segment"))
    return (
        new.join(old, "customer_id", "left")
        .groupBy("old_segment", "new_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One daily run for each day on which purchase files landed, on top of the export; returns their reports."""
    return daily.refresh(spark, _clean(spark, root), tables.purchase_files(spark, root), new_work_dir(spark, "daily"))


# ---------------------------------------------------------------- event feed streams
def _feed(root: str) -> str:
    """A pattern that matches the feed's table, whether it is one file or a folder of part files."""
    return f"{root}/purchase_events.parque[t]"


def stream_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event feed into a clean purchase table, once per event."""
    return jobs.run_ingest_events(spark, _feed(root), new_work_dir(spark, "stream-ingest")).select(
        *[c.strip().split(" ")[0] for c in jobs.INGEST_SCHEMA.split(",")]
    )


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_monthly_revenue(spark, _feed(root), new_work_dir(spark, "stream-monthly"))


def stream_hourly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_hourly_category_revenue(spark, _feed(root), new_work_dir(spark, "stream-hourly"))


def stream_payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_payment_method_share(spark, _feed(root), new_work_dir(spark, "stream-payments"))


def stream_churn_by_category(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_churn_by_category(spark, _feed(root), new_work_dir(spark, "stream-churn"))


def stream_customer_state(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_customer_state(spark, _feed(root), new_work_dir(spark, "stream-state"))


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_late_events(spark, _feed(root), new_work_dir(spark, "stream-late"))


def stream_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_duplicate_deliveries(spark, _feed(root), new_work_dir(spark, "stream-duplicates"))


def stream_customer_features_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Customer features over export rows plus the event feed, merged batch by batch."""
    return jobs.run_features_refresh(
        spark, _feed(root), new_work_dir(spark, "stream-refresh"), _clean(spark, root)
    ).select(*CUSTOMER_COLUMNS)


def all_sources_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, purchases and customers of the export, the landed files and the feed."""
    sources = [
        ("export", _clean(spark, root)),
        ("files", ingest_purchase_files(spark, root)),
        ("events", stream_ingest_events(spark, root)),
    ]
    out = None
    for name, df in sources:
        part = (
            df.where(F.col("purchase_ts").isNotNull())
            .groupBy(_month_start("purchase_ts").alias("month_start"))
            .agg(
                F.coalesce(F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("double"), F.lit(0.0)).alias(
                    "revenue"
                ),
                F.count(F.lit(1)).alias("purchases"),
                F.count_distinct("customer_id").alias("customers"),
            )
            .select(F.lit(name).alias("source"), "*")
        )
        out = part if out is None else out.unionByName(part)
    return out


def stream_return_recovery(spark: SparkSession, root: str) -> DataFrame:
    """One offer for each returned purchase of the feed, with the customer's segment from the export."""
    return jobs.run_return_recovery(spark, _feed(root), new_work_dir(spark, "stream-recovery"), _segmented(spark, root))


# ---------------------------------------------------------------- customers over time
def customer_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a customer's age, gender and churn label with the time it held."""
    return history.attribute_history(_clean(spark, root)).select(
        "customer_id", "version", "valid_from", "valid_to", "age", "gender", "churn", "purchases")


def segment_transitions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers by their segment at each month's end and at the end of the month before."""
    return history.segment_transitions_by_month(_clean(spark, root))


def customer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Five groups of customers learned from their behaviour; a profile of each is stored."""
    segmented = _segmented(spark, root)
    points = stored(clusters.behaviour_points(segmented), "customer-points")
    start = F.array_position(F.array(*map(F.lit, segments.SEGMENTS)), F.col("segment")).cast("int")
    clustered = clusters.customer_clusters(points, start)
    clusters.cluster_profiles(clustered).write.parquet(new_work_dir(spark, "cluster-profiles"))
    return clustered.select("customer_id", "cluster")


def campaign_audience(spark: SparkSession, root: str) -> DataFrame:
    """The customers whom each recommended campaign should reach."""
    return campaigns.campaign_audience(_clean(spark, root), _segmented(spark, root))


def spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's spend in the next 90 days; the model and its errors are stored."""
    work = new_work_dir(spark, "spend-model")
    features_ = stored(forecast.spend_features(_clean(spark, root)), "spend-features")
    result, error, constant_error = forecast.spend_forecast(features_, f"{work}/model")
    spark.createDataFrame([(error, constant_error)], "test_error double, constant_error double").write.parquet(f"{work}/metrics")
    return result


# ---------------------------------------------------------------- buying habits
def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return habits.cohort_retention(_clean(spark, root))


def customer_lifetime_trend(spark: SparkSession, root: str) -> DataFrame:
    return habits.customer_lifetime_trend(_clean(spark, root))


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return habits.frequently_bought_together(_clean(spark, root))


def repurchase_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of purchases followed by another within each number of days."""
    return habits.repurchase_curve(_clean(spark, root))


def entry_category_value(spark: SparkSession, root: str) -> DataFrame:
    """Later purchases by category of the customers whom each category won."""
    return habits.entry_category_value(_clean(spark, root))


def revenue_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of each category against trend and time of year."""
    return habits.revenue_seasonality(_clean(spark, root))


# ---------------------------------------------------------------- approximate and learned
def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers(_clean(spark, root))


def approx_describe_transactions(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_describe(_enriched(spark, root), list(TX_NUMERIC))


def approx_amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_box_stats(_clean(spark, root), "product_category", "total_amount")


def approx_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_rfm_segments(_stored_customers(spark, root)).select(
        "customer_id", "r_score", "f_score", "m_score", "segment"
    )


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability per customer from a model stored under the checkpoint folder."""
    work = new_work_dir(spark, "churn-model")
    scored, auc = propensity.churn_propensity(_stored_customers(spark, root), f"{work}/model")
    spark.createDataFrame([(float(auc),)], "test_auc double").write.mode("overwrite").parquet(f"{work}/metrics")
    return scored


def churn_driver_effects(spark: SparkSession, root: str) -> DataFrame:
    """Effect of each factor on churn with the others held equal, and its standard error."""
    return churn_effects.churn_driver_effects(_enriched(spark, root))
