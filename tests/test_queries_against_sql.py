"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from bidloom.queries import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    experiments_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    inputs_sql,
    publishing,
    streams,
    streams_sql,
    supply,
    supply_sql,
)
from tests.helpers import assert_matches_sql, large_table_paths

SQL_BY_QUERY = {
    ingestion.ingest_auction_csv: ingestion_sql.DELIVERED_AUCTIONS,
    ingestion.csv_rejects: ingestion_sql.REJECTED_LINES,
    ingestion.file_schema_check: ingestion_sql.HEADER_CHECKS,
    ingestion.merge_daily_deliveries: ingestion_sql.MERGED_LOG,
    ingestion.parse_bid_requests: ingestion_sql.VALID_REQUESTS,
    ingestion.bid_request_errors: ingestion_sql.REQUEST_ERRORS,
    exploration.preprocess_job: inputs_sql.PROCESSED_LOG,
    publishing.export_processed_csv: inputs_sql.PROCESSED_LOG,
    exploration.exploration_job: exploration_sql.EXPLORATION_REPORT,
    exploration.calendar_columns: exploration_sql.CALENDAR_CHECK,
    exploration.integrity_checks: exploration_sql.RULE_VIOLATIONS,
    exploration.log_preview: exploration_sql.EARLIEST_AUCTIONS,
    exploration.quality_report: exploration_sql.QUALITY_SUMMARY,
    exploration.null_counts: exploration_sql.MISSING_VALUES,
    exploration.device_share: exploration_sql.DEVICE_SHARES,
    exploration.overview_kpis: exploration_sql.OVERVIEW,
    exploration.clicks_by_device: exploration_sql.CLICKS_BY_DEVICE,
    exploration.ctr_by_category: exploration_sql.CTR_INTERVALS,
    exploration.bid_price_histogram: exploration_sql.BID_PRICE_HISTOGRAM,
    exploration.price_histograms: exploration_sql.PRICE_HISTOGRAMS,
    exploration.publisher_stats: exploration_sql.PUBLISHER_SUMMARY,
    exploration.top_publishers_by_ctr: exploration_sql.BEST_PUBLISHERS_BY_CTR,
    features.frequency_state: features_sql.CATEGORY_FREQUENCIES,
    features.custom_frequency_encoding: features_sql.BATCH_FREQUENCIES,
    features.publisher_ctr_state: features_sql.PUBLISHER_RATES,
    features.label_codes: features_sql.CATEGORY_CODES,
    features.advanced_features: features_sql.DERIVED_FEATURES,
    features.feature_matrix_v1: features_sql.BASELINE_MATRIX,
    features.feature_matrix_v2: features_sql.IMPROVED_MATRIX,
    features.apply_feature_state: features_sql.CURRENT_PERIOD_MATRIX,
    features.unseen_labels: features_sql.UNSEEN_CATEGORIES,
    features.bid_request_features: features_sql.REQUEST_MATRIX,
    features.rolling_publisher_ctr: features_sql.TRAILING_CTR,
    features.stratified_split: features_sql.CLASS_SPLIT,
    features.holdout_sample: features_sql.HOLDOUTS,
    features.chronological_split: features_sql.TIME_POSITIONS,
    evaluation.model_comparison: evaluation_sql.MODEL_METRICS,
    evaluation.pr_curve: evaluation_sql.PRECISION_RECALL,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION,
    evaluation.classification_report: evaluation_sql.CLASS_REPORT,
    evaluation.auc_by_publisher: evaluation_sql.PUBLISHER_AUC,
    evaluation.daily_model_metrics: evaluation_sql.DAILY_METRICS,
    supply.supply_quality_job: supply_sql.ENTITY_SCORES,
    supply.fraud_free_publisher_scores: supply_sql.FRAUD_FREE_SCORES,
    supply.entity_ranking: supply_sql.RANKING,
    supply.top_bottom_publishers: supply_sql.TOP_AND_BOTTOM,
    supply.quality_lookup: supply_sql.AUCTION_QUALITY,
    supply.ranking_chart: supply_sql.RANKING_BARS,
    supply.metrics_heatmap: supply_sql.HEATMAP,
    supply.ctr_fraud_points: supply_sql.CTR_VS_FRAUD,
    supply.score_by_tier: supply_sql.SCORE_DISTRIBUTION_BY_TIER,
    supply.daily_entity_rollup: supply_sql.DAILY_TOTALS,
    supply.rollup_supply_scores: supply_sql.ENTITY_SCORES,
    supply.daily_score_history: supply_sql.SCORE_HISTORY,
    drift.drift_report_job: drift_sql.DRIFT_REPORT,
    drift.numeric_drift: drift_sql.NUMERIC_DISTANCES,
    drift.categorical_drift: drift_sql.CATEGORICAL_DISTANCES,
    drift.daily_drift: drift_sql.DRIFT_BY_DAY,
    streams.stream_preprocess: streams_sql.DISTINCT_PROCESSED_LOG,
    streams.stream_publisher_ctr: streams_sql.HOURLY_CTR,
    streams.stream_sliding_publisher_ctr: streams_sql.THREE_DAY_CTR,
    streams.stream_arm_counts: streams_sql.ARM_TOTALS,
    streams.stream_experiment_readout: experiments_sql.LIVE_READOUTS,
    streams.stream_supply_scores: supply_sql.ENTITY_SCORES,
}


@pytest.fixture(scope="module", params=["sample tables", "odd tables treated as large"])
def comparisons(request, spark, odd_folder):
    """Return a completed future per selected query. Comparisons run concurrently, as one alone leaves cores idle."""
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    use_sample_data = request.param == "sample tables"
    input_dir = (
        request.getfixturevalue("data_dir") / "sf0.01"
        if use_sample_data
        else odd_folder
    )

    def compare(query):
        assert_matches_sql(query(spark, str(input_dir)), SQL_BY_QUERY[query], input_dir)

    with (
        nullcontext() if use_sample_data else large_table_paths(spark)
    ), ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare, query)
            for query in SQL_BY_QUERY
            if query in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
