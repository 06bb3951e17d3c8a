"""Check every query that can be expressed in SQL against its reference SQL."""

import pytest

from candlemill.queries import (
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingest.migrate_store: ingest_sql.MIGRATED_PRICES,
    ingest.constraint_violations: ingest_sql.CONSTRAINT_VIOLATIONS,
    ingest.upsert_prices: ingest_sql.UPSERTED_PRICES,
    ingest.ingest_plan: ingest_sql.INGEST_PLAN,
    ingest.ingest_prices: ingest_sql.INGESTED_PRICES,
    ingest.adjust_bars: ingest_sql.ADJUSTED_BARS,
    ingest.rejected_bars: ingest_sql.REJECTED_BARS,
    ingest.rejected_price_rows: ingest_sql.REJECTED_PRICE_ROWS,
    ingest.readjust_prices: ingest_sql.READJUSTED_PRICES,
    ingest.bar_revisions: ingest_sql.BAR_REVISIONS,
    ingest.corporate_actions: ingest_sql.CORPORATE_ACTIONS,
    ingest.bar_file_audit: ingest_sql.FILE_AUDIT,
    ingest.read_bar_files: ingest_sql.FILE_BARS,
    ingest.ingest_bar_files: ingest_sql.PRICES_WITH_FILES,
    features.build_features: features_sql.FEATURE_STORE,
    features.conform_features: features_sql.CONFORMED_FEATURES,
    features.refresh_features: features_sql.REFRESHED_FEATURES,
    features.features_lags: features_sql.LAGS,
    features.features_returns: features_sql.RETURNS,
    features.features_return_stats: features_sql.RETURN_STATS,
    features.features_moving_averages: features_sql.MOVING_AVERAGES,
    features.features_ema_macd: features_sql.EMA_MACD,
    features.features_volatility_bands: features_sql.VOLATILITY_BANDS,
    features.features_range: features_sql.RANGE_MEASURES,
    features.features_volume: features_sql.VOLUME_MEASURES,
    features.features_rsi: features_sql.RSI,
    features.features_drawdown: features_sql.DRAWDOWN,
    features.features_streaks: features_sql.STREAKS,
    features.indicator_signals: features_sql.INDICATOR_SIGNALS,
    features.feature_target_correlation: features_sql.FEATURE_TARGET_CORRELATION,
    reports.exploratory_report: reports_sql.REPORT_SUMMARY,
    reports.query_prices: reports_sql.SELECTED_PRICES,
    reports.report_windows: reports_sql.REPORT_WINDOWS,
    reports.coverage_report: reports_sql.COVERAGE,
    reports.missing_day_gaps: reports_sql.MISSING_DAY_GAPS,
    reports.enriched_prices: reports_sql.ENRICHED_PRICES,
    reports.return_histogram: reports_sql.RETURN_HISTOGRAM,
    reports.top_drawdowns: reports_sql.TOP_DRAWDOWNS,
    reports.trend_panels: reports_sql.TREND_PANELS,
    reports.return_correlation_matrix: reports_sql.RETURN_CORRELATIONS,
    reports.request_coverage: reports_sql.REQUEST_COVERAGE,
    reports.request_return_histogram: reports_sql.REQUEST_HISTOGRAMS,
    reports.request_top_drawdowns: reports_sql.REQUEST_DRAWDOWNS,
    market.trading_calendar: market_sql.TRADING_CALENDAR,
    market.resample_bars: market_sql.RESAMPLED_BARS,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.drawdown_episodes: market_sql.DRAWDOWN_EPISODES,
    market.correlated_pairs: market_sql.CORRELATED_PAIRS,
    market.correlation_clusters: market_sql.CORRELATION_CLUSTERS,
    models.regression_dataset: models_sql.REGRESSION_DATASET,
    models.direction_dataset: models_sql.DIRECTION_DATASET,
    models.input_scaling: models_sql.INPUT_SCALING,
    models.latest_feature_rows: models_sql.LATEST_FEATURE_ROWS,
    models.predict_latest: models_sql.LATEST_PREDICTIONS,
    models.unscored_tickers: models_sql.UNSCORED_TICKERS,
    models.score_history: models_sql.SCORED_HISTORY,
    models.model_store_audit: models_sql.MODEL_AUDIT,
    forecasts.regression_metrics: forecasts_sql.REGRESSION_METRICS,
    forecasts.metrics_report_json: forecasts_sql.METRICS_BY_SPLIT,
    forecasts.model_leaderboard: forecasts_sql.MODEL_LEADERBOARD,
    forecasts.backtest_forecasts: forecasts_sql.BACKTEST,
    forecasts.classification_metrics: forecasts_sql.CLASSIFICATION_METRICS,
    forecasts.roc_curve_points: forecasts_sql.ROC_POINTS,
    forecasts.confusion_matrix: forecasts_sql.CONFUSION_COUNTS,
    forecasts.probability_calibration: forecasts_sql.PROBABILITY_CALIBRATION,
    streams.stream_ingest_prices: ingest_sql.INGESTED_PRICES,
    streams.stream_bar_files: streams_sql.NEWEST_FILE_BARS,
    streams.stream_latest_bar: streams_sql.LATEST_BARS,
    streams.stream_feed_quality: streams_sql.FEED_QUALITY,
    streams.stream_indicators: streams_sql.LATEST_INDICATORS,
    streams.stream_volume_alerts: streams_sql.VOLUME_ALERTS,
    streams.stream_predictions: streams_sql.CURRENT_PREDICTIONS,
    streams.stream_forecast_errors: streams_sql.FORECAST_ERRORS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_query_matches_reference_sql(request, tables, query, result):
    expected = run_sql(request.getfixturevalue(tables), REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
