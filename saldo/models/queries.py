"""Models exposed as queries over the tables in ``data_dir``. Each call retrains its model on those tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from saldo.defaults import QUARTER
from saldo.models import account_type, anomalies, forecast, segments
from saldo.periods import Period
from saldo.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def turnover_forecast(
    spark: SparkSession, data_dir: str, *, period: Period = QUARTER
) -> DataFrame:
    """Forecast daily debit turnover per ledger account for a period's last month, training on its earlier months."""
    warehouse = Warehouse.scratch(spark, data_dir)
    horizon = period.months()[-1]
    series = forecast.ledger_series(
        warehouse.postings, warehouse.accounts, warehouse.rates, period
    )
    forecasts = forecast.forecast(
        series, Period(period.first, horizon.day_before), horizon
    )
    published = warehouse.publish("turnover_forecast", forecasts, "models")
    _report_metrics(
        warehouse, "turnover_forecast_errors", forecast.forecast_errors(published)
    )
    return published.drop("mean_rub")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into eight segments by posting behaviour and publish the cluster centres."""
    warehouse = Warehouse.scratch(spark, data_dir)
    segmentation = segments.segment_accounts(warehouse.postings)
    warehouse.publish("segment_centres", segmentation.centres, "models")
    return segmentation.accounts


def account_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from posting behaviour whether an account is an asset, to suggest missing or invalid types."""
    warehouse = Warehouse.scratch(spark, data_dir)
    predictions = account_type.suggest_types(warehouse.postings, warehouse.accounts)
    _report_metrics(
        warehouse, "account_type_errors", account_type.evaluate_on_test_set(predictions)
    )
    return predictions


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every posting by how unusual its amount, timing and counterparty are for its accounts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return anomalies.anomaly_scores(
        warehouse.postings, warehouse.accounts, warehouse.rates
    )


def _report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Publish a model's single row of error metrics and write it to the application log."""
    logger.info(
        "%s: %s", name, warehouse.publish(name, metrics, "models").first().asDict()
    )
