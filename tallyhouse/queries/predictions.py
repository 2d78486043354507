"""Predictions from models trained on the order sheet, returned alongside actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.detail.rfm import rfm_customers
from tallyhouse.models import clusters, forecast, repurchase, risk
from tallyhouse.queries.inputs import clean_orders

SCORE_FROM = date(2025, 1, 1)
FORECAST_FROM = date(2025, 3, 1)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters and compare them with the rule-based RFM segments."""
    return clusters.rfm_clusters(rfm_customers(clean_orders(spark, data_dir)))


def late_shipment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-shipment probability of each 2025 order."""
    return risk.late_shipment_risk(clean_orders(spark, data_dir), SCORE_FROM)


def refund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the refund probability of each 2025 order."""
    return risk.refund_risk(clean_orders(spark, data_dir), SCORE_FROM)


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again in Q1 2025."""
    return repurchase.repurchase_propensity(clean_orders(spark, data_dir), SCORE_FROM)


def daily_orders_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per channel for the first four weeks of March 2025."""
    return forecast.daily_orders_forecast(clean_orders(spark, data_dir), FORECAST_FROM)
