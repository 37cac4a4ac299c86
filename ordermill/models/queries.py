"""Entry points that train and evaluate each model on the warehouse stored in a folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import categories, clusters, forecast, outlook, recommendations
from ordermill.warehouse.tables import read_warehouse


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return clusters.cluster_customers(read_warehouse(spark, folder))


def churn_prediction(
    spark: SparkSession, folder: str, *, cutoff: date = outlook.DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's probability of not ordering in the 180 days from the cutoff, and the actual outcome."""
    return outlook.predict_churn(read_warehouse(spark, folder), cutoff)


def future_spend_prediction(
    spark: SparkSession, folder: str, *, cutoff: date = outlook.DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual spend in the 180 days from the cutoff."""
    return outlook.predict_future_spend(read_warehouse(spark, folder), cutoff)


def product_recommendations(
    spark: SparkSession, folder: str, *, cutoff: date = outlook.DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on all customers' purchases before the cutoff."""
    return recommendations.recommend_products(read_warehouse(spark, folder), cutoff)


def revenue_forecast(
    spark: SparkSession, folder: str, *, cutoff: date = forecast.DEFAULT_START
) -> DataFrame:
    """Return each region's forecast and actual daily revenue for the four weeks from the cutoff."""
    return forecast.forecast_revenue(read_warehouse(spark, folder), cutoff)


def fill_missing_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict categories from product names for uncategorized products and a held-out fifth of the rest."""
    return categories.fill_missing_category(read_warehouse(spark, folder).products)
