"""Entry points that run the standard analyses against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analyses import aggregations, cohorts, segmentation, trends
from ordermill.warehouse.tables import read_warehouse


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for each customer in the customers table who has a purchase."""
    return aggregations.customer_revenue(read_warehouse(spark, folder))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product category."""
    return aggregations.category_revenue(read_warehouse(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per calendar month."""
    return aggregations.monthly_revenue(read_warehouse(spark, folder))


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 products by units sold."""
    return aggregations.top_products_by_units(read_warehouse(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 products by revenue."""
    return aggregations.top_products_by_revenue(read_warehouse(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 customers by revenue."""
    return aggregations.top_customers(read_warehouse(spark, folder))


def order_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average, minimum and maximum order value."""
    return aggregations.order_value_summary(read_warehouse(spark, folder))


def customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, spend and average line value."""
    return aggregations.customer_stats(read_warehouse(spark, folder))


def lifetime_value_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all buyers by lifetime value."""
    return trends.lifetime_value_rank(read_warehouse(spark, folder))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue with its running total."""
    return trends.running_revenue(read_warehouse(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with its three-month moving average."""
    return trends.moving_average(read_warehouse(spark, folder))


def previous_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with the previous month's revenue."""
    return trends.previous_month(read_warehouse(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month revenue growth as a percentage."""
    return trends.monthly_growth(read_warehouse(spark, folder))


def product_rank_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank product names by revenue within each category."""
    return trends.product_rank_in_category(read_warehouse(spark, folder))


def order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each customer's orders chronologically."""
    return trends.order_sequence(read_warehouse(spark, folder))


def lifetime_value_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each buyer to a lifetime value quartile."""
    return trends.lifetime_value_quartile(read_warehouse(spark, folder))


def cohort_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month of each customer's first order."""
    return cohorts.assignments(read_warehouse(spark, folder))


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each cohort."""
    return cohorts.sizes(read_warehouse(spark, folder))


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly active customers for each cohort's first six months."""
    return cohorts.activity(read_warehouse(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who ordered more than once."""
    return cohorts.repeat_customers(read_warehouse(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's retention rate for months 0 to 3."""
    return cohorts.retention(read_warehouse(spark, folder))


def churned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who have not ordered for more than 180 days."""
    return cohorts.churned_customers(read_warehouse(spark, folder))


def frequency_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer as One-Time, Occasional or Loyal."""
    return segmentation.frequency_segments(read_warehouse(spark, folder))


def frequency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customers in each frequency segment."""
    return segmentation.frequency_summary(read_warehouse(spark, folder))


def spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each buyer to the High, Medium or Low spend tier."""
    return segmentation.spend_tiers(read_warehouse(spark, folder))


def spend_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the buyers in each spend tier."""
    return segmentation.spend_tier_summary(read_warehouse(spark, folder))


def rfm_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value."""
    return segmentation.rfm_base(read_warehouse(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's RFM scores and segment."""
    return segmentation.rfm_scores(read_warehouse(spark, folder))


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count and average spend per RFM segment."""
    return segmentation.rfm_summary(read_warehouse(spark, folder))
