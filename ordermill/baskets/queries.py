"""Market basket analysis jobs that read order lines from a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.baskets import bundles, centrality, pairs
from ordermill.warehouse.tables import read_warehouse


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that are frequently bought together, with confidence and lift."""
    return pairs.product_pairs(read_warehouse(spark, folder).order_items)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent itemsets (products often bought in one order) as candidates for bundles."""
    return bundles.find_frequent_itemsets(read_warehouse(spark, folder).order_items)


def product_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the co-purchase graph to identify the catalogue's most central products."""
    return centrality.product_centrality(read_warehouse(spark, folder).order_items)
