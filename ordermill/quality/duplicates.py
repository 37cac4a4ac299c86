"""Entity resolution: identify customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, expr, lit, lower, when

from ordermill.functions import dates, text
from ordermill.operators.components import connected_components
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import materialize


def group_duplicate_accounts(customers_df: DataFrame) -> DataFrame:
    """Return each account's ``group_id`` (the smallest customer ID in its connected component) and ``group_size``."""
    members_df = materialize(
        connected_components(link_duplicate_accounts(customers_df))
    ).toDF("customer_id", "group_id")
    sizes_df = members_df.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    groups_df = join_dimension(members_df, sizes_df, "group_id").unionByName(
        sizes_df.withColumn("customer_id", col("group_id"))
    )
    return customers_df.join(groups_df, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def link_duplicate_accounts(customers_df: DataFrame) -> DataFrame:
    """Link accounts that share a valid email, or a name and registration date, ignoring case and surrounding whitespace.

    Each account links only to the smallest ID with the same match key, so hot keys cause no quadratic pair explosion.
    """
    email, name = (lower(text.trimmed(column)) for column in ("email", "customer_name"))
    registration_date = dates.to_calendar_date("registration_date").cast("string")
    # A valid email contains no spaces, so the two types of match key cannot collide.
    match_keys = (
        when(text.is_email("email"), email),
        when(name != "", concat(registration_date, lit(" "), name)),
    )
    match_keys_df = customers_df.select(
        "customer_id", explode(array(*match_keys)).alias("trait")
    ).filter("trait IS NOT NULL")

    key_counts_df = match_keys_df.groupBy("trait").agg(
        expr("min(customer_id) AS first_id"), expr("count(*) AS accounts")
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter("accounts > 1").drop("accounts")
    )
    return join_dimension(match_keys_df, duplicate_keys_df, "trait").select(
        "customer_id", "first_id"
    )
