"""Predict each customer's churn and spend over the six months after a cutoff.

Models are trained on earlier customer snapshots, whose outcomes are known by the cutoff, and then score the snapshot
at the cutoff. They predict an order rate with the length of the outcome window as the exposure, so they can be trained
on any length of history. Orders on or after the cutoff are used only to report actual outcomes.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    exp,
    expr,
    greatest,
    inline,
    lit,
    median,
    pmod,
)

from ordermill.analyses.cohorts import CHURN_DAYS
from ordermill.functions import dates, money
from ordermill.operators.materialize import materialize
from ordermill.schema import DEFAULT_AS_OF
from ordermill.sources.tables import create_small_dataframe
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

HORIZON_DAYS = CHURN_DAYS
DEFAULT_CUTOFF = DEFAULT_AS_OF.date() - timedelta(days=HORIZON_DAYS)

# Training snapshot weights. The first snapshot's outcome window ends at the cutoff; the second is twice as far back.
# Spend is seasonal, and with enough history the second snapshot covers the same seasons as the horizon.
CHURN_SNAPSHOT_WEIGHTS = (1.0,)
SPEND_SNAPSHOT_WEIGHTS = (0.25, 1.0)

# The order rate is a customer's orders per horizon, with exponential decay on older orders. It is smoothed with a
# prior of a little time and a fraction of an order, so that a single recent order does not imply an extreme rate.
PRIOR_ORDERS = 0.2
PRIOR_HORIZONS = 0.3
_LOG_ORDER_RATE = f"ln((faded_orders + {PRIOR_ORDERS}) / (1 - exp(-tenure / {HORIZON_DAYS}) + {PRIOR_HORIZONS}))"

# A customer's typical order value is shrunk towards the global value by a prior worth this many orders.
PRIOR_VALUE_ORDERS = 10
CALIBRATION_GROUPS = 15

# None of these features grows with the order count, which prevents extreme extrapolation for resellers.
_BEHAVIOUR_FEATURES = (
    "log1p(days_since_order)",
    "log1p(tenure)",
    "1 / orders",
    "days_since_order / tenure",
)

# Each coefficient is shrunk towards zero by a prior worth this many customers. With no history, only the prior applies.
PRIOR_CUSTOMERS = 2.0


def predict_churn(warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the probability of no orders in the horizon for every customer who ordered before the cutoff."""
    orders = facts.dated_customer_orders(warehouse).withColumn("revenue", lit(0))
    training_df, scoring_df = _build_customer_snapshots(
        orders,
        cutoff,
        _get_snapshot_offset_days(warehouse, cutoff),
        CHURN_SNAPSHOT_WEIGHTS,
    )
    # Among customers with similar features but different order rates, the odds of an order grow with exposure.
    probability = _fit_glm(
        training_df,
        "binomial",
        "later_orders = 0",
        (*_BEHAVIOUR_FEATURES, _LOG_ORDER_RATE),
        offset="-ln(exposure)",
    )
    return scoring_df.select(
        "customer_id",
        col("days_since_order").cast("bigint"),
        expr("later_orders = 0 AS churned"),
        F.round(probability, 6).alias("churn_probability"),
    )


def predict_future_spend(
    warehouse: Warehouse, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict spend in the horizon as expected orders times order value, for customers with a pre-cutoff order."""
    orders = facts.dated_customer_orders(warehouse).join(
        facts.order_totals(warehouse.order_items), "order_id", "left"
    )
    training_df, scoring_df = _build_customer_snapshots(
        orders,
        cutoff,
        _get_snapshot_offset_days(warehouse, cutoff),
        SPEND_SNAPSHOT_WEIGHTS,
    )
    expected_orders = _fit_glm(
        training_df,
        "poisson",
        "later_orders",
        _BEHAVIOUR_FEATURES,
        offset=f"{_LOG_ORDER_RATE} + ln(exposure)",
    )
    return scoring_df.select(
        "customer_id",
        money.round_for_report("later_spend").alias("actual_spend"),
        F.round(
            greatest(expected_orders * _estimate_order_value(scoring_df), lit(0.0)), 2
        ).alias("predicted_spend"),
    )


def _estimate_order_value(customers: DataFrame) -> Column:
    """Estimate each customer's mean order value from a shrunken geometric mean, which is robust to bulk orders.

    Estimates are calibrated by the median ratio of actual to estimated spend across groups of customers.
    """
    global_log_mean = customers.selectExpr(
        "coalesce(try_divide(sum(log_spend), sum(paid_orders)), 0)"
    ).first()[0]
    geometric_mean = exp(
        (col("log_spend") + PRIOR_VALUE_ORDERS * global_log_mean)
        / (col("paid_orders") + PRIOR_VALUE_ORDERS)
    )
    calibration_factors = customers.groupBy(
        pmod(F.hash("customer_id"), lit(CALIBRATION_GROUPS))
    ).agg(
        (F.sum("spend").cast("double") / F.sum(col("orders") * geometric_mean)).alias(
            "scale"
        )
    )
    return (
        geometric_mean
        * calibration_factors.select(median("scale").cast("float")).scalar()
    )


def _order_age_days(cutoff: date) -> Column:
    return datediff(lit(cutoff), dates.to_calendar_date("order_date"))


def _get_snapshot_offset_days(warehouse: Warehouse, cutoff: date) -> int:
    """Return the days from the latest training snapshot to the cutoff: one horizon, or less if history is short."""
    mean_age = (
        facts.dated_customer_orders(warehouse)
        .filter(_order_age_days(cutoff) > 0)
        .select(avg(_order_age_days(cutoff)))
        .first()[0]
    )
    return min(HORIZON_DAYS, max(1, int((mean_age or 0) * 2 / 3)))


def _build_customer_snapshots(
    orders: DataFrame,
    cutoff: date,
    snapshot_offset_days: int,
    weights: tuple[float, ...],
) -> tuple[DataFrame, DataFrame]:
    """Compute customer features and outcomes for the training snapshots and the cutoff snapshot in a single pass."""

    def build_snapshot(offset_days: int, weight: float = 1.0) -> Column:
        age = f"(age - {offset_days})"
        outcome_days = min(offset_days or HORIZON_DAYS, HORIZON_DAYS)
        history_filter = f"FILTER (WHERE {age} > 0)"
        outcome_filter = f"FILTER (WHERE {age} <= 0 AND {age} > -{outcome_days})"
        # Sum decay weights and logarithms as integers so that the results do not depend on summation order.
        return expr(f"""struct(min({age}) {history_filter} AS days_since_order,
                       max({age}) {history_filter} AS tenure,
                       count(*) {history_filter} AS orders,
                       sum(bigint(1e6 * exp(-greatest({age}, 0) / {HORIZON_DAYS}))) {history_filter} / 1e6 AS faded_orders,
                       coalesce(sum(revenue) {history_filter}, 0) AS spend,
                       count(ln(revenue)) {history_filter} AS paid_orders,
                       coalesce(sum(bigint(1e6 * ln(revenue))) {history_filter}, 0) * 0.000001 AS log_spend,
                       count(*) {outcome_filter} AS later_orders,
                       coalesce(sum(revenue) {outcome_filter}, 0) AS later_spend,
                       {outcome_days} / {HORIZON_DAYS} AS exposure,
                       {weight}D AS weight)""")

    training_snapshots = (
        build_snapshot(i * snapshot_offset_days, weight)
        for i, weight in enumerate(weights, 1)
    )
    customers = materialize(
        orders.withColumn("age", _order_age_days(cutoff))
        .groupBy("customer_id")
        .agg(
            array(*training_snapshots).alias("rehearsals"),
            build_snapshot(0).alias("standing"),
        )
    )
    projections = inline("rehearsals"), "standing.*"
    return tuple(
        customers.select("customer_id", projection).filter("orders > 0")
        for projection in projections
    )


def _fit_glm(
    customers: DataFrame,
    family: str,
    label: str,
    features: tuple[str, ...],
    offset: str,
) -> Column:
    """Fit a binomial or Poisson regression and return its prediction as a column expression.

    Each iteration is a single pass that aggregates a small matrix. Features are centred. The prior adds one
    pseudo-observation per feature, labelled with the prediction of a zero coefficient, so the training set is never
    empty.
    """
    means = customers.selectExpr(
        *(f"coalesce(round(avg({feature}), 6), 0)" for feature in features)
    ).first()
    features = (
        "1D",
        *(
            f"({feature} - ({mean}D))"
            for feature, mean in zip(features, means, strict=True)
        ),
    )
    prior_label = 0.5 if family == "binomial" else 1.0
    prior_rows = [
        (
            [float(other == feature) for other in features],
            prior_label,
            0.0,
            PRIOR_CUSTOMERS,
        )
        for feature in features
    ]
    schema = "features array<double>, label double, offset double, weight double"
    training_df = (
        create_small_dataframe(customers.sparkSession, prior_rows, schema)
        .coalesce(1)
        .union(
            customers.selectExpr(
                f"array({', '.join(features)})", f"double({label})", offset, "weight"
            )
        )
        .withColumn("features", array_to_vector("features"))
    )
    column_params = {"offsetCol": "offset", "weightCol": "weight"}
    model = GeneralizedLinearRegression(
        family=family, fitIntercept=False, tol=1e-3, **column_params
    ).fit(training_df)
    terms = (
        expr(feature) * float(coef)
        for feature, coef in zip(features, model.coefficients, strict=True)
    )
    linear_predictor = sum(terms, expr(offset))
    return (
        1 / (1 + exp(-linear_predictor))
        if family == "binomial"
        else exp(linear_predictor)
    )
