"""Price recommendations from demand predictions, with calibration and revenue uplift metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, lit, when, zeroifnull

from shelfpulse.functions.numbers import finite_or_null
from shelfpulse.functions.times import start_of_window
from shelfpulse.operators.demand import (
    STATS_KEY,
    WINDOW,
    demand_features,
    label_next_window,
    product_window_stats,
)
from shelfpulse.operators.keyed import as_of_join, get_latest_per_key
from shelfpulse.operators.model import DemandModel

# Ordered as (high demand, normal demand). The confidences are constants, not probabilities.
MULTIPLIERS = (1.2, 1.0)
CONFIDENCES = (0.95, 0.80)

DECISION_COLUMNS = ("high_demand", "confidence", "recommended_price_multiplier")

MAX_WINDOW_AGE = timedelta(days=1)

_REVENUE_TYPE = "decimal(24,2)"


def with_price_decision(
    scored: DataFrame,
    multipliers: tuple[float, float] = MULTIPLIERS,
    confidences: tuple[float, float] = CONFIDENCES,
) -> DataFrame:
    """Replace ``prediction`` with ``DECISION_COLUMNS``, all null if the prediction is null."""
    is_high = col("prediction") == 1

    def select_by_demand(values: tuple[float, float]) -> Column:
        return when(is_high, float(values[0])).when(~is_high, float(values[1]))

    decision = (is_high, select_by_demand(confidences), select_by_demand(multipliers))
    return scored.withColumns(dict(zip(DECISION_COLUMNS, decision))).drop("prediction")


def decide_prices(model: DemandModel, requests: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and the decision columns to batch or streaming requests.

    A request is valid if it has a non-null ``hour_of_day`` and a finite ``avg_quantity``. Invalid
    requests are kept with null decision columns.
    """
    is_valid = (
        finite_or_null(col("avg_quantity")).isNotNull() & col("hour_of_day").isNotNull()
    )
    scored = requests.withColumns(
        {"valid": is_valid, "prediction": when(is_valid, model.prediction())}
    )
    return with_price_decision(scored)


def price_windows(model: DemandModel, stats: DataFrame) -> DataFrame:
    """Return the features and price decision for each window with a finite average."""
    return decide_prices(model, demand_features(stats)).filter("valid").drop("valid")


def get_current_multipliers(
    model: DemandModel, products: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return each product with the decision for its latest valid window, or nulls if it has none.

    The multiplier is reported next to the base price, not applied to it.
    """
    valid_stats = stats.filter(finite_or_null(col("avg_quantity")).isNotNull()).drop(
        "window_end"
    )
    priced = price_windows(
        model, get_latest_per_key(valid_stats, ["product_id"], ["window_start"])
    )
    return products.join(priced, "product_id", "left").select(
        "product_id", "base_price", "window_start", "avg_quantity", *DECISION_COLUMNS
    )


def price_by_last_window(
    model: DemandModel, requests: DataFrame, stats: DataFrame
) -> DataFrame:
    """Price each deduplicated request using its product's latest window closed at request time.

    A request gets nulls if no valid window closed within one day before ``event_timestamp``.
    """
    valid_stats = stats.filter(finite_or_null(col("avg_quantity")).isNotNull())
    matched = as_of_join(
        requests,
        valid_stats,
        "product_id",
        "event_timestamp",
        "window_end",
        MAX_WINDOW_AGE,
        row_id="request_id",
    ).select("request_id", "product_id", "match.window_start", "match.avg_quantity")
    priced = decide_prices(
        model, matched.withColumn("hour_of_day", hour("window_start"))
    )
    return priced.drop("hour_of_day", "valid")


def compute_confidence_calibration(model: DemandModel, stats: DataFrame) -> DataFrame:
    """Compare each predicted class's ``confidence`` with its precision on next-window labels."""
    labeled = label_next_window(stats).withColumnRenamed("high_demand", "outcome")
    is_correct = col("high_demand") == (col("outcome") == 1)
    return (
        decide_prices(model, labeled)
        .groupBy("high_demand", "confidence")
        .agg(
            count("*").alias("decisions"),
            avg(is_correct.cast("int")).alias("confirmed_share"),
        )
    )


def compute_daily_uplift(model: DemandModel, orders: DataFrame) -> DataFrame:
    """Estimate daily revenue uplift from the multipliers, assuming demand is unchanged.

    The decision for a product's window applies only to the immediately following window.
    Orders with a null timestamp get no uplift and are grouped under a null ``order_day``.
    """
    window_start = start_of_window(col("order_timestamp"), WINDOW).alias("window_start")
    sales = orders.groupBy("product_id", window_start).agg(
        count("*").alias("orders"), F.sum("total_amount").alias("amount")
    )
    price_increases = (
        price_windows(model, product_window_stats(orders, "order_timestamp"))
        .filter("high_demand")
        .withColumn("window_start", col("window_start") + lit(WINDOW))
    )
    raised_orders = when(col("high_demand"), col("orders")).otherwise(0)
    surcharge = (col("recommended_price_multiplier") - 1).cast("decimal(6,4)")
    return (
        sales.join(price_increases, list(STATS_KEY), "left")
        .groupBy(col("window_start").cast("date").alias("order_day"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(raised_orders).alias("raised_orders"),
            F.sum("amount").cast(_REVENUE_TYPE).alias("revenue"),
            zeroifnull(F.sum(col("amount") * surcharge))
            .cast(_REVENUE_TYPE)
            .alias("added_revenue"),
        )
    )
