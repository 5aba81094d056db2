"""Batch pricing jobs that use the latest model in the run store."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.jobs.training import EXPERIMENT, load_latest_model
from shelfpulse.operators.demand import DEMAND_FEATURES
from shelfpulse.operators.keyed import deduplicate_by_id
from shelfpulse.operators.pricing import get_current_multipliers, decide_prices
from shelfpulse.sources.locations import Location, read_table


def score_with_latest_model(
    requests: DataFrame, store: str, experiment: str = EXPERIMENT
) -> DataFrame:
    """Score batch or streaming requests with the latest finished run's model, loaded once."""
    return decide_prices(
        load_latest_model(requests.sparkSession, store, experiment), requests
    )


def serve_prices(
    spark: SparkSession, requests: Location, store: str, experiment: str = EXPERIMENT
) -> DataFrame:
    """Return a demand flag, confidence and price multiplier for each deduplicated request.

    Requests that cannot be scored have ``valid`` set to false and do not fail the job.
    """
    requests_df = read_table(spark, requests, schemas.PRICE_REQUESTS)
    features_df = requests_df.select("request_id", *DEMAND_FEATURES)
    return score_with_latest_model(
        deduplicate_by_id(features_df, "request_id"), store, experiment
    )


def price_catalog(
    spark: SparkSession,
    products: Location,
    stats: Location,
    store: str,
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Return each product's price multiplier by scoring its latest window with the latest model."""
    return get_current_multipliers(
        load_latest_model(spark, store, experiment),
        read_table(spark, products, schemas.PRODUCTS),
        read_table(spark, stats, schemas.PRODUCT_STATS),
    )
