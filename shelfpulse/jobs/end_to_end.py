"""Run the end-to-end pipeline once, from order change data capture (CDC) to pricing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.jobs.training import load_latest_model, run_training
from shelfpulse.operators.changes import ORDERS_TOPIC
from shelfpulse.operators.demand import DEMAND_FEATURES
from shelfpulse.operators.model import DemandModel
from shelfpulse.operators.pricing import price_windows
from shelfpulse.sources.locations import Location, read_table
from shelfpulse.sources.run_store import RunStore
from shelfpulse.sources.topics import topic_location
from shelfpulse.streaming.capture import capture_changes
from shelfpulse.streaming.demand import keep_product_stats


def orders_to_prices(
    spark: SparkSession, orders: Location, log: str, home: str
) -> DataFrame:
    """Run CDC, aggregation, training and pricing in sequence, each on the previous job's output.

    All output and state is stored under ``home``, so a later run resumes where this one stopped.
    Returns a pricing decision for every window with a non-null average quantity.
    """
    topics_path = f"{home}/topics"
    stats_path = f"{home}/product_stats"
    store_path = f"{home}/run_store"
    capture_changes(
        spark, [orders], log, topics_path, f"{home}/capture_state"
    ).awaitTermination()
    topic = topic_location(topics_path, ORDERS_TOPIC)
    stats_query = keep_product_stats(
        spark, topic, stats_path, f"{home}/rejects", f"{home}/stats_state"
    )
    stats_query.awaitTermination()

    windows_df = read_table(spark, stats_path).filter(col("avg_quantity").isNotNull())
    if run_training(windows_df, RunStore(spark, store_path), test_size=0).isEmpty():
        return price_windows(DemandModel(DEMAND_FEATURES, trees=[]), windows_df)
    return price_windows(load_latest_model(spark, store_path), windows_df)
