"""Audit the messages in a CDC topic."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.envelopes import MESSAGE_ID, audit_changes
from shelfpulse.sources.locations import materialize_parquet, read_table
from shelfpulse.sources.topics import replay_changes

log = logging.getLogger(__name__)


def audit_topic(
    spark: SparkSession, topic: str, report: str | None = None
) -> DataFrame:
    """Replay a topic from the start and return each message's status, op, order ID and quantity.

    Logs the message count, or a warning if the topic is empty. Writes the audit to ``report`` if
    provided.
    """
    messages_df = replay_changes(spark, topic)
    if message_count := messages_df.count():
        log.info("The topic holds %d messages", message_count)
    else:
        log.warning("The topic holds no messages")
    audit_df = audit_changes(messages_df).select(
        *MESSAGE_ID, "status", "op", "order_id", "quantity"
    )
    if report is None:
        return audit_df
    materialize_parquet(audit_df, report)
    return read_table(spark, report)
