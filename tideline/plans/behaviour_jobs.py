"""Jobs that follow users through the event topic and the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import behaviour as B
from ..operators import parse as P
from ..operators.dedupe import drop_replays
from ..operators.properties import with_campaign
from .common import new_run
from .table_jobs import event_table
from .topic_jobs import EVENT_TOPIC, records


def events_once(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Events of the topic with their campaigns, re-sent ones left out.

    Messages are parsed once, into a table from which the replays are found.
    """
    run = new_run(spark, job)
    with_campaign(records(spark, data_dir), EVENT_TOPIC).write.parquet(f"{run}/arrived")
    drop_replays(spark.read.parquet(f"{run}/arrived")).write.parquet(f"{run}/events")
    return spark.read.parquet(f"{run}/events")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user."""
    return B.user_sessions(events_once(spark, data_dir, "user_sessions"))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign that led to each payment."""
    return B.attribute_payments(events_once(spark, data_dir, "campaign_attribution"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per day and purchase step, from viewing an item to payment within 24 hours."""
    return B.step_funnel(P.topic_events(records(spark, data_dir), EVENT_TOPIC), B.PURCHASE_STEPS)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity on later days of the users first seen on each day, from the table and the topic together."""
    columns = ["uid", "eventTime"]
    arrived = P.topic_events(records(spark, data_dir), EVENT_TOPIC).select(*columns)
    return B.user_retention(event_table(spark, data_dir).select(*columns).unionByName(arrived))
