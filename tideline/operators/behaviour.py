"""What users do: sessions, purchase funnels, retention and the campaigns behind payments.

One account may send a large share of all events.  Its rows are therefore first combined by
time, so that what is ordered per user afterwards grows with the time covered, not with the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MAX_MILLIS, hour_dt

MINUTE_MILLIS = 60_000
SESSION_GAP_MILLIS = 30 * MINUTE_MILLIS
DAY_MILLIS = 24 * 60 * MINUTE_MILLIS
PURCHASE_STEPS = ["ViewItem", "AddToCart", "PlaceOrder", "PayOrder"]
#: 2021-01-01 00:00 UTC. Producers send no earlier events, so earlier times come from wrong clocks.
FIRST_EVENT_MILLIS = 1_609_459_200_000


def slot(millis: str, length: int) -> Column:
    """The start of the slot of ``length`` milliseconds that holds a time."""
    return F.col(millis) - F.pmod(F.col(millis), F.lit(length))


def user_sessions(events: DataFrame, gap_millis: int = SESSION_GAP_MILLIS) -> DataFrame:
    """Split each user's events wherever the user pauses for more than ``gap_millis``.

    Events in one slot as long as the gap always share a session, so sessions are put
    together from slots.
    """
    slots = (events.groupBy("uid", slot("eventTime", gap_millis).alias("slot"), "eventid")
             .agg(F.min("eventTime").alias("first"), F.max("eventTime").alias("last"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("uid").orderBy("slot")
    pause = F.col("slot_first") - F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    starts = F.when(pause.isNull() | (pause > gap_millis), F.col("slot_first"))
    return (slots.withColumn("slot_first", F.min("first").over(Window.partitionBy("uid", "slot")))
            .withColumn("starts", starts)
            .withColumn("session_start", F.max("starts").over(in_order.rangeBetween(Window.unboundedPreceding, 0)))
            .groupBy("uid", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("events"),
                 F.count_distinct("eventid").alias("event_names")))


def attribute_payments(events: DataFrame, payment: str = "PayOrder") -> DataFrame:
    """Credit each payment to the campaign of the user's latest event up to then that carried one.

    ``events`` has partition, offset, timestamp, uid, eventTime, eventid and campaign (null:
    none).  Of several campaigns at one time, the last to arrive counts.  A payment looks for a
    campaign within its minute, then at the latest one of the minutes before.
    """
    minute = slot("eventTime", MINUTE_MILLIS).alias("minute")
    touch = F.struct(F.col("eventTime").alias("touch_time"), "campaign").alias("touch")
    touches = (events.where("campaign IS NOT NULL").groupBy("uid", "eventTime")
               .agg(F.max_by("campaign", F.struct("timestamp", "partition", "offset")).alias("campaign"))
               .select("uid", "eventTime", minute, touch))
    payments = events.where(F.col("eventid") == payment).select("partition", "offset", "uid", "eventTime", minute)
    rows = payments.unionByName(touches, allowMissingColumns=True)
    up_to_then = Window.partitionBy("uid", "minute").orderBy("eventTime").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("uid").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.groupBy("uid", "minute").agg(F.max("touch").alias("latest"))
               .select("uid", "minute", F.max("latest").over(before).alias("earlier")))
    return (rows.withColumn("touch", F.max("touch").over(up_to_then)).where("offset IS NOT NULL")
            .join(minutes, ["uid", "minute"]).withColumn("touch", F.coalesce("touch", "earlier"))
            .select("partition", "offset", "uid", "eventTime", "touch.campaign", "touch.touch_time"))


def step_funnel(events: DataFrame, steps: list[str], horizon_millis: int = DAY_MILLIS) -> DataFrame:
    """Per UTC date of the first step, how many users get to each step within the horizon.

    ``horizon_millis`` is at most a day, so a date's users are followed over that date and the
    next.  At every event, the latest first step from which the steps so far follow in order
    decides, because it leaves the most time.  Repeated events are dropped first, so a user has
    at most one row per step and millisecond.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("eventid")).cast("int")
    day = slot("eventTime", DAY_MILLIS)
    rows = (events.select("uid", "eventTime", step.alias("step")).where("step > 0").distinct()
            .withColumn("day", F.explode(F.when(F.col("step") == 1, F.array(day)).otherwise(F.array(day, day - DAY_MILLIS)))))
    so_far = Window.partitionBy("uid", "day").orderBy("eventTime", "step").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.max(F.when(F.col("step") == 1, F.col("eventTime"))).over(so_far))
    reached = F.when(F.col("step") == 1, 1)
    for k in range(2, len(steps) + 1):
        here = (F.col("step") == k) & F.col("start").isNotNull()
        rows = rows.withColumn(f"in_time_{k}", here & (F.col("eventTime") - F.col("start") <= horizon_millis))
        reached = reached.when(F.col(f"in_time_{k}"), k)
        rows = rows.withColumn("start", F.max(F.when(here, F.col("start"))).over(so_far))
    users = rows.groupBy("uid", "day").agg(F.max(reached).alias("reached")).where("reached IS NOT NULL")
    counts = users.groupBy("day").agg(*(F.count_if(F.col("reached") >= k).alias(f"step_{k}") for k in range(1, len(steps) + 1)))
    rows_of_day = F.array(*(F.struct(F.lit(k).alias("step"), F.lit(name).alias("eventid"), F.col(f"step_{k}").alias("users"))
                            for k, name in enumerate(steps, 1)))
    return counts.select(hour_dt("day").alias("dt"), F.inline(rows_of_day))


def user_retention(events: DataFrame, since_millis: int = FIRST_EVENT_MILLIS) -> DataFrame:
    """For the users first seen on each UTC date, how many are active again on each later date.

    ``events`` has uid and eventTime.  Times before ``since_millis`` or after the year 9999 do not count.
    """
    days = (events.where(F.col("eventTime").between(since_millis, MAX_MILLIS))
            .select("uid", F.expr("eventTime DIV 86400000").cast("int").alias("day")).distinct()
            .withColumn("first", F.min("day").over(Window.partitionBy("uid"))))
    counts = days.groupBy("first", (F.col("day") - F.col("first")).alias("days_later")).agg(F.count("uid").alias("users"))
    new_users = F.max("users").over(Window.partitionBy("first"))  # all of them are active on their first day
    return counts.select(F.date_from_unix_date("first").cast("string").alias("first_day"), "days_later",
                         new_users.alias("new_users"), "users")
