"""What the payment feed tells about the past: each bill's status over time, and how late actions arrive.

Both need values carried along the feed in seq order.  The feed is cut into
slices of SLICE consecutive seq numbers; values are carried within each slice
first, and from slice to slice by one short row per slice, so that neither the
whole feed nor all actions on one bill are ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lophoc.sources.tables import Tables

SLICE = 1 << 20
_BEFORE_ALL = -(1 << 63)


def _slice(size: int) -> Column:
    return F.floor(F.col("seq") / size).cast("bigint").alias("slice")


def bill_status_history(t: Tables, slice_size: int = SLICE) -> DataFrame:
    """One row per bill and unbroken period of one status: tuition_id, period, status, valid_from, valid_to, paid_at.

    Period 1 begins with the stored status.  Each action with another status begins the next one, valid from its
    arrival; paid_at is its value at the end of the period.  Copies of an event count once, and events on unknown
    bills not at all.
    """
    acts = t.payment_events.filter(F.col("action").isin("pay", "unpay")).dropDuplicates(["seq"])
    pays = F.col("action") == "pay"
    acts = acts.select(
        "tuition_id", "seq", _slice(slice_size), F.when(pays, F.lit("paid")).otherwise(F.lit("unpaid")).alias("status"),
        F.when(pays, F.col("at")).alias("paid_at"), "received_at",
    ).join(t.tuitions.select(F.col("id").alias("tuition_id")), "tuition_id", "left_semi")
    first = F.lit(_BEFORE_ALL)
    stored = t.tuitions.select(F.col("id").alias("tuition_id"), first.alias("seq"), first.alias("slice"), "status", "paid_at", F.lit(None).cast("timestamp").alias("received_at"))
    steps = stored.unionByName(acts)

    key = ["tuition_id", "slice"]
    within, across = Window.partitionBy(*key).orderBy("seq"), Window.partitionBy("tuition_id").orderBy("slice")
    ends = steps.groupBy(*key).agg(F.max_by("status", "seq").alias("last")).withColumn("carried", F.lag("last").over(across)).drop("last")
    begins = F.coalesce(F.lag("status").over(within), F.col("carried")).eqNullSafe(F.col("status"))
    steps = steps.join(ends, key).withColumn("begins", F.when(begins, 0).otherwise(1))
    earlier = steps.groupBy(*key).agg(F.sum("begins").alias("n"))
    earlier = earlier.withColumn("earlier", F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("n")
    number = F.col("earlier") + F.sum("begins").over(within.rowsBetween(Window.unboundedPreceding, 0))
    periods = steps.join(earlier, key).withColumn("period", number.cast("int")).groupBy("tuition_id", "period").agg(
        F.min_by("status", "seq").alias("status"), F.min_by("received_at", "seq").alias("valid_from"), F.max_by("paid_at", "seq").alias("paid_at"),
    )
    following = periods.select("tuition_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["tuition_id", "period"], "left").select("tuition_id", "period", "status", "valid_from", "valid_to", "paid_at")


BILL_STATUS_HISTORY_SQL = """
WITH steps AS (
  SELECT id AS tuition_id, -1 AS seq, status, paid_at, NULL::TIMESTAMPTZ AS received_at FROM tuitions
  UNION ALL
  SELECT DISTINCT tuition_id, seq, CASE action WHEN 'pay' THEN 'paid' ELSE 'unpaid' END, CASE action WHEN 'pay' THEN "at" END, received_at
  FROM payment_events WHERE tuition_id IN (SELECT id FROM tuitions)),
marked AS (
  SELECT *, (lag(status) OVER (PARTITION BY tuition_id ORDER BY seq) IS DISTINCT FROM status)::INT AS begins FROM steps),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY tuition_id ORDER BY seq)::INT AS period FROM marked),
periods AS (
  SELECT tuition_id, period, first(status ORDER BY seq) AS status, first(received_at ORDER BY seq) AS valid_from, last(paid_at ORDER BY seq) AS paid_at
  FROM numbered GROUP BY ALL)
SELECT tuition_id, period, status, valid_from, lead(valid_from) OVER (PARTITION BY tuition_id ORDER BY period) AS valid_to, paid_at FROM periods
"""


def payment_feed_lag(t: Tables, slice_size: int = SLICE) -> DataFrame:
    """Per UTC day of arrival: actions, their mean, 95th-percentile and greatest lag in seconds, and those out of order.

    An action is out of order if one with a smaller seq has a later time.  The percentile is exact: it is looked for
    among whole seconds first and then within one second, so a day's lags are counted and never gathered.
    """
    micros = F.unix_micros("received_at") - F.unix_micros("at")
    acts = t.payment_events.dropDuplicates(["seq"]).select(
        F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("day"), "seq", _slice(slice_size), "at", micros.alias("lag"),
    )
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    latest = acts.groupBy("slice").agg(F.max("at").alias("latest")).withColumn("before", F.max("latest").over(earlier)).drop("latest")
    within = Window.partitionBy("slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    acts = acts.join(latest, "slice").withColumn("late", F.greatest("before", F.max("at").over(within)) > F.col("at"))

    second = F.floor(F.col("lag") / 1_000_000)
    per_second = acts.groupBy("day", second.alias("second")).agg(
        F.count("*").alias("n"), F.sum("lag").alias("total"), F.max("lag").alias("greatest"), F.count_if("late").alias("late"),
    )
    days = per_second.groupBy("day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("greatest").alias("greatest"), F.sum("late").alias("late"))
    days = days.withColumn("nth", F.ceil(F.col("n") * 95 / F.lit(100)))
    up_to = Window.partitionBy("day").orderBy("second")
    reached = per_second.select("day", "second", "n", F.sum("n").over(up_to).alias("so_far")).join(days.select("day", "nth"), "day")
    reached = reached.filter("so_far >= nth AND so_far - n < nth").select("day", "second", (F.col("nth") - F.col("so_far") + F.col("n")).alias("nth"))
    exact = acts.groupBy("day", second.alias("second"), "lag").agg(F.count("*").alias("n")).join(reached, ["day", "second"])
    so_far = F.sum("n").over(Window.partitionBy("day").orderBy("lag"))
    p95 = exact.withColumn("so_far", so_far).filter("so_far >= nth").groupBy("day").agg(F.min("lag").alias("p95"))
    return days.join(p95, "day").select(
        "day", F.col("n").alias("action_count"), (F.col("total") / F.col("n") / 1e6).alias("avg_lag_seconds"), (F.col("p95") / 1e6).alias("p95_lag_seconds"),
        (F.col("greatest") / 1e6).alias("max_lag_seconds"), F.col("late").alias("out_of_order_count"),
    )


PAYMENT_FEED_LAG_SQL = """
WITH acts AS (SELECT DISTINCT * FROM payment_events),
ordered AS (
  SELECT *, epoch_us(received_at) - epoch_us("at") AS lag,
    coalesce(max("at") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > "at", false) AS late FROM acts)
SELECT CAST(received_at AS DATE) AS day, count(*)::BIGINT AS action_count, avg(lag) / 1e6 AS avg_lag_seconds,
  quantile_disc(lag, 0.95) / 1e6 AS p95_lag_seconds, max(lag) / 1e6 AS max_lag_seconds, count(*) FILTER (late)::BIGINT AS out_of_order_count
FROM ordered GROUP BY ALL
"""
