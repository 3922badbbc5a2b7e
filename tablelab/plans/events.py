"""Event logs: funnels, adjacent pairs, spans and JSON properties, per user in time order.

Per-user sequences are ordered by (ts, event_id).  None of the jobs gathers
all of a user's events in one task: funnels are grouped minima and joins,
and the order-dependent scans run over range buckets with carried state
(``tablelab.operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.json_entries import drop_entry, get_entry, json_entries, put_entry
from tablelab.operators.sequences import carry, join_carry, sort_key, with_buckets
from tablelab.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")


def _keyed(events: DataFrame) -> DataFrame:
    """Events with ``__k``: their per-user position as a NULL-free sort struct (ts NULLs last, then event_id)."""
    types = {f.name: f.dataType.simpleString() for f in events.schema.fields}
    return events.withColumn("__k", sort_key(["ts", "event_id"], types))


def funnel(events: DataFrame, steps: list[str]) -> DataFrame:
    """How far each user gets through ``steps`` in order, other events allowed in between.

    Step k is the first event of type ``steps[k]`` strictly after step k-1 in
    (ts, event_id) order.  Each step is a grouped ``min`` of the position
    (partially aggregated before the shuffle) over the user's events that come
    after the previous step, found by joining the events to the per-user step
    table; adaptive execution splits the join for a user with very many events.
    """
    def join_user(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        # A NULL user_id is a user of its own, so users match null-safely.
        r = right.withColumnRenamed("user_id", "__u")
        return left.join(r, left["user_id"].eqNullSafe(r["__u"]), how).drop("__u")

    ev = _keyed(events).select("user_id", "event_type", "ts", "__k")
    users = ev.select("user_id").distinct()
    reached = users
    prev = None
    for k, step in enumerate(steps):
        cand = ev.where(F.col("event_type") == step)
        if prev is not None:
            cand = join_user(cand, prev).where(F.col("__k") > F.col("__prev"))
        found = cand.groupBy("user_id").agg(F.min(F.struct("__k", "ts")).alias("__s"))
        prev = found.select("user_id", F.col("__s.__k").alias("__prev"))
        reached = join_user(reached, found.select("user_id", F.col("__s.ts").alias(f"{step}_ts"),
                                                  F.lit(1).alias(f"__hit{k}")), "left")
    depth = sum((F.coalesce(F.col(f"__hit{k}"), F.lit(0)) for k in range(len(steps))), F.lit(0))
    return reached.select("user_id", depth.cast("int").alias("reached"), *[f"{s}_ts" for s in steps])


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """View, click, purchase funnel per user."""
    return funnel(_events(spark, data_dir), ["view", "click", "purchase"])


def adjacent_pairs(events: DataFrame, first: str, second: str) -> DataFrame:
    """Per user, how often ``first`` is immediately followed by ``second``.

    Rows are cut into range buckets over (user, ts, event_id); the previous
    event is a ``lag`` inside the bucket, or for a bucket's first row of a
    user, the last event of that user in the earlier buckets (a carried,
    broadcast summary).  A user with a large share of the events is spread
    over many buckets.
    """
    row = F.struct(F.col("event_type").alias("t"))
    b = with_buckets(events, ["user_id", "ts", "event_id"])
    b = join_carry(b, carry(b, ["user_id"], {"row": row}), ["user_id"])
    w = Window.partitionBy("__b", "user_id").orderBy("__k")
    prev = F.coalesce(F.lag(row).over(w), F.col("__c_row"))
    flagged = b.select("user_id", ((prev["t"] == first) & (F.col("event_type") == second)).alias("hit"))
    per = flagged.groupBy("user_id").agg(F.count_if(F.coalesce(F.col("hit"), F.lit(False))).alias("pairs"))
    return per.withColumn("adjacent", F.col("pairs") > 0)


def event_adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user ever clicks and then immediately purchases."""
    return adjacent_pairs(_events(spark, data_dir), "click", "purchase")


def sum_outside_spans(events: DataFrame, start: str = "error", stop: str = "signup") -> DataFrame:
    """Per user, total value and number of events outside start-to-stop spans.

    A span is open exactly when the last marker (start or stop) before an
    event is a start, so the state is the last non-null marker before each
    row: inside a range bucket a ``last(..., ignorenulls)`` window, across
    buckets the carried last marker of the user's earlier buckets.  Starts
    themselves never count.
    """
    marker = F.when(F.col("event_type").isin(start, stop), F.col("event_type"))
    b = with_buckets(events, ["user_id", "ts", "event_id"])
    b = join_carry(b, carry(b, ["user_id"], {"m": marker}), ["user_id"])
    w = Window.partitionBy("__b", "user_id").orderBy("__k").rowsBetween(Window.unboundedPreceding, -1)
    last_marker = F.coalesce(F.last(marker, ignorenulls=True).over(w), F.col("__c_m"))
    state = b.withColumn("__open", F.coalesce(last_marker == start, F.lit(False)))
    counted = (~F.col("__open")) & F.coalesce(F.col("event_type") != start, F.lit(True))
    return state.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(counted, F.coalesce(F.col("value"), F.lit(0.0)))), F.lit(0.0)).alias("total"),
        F.count_if(counted).alias("counted"))


def event_value_outside_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the event value outside error-to-signup spans."""
    return sum_outside_spans(_events(spark, data_dir))


def parse_props(events: DataFrame) -> DataFrame:
    """Validity, the integer field ``k`` and the top-level keys of each event's JSON properties.

    Text after the object makes it invalid, and so does a repeated key.
    """
    valid = F.coalesce(F.expr("schema_of_variant(try_parse_json(props))").startswith("OBJECT"), F.lit(False))
    # The parser stops after the first value.  No text after it fits both into a list and into an object.
    for wrapped in ("concat('[', props, ']')", "concat('{\"props\":', props, '}')"):
        valid &= F.expr(f"try_parse_json({wrapped}) is not null")
    k_type = F.expr("schema_of_variant(variant_get(try_parse_json(props), '$.k'))")
    k = F.when(valid & (k_type == "BIGINT"), F.expr("try_variant_get(try_parse_json(props), '$.k', 'bigint')"))
    keys = F.when(valid, F.expr("json_object_keys(props)")).otherwise(F.array().cast("array<string>"))
    return events.select("event_id", valid.alias("valid"), k.alias("k"), keys.alias("keys"))


def event_props_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed JSON properties per event."""
    return parse_props(_events(spark, data_dir))


def event_props_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's properties without ``k`` and with its type, and the value taken out.

    Properties that are no JSON object count as an empty one.
    """
    events = _events(spark, data_dir).withColumn("found", json_entries(F.col("props")))
    found = F.coalesce("found", F.array().cast("array<struct<key:string,value:string>>"))
    return events.select("event_id", get_entry(found, "k").alias("removed"),
                         put_entry(drop_entry(found, "k"), "event_type", F.col("event_type")).alias("entries"))


EVENT_ADJACENT_PAIRS_SQL = """
WITH l AS (SELECT user_id, lag(event_type) OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id) = 'click'
                  AND event_type = 'purchase' AS hit FROM events)
SELECT user_id, count(*) FILTER (WHERE hit) AS pairs, count(*) FILTER (WHERE hit) > 0 AS adjacent
FROM l GROUP BY user_id
"""

EVENT_FUNNEL_SQL = """
WITH e AS (SELECT user_id, event_type, ts,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id) AS pos FROM events),
s1 AS (SELECT user_id, min(pos) FILTER (WHERE event_type = 'view') AS p1 FROM e GROUP BY user_id),
s2 AS (SELECT s1.user_id, p1, min(pos) FILTER (WHERE event_type = 'click' AND pos > p1) AS p2
       FROM s1 JOIN e ON s1.user_id IS NOT DISTINCT FROM e.user_id GROUP BY s1.user_id, p1),
s3 AS (SELECT s2.user_id, p1, p2, min(pos) FILTER (WHERE event_type = 'purchase' AND pos > p2) AS p3
       FROM s2 JOIN e ON s2.user_id IS NOT DISTINCT FROM e.user_id GROUP BY s2.user_id, p1, p2)
SELECT s3.user_id,
       CAST((p1 IS NOT NULL)::INT + (p2 IS NOT NULL)::INT + (p3 IS NOT NULL)::INT AS INTEGER) AS reached,
       max(ts) FILTER (WHERE pos = p1) AS view_ts, max(ts) FILTER (WHERE pos = p2) AS click_ts,
       max(ts) FILTER (WHERE pos = p3) AS purchase_ts
FROM s3 JOIN e ON s3.user_id IS NOT DISTINCT FROM e.user_id GROUP BY s3.user_id, p1, p2, p3
"""

EVENT_VALUE_OUTSIDE_SPANS_SQL = """
WITH s AS (
  SELECT user_id, event_type, value,
         coalesce(last_value(CASE WHEN event_type IN ('error', 'signup') THEN event_type END IGNORE NULLS)
           OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'error', false) AS open
  FROM events),
c AS (SELECT user_id, value, NOT open AND coalesce(event_type <> 'error', true) AS counted FROM s)
SELECT user_id, coalesce(sum(coalesce(value, 0)) FILTER (WHERE counted), 0) AS total,
       count(*) FILTER (WHERE counted) AS counted
FROM c GROUP BY user_id
"""


def event_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and event type: events, events with a value, and the value sum (all types in one pass)."""
    ev = _events(spark, data_dir)
    return ev.groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count("value").alias("valued"), F.sum("value").alias("value_sum"))


EVENT_DAILY_TOTALS_SQL = """
SELECT CAST(ts AS DATE) AS day, event_type, count(*) AS events, count(value) AS valued, sum(value) AS value_sum
FROM events GROUP BY ALL
"""
