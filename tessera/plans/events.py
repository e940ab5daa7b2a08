"""Web-shop event jobs: session path labels, canonical page paths, order lifecycle checks.

Session paths are judged without collecting a session's events into one list: every event gets
its global position in (user, day, time) order from a range-partitioned numbering, its position
within the session follows from the session's first position, and the label comes from counts
of events that break each pattern. A session holding a large share of all events is therefore
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import check_order_lifecycle
from tessera.operators.relational import drop_copies
from tessera.operators.windows import dense_row_ids

# Event types of the shop's web log under their page names.
EVENT_RENAMES = {"signup": "department", "view": "product", "click": "cart", "error": "cancel"}


def renamed_event_type(c: str | Column = "event_type") -> Column:
    """The event type under its page name (signup -> department, view -> product, click -> cart,
    error -> cancel); other values are kept."""
    col = F.col(c) if isinstance(c, str) else c
    out = col
    for old, new in reversed(list(EVENT_RENAMES.items())):
        out = F.when(col == old, F.lit(new)).otherwise(out)
    return out


def label_sessions(events: DataFrame) -> DataFrame:
    """One row per (user, day) session: its event count and path label."""
    rows = (events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).dropDuplicates()
                  .select("user_id", F.to_date("ts").alias("session_date"), "ts", "event_id",
                          renamed_event_type().alias("step")))
    order = [F.col("user_id").asc(), F.col("session_date").asc(), F.col("ts").asc(),
             F.col("event_id").asc_nulls_first(), F.col("step").asc_nulls_first()]
    numbered = dense_row_ids(rows, order, id_col="_g")
    first = numbered.groupBy("user_id", "session_date").agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("events"))
    pos = numbered.join(first, ["user_id", "session_date"]).withColumn("_p", F.col("_g") - F.col("_first") + 1)
    cycle = F.element_at(F.array(F.lit("department"), F.lit("product"), F.lit("cart")),
                         ((F.col("_p") - 1) % 3 + 1).cast("int"))
    purchase_step = F.when(F.col("_p") == F.col("events"), F.lit("purchase")).otherwise(cycle)
    step = F.col("step")
    stats = pos.groupBy("user_id", "session_date", "events").agg(
        F.count_if(~F.coalesce(step == purchase_step, F.lit(False))).alias("_purchase_breaks"),
        F.max(F.when(F.col("_p") == 1, step)).alias("_s1"),
        F.max(F.when(F.col("_p") == 2, step)).alias("_s2"),
        F.max(F.when(F.col("_p") == 3, step)).alias("_s3"))
    n = F.col("events")

    def path(*steps: str) -> Column:
        cond = n == len(steps)
        for i, s in enumerate(steps, start=1):
            cond = cond & F.coalesce(F.col(f"_s{i}") == s, F.lit(False))
        return cond

    label = (F.when((n >= 4) & (n % 3 == 1) & (F.col("_purchase_breaks") == 0), "purchase")
              .when(path("product", "cart", "cancel"), "cancelled")
              .when(path("department", "product", "cart"), "abandoned_cart")
              .when(path("product"), "product_view")
              .when(path("department", "product"), "department_view")
              .otherwise("unexpected"))
    return stats.select("user_id", "session_date", n.cast("int").alias("events"), label.alias("label"))


def session_path_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels each user-day session's event path (purchase, cancelled, abandoned cart, views, unexpected)."""
    return label_sessions(spark.read.parquet(f"{base_dir}/events.parquet"))


def canonical_uri(events: DataFrame, parts: DataFrame) -> DataFrame:
    """Page path per event from its renamed type and its product (part number ``event_id mod P`` + 1)."""
    numbered = dense_row_ids(parts.select("p_partkey", "p_type", "p_brand"), [F.col("p_partkey").asc()],
                             id_col="_pos")
    total = parts.count()
    ev = events.select("event_id", renamed_event_type().alias("event_type"))
    if total == 0:
        ev = ev.withColumn("_pos", F.lit(None).cast("bigint"))
    else:
        ev = ev.withColumn("_pos", F.pmod(F.col("event_id"), F.lit(total)) + 1)
    joined = ev.join(numbered, "_pos", "left")
    t = F.col("event_type")
    department = F.lower(F.split_part(F.col("p_type"), F.lit(" "), F.lit(1)))
    category = F.lower(F.regexp_replace("p_type", " ", ""))
    brand = F.lower(F.regexp_replace("p_brand", " ", ""))
    uri = (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t == "product", F.concat(F.lit("/product/"), F.col("p_partkey").cast("string")))
            .when(t == "department", F.concat(F.lit("/department/"), department, F.lit("/category/"), category,
                                              F.lit("/brand/"), brand))
            .otherwise(F.concat(F.lit("/"), t)))
    return joined.select("event_id", "event_type", uri.alias("uri"))


def event_canonical_uri(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical page path of every event from its type and the part it concerns."""
    return canonical_uri(spark.read.parquet(f"{base_dir}/events.parquet"),
                         spark.read.parquet(f"{base_dir}/part.parquet"))


def order_lifecycle_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose step times contradict their status or are too slow (an empty result passes)."""
    orders = drop_copies(spark.read.parquet(f"{base_dir}/order_lifecycle.parquet"))
    return check_order_lifecycle(orders)


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_RENAME = """CASE event_type WHEN 'signup' THEN 'department' WHEN 'view' THEN 'product' WHEN 'click' THEN 'cart'
             WHEN 'error' THEN 'cancel' ELSE event_type END"""

SESSION_LABELS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT user_id, CAST(ts AS DATE) AS session_date,
             string_agg(coalesce({_RENAME}, '?'), ',' ORDER BY ts, event_id NULLS FIRST, {_RENAME} NULLS FIRST) AS path,
             count(*) AS events
      FROM e GROUP BY 1, 2)
SELECT user_id, session_date, CAST(events AS INTEGER) AS events,
       CASE WHEN regexp_full_match(path, '(department,product,cart,)+purchase') THEN 'purchase'
            WHEN path = 'product,cart,cancel' THEN 'cancelled'
            WHEN path = 'department,product,cart' THEN 'abandoned_cart'
            WHEN path = 'product' THEN 'product_view'
            WHEN path = 'department,product' THEN 'department_view'
            ELSE 'unexpected' END AS label
FROM s
"""

CANONICAL_URI_SQL = f"""
WITH p AS (SELECT p_partkey, p_type, p_brand, row_number() OVER (ORDER BY p_partkey) AS pos FROM part),
n AS (SELECT count(*) AS total FROM part),
e AS (SELECT event_id, {_RENAME} AS event_type, ((event_id % n.total) + n.total) % n.total + 1 AS pos FROM events, n)
SELECT e.event_id, e.event_type,
       CASE WHEN e.event_type IS NULL THEN NULL
            WHEN e.event_type = 'product' THEN '/product/' || CAST(p.p_partkey AS VARCHAR)
            WHEN e.event_type = 'department' THEN '/department/' || lower(split_part(p.p_type, ' ', 1)) || '/category/'
                 || lower(replace(p.p_type, ' ', '')) || '/brand/' || lower(replace(p.p_brand, ' ', ''))
            ELSE '/' || e.event_type END AS uri
FROM e LEFT JOIN p USING (pos)
"""

LIFECYCLE_VIOLATIONS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM order_lifecycle),
r AS (SELECT order_id, status,
  CASE WHEN status IS NULL OR status NOT IN ('Processing', 'Cancelled', 'Shipped', 'Complete', 'Returned') THEN 'unknown_status'
       WHEN (status IN ('Shipped', 'Complete', 'Returned') AND shipped_at IS NULL)
         OR (status IN ('Complete', 'Returned') AND delivered_at IS NULL)
         OR (status = 'Returned' AND returned_at IS NULL) THEN 'missing_step'
       WHEN (status NOT IN ('Shipped', 'Complete', 'Returned') AND shipped_at IS NOT NULL)
         OR (status NOT IN ('Complete', 'Returned') AND delivered_at IS NOT NULL)
         OR (status <> 'Returned' AND returned_at IS NOT NULL) THEN 'extra_step'
       WHEN coalesce(created_at > shipped_at, false) OR coalesce(created_at > delivered_at, false)
         OR coalesce(created_at > returned_at, false) OR coalesce(shipped_at > delivered_at, false)
         OR coalesce(shipped_at > returned_at, false) OR coalesce(delivered_at > returned_at, false) THEN 'out_of_order'
       WHEN coalesce(shipped_at >= created_at + INTERVAL 3 DAY, false)
         OR coalesce(delivered_at >= shipped_at + INTERVAL 5 DAY, false)
         OR coalesce(returned_at >= delivered_at + INTERVAL 3 DAY, false) THEN 'slow_step' END AS reason
  FROM o)
SELECT * FROM r WHERE reason IS NOT NULL
"""
