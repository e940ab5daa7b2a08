"""Row-level edits of a listing table and its history, driven by the monthly full extracts.

Every edit writes its result as a new table version (a fresh location) rather than overwriting
the files it reads. The partition-moving update rewrites only the partitions it touches, using
dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import parse_money
from tessera.operators.edits import (
    change_log,
    delete_keys,
    delete_where,
    insert_auto_id,
    insert_if_absent,
    load_history,
    patch_rows,
    read_as_of,
    update_where,
    upsert_rows,
)
from tessera.operators.windows import latest_per_key
from tessera.plans.rental import LISTING_COLUMNS, LISTINGS_SCHEMA, read_extract, read_listings
from tessera.session import fresh_path
from tessera.sources.lake import rewrite_partitions

FIRST, SECOND, THIRD = "2025-10-01", "2025-11-01", "2025-12-01"
ALL_COLUMNS = [*LISTING_COLUMNS, "extract_date"]


def _new_version(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def listing_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts the November extract into the October table, written as a new table version."""
    target, batch = read_extract(spark, base_dir, FIRST), read_extract(spark, base_dir, SECOND)
    return _new_version(upsert_rows(target, batch, ["listing_id"]).select(*ALL_COLUMNS), "listings_upserted")


def listing_insert_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts November listings with new keys; existing keys are stored separately as conflicts."""
    target, batch = read_extract(spark, base_dir, FIRST), read_extract(spark, base_dir, SECOND)
    result, conflicts = insert_if_absent(target, batch, ["listing_id"])
    conflicts.write.parquet(fresh_path(spark, "listing_conflicts"))
    return result.select("listing_id", "name", "price", "updated_at", "extract_date", "outcome")


def listing_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrites price and minimum nights of October listings with November's values."""
    target = read_extract(spark, base_dir, FIRST)
    patches = read_extract(spark, base_dir, SECOND).select("listing_id", "price", "minimum_nights")
    return patch_rows(target, patches, ["listing_id"], ["price", "minimum_nights"]).select(*LISTING_COLUMNS)


def listing_delete_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletes from the October table every listing the December extract no longer carries."""
    target = read_extract(spark, base_dir, FIRST)
    newest = read_extract(spark, base_dir, THIRD).select("listing_id")
    gone = target.select("listing_id").join(newest, "listing_id", "left_anti")
    return delete_keys(target, gone, ["listing_id"]).select(*ALL_COLUMNS)


def listing_delete_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletes December listings with minimum nights above 365 or below 0; unknown values stay."""
    target = read_extract(spark, base_dir, THIRD)
    nights = F.col("minimum_nights")
    return delete_where(target, (nights > 365) | (nights < 0)).select(*ALL_COLUMNS)


def listing_update_where(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves 'Hotel room' listings to 'Private room' with one more minimum night, in a table
    partitioned by room type, rewriting only the two partitions involved."""
    table = fresh_path(spark, "listings_by_room_type")
    read_extract(spark, base_dir, THIRD).select(*ALL_COLUMNS).write.partitionBy("room_type").parquet(table)
    source_value, target_value = "Hotel room", "Private room"
    current = spark.read.schema(LISTINGS_SCHEMA).parquet(table)
    touched = current.filter(F.col("room_type").isin(source_value, target_value))
    updated = update_where(touched, F.col("room_type") == source_value,
                           {"minimum_nights": F.col("minimum_nights") + 1, "room_type": F.lit(target_value)})
    staged = fresh_path(spark, "listings_update_staged")
    updated.select(*ALL_COLUMNS).write.parquet(staged)
    rewrite_partitions(spark, table, LISTINGS_SCHEMA, "room_type",
                       spark.read.schema(LISTINGS_SCHEMA).parquet(staged), [source_value, target_value])
    return spark.read.schema(LISTINGS_SCHEMA).parquet(table).select(*ALL_COLUMNS)


def listing_insert_auto_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appends listings first seen after October under new ids continuing after October's largest id."""
    target = read_extract(spark, base_dir, FIRST)
    later = read_listings(spark, base_dir).filter(F.col("extract_date").isin(
        F.lit(SECOND).cast("date"), F.lit(THIRD).cast("date")))
    fresh = latest_per_key(later.join(target.select("listing_id"), "listing_id", "left_anti"), ["listing_id"],
                           [F.col("extract_date").asc()])
    numbered = insert_auto_id(target, fresh, "listing_id", [F.col("extract_date").asc(), F.col("listing_id").asc()])
    table = fresh_path(spark, "listings_auto_id")
    target.select(*ALL_COLUMNS).write.parquet(table)
    (numbered.withColumn("listing_id", F.col("new_id")).select(*ALL_COLUMNS)
             .write.mode("append").parquet(table))
    return numbered.select("new_id", F.col("listing_id").alias("source_listing_id"), "name", "extract_date")


def extract_loads(listings: DataFrame) -> DataFrame:
    """One row per monthly extract: load_id from 1, extract_date and loaded_at."""
    dates = [r[0] for r in listings.select("extract_date").distinct().orderBy("extract_date").collect()]
    loads = listings.sparkSession.createDataFrame([(i + 1, d) for i, d in enumerate(dates)], "load_id int, extract_date date")
    return loads.withColumn("loaded_at", F.col("extract_date").cast("timestamp_ntz"))


def listing_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extracts turned into a load log: load_id, loaded_at, op and the listing columns."""
    listings = read_listings(spark, base_dir)
    loads = extract_loads(listings)
    snapshots = listings.join(loads.select("load_id", "extract_date"), "extract_date")
    log = change_log(snapshots, "listing_id", "load_id", LISTING_COLUMNS)
    log = log.join(loads.select("load_id", "loaded_at"), "load_id")
    return log.select("load_id", "loaded_at", "op", *LISTING_COLUMNS)


def listing_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly extracts as a load log of inserts, updates and deletes."""
    return listing_log(spark, base_dir)


def listing_read_as_of(spark: SparkSession, base_dir: str, as_of: str = "2025-11-15 00:00:00") -> DataFrame:
    """The listing table as it stood at ``as_of`` (inclusive), from the load log."""
    log = _new_version(listing_log(spark, base_dir), "listing_log")
    return read_as_of(log, "listing_id", LISTING_COLUMNS, F.lit(as_of).cast("timestamp_ntz"))


def listing_load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load: time, parent, operation, rows added, updated and deleted, running total."""
    return load_history(listing_log(spark, base_dir), extract_loads(read_listings(spark, base_dir)))


_EXTRACT = "(SELECT DISTINCT ON (listing_id) * FROM listings WHERE extract_date = DATE '{d}')"
_COLS = "listing_id, name, listing_url, room_type, minimum_nights, host_id, price, created_at, updated_at"

UPSERT_SQL = f"""
WITH t AS {_EXTRACT.format(d=FIRST)}, b AS {_EXTRACT.format(d=SECOND)}
SELECT * FROM b UNION ALL SELECT * FROM t WHERE listing_id NOT IN (SELECT listing_id FROM b)
"""

INSERT_IF_ABSENT_SQL = f"""
WITH t AS {_EXTRACT.format(d=FIRST)}, b AS {_EXTRACT.format(d=SECOND)}
SELECT listing_id, name, price, updated_at, extract_date, 'kept' AS outcome FROM t
UNION ALL SELECT listing_id, name, price, updated_at, extract_date, 'inserted' FROM b
WHERE listing_id NOT IN (SELECT listing_id FROM t)
"""

PATCH_SQL = f"""
WITH t AS {_EXTRACT.format(d=FIRST)}, p AS {_EXTRACT.format(d=SECOND)}
SELECT t.listing_id, t.name, t.listing_url, t.room_type,
       CASE WHEN p.listing_id IS NULL THEN t.minimum_nights ELSE p.minimum_nights END AS minimum_nights,
       t.host_id, CASE WHEN p.listing_id IS NULL THEN t.price ELSE p.price END AS price, t.created_at, t.updated_at
FROM t LEFT JOIN p USING (listing_id)
"""

DELETE_KEYS_SQL = f"""
WITH t AS {_EXTRACT.format(d=FIRST)}, n AS {_EXTRACT.format(d=THIRD)}
SELECT * FROM t WHERE listing_id IN (SELECT listing_id FROM n)
"""

DELETE_WHERE_SQL = f"""
WITH t AS {_EXTRACT.format(d=THIRD)}
SELECT * FROM t WHERE NOT coalesce(minimum_nights > 365 OR minimum_nights < 0, false)
"""

UPDATE_WHERE_SQL = f"""
WITH t AS {_EXTRACT.format(d=THIRD)}
SELECT listing_id, name, listing_url, CASE WHEN room_type = 'Hotel room' THEN 'Private room' ELSE room_type END,
       CASE WHEN room_type = 'Hotel room' THEN minimum_nights + 1 ELSE minimum_nights END,
       host_id, price, created_at, updated_at, extract_date FROM t
"""

INSERT_AUTO_ID_SQL = f"""
WITH t AS {_EXTRACT.format(d=FIRST)},
later AS (SELECT DISTINCT ON (listing_id) * FROM listings
          WHERE extract_date IN (DATE '{SECOND}', DATE '{THIRD}') AND listing_id NOT IN (SELECT listing_id FROM t)
          ORDER BY listing_id, extract_date)
SELECT (SELECT max(listing_id) FROM t) + row_number() OVER (ORDER BY extract_date, listing_id) AS new_id,
       listing_id AS source_listing_id, name, extract_date FROM later
"""

CHANGE_LOG_SQL = f"""
WITH l AS (SELECT DISTINCT ON (extract_date, listing_id) * FROM listings),
d AS (SELECT extract_date, CAST(row_number() OVER (ORDER BY extract_date) AS INTEGER) AS load_id
      FROM (SELECT DISTINCT extract_date FROM l)),
s AS (SELECT l.*, d.load_id FROM l JOIN d USING (extract_date)),
j AS (SELECT coalesce(c.load_id, p.load_id + 1) AS load_id, c AS c, p AS p,
             c.listing_id IS NOT NULL AS in_c, p.listing_id IS NOT NULL AS in_p
      FROM s c FULL OUTER JOIN (SELECT * FROM s WHERE load_id < (SELECT max(load_id) FROM d)) p
        ON c.listing_id = p.listing_id AND c.load_id = p.load_id + 1)
SELECT j.load_id, CAST(d.extract_date AS TIMESTAMP) AS loaded_at,
       CASE WHEN NOT in_p THEN 'insert' WHEN NOT in_c THEN 'delete' ELSE 'update' END AS op,
       (CASE WHEN in_c THEN c ELSE p END).listing_id, (CASE WHEN in_c THEN c ELSE p END).name,
       (CASE WHEN in_c THEN c ELSE p END).listing_url, (CASE WHEN in_c THEN c ELSE p END).room_type,
       (CASE WHEN in_c THEN c ELSE p END).minimum_nights, (CASE WHEN in_c THEN c ELSE p END).host_id,
       (CASE WHEN in_c THEN c ELSE p END).price, (CASE WHEN in_c THEN c ELSE p END).created_at,
       (CASE WHEN in_c THEN c ELSE p END).updated_at
FROM j JOIN d ON d.load_id = j.load_id
WHERE NOT in_p OR NOT in_c OR
      (c.name, c.listing_url, c.room_type, c.minimum_nights, c.host_id, c.price, c.created_at, c.updated_at)
      IS DISTINCT FROM
      (p.name, p.listing_url, p.room_type, p.minimum_nights, p.host_id, p.price, p.created_at, p.updated_at)
"""

READ_AS_OF_SQL = f"""
SELECT {_COLS} FROM (SELECT DISTINCT ON (listing_id) * FROM listings WHERE extract_date = DATE '{SECOND}')
"""


def listing_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price moves of listings between consecutive extracts, with the parsed old and new prices.

    One row per listing and extract whose price text differs from the listing's price in the
    previous extract it appeared in; the window per listing holds one row per extract.
    """
    listings = read_listings(spark, base_dir).select("listing_id", "extract_date", "price")
    w = Window.partitionBy("listing_id").orderBy("extract_date")
    moves = (listings.withColumn("old_price_text", F.lag("price").over(w))
                     .withColumn("_prev_date", F.lag("extract_date").over(w))
                     .filter(F.col("_prev_date").isNotNull() & ~F.col("price").eqNullSafe(F.col("old_price_text"))))
    return moves.select("listing_id", "extract_date", F.col("_prev_date").alias("previous_extract_date"),
                        parse_money("old_price_text").alias("old_price"), parse_money("price").alias("new_price"))


PRICE_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT ON (extract_date, listing_id) listing_id, extract_date, price FROM listings),
w AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY extract_date) AS old_text,
             lag(extract_date) OVER (PARTITION BY listing_id ORDER BY extract_date) AS prev_date FROM l)
SELECT listing_id, extract_date, prev_date,
       TRY_CAST(replace(replace(old_text, '$', ''), ',', '') AS DECIMAL(10,2)),
       TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2))
FROM w WHERE prev_date IS NOT NULL AND price IS DISTINCT FROM old_text
"""
