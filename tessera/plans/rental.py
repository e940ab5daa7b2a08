"""Short-stay rental models: cleansed listings and hosts, review fact, full-moon mart, snapshot history,
host portfolio mart and data tests.

Inputs: ``listings`` (three full monthly extracts), ``hosts``, ``reviews`` and ``moon_dates``.
Reviews are skewed (a few listings hold many), so per-listing review counts are pre-aggregated
before they meet the listings, and review-to-listing joins rely on adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import surrogate_key
from tessera.functions.text import parse_money
from tessera.functions.time import ntz
from tessera.operators.joins import enrich_with_parent, flag_calendar_dates
from tessera.operators.quality import (
    RowCheck,
    any_null,
    check_created_before,
    check_freshness,
    check_relationship,
    check_unique,
    quality_report,
)
from tessera.operators.relational import drop_copies
from tessera.operators.warehouse import incremental_append, snapshot_scd2
from tessera.session import fresh_path
from tessera.sources.tables import replace_table

LISTINGS_SCHEMA = ("listing_id bigint, name string, listing_url string, room_type string, minimum_nights int, "
                   "host_id bigint, price string, created_at timestamp_ntz, updated_at timestamp_ntz, "
                   "extract_date date")
HOSTS_SCHEMA = "host_id bigint, name string, is_superhost string, created_at timestamp_ntz, updated_at timestamp_ntz"
REVIEWS_SCHEMA = ("listing_id bigint, date timestamp_ntz, reviewer_name string, comments string, "
                  "sentiment string")
LISTING_COLUMNS = ["listing_id", "name", "listing_url", "room_type", "minimum_nights", "host_id", "price",
                   "created_at", "updated_at"]
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]
SENTIMENTS = ["positive", "neutral", "negative"]


# ----------------------------------------------------------------------------- inputs

def read_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All extracts; rows repeating (extract_date, listing_id) are copies and count once."""
    return drop_copies(spark.read.schema(LISTINGS_SCHEMA).parquet(f"{base_dir}/listings.parquet"))


def read_extract(spark: SparkSession, base_dir: str, extract_date: str) -> DataFrame:
    """One extract; the date filter reaches the Parquet scan."""
    return drop_copies(spark.read.schema(LISTINGS_SCHEMA).parquet(f"{base_dir}/listings.parquet")
                       .filter(F.col("extract_date") == F.lit(extract_date).cast("date")))


def newest_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extract with the greatest date (one scalar, then a pushed-down equality filter)."""
    raw = spark.read.schema(LISTINGS_SCHEMA).parquet(f"{base_dir}/listings.parquet")
    newest = raw.agg(F.max("extract_date")).first()[0]
    return drop_copies(raw.filter(F.col("extract_date") == F.lit(newest)))


def read_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts with a declared schema."""
    return spark.read.schema(HOSTS_SCHEMA).parquet(f"{base_dir}/hosts.parquet")


def read_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with a declared schema."""
    return spark.read.schema(REVIEWS_SCHEMA).parquet(f"{base_dir}/reviews.parquet")


# ----------------------------------------------------------------------------- models

def listings_cleansed(extract: DataFrame) -> DataFrame:
    """Renamed listing columns, zero minimum nights repaired to 1, price parsed to money."""
    nights = F.when(F.col("minimum_nights") == 0, F.lit(1)).otherwise(F.col("minimum_nights"))
    return extract.select("listing_id", F.col("name").alias("listing_name"), "room_type",
                          nights.alias("minimum_nights"), "host_id", parse_money("price").alias("price"),
                          "created_at", "updated_at")


def hosts_cleansed(hosts: DataFrame) -> DataFrame:
    """Null host names become 'Anonymous'; empty or padded names stay."""
    return hosts.select("host_id", F.coalesce(F.col("name"), F.lit("Anonymous")).alias("host_name"),
                        "is_superhost", "created_at", "updated_at")


def listings_with_hosts(listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Listings left-joined to hosts; ``updated_at`` is the later of both (orphans keep their own)."""
    h = hosts.select("host_id", "host_name", F.col("is_superhost").alias("host_is_superhost"),
                     F.col("updated_at").alias("_host_updated_at"))
    joined = enrich_with_parent(listings.withColumnRenamed("updated_at", "_listing_updated_at"), h, "host_id",
                                "_listing_updated_at", "_host_updated_at")
    return joined.select("listing_id", "listing_name", "room_type", "minimum_nights", "price", "host_id",
                         "host_name", "host_is_superhost", "created_at", "updated_at")


def review_source(reviews: DataFrame) -> DataFrame:
    """Reviews with text, renamed and keyed; rows sharing a ``review_id`` count once.

    ``review_id`` hashes listing, date, reviewer and text (null matching null). Rows that share
    it but differ in sentiment keep the smallest sentiment, so the choice is deterministic.
    """
    rows = reviews.filter(F.col("comments").isNotNull()).select(
        "listing_id", F.col("date").alias("review_date"), "reviewer_name", F.col("comments").alias("review_text"),
        F.col("sentiment").alias("review_sentiment"))
    keyed = rows.withColumn("review_id", surrogate_key("listing_id", "review_date", "reviewer_name", "review_text"))
    return (keyed.groupBy("review_id", "listing_id", "review_date", "reviewer_name", "review_text")
                 .agg(F.min("review_sentiment").alias("review_sentiment")))


REVIEW_FACT_COLUMNS = ["review_id", "listing_id", "review_date", "reviewer_name", "review_text", "review_sentiment"]


def fullmoon_flagged(facts: DataFrame, moon_dates: DataFrame) -> DataFrame:
    """Flags reviews written the day after a full moon."""
    return flag_calendar_dates(facts, "review_date", moon_dates, "full_moon_date", 1, "is_full_moon")


def load_review_run(source: DataFrame, target_path: str, run: int, since: str | None = None) -> int:
    """One incremental run of the review fact: an inclusive date mark, minus stored review ids.

    Raises when the source columns differ from the stored table's.
    """
    spark = source.sparkSession
    try:
        stored_cols = spark.read.parquet(target_path).columns
    except Exception:
        stored_cols = None
    if stored_cols is not None and set(stored_cols) != set(source.columns) | {"run"}:
        raise ValueError(f"schema change: stored {sorted(stored_cols)} vs source {sorted(source.columns)}")
    batch = source if since is None else source.filter(F.col("review_date") < F.lit(since).cast("timestamp_ntz"))
    # review_id hashes review_date, so only stored reviews dated at or after the mark can collide.
    return incremental_append(batch.select(*REVIEW_FACT_COLUMNS), target_path, "review_date", strict=False,
                              unique_key=["review_id"], extra={"run": F.lit(run).cast("int")},
                              key_determines_ts=True)


# ----------------------------------------------------------------------------- jobs

def rental_listings_cleansed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed listing dimension from the newest extract."""
    return listings_cleansed(newest_extract(spark, base_dir))


def rental_hosts_cleansed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed host dimension (null names become 'Anonymous')."""
    return hosts_cleansed(read_hosts(spark, base_dir))


def rental_listings_with_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing dimension enriched with host details, published as a replaced table."""
    dim = listings_with_hosts(rental_listings_cleansed(spark, base_dir), rental_hosts_cleansed(spark, base_dir))
    return replace_table(dim, "dim_listings_w_hosts")


def review_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review fact after a full load."""
    return review_source(read_reviews(spark, base_dir)).select(*REVIEW_FACT_COLUMNS)


def fullmoon_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review mart flagging reviews written the day after a full moon, written as a replaced table."""
    moons = spark.read.parquet(f"{base_dir}/moon_dates.parquet")
    mart = fullmoon_flagged(review_fact(spark, base_dir), moons)
    return replace_table(mart, "mart_fullmoon_reviews")


def fullmoon_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts by full-moon flag and sentiment (case kept, null its own group)."""
    moons = spark.read.parquet(f"{base_dir}/moon_dates.parquet")
    mart = fullmoon_flagged(review_fact(spark, base_dir), moons)
    return mart.groupBy("is_full_moon", "review_sentiment").agg(F.count(F.lit(1)).alias("reviews"))


def review_fact_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two incremental runs of the review fact: before 2025-01-01, then everything from the mark."""
    source = review_source(read_reviews(spark, base_dir))
    target = fresh_path(spark, "fct_reviews")
    load_review_run(source, target, 1, since="2025-01-01 00:00:00")
    load_review_run(source, target, 2)
    return spark.read.parquet(target).select(*REVIEW_FACT_COLUMNS, "run")


def review_created_before_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews dated at or before their listing's creation (an empty result passes)."""
    listings = rental_listings_cleansed(spark, base_dir).select("listing_id", F.col("created_at").alias("listing_created_at"))
    bad = check_created_before(review_fact(spark, base_dir), listings, "listing_id", "review_date", "listing_created_at")
    return bad.select("review_id", "listing_id", "review_date", "listing_created_at")


def review_freshness(spark: SparkSession, base_dir: str, now: str = "2026-01-02 00:00:00") -> DataFrame:
    """Grades the age of the newest review: pass up to 1 hour, warn up to 24 hours, else error."""
    return check_freshness(read_reviews(spark, base_dir), "date", now)


def rental_host_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: listings, average price, reviews of its listings and their positive share."""
    dim = listings_with_hosts(rental_listings_cleansed(spark, base_dir), rental_hosts_cleansed(spark, base_dir))
    per_listing = (review_fact(spark, base_dir).groupBy("listing_id")
                   .agg(F.count(F.lit(1)).alias("_reviews"),
                        F.count_if(F.col("review_sentiment") == "positive").alias("_positive")))
    joined = dim.filter(F.col("host_id").isNotNull()).join(per_listing, "listing_id", "left")
    out = joined.groupBy("host_id").agg(
        F.max("host_name").alias("host_name"), F.count(F.lit(1)).alias("listings"),
        F.round(F.avg("price"), 2).cast("decimal(12,2)").alias("avg_price"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("_positive"), F.lit(0)).alias("_positive"))
    share = F.when(F.col("reviews") > 0, F.col("_positive") / F.col("reviews"))
    return out.select("host_id", "host_name", "listings", "avg_price", "reviews", share.cast("double").alias("positive_share"))


def rental_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared and custom data tests of the listing, host and review models; failures per test."""
    listings = rental_listings_cleansed(spark, base_dir)
    hosts = rental_hosts_cleansed(spark, base_dir)
    reviews = review_fact(spark, base_dir)
    listing_checks = [
        RowCheck("dim_listings_listing_id_not_null", F.col("listing_id").isNull()),
        RowCheck("dim_listings_host_id_not_null", F.col("host_id").isNull()),
        RowCheck("dim_listings_room_type_accepted", F.col("room_type").isNotNull() & ~F.col("room_type").isin(ROOM_TYPES)),
        RowCheck("dim_listings_minimum_nights_positive", F.coalesce(F.col("minimum_nights") < 1, F.lit(False))),
        RowCheck("dim_listings_no_nulls", any_null(listings)),
    ]
    host_checks = [
        RowCheck("dim_hosts_host_id_not_null", F.col("host_id").isNull()),
        RowCheck("dim_hosts_host_name_not_null", F.col("host_name").isNull()),
        RowCheck("dim_hosts_is_superhost_accepted",
                 F.col("is_superhost").isNotNull() & ~F.col("is_superhost").isin("t", "f")),
    ]
    review_checks = [
        RowCheck("fct_reviews_reviewer_name_not_null", F.col("reviewer_name").isNull()),
        RowCheck("fct_reviews_sentiment_accepted",
                 F.col("review_sentiment").isNotNull() & ~F.col("review_sentiment").isin(SENTIMENTS)),
    ]
    created_listing = listings.select("listing_id", F.col("created_at").alias("_listing_created_at"))
    counted = [
        ("dim_listings_listing_id_unique", check_unique(listings, ["listing_id"])),
        ("dim_listings_host_id_relationship", check_relationship(listings, "host_id", hosts, "host_id")),
        ("dim_hosts_host_id_unique", check_unique(hosts, ["host_id"])),
        ("fct_reviews_listing_id_relationship", check_relationship(reviews, "listing_id", listings, "listing_id")),
        ("fct_reviews_consistent_created_at",
         check_created_before(reviews, created_listing, "listing_id", "review_date", "_listing_created_at")),
    ]
    return quality_report([(listings, listing_checks), (hosts, host_checks), (reviews, review_checks)], counted)


def listing_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 listing history from snapshotting the full extracts in date order, hard deletes closed.

    The snapshot is stored as two tables updated once per extract: closed rows, which never change
    again and are only appended, and open rows, replaced by a new version each run. A run
    therefore reads and writes the open rows and the extract, not the whole history.
    """
    listings = read_listings(spark, base_dir)
    dates = [r[0] for r in listings.select("extract_date").distinct().orderBy("extract_date").collect()]
    closed_path = fresh_path(spark, "scd_listings_closed")
    open_path = None
    empty = listings.select(*LISTING_COLUMNS).withColumn("valid_from", F.col("updated_at")).withColumn(
        "valid_to", F.col("updated_at")).limit(0)
    empty.write.parquet(closed_path)
    for d in dates:
        current = listings.filter(F.col("extract_date") == F.lit(d)).select(*LISTING_COLUMNS)
        open_rows = spark.read.parquet(open_path) if open_path else None
        updated = snapshot_scd2(open_rows, current, "listing_id", "updated_at", ntz(f"{d} 00:00:00"))
        staged = fresh_path(spark, "scd_listings_run")
        updated.write.parquet(staged)
        run = spark.read.parquet(staged)
        run.filter(F.col("valid_to").isNotNull()).write.mode("append").parquet(closed_path)
        open_path = fresh_path(spark, "scd_listings_open")
        run.filter(F.col("valid_to").isNull()).write.parquet(open_path)
    history = spark.read.schema(empty.schema).parquet(closed_path)
    if open_path:
        history = history.unionByName(spark.read.schema(empty.schema).parquet(open_path))
    return history


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_LISTINGS_CTE = """
newest AS (SELECT DISTINCT ON (listing_id) * FROM listings
           WHERE extract_date = (SELECT max(extract_date) FROM listings)),
dim_l AS (SELECT listing_id, name AS listing_name, room_type,
                 CASE WHEN minimum_nights = 0 THEN 1 ELSE minimum_nights END AS minimum_nights, host_id,
                 TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(10,2)) AS price, created_at, updated_at
          FROM newest),
dim_h AS (SELECT host_id, coalesce(name, 'Anonymous') AS host_name, is_superhost, created_at, updated_at FROM hosts)"""

_REVIEWS_CTE = """
src AS (SELECT listing_id, date AS review_date, reviewer_name, comments AS review_text, sentiment AS review_sentiment,
               md5(concat_ws('||', coalesce(length(CAST(listing_id AS VARCHAR)) || ':' || CAST(listing_id AS VARCHAR), 'n'), coalesce(length(CAST(date AS VARCHAR)) || ':' || CAST(date AS VARCHAR), 'n'),
                   coalesce(length(reviewer_name) || ':' || reviewer_name, 'n'), coalesce(length(comments) || ':' || comments, 'n'))) AS review_id
        FROM reviews WHERE comments IS NOT NULL),
fct AS (SELECT review_id, listing_id, review_date, reviewer_name, review_text, min(review_sentiment) AS review_sentiment
        FROM src GROUP BY ALL)"""

LISTINGS_CLEANSED_SQL = f"WITH {_LISTINGS_CTE} SELECT * FROM dim_l"

HOSTS_CLEANSED_SQL = f"WITH {_LISTINGS_CTE} SELECT * FROM dim_h"

LISTINGS_WITH_HOSTS_SQL = f"""
WITH {_LISTINGS_CTE}
SELECT l.listing_id, l.listing_name, l.room_type, l.minimum_nights, l.price, l.host_id, h.host_name,
       h.is_superhost AS host_is_superhost, l.created_at,
       CASE WHEN h.updated_at IS NULL OR l.updated_at >= h.updated_at THEN l.updated_at ELSE h.updated_at END AS updated_at
FROM dim_l l LEFT JOIN dim_h h USING (host_id)
"""

FULLMOON_REVIEWS_SQL = f"""
WITH {_REVIEWS_CTE}
SELECT *, CAST(review_date AS DATE) IN (SELECT full_moon_date + INTERVAL 1 DAY FROM moon_dates) AS is_full_moon FROM fct
"""

FULLMOON_SENTIMENT_COUNTS_SQL = f"""
WITH {_REVIEWS_CTE}, m AS (
  SELECT *, CAST(review_date AS DATE) IN (SELECT full_moon_date + INTERVAL 1 DAY FROM moon_dates) AS is_full_moon FROM fct)
SELECT is_full_moon, review_sentiment, count(*) AS reviews FROM m GROUP BY ALL
"""

REVIEW_FACT_INCREMENTAL_SQL = f"""
WITH {_REVIEWS_CTE},
r1 AS (SELECT *, 1 AS run FROM fct WHERE review_date < TIMESTAMP '2025-01-01 00:00:00'),
r2 AS (SELECT *, 2 AS run FROM fct WHERE review_date >= (SELECT max(review_date) FROM r1)
       AND review_id NOT IN (SELECT review_id FROM r1))
SELECT * FROM r1 UNION ALL SELECT * FROM r2
"""

CREATED_BEFORE_LISTING_SQL = f"""
WITH {_LISTINGS_CTE}, {_REVIEWS_CTE}
SELECT f.review_id, f.listing_id, f.review_date, l.created_at AS listing_created_at
FROM fct f JOIN dim_l l ON f.listing_id = l.listing_id AND f.review_date <= l.created_at
"""

REVIEW_FRESHNESS_SQL = """
SELECT max(date) AS max_loaded_at,
       CAST(epoch(TIMESTAMP '2026-01-02 00:00:00') - epoch(max(date)) AS BIGINT) AS age_seconds,
       CASE WHEN max(date) IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '2026-01-02 00:00:00') - epoch(max(date)) <= 3600 THEN 'pass'
            WHEN epoch(TIMESTAMP '2026-01-02 00:00:00') - epoch(max(date)) <= 86400 THEN 'warn' ELSE 'error' END AS status
FROM reviews
"""

HOST_SUMMARY_SQL = f"""
WITH {_LISTINGS_CTE}, {_REVIEWS_CTE},
lh AS (SELECT l.*, h.host_name FROM dim_l l LEFT JOIN dim_h h USING (host_id)),
per AS (SELECT listing_id, count(*) AS n, count(*) FILTER (WHERE review_sentiment = 'positive') AS pos FROM fct GROUP BY 1)
SELECT lh.host_id, max(lh.host_name) AS host_name, count(*) AS listings,
       CAST(round(avg(lh.price), 2) AS DECIMAL(12,2)) AS avg_price, coalesce(sum(per.n), 0) AS reviews,
       CASE WHEN coalesce(sum(per.n), 0) > 0 THEN sum(per.pos) / sum(per.n) END AS positive_share
FROM lh LEFT JOIN per USING (listing_id) WHERE lh.host_id IS NOT NULL GROUP BY lh.host_id
"""

DATA_TESTS_SQL = f"""
WITH {_LISTINGS_CTE}, {_REVIEWS_CTE},
t(test_name, failures) AS (
  SELECT 'dim_listings_listing_id_unique', (SELECT count(*) FROM (SELECT listing_id FROM dim_l WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_listings_listing_id_not_null', (SELECT count(*) FROM dim_l WHERE listing_id IS NULL)
  UNION ALL SELECT 'dim_listings_host_id_not_null', (SELECT count(*) FROM dim_l WHERE host_id IS NULL)
  UNION ALL SELECT 'dim_listings_host_id_relationship', (SELECT count(*) FROM dim_l WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT host_id FROM dim_h WHERE host_id IS NOT NULL))
  UNION ALL SELECT 'dim_listings_room_type_accepted', (SELECT count(*) FROM dim_l WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room'))
  UNION ALL SELECT 'dim_listings_minimum_nights_positive', (SELECT count(*) FROM dim_l WHERE minimum_nights < 1)
  UNION ALL SELECT 'dim_listings_no_nulls', (SELECT count(*) FROM dim_l WHERE listing_id IS NULL OR listing_name IS NULL OR room_type IS NULL OR minimum_nights IS NULL OR host_id IS NULL OR price IS NULL OR created_at IS NULL OR updated_at IS NULL)
  UNION ALL SELECT 'dim_hosts_host_id_not_null', (SELECT count(*) FROM dim_h WHERE host_id IS NULL)
  UNION ALL SELECT 'dim_hosts_host_id_unique', (SELECT count(*) FROM (SELECT host_id FROM dim_h WHERE host_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_hosts_host_name_not_null', (SELECT count(*) FROM dim_h WHERE host_name IS NULL)
  UNION ALL SELECT 'dim_hosts_is_superhost_accepted', (SELECT count(*) FROM dim_h WHERE is_superhost NOT IN ('t', 'f'))
  UNION ALL SELECT 'fct_reviews_listing_id_relationship', (SELECT count(*) FROM fct WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM dim_l WHERE listing_id IS NOT NULL))
  UNION ALL SELECT 'fct_reviews_reviewer_name_not_null', (SELECT count(*) FROM fct WHERE reviewer_name IS NULL)
  UNION ALL SELECT 'fct_reviews_sentiment_accepted', (SELECT count(*) FROM fct WHERE review_sentiment NOT IN ('positive', 'neutral', 'negative'))
  UNION ALL SELECT 'fct_reviews_consistent_created_at', (SELECT count(*) FROM fct f JOIN dim_l l ON f.listing_id = l.listing_id AND f.review_date <= l.created_at))
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""
