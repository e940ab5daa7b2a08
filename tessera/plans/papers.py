"""JSON-lines paper corpus: declared-schema load with a reject table, key discovery, license counts,
page-count statistics, title extremes, category filters and version flattening.

Each raw line is parsed in the JVM; a line is valid when it parses as a JSON object
(``try_parse_json``), so truncated lines are set aside rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import extract_int, is_json_object
from tessera.operators.aggregations import describe_column, string_extremes
from tessera.session import fresh_path

# Declared fields of a paper record; other keys are ignored, absent ones are null.
PAPER_SCHEMA = ("authors string, categories string, license string, comments string, abstract string, "
                "versions array<string>")
PAGES_PATTERN = r"([0-9]+) pages"
ABBREVIATION_PATTERN = r"\([A-Za-z]{5,}\)"


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw JSON lines with their line numbers."""
    return spark.read.parquet(f"{base_dir}/paper_lines.parquet").select("line_no", "raw")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines whose text is a JSON object."""
    return lines.filter(is_json_object("raw"))


def parse_papers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(papers, rejects)``: declared fields of valid lines, and the invalid lines with their number."""
    ok = is_json_object("raw")
    papers = lines.filter(ok).select("line_no", F.from_json("raw", PAPER_SCHEMA).alias("p")).select("line_no", "p.*")
    rejects = lines.filter(~ok)
    return papers, rejects


def clean_papers(lines: DataFrame) -> DataFrame:
    """Papers with comments; a missing license becomes 'unknown'."""
    papers, _ = parse_papers(lines)
    return (papers.filter(F.col("comments").isNotNull())
                  .withColumn("license", F.coalesce(F.col("license"), F.lit("unknown")))
                  .select("line_no", "authors", "categories", "license", "comments", "abstract", "versions"))


def paper_corpus_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the corpus with the declared schema; unparsable lines are stored with their line number."""
    lines = read_lines(spark, base_dir)
    _, rejects = parse_papers(lines)
    rejects.write.parquet(fresh_path(spark, "paper_rejects"))
    return clean_papers(lines)


def paper_json_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct top-level keys with the number of lines using each."""
    keys = valid_lines(read_lines(spark, base_dir)).select(
        "line_no", F.explode(F.array_distinct(F.json_object_keys("raw"))).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("lines"))


def paper_license_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers per license value; null stands for a null or absent license."""
    papers, _ = parse_papers(read_lines(spark, base_dir))
    return papers.groupBy("license").agg(F.count(F.lit(1)).alias("papers"))


def paper_abbreviation_abstracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers whose abstract holds '(' + five or more ASCII letters + ')'."""
    clean = clean_papers(read_lines(spark, base_dir))
    return clean.filter(F.col("abstract").rlike(ABBREVIATION_PATTERN)).select("line_no")


def paper_page_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of page counts of papers with an unknown license."""
    clean = clean_papers(read_lines(spark, base_dir)).filter(F.col("license") == "unknown")
    pages = clean.withColumn("pages", extract_int("comments", PAGES_PATTERN, default=0))
    return describe_column(pages, "pages")


def paper_mean_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers stating a page count, and the mean count."""
    papers, _ = parse_papers(read_lines(spark, base_dir))
    pages = extract_int("comments", PAGES_PATTERN)
    return papers.agg(F.count(pages).alias("papers_with_pages"), F.avg(pages).alias("mean_pages"))


def paper_title_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last titles in code-point order, and the shortest and longest titles."""
    titles = valid_lines(read_lines(spark, base_dir)).select(F.get_json_object("raw", "$.title").alias("title"))
    out = string_extremes(titles, "title")
    return out.select(F.col("first").alias("first_title"), F.col("last").alias("last_title"),
                      F.col("shortest").alias("shortest_title"), F.col("longest").alias("longest_title"))


def paper_math_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors of papers whose category list starts with 'math'."""
    clean = clean_papers(read_lines(spark, base_dir))
    return clean.filter(F.col("categories").startswith("math")).select("line_no", "authors")


def paper_updates_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Papers per month of their last update, years pooled."""
    updated = valid_lines(read_lines(spark, base_dir)).select(
        F.get_json_object("raw", "$.update_date").alias("update_date"))
    months = updated.filter(F.col("update_date").isNotNull()).select(
        F.substring("update_date", 6, 2).alias("month"))
    return months.groupBy("month").agg(F.count(F.lit(1)).alias("papers"))


def paper_versions_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listed version with its 1-based position."""
    clean = clean_papers(read_lines(spark, base_dir))
    flat = clean.select("line_no", F.posexplode("versions").alias("pos", "version"))
    return flat.select("line_no", (F.col("pos") + 1).cast("int").alias("position"), "version")


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_VALID_CTE = """
v AS (SELECT line_no, raw FROM paper_lines WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'),
p AS (SELECT line_no, raw, raw ->> 'authors' AS authors, raw ->> 'categories' AS categories,
             raw ->> 'license' AS license, raw ->> 'comments' AS comments, raw ->> 'abstract' AS abstract,
             CAST(raw -> 'versions' AS VARCHAR[]) AS versions FROM v),
clean AS (SELECT line_no, authors, categories, coalesce(license, 'unknown') AS license, comments, abstract, versions
          FROM p WHERE comments IS NOT NULL)"""

CORPUS_CLEAN_SQL = f"WITH {_VALID_CTE} SELECT * FROM clean"

JSON_KEYS_SQL = f"""WITH {_VALID_CTE}
SELECT key, count(*) AS lines FROM (SELECT DISTINCT line_no, unnest(json_keys(raw)) AS key FROM v) GROUP BY key"""

LICENSE_COUNTS_SQL = f"WITH {_VALID_CTE} SELECT license, count(*) AS papers FROM p GROUP BY license"

ABBREVIATION_SQL = rf"""WITH {_VALID_CTE}
SELECT line_no FROM clean WHERE regexp_matches(abstract, '\([A-Za-z]{{5,}}\)')"""

PAGE_STATS_SQL = f"""WITH {_VALID_CTE},
pg AS (SELECT coalesce(TRY_CAST(nullif(regexp_extract(comments, '([0-9]+) pages', 1), '') AS INTEGER), 0) AS pages
       FROM clean WHERE license = 'unknown')
SELECT count(pages) AS count, avg(pages) AS mean, stddev_samp(pages) AS stddev, min(pages) AS min, max(pages) AS max FROM pg"""

MEAN_PAGES_SQL = f"""WITH {_VALID_CTE},
pg AS (SELECT TRY_CAST(nullif(regexp_extract(comments, '([0-9]+) pages', 1), '') AS INTEGER) AS pages FROM p)
SELECT count(pages) AS papers_with_pages, avg(pages) AS mean_pages FROM pg"""

TITLE_EXTREMES_SQL = f"""WITH {_VALID_CTE},
t AS (SELECT raw ->> 'title' AS title FROM v WHERE raw ->> 'title' IS NOT NULL)
SELECT min(title), max(title), (SELECT title FROM t ORDER BY length(title), title LIMIT 1),
       (SELECT title FROM t ORDER BY length(title) DESC, title LIMIT 1) FROM t"""

MATH_AUTHORS_SQL = f"WITH {_VALID_CTE} SELECT line_no, authors FROM clean WHERE starts_with(categories, 'math')"

UPDATES_PER_MONTH_SQL = f"""WITH {_VALID_CTE}
SELECT substr(raw ->> 'update_date', 6, 2) AS month, count(*) AS papers FROM v
WHERE raw ->> 'update_date' IS NOT NULL GROUP BY 1"""

VERSIONS_FLAT_SQL = f"""WITH {_VALID_CTE}
SELECT line_no, CAST(generate_subscripts(versions, 1) AS INTEGER) AS position, unnest(versions) AS version FROM clean"""
