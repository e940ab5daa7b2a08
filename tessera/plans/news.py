"""News search: the stored inverted index of headlines and descriptions, and ranked searches over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregations import terms_buckets
from tessera.operators.search import (
    SearchIndex,
    best_field,
    build_index,
    extend_index,
    match_phrase,
    match_terms,
    query_terms,
    rank_hits,
    significant_terms,
    store_index,
    try_open_index,
)
from tessera.operators.relational import drop_copies
from tessera.session import fresh_path, input_fingerprint, storage_root

TEXT_FIELDS = ["headline", "short_description"]
# Layout version of the stored index; a change of layout gets a new location instead of reusing old files.
INDEX_FORMAT = 2
ID = "article_id"


def read_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles; rows repeating an ``article_id`` are copies and count once."""
    return drop_copies(spark.read.parquet(f"{base_dir}/news_articles.parquet"))


def news_index(spark: SparkSession, base_dir: str) -> SearchIndex:
    """The stored index of the articles, built once per version of the input and then reused.

    The index location is keyed by the input file's path, size and modification time, so every
    search over unchanged articles opens the stored postings instead of rebuilding them.
    """
    key = input_fingerprint(spark, f"{base_dir}/news_articles.parquet")
    path = f"{storage_root(spark)}/tessera/news_index-v{INDEX_FORMAT}-{key}"
    stored = try_open_index(spark, path, ID)
    if stored is not None:
        return stored
    articles = drop_copies(spark.read.parquet(f"{base_dir}/news_articles.parquet").select(ID, *TEXT_FIELDS))
    return store_index(build_index(articles, ID, TEXT_FIELDS), path)


def news_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term postings with positions and field lengths for headline and description."""
    index = news_index(spark, base_dir)
    return index.postings.select("field", "term", ID, "tf", "positions", "field_length")


def news_index_refresh(spark: SparkSession, base_dir: str, first_until: str = "2025-07-01", then_from: str = "2025-06-01") -> DataFrame:
    """The postings after the index of the articles before ``first_until`` received those dated ``then_from`` or later.

    ``run`` tells which of the two runs added an article. Articles that both runs receive are indexed once.
    """
    articles, path = read_articles(spark, base_dir), fresh_path(spark, "news_index")
    store_index(build_index(articles.filter(F.col("date") < first_until), ID, TEXT_FIELDS), path)
    index = extend_index(articles.filter(F.col("date") >= then_from), path, ID, TEXT_FIELDS)
    return index.postings.select("field", "term", ID, "tf", "positions", "field_length", F.col("segment").cast("int").alias("run"))


def _any(spark, index, field, text, min_match=1):
    return match_terms(index, field, query_terms(spark, text), min_match)


def news_match_any(spark: SparkSession, base_dir: str, text: str = "Museum festival") -> DataFrame:
    """Articles whose description holds any query term, ranked by BM25."""
    index = news_index(spark, base_dir)
    return rank_hits(_any(spark, index, "short_description", text), ID).select(ID, "score", "rank")


def news_match_all(spark: SparkSession, base_dir: str, text: str = "museum festival") -> DataFrame:
    """Articles whose description holds every query term, ranked by BM25."""
    index = news_index(spark, base_dir)
    n = len(set(query_terms(spark, text)))
    return rank_hits(_any(spark, index, "short_description", text, n), ID).select(ID, "score", "rank")


def news_match_min_terms(spark: SparkSession, base_dir: str, text: str = "museum festival storm budget",
                         minimum: int = 2) -> DataFrame:
    """Articles whose description holds at least ``minimum`` query terms, ranked by BM25."""
    index = news_index(spark, base_dir)
    return rank_hits(_any(spark, index, "short_description", text, minimum), ID).select(ID, "score", "rank", "matched")


def news_match_phrase(spark: SparkSession, base_dir: str, text: str = "the museum") -> DataFrame:
    """Articles whose description holds the query words adjacent and in order, ranked by BM25."""
    index = news_index(spark, base_dir)
    hits = match_phrase(index, "short_description", query_terms(spark, text))
    return rank_hits(hits, ID).select(ID, "phrase_count", "score", "rank")


def news_multi_field(spark: SparkSession, base_dir: str, text: str = "museum festival") -> DataFrame:
    """Headline (boost 2) and description (boost 1); the best field gives the score."""
    index = news_index(spark, base_dir)
    terms = query_terms(spark, text)
    best = best_field([("headline", 2.0, match_terms(index, "headline", terms)),
                       ("short_description", 1.0, match_terms(index, "short_description", terms))], ID)
    return rank_hits(best, ID).select(ID, "score", "best_field", "rank")


def news_multi_field_phrase(spark: SparkSession, base_dir: str, text: str = "the museum") -> DataFrame:
    """Phrase search within headline (boost 2) or description (boost 1); the phrase may not span fields."""
    index = news_index(spark, base_dir)
    terms = query_terms(spark, text)
    best = best_field([("headline", 2.0, match_phrase(index, "headline", terms)),
                       ("short_description", 1.0, match_phrase(index, "short_description", terms))], ID)
    return rank_hits(best, ID).select(ID, "score", "rank")


def news_bool_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """must: 'museum' in the description (scored); must_not: category 'SPORTS'; should: 'festival' in the
    headline (adds score); filter: dated in the first half of 2025 (unscored)."""
    index = news_index(spark, base_dir)
    articles = read_articles(spark, base_dir)
    must = match_terms(index, "short_description", query_terms(spark, "museum")).select(ID, F.col("score").alias("_must"))
    should = match_terms(index, "headline", query_terms(spark, "festival")).select(ID, F.col("score").alias("_should"))
    excluded = articles.filter(F.col("category") == "SPORTS").select(ID)
    allowed = articles.filter(F.col("date").between(F.lit("2025-01-01").cast("date"),
                                                    F.lit("2025-06-30").cast("date"))).select(ID)
    hits = (must.join(allowed, ID, "left_semi").join(excluded, ID, "left_anti").join(should, ID, "left")
                .select(ID, (F.col("_must") + F.coalesce(F.col("_should"), F.lit(0.0))).alias("score")))
    return rank_hits(hits, ID).select(ID, "score", "rank")


def news_search_facets(spark: SparkSession, base_dir: str, text: str = "Museum festival") -> DataFrame:
    """Hits of the search per category (all hits, not one page); the ten largest."""
    index = news_index(spark, base_dir)
    hits = _any(spark, index, "short_description", text).select(ID)
    hit_articles = read_articles(spark, base_dir).join(hits, ID, "left_semi")
    return terms_buckets(hit_articles, "category", 10, name="hits")


def news_significant_terms(spark: SparkSession, base_dir: str, category: str = "SPORTS", size: int = 20) -> DataFrame:
    """Description terms unusually common in one category compared with all articles."""
    index = news_index(spark, base_dir)
    articles = read_articles(spark, base_dir)
    return significant_terms(index, "short_description", articles, F.col("category") == category, size)


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

def _docs_cte(field: str) -> str:
    return rf"""a AS (SELECT DISTINCT ON (article_id) * FROM news_articles),
d AS (SELECT article_id, regexp_extract_all(lower({field}), '[\p{{L}}\p{{N}}]+') AS toks FROM a WHERE {field} IS NOT NULL),
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d)"""


def _terms_score_sql(field: str, terms: list[str], min_match: int, boost: float = 1.0) -> str:
    q = ", ".join(f"'{t}'" for t in terms)
    return f"""WITH {_docs_cte(field)},
q AS (SELECT unnest([{q}]) AS term),
tf AS (SELECT d.article_id, q.term, len(list_filter(d.toks, lambda x: x = q.term)) AS tf, len(d.toks) AS dl FROM d, q),
df AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM tf GROUP BY term)
SELECT tf.article_id, {boost} * sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
         / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))) AS score, CAST(count(*) AS INTEGER) AS matched
FROM tf JOIN df USING (term), st WHERE tf.tf > 0 GROUP BY 1 HAVING count(*) >= {min_match}"""


def _phrase_score_sql(field: str, terms: list[str], boost: float = 1.0) -> str:
    cond = " AND ".join(f"d.toks[i + {k + 1}] = '{t}'" for k, t in enumerate(terms))
    q = ", ".join(f"'{t}'" for t in sorted(set(terms)))
    idf_terms = " + ".join(f"(SELECT idf FROM idf WHERE term = '{t}')" for t in terms)
    return f"""WITH {_docs_cte(field)},
q AS (SELECT unnest([{q}]) AS term),
idf AS (SELECT q.term, ln(1 + (st.n - count(d.article_id) + 0.5) / (count(d.article_id) + 0.5)) AS idf
        FROM q CROSS JOIN st LEFT JOIN d ON list_contains(d.toks, q.term) GROUP BY q.term, st.n),
occ AS (SELECT article_id, len(toks) AS dl,
               len(list_filter(range(0, greatest(len(toks) - {len(terms) - 1}, 0)), lambda i: {cond})) AS tf FROM d)
SELECT article_id, CAST(tf AS INTEGER) AS phrase_count,
       {boost} * ({idf_terms}) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / st.avgdl)) AS score
FROM occ, st WHERE tf > 0"""


def _ranked(inner: str, extra: str = "") -> str:
    return f"""SELECT article_id, round(score, 6) AS score,
       CAST(row_number() OVER (ORDER BY round(score, 6) DESC, article_id) AS INTEGER) AS rank{extra} FROM ({inner})"""


MATCH_ANY_SQL = _ranked(_terms_score_sql("short_description", ["museum", "festival"], 1))
MATCH_ALL_SQL = _ranked(_terms_score_sql("short_description", ["museum", "festival"], 2))
MATCH_MIN_TERMS_SQL = _ranked(_terms_score_sql("short_description", ["museum", "festival", "storm", "budget"], 2),
                              ", matched")
MATCH_PHRASE_SQL = f"""SELECT article_id, phrase_count, round(score, 6) AS score,
  CAST(row_number() OVER (ORDER BY round(score, 6) DESC, article_id) AS INTEGER) AS rank
FROM ({_phrase_score_sql("short_description", ["the", "museum"])})"""

MULTI_FIELD_SQL = f"""
WITH h AS ({_terms_score_sql("headline", ["museum", "festival"], 1, 2.0)}),
s AS ({_terms_score_sql("short_description", ["museum", "festival"], 1)}),
u AS (SELECT article_id, round(score, 6) AS score, 0 AS prio, 'headline' AS best_field FROM h
      UNION ALL SELECT article_id, round(score, 6), 1, 'short_description' FROM s),
b AS (SELECT DISTINCT ON (article_id) article_id, score, best_field FROM u ORDER BY article_id, score DESC, prio)
SELECT article_id, score, best_field, CAST(row_number() OVER (ORDER BY score DESC, article_id) AS INTEGER) AS rank FROM b
"""

MULTI_FIELD_PHRASE_SQL = f"""
WITH h AS ({_phrase_score_sql("headline", ["the", "museum"], 2.0)}),
s AS ({_phrase_score_sql("short_description", ["the", "museum"])}),
u AS (SELECT article_id, round(score, 6) AS score FROM h UNION ALL SELECT article_id, round(score, 6) FROM s),
b AS (SELECT article_id, max(score) AS score FROM u GROUP BY 1)
SELECT article_id, score, CAST(row_number() OVER (ORDER BY score DESC, article_id) AS INTEGER) AS rank FROM b
"""

BOOL_SEARCH_SQL = f"""
WITH m AS ({_terms_score_sql("short_description", ["museum"], 1)}),
s AS ({_terms_score_sql("headline", ["festival"], 1)}),
a AS (SELECT DISTINCT ON (article_id) * FROM news_articles),
hits AS (SELECT m.article_id, m.score + coalesce(s.score, 0) AS score FROM m JOIN a USING (article_id)
         LEFT JOIN s USING (article_id)
         WHERE a.date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND a.category IS DISTINCT FROM 'SPORTS')
{_ranked("SELECT * FROM hits")}
"""

SEARCH_FACETS_SQL = f"""
WITH m AS ({_terms_score_sql("short_description", ["museum", "festival"], 1)}),
a AS (SELECT DISTINCT ON (article_id) * FROM news_articles)
SELECT category, count(*) AS hits FROM a WHERE article_id IN (SELECT article_id FROM m) AND category IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

SIGNIFICANT_TERMS_SQL = rf"""
WITH a AS (SELECT DISTINCT ON (article_id) * FROM news_articles),
n AS (SELECT count(*) AS bg_n, count(*) FILTER (WHERE category = 'SPORTS') AS fg_n FROM a),
t AS (SELECT DISTINCT article_id, category = 'SPORTS' AS fg,
             unnest(regexp_extract_all(lower(short_description), '[\p{{L}}\p{{N}}]+')) AS term
      FROM a WHERE short_description IS NOT NULL),
c AS (SELECT term, count(*) FILTER (WHERE fg) AS fg_docs, count(*) AS bg_docs FROM t GROUP BY term),
s AS (SELECT term, fg_docs, bg_docs, (fg_docs / fg_n - bg_docs / bg_n) * (fg_docs / fg_n) / (bg_docs / bg_n) AS score
      FROM c, n WHERE fg_docs / fg_n > bg_docs / bg_n AND fg_docs >= 3)
SELECT * FROM s ORDER BY score DESC, term LIMIT 20
"""

POSTINGS_SQL = r"""
WITH a AS (SELECT DISTINCT ON (article_id) * FROM news_articles),
f AS (SELECT 'headline' AS field, article_id, regexp_extract_all(lower(headline), '[\p{L}\p{N}]+') AS toks
      FROM a WHERE headline IS NOT NULL
      UNION ALL SELECT 'short_description', article_id, regexp_extract_all(lower(short_description), '[\p{L}\p{N}]+')
      FROM a WHERE short_description IS NOT NULL),
t AS (SELECT field, article_id, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS pos, len(toks) AS dl FROM f)
SELECT field, term, article_id, CAST(count(*) AS INTEGER) AS tf, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions,
       CAST(any_value(dl) AS INTEGER) AS field_length
FROM t GROUP BY field, term, article_id
"""

INDEX_REFRESH_SQL = f"""
SELECT p.*, CASE WHEN a.date < DATE '2025-07-01' THEN 1 ELSE 2 END AS run
FROM ({POSTINGS_SQL}) p JOIN (SELECT article_id, any_value(date) AS date FROM news_articles GROUP BY article_id) a USING (article_id)
"""
