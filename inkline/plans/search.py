"""Search jobs: text analysis, the index, and batched search, suggest and by-tag answers.

Documents are the current catalog, derived from the change feed in the same
plan; the index (postings and field statistics) is derived from them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.functions.strings import is_blank, tokens
from inkline.operators import search as S
from inkline.operators import text as X
from inkline.plans.catalog import CATALOG_TABLE_SQL, current_catalog
from inkline.session import is_missing, materialize, read_back, work_path
from inkline.sources.tables import search_requests

POSTINGS_SCHEMA = "field string, term string, content_id string, tf bigint, dl bigint"
PUBLISHED_SCHEMA = "version int, path string"


def analyze_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.analyze(current_catalog(spark, tables_dir))


def index_field_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.field_stats(current_catalog(spark, tables_dir))


def edge_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.edge_ngrams(current_catalog(spark, tables_dir))


def synonym_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every search request expanded through the synonym groups."""
    requests = search_requests(spark, tables_dir).where((F.col("endpoint") == "search") & F.col("q").isNotNull())
    qt = requests.select("query_id", F.posexplode(tokens(F.col("q"))).alias("position", "token")).select(
        "query_id", F.col("position").cast("int"), "token"
    )
    return X.expand_synonyms(qt).select("query_id", "position", "token", "term", "group_id")


def write_index(docs: DataFrame, path: str, tokenizer=tokens) -> None:
    """Write postings (sorted by field and term) and field statistics under the new folder ``path``."""
    (
        X.postings(docs, tokenizer)
        .sortWithinPartitions("field", "term")
        .write.partitionBy("field")
        .parquet(f"{path}/postings")
    )
    X.stats_from_postings(read_postings(docs.sparkSession, path)).write.parquet(f"{path}/field_stats")


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings").select(*X.POSTING_COLUMNS)


def publish(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Name a complete index as version ``version`` of ``root``. Earlier entries stay, so readers always find one."""
    spark.createDataFrame([(version, path)], PUBLISHED_SCHEMA).write.mode("append").parquet(f"{root}/current")


def published(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """The newest version of ``root`` and its path; 0 and None if none was ever completed."""
    try:
        row = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root}/current").orderBy(F.desc("version"), "path").first()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        row = None
    return (row["version"], row["path"]) if row else (0, None)


def index_build(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Build the index from the current catalog, only if ``index_path`` has no complete one.

    What an interrupted build left is not read: each build has a folder of its own, named once it is complete.
    """
    index_path = index_path or work_path(spark, "search-index")
    _, path = published(spark, index_path)
    if path is None:
        path = f"{index_path}/build-{uuid.uuid4().hex[:12]}"
        write_index(current_catalog(spark, tables_dir), path)
        publish(spark, index_path, 1, path)
    return read_postings(spark, path)


def reindex(
    spark: SparkSession,
    tables_dir: str,
    index_root: str | None = None,
    tokenizer=tokens,
    view_name: str = "search_index",
) -> DataFrame:
    """Rebuild all documents under ``tokenizer`` into a new version, then switch readers.

    Readers take the greatest version that the ``current`` table of ``index_root``
    names. The new one is added there when it is fully written, and then the
    ``view_name`` view moves to it.
    """
    index_root = index_root or work_path(spark, "search-index")
    version = published(spark, index_root)[0] + 1
    path = f"{index_root}/v{version}-{uuid.uuid4().hex[:12]}"
    write_index(current_catalog(spark, tables_dir), path, tokenizer)
    publish(spark, index_root, version, path)
    read_postings(spark, path).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def current_index(spark: SparkSession, index_root: str) -> DataFrame:
    """Postings of the newest complete version."""
    return read_postings(spark, published(spark, index_root)[1])


def search_index_sync(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the index current from the change feed (as a stream); return the current postings."""
    from inkline.session import table_path
    from inkline.streaming import catalog_feed

    root = root or work_path(spark, "index-sync")
    catalog_feed.run(spark, table_path(tables_dir, "catalog_changes"), root, with_index=True)
    return catalog_feed.read_postings(spark, root)


def _feed_fingerprint(changes: DataFrame) -> str:
    """Content fingerprint of the change feed: row count and a hash sum over every column of every row."""
    row = changes.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in changes.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}-{row['h'] or 0}".replace("-", "m")


def searchable_index(spark: SparkSession, tables_dir: str, tokenizer=tokens, analyzer_name: str = "standard"):
    """Documents, postings and field statistics of the current catalog, built once per feed content.

    Search reads a built index, as the service does. The index is written to
    the shared folder under a fingerprint of the change feed, so later search
    jobs over the same feed read it instead of rebuilding it, and a changed
    feed gets a new index.
    """
    from inkline.session import checkpoint_root
    from inkline.sources.tables import catalog_changes

    fingerprint = _feed_fingerprint(catalog_changes(spark, tables_dir))
    root = f"{checkpoint_root(spark)}/search-index-{analyzer_name}-{fingerprint}"
    _, path = published(spark, root)
    if path is None:
        # Each build writes its own folder and only then names it in the marker,
        # so a reader never sees a half-written index, even with builds racing.
        path = f"{root}/build-{uuid.uuid4().hex[:12]}"
        current_catalog(spark, tables_dir).write.parquet(f"{path}/docs")
        write_index(spark.read.parquet(f"{path}/docs"), path, tokenizer)
        publish(spark, root, 1, path)
    docs = spark.read.parquet(f"{path}/docs")
    return docs, read_postings(spark, path), spark.read.parquet(f"{path}/field_stats")


def _searchable(spark: SparkSession, tables_dir: str):
    docs, postings, stats = searchable_index(spark, tables_dir)
    return docs, search_requests(spark, tables_dir), postings, stats


def _asked_once(spark: SparkSession, requests: DataFrame, *ignored: str) -> tuple[DataFrame, DataFrame]:
    """``ask_once``, written out: joins with these tables are planned by their true size. Columns ``ignored`` tell no questions apart."""
    made = []
    for rows in S.ask_once(requests.withColumns({name: F.lit(None).cast("string") for name in ignored})):
        path = work_path(spark, "questions")
        rows.write.parquet(path)
        made.append(read_back(rows, path))
    return made[0], made[1]


def _all_hits(*args, **kwargs) -> DataFrame:
    return S.ranked_hits(*args, **kwargs).select(*S.HIT_COLUMNS)


def korean_analyzed_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits with Korean particles removed from document and query tokens.

    The same best-field BM25 search as ``search_match``, over an index built
    with the particle-stripping analyzer, so "웹툰은" and "웹툰을" match "웹툰".
    It approximates a morphological analyzer; it does not split compounds.
    """
    from inkline.functions.korean import korean_tokens

    _, postings, stats = searchable_index(spark, tables_dir, korean_tokens, "korean")
    questions, asks = _asked_once(spark, search_requests(spark, tables_dir), "tags", "sort_by")
    return S.to_requests(_all_hits(questions, postings, stats, tokenizer=korean_tokens), asks)


def search_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, requests, post, stats = _searchable(spark, tables_dir)
    questions, asks = _asked_once(spark, requests, "tags", "sort_by")
    return S.to_requests(_all_hits(questions, post, stats), asks)


def _filtered(spark: SparkSession, tables_dir: str):
    """Documents, requests, and all hits of each request with the tags it asks for, one by one."""
    docs, requests, post, stats = _searchable(spark, tables_dir)
    return docs, requests, S.filter_by_tags(S.score(requests, post, stats), requests, docs)


def search_tag_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, requests, post, stats = _searchable(spark, tables_dir)
    questions, asks = _asked_once(spark, requests, "sort_by")
    return S.to_requests(_all_hits(questions, post, stats), asks)


def search_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, requests, post, stats = _searchable(spark, tables_dir)
    questions, asks = _asked_once(spark, requests)
    return S.to_requests(_all_hits(questions, post, stats, docs), asks)


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents, requests, and each request's page. Every distinct question is answered once."""
    docs, requests, post, stats = _searchable(spark, tables_dir)
    questions, asks = _asked_once(spark, requests)
    return docs, requests, S.pages(questions, asks, docs, post, stats)


def search_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pages(spark, tables_dir)[2].select(*S.HIT_COLUMNS)


def search_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per request. They are counted for each distinct question."""
    _, requests, post, stats = _searchable(spark, tables_dir)
    questions, asks = _asked_once(spark, requests, "sort_by")
    return S.with_totals(requests, S.to_requests(S.count_hits(questions, post, stats), asks))


def search_query_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people search for and what finds nothing, per query text whatever its case, punctuation and spacing."""
    asked = search_requests(spark, tables_dir).where((F.col("endpoint") == "search") & ~is_blank("q"))
    asked = asked.select("query_id", "requested_at", F.array_join(tokens("q"), " ").alias("query_text"))
    return asked.join(search_total(spark, tables_dir), "query_id").groupBy("query_text").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("total") == 0).alias("unanswered"),
        F.max("requested_at").alias("last_asked"),
    )


def synonym_impact(spark: SparkSession, tables_dir: str, old=(), new=X.SYNONYM_GROUPS) -> DataFrame:
    """Past searches that gain, lose or reorder hits under the synonym groups ``new`` instead of ``old``."""
    _, requests, postings, stats = _searchable(spark, tables_dir)
    return S.synonym_impact(requests, postings, stats, old, new)


def search_highlight(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, requests, pages = _pages(spark, tables_dir)
    return S.highlights(pages, requests, docs)


def search_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search endpoint's answer for every request: page rows with total and highlights.

    The (small) pages are materialized before highlighting.
    """
    docs, requests, pages = _pages(spark, tables_dir)
    pages = materialize(pages)
    marks = S.highlights(pages, requests, docs)
    by_field = marks.groupBy("query_id", "content_id").agg(
        F.first(F.when(F.col("field") == "title", F.col("fragments")), ignorenulls=True).alias("title_highlight"),
        F.first(F.when(F.col("field") == "description", F.col("fragments")), ignorenulls=True).alias(
            "description_highlight"
        ),
    )
    return pages.join(by_field, ["query_id", "content_id"], "left").select(
        "query_id",
        "rank",
        "content_id",
        "score",
        F.col("total").cast("bigint").alias("total"),
        "title_highlight",
        "description_highlight",
    )


def title_suggest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.suggest(search_requests(spark, tables_dir), current_catalog(spark, tables_dir))


def search_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.by_tag(search_requests(spark, tables_dir), current_catalog(spark, tables_dir))


# Expected-result SQL (DuckDB, tables as views under their names) for the index and lookup jobs.

_DOCS_SQL = f"docs AS ({CATALOG_TABLE_SQL})"
_FIELD_TOKENS_SQL = r"""
ftoks AS (
  SELECT content_id, 'title' AS field, list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS tokens
  FROM docs
  UNION ALL
  SELECT content_id, 'description', list_transform(regexp_extract_all(description, '[\p{L}\p{Nd}]+'), lambda x: lower(x))
  FROM docs
)"""

ANALYZE_TEXT_SQL = f"""
WITH {_DOCS_SQL}, {_FIELD_TOKENS_SQL}
SELECT content_id, field, (i - 1)::INTEGER AS position, tokens[i] AS token
FROM ftoks, range(1, len(tokens) + 1) r(i)
"""

INDEX_BUILD_SQL = f"""
WITH {_DOCS_SQL}, {_FIELD_TOKENS_SQL},
t AS (SELECT field, content_id, len(tokens)::BIGINT AS dl, unnest(tokens) AS term FROM ftoks)
SELECT field, term, content_id, count(*) AS tf, dl FROM t GROUP BY ALL
UNION ALL
SELECT 'tags', tag, content_id, 1::BIGINT, 1::BIGINT
FROM (SELECT DISTINCT content_id, unnest(tags) AS tag FROM docs) WHERE tag IS NOT NULL
"""

INDEX_FIELD_STATS_SQL = f"""
WITH {_DOCS_SQL}, {_FIELD_TOKENS_SQL},
lengths AS (
  SELECT field, len(tokens) AS dl FROM ftoks
  UNION ALL
  SELECT 'tags', len(list_distinct(tags)) FROM docs
),
postings AS ({INDEX_BUILD_SQL.replace("WITH " + _DOCS_SQL + ", " + _FIELD_TOKENS_SQL + ",", "WITH ")}),
f AS (SELECT unnest(['title', 'description', 'tags']) AS field)
SELECT f.field,
       (SELECT count(*) FROM lengths l WHERE l.field = f.field AND l.dl > 0) AS n_docs,
       (SELECT avg(dl) FROM lengths l WHERE l.field = f.field AND l.dl > 0) AS avgdl,
       (SELECT count(DISTINCT term) FROM postings p WHERE p.field = f.field) AS n_terms
FROM f
"""

SEARCH_BY_TAG_SQL = f"""
WITH {_DOCS_SQL},
r AS (SELECT query_id, q, coalesce(size, 10) AS size FROM search_requests WHERE endpoint = 'by_tag' AND q IS NOT NULL),
m AS (
  SELECT r.query_id, r.size, d.content_id, d.title FROM r JOIN docs d ON list_contains(d.tags, r.q)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY content_id)::INTEGER AS rank, content_id, title
FROM m QUALIFY rank <= size
"""

TITLE_SUGGEST_SQL = rf"""
WITH {_DOCS_SQL},
t AS (
  SELECT DISTINCT title,
         trim(regexp_replace(lower(substring(title, 1, 50)), '[^\p{{L}}]+', ' ', 'g'), ' ') AS norm
  FROM docs
),
r AS (
  SELECT query_id, trim(regexp_replace(lower(q), '[^\p{{L}}]+', ' ', 'g'), ' ') AS prefix, coalesce(size, 5) AS size
  FROM search_requests WHERE endpoint = 'suggest' AND q IS NOT NULL
),
m AS (SELECT r.query_id, r.size, t.title FROM r JOIN t ON starts_with(t.norm, r.prefix) WHERE r.prefix <> '')
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY title)::INTEGER AS rank, title
FROM m QUALIFY rank <= size
"""

SYNONYM_EXPAND_SQL = r"""
WITH groups AS (
  SELECT g.id AS group_id, unnest(g.members) AS member, g.members
  FROM (VALUES (1, ['웹툰', '만화']), (2, ['작가', '作者']), (3, ['로맨스', '연애', '사랑']),
               (4, ['액션', '무협']), (5, ['학원', '스쿨', '학교'])) g(id, members)
),
toks AS (
  SELECT query_id, list_transform(regexp_extract_all(q, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS tokens
  FROM search_requests WHERE endpoint = 'search' AND q IS NOT NULL
),
t AS (SELECT query_id, (i - 1)::INTEGER AS position, tokens[i] AS token FROM toks, range(1, len(tokens) + 1) r(i))
SELECT t.query_id, t.position, t.token, coalesce(m.term, t.token) AS term, g.group_id::INTEGER AS group_id
FROM t LEFT JOIN groups g ON g.member = t.token
LEFT JOIN LATERAL (SELECT unnest(g.members) AS term) m ON true
"""

EDGE_NGRAMS_SQL = f"""
WITH a AS ({ANALYZE_TEXT_SQL}),
g AS (SELECT content_id, field, position, token, unnest(range(2, least(length(token), 20) + 1)) AS n FROM a WHERE length(token) >= 2)
SELECT content_id, field, position, n::INTEGER AS gram_len, substring(token, 1, n) AS gram FROM g
"""

SEARCH_TOTAL_SQL = rf"""
WITH {_DOCS_SQL}, {_FIELD_TOKENS_SQL},
groups AS (
  SELECT g.id AS group_id, unnest(g.members) AS member, g.members
  FROM (VALUES (1, ['웹툰', '만화']), (2, ['작가', '作者']), (3, ['로맨스', '연애', '사랑']),
               (4, ['액션', '무협']), (5, ['학원', '스쿨', '학교'])) g(id, members)
),
req AS (SELECT query_id, q, tags FROM search_requests WHERE endpoint = 'search'),
asked AS (SELECT * FROM req WHERE coalesce(regexp_matches(q, '[^\x00-\x20]'), false)),
qt AS (
  SELECT query_id, unnest(list_transform(regexp_extract_all(q, '[\p{{L}}\p{{Nd}}]+'), lambda x: lower(x))) AS token
  FROM asked
),
qterms AS (
  SELECT DISTINCT qt.query_id, coalesce(m.term, qt.token) AS term
  FROM qt LEFT JOIN groups g ON g.member = qt.token
  LEFT JOIN LATERAL (SELECT unnest(g.members) AS term) m ON true
),
doc_terms AS (SELECT DISTINCT content_id, unnest(tokens) AS term FROM ftoks),
hits AS (
  SELECT DISTINCT q.query_id, d.content_id FROM qterms q JOIN doc_terms d USING (term)
  UNION
  SELECT a.query_id, d.content_id FROM asked a JOIN docs d ON list_contains(d.tags, a.q)
),
wanted AS (
  SELECT query_id,
         CASE WHEN tags IS NULL OR tags = '' THEN NULL
              WHEN regexp_replace(tags, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE list_transform(string_split(regexp_replace(tags, ',+$', ''), ','),
                                  lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
         END AS w
  FROM req
),
kept AS (
  SELECT h.query_id, count(*) AS n
  FROM hits h JOIN wanted USING (query_id) JOIN docs d USING (content_id)
  WHERE w IS NULL OR len(list_filter(w, lambda t: NOT list_contains(d.tags, t))) = 0
  GROUP BY h.query_id
)
SELECT r.query_id, CASE WHEN r.q IS NULL THEN NULL ELSE coalesce(k.n, 0) END::BIGINT AS total
FROM req r LEFT JOIN kept k USING (query_id)
"""

SEARCH_QUERY_REPORT_SQL = rf"""
WITH totals AS ({SEARCH_TOTAL_SQL})
SELECT array_to_string(list_transform(regexp_extract_all(q, '[\p{{L}}\p{{Nd}}]+'), lambda x: lower(x)), ' ') AS query_text,
       count(*) AS searches, count(*) FILTER (WHERE total = 0) AS unanswered, max(requested_at) AS last_asked
FROM search_requests JOIN totals USING (query_id)
WHERE coalesce(regexp_matches(q, '[^\x00-\x20]'), false)
GROUP BY 1
"""
