"""Text analysis and the inverted index of the catalog.

``title`` and ``description`` are analysed text: tokens are maximal runs of
Unicode letters and decimal digits, lower-cased. ``tags`` are exact keywords.
The index is an ordinary table of postings ``(field, term, content_id, tf,
dl)`` plus per-field statistics, built with explode and aggregation, so it
partitions like any other table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkline.functions.strings import tokens

TEXT_FIELDS = ("title", "description")
TAGS = "tags"
FIELDS = (*TEXT_FIELDS, TAGS)
POSTING_COLUMNS = ["field", "term", "content_id", "tf", "dl"]

# Search-time synonym groups, in configuration order (group ids start at 1).
SYNONYM_GROUPS: list[list[str]] = [
    ["웹툰", "만화"],
    ["작가", "作者"],
    ["로맨스", "연애", "사랑"],
    ["액션", "무협"],
    ["학원", "스쿨", "학교"],
]

Tokenizer = Callable[[Column], Column]


def field_tokens(docs: DataFrame, fields: Sequence[str] = TEXT_FIELDS, tokenizer: Tokenizer = tokens) -> DataFrame:
    """One row per document and text field with its token array."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), tokenizer(F.col(f)).alias("tokens")) for f in fields])
    )
    return docs.select("content_id", stacked.alias("ft")).select("content_id", "ft.field", "ft.tokens")


def analyze(docs: DataFrame, tokenizer: Tokenizer = tokens) -> DataFrame:
    """Token rows with 0-based positions for titles and descriptions."""
    return field_tokens(docs, TEXT_FIELDS, tokenizer).select(
        "content_id",
        "field",
        F.posexplode("tokens").alias("position", "token"),
    ).select("content_id", "field", F.col("position").cast("int"), "token")


def text_postings(docs: DataFrame, tokenizer: Tokenizer = tokens) -> DataFrame:
    """Postings of the analysed fields: term frequency and field length per document.

    Documents are shuffled before they are taken apart, as they are much smaller
    than their postings.
    """
    ft = field_tokens(docs.repartition("content_id"), TEXT_FIELDS, tokenizer).withColumn("dl", F.size("tokens").cast("bigint"))
    return (
        ft.select("field", "content_id", "dl", F.explode("tokens").alias("term"))
        .groupBy("field", "term", "content_id", "dl")
        .agg(F.count(F.lit(1)).alias("tf"))
        .select(*POSTING_COLUMNS)
    )


def tag_postings(docs: DataFrame) -> DataFrame:
    """Keyword postings: each distinct tag string as stored, tf = dl = 1."""
    return docs.select(
        "content_id", F.explode(F.array_distinct(F.coalesce(F.col(TAGS), F.array().cast("array<string>")))).alias("term")
    ).where(F.col("term").isNotNull()).select(
        F.lit(TAGS).alias("field"), "term", "content_id", F.lit(1).cast("bigint").alias("tf"), F.lit(1).cast("bigint").alias("dl")
    )


def postings(docs: DataFrame, tokenizer: Tokenizer = tokens) -> DataFrame:
    return text_postings(docs, tokenizer).unionByName(tag_postings(docs))


def field_stats(docs: DataFrame, tokenizer: Tokenizer = tokens) -> DataFrame:
    """Per field: documents with the field, their mean length and the number of distinct terms."""
    text_lengths = field_tokens(docs, TEXT_FIELDS, tokenizer).select(
        "field", F.size("tokens").cast("bigint").alias("dl")
    )
    tag_lengths = docs.select(
        F.lit(TAGS).alias("field"),
        F.size(F.array_distinct(F.filter(F.coalesce(F.col(TAGS), F.array().cast("array<string>")), lambda t: t.isNotNull()))).cast("bigint").alias("dl"),
    )
    lengths = (
        text_lengths.unionByName(tag_lengths)
        .where(F.col("dl") > 0)
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    )
    terms = postings(docs, tokenizer).groupBy("field").agg(F.countDistinct("term").alias("n_terms"))
    all_fields = docs.sparkSession.createDataFrame([(f,) for f in FIELDS], "field string")
    return (
        all_fields.join(lengths, "field", "left")
        .join(terms, "field", "left")
        .select(
            "field",
            F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
            F.col("avgdl").cast("double").alias("avgdl"),
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        )
    )


def stats_from_postings(post: DataFrame) -> DataFrame:
    """Field statistics from a built index, without analysing the text again.

    A document has a field when it has a posting in it; its length is ``dl``
    for analysed fields and its number of distinct tags for ``tags``.
    """
    per_doc = post.groupBy("field", "content_id").agg(
        F.when(F.first("field") == TAGS, F.count(F.lit(1))).otherwise(F.max("dl")).alias("dl")
    )
    lengths = per_doc.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    terms = post.groupBy("field").agg(F.countDistinct("term").alias("n_terms"))
    all_fields = post.sparkSession.createDataFrame([(f,) for f in FIELDS], "field string")
    return (
        all_fields.join(lengths, "field", "left")
        .join(terms, "field", "left")
        .select(
            "field",
            F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
            F.col("avgdl").cast("double").alias("avgdl"),
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        )
    )


def edge_ngrams(docs: DataFrame, min_len: int = 2, max_len: int = 20, tokenizer: Tokenizer = tokens) -> DataFrame:
    """Prefixes of ``min_len``..``max_len`` code points of every word of titles and descriptions."""
    words = analyze(docs, tokenizer).withColumn("n", F.char_length("token"))
    return (
        words.where(F.col("n") >= min_len)
        .select(
            "content_id",
            "field",
            "position",
            F.explode(F.sequence(F.lit(min_len), F.least(F.col("n"), F.lit(max_len)))).alias("gram_len"),
            "token",
        )
        .select(
            "content_id",
            "field",
            "position",
            F.col("gram_len").cast("int"),
            F.expr("substring(token, 1, gram_len)").alias("gram"),
        )
    )


def synonym_table(spark, groups: Sequence[Sequence[str]] = SYNONYM_GROUPS) -> DataFrame:
    """(member, term, group_id): every member maps to every member of its groups, itself included, each once."""
    pairs: dict[tuple[str, str], int] = {}
    for gid, group in enumerate(groups, start=1):
        for pair in ((m, t) for m in group for t in group):
            pairs.setdefault(pair, gid)
    return spark.createDataFrame([(*pair, gid) for pair, gid in pairs.items()], "member string, term string, group_id int")


def expand_synonyms(query_tokens: DataFrame, groups: Sequence[Sequence[str]] = SYNONYM_GROUPS) -> DataFrame:
    """Per query token: the token itself and, for a group member, every other member.

    The synonym table is a fixed configuration of a few entries, broadcast.
    """
    syn = F.broadcast(synonym_table(query_tokens.sparkSession, groups))
    joined = query_tokens.join(syn, query_tokens["token"] == syn["member"], "left")
    return joined.select(
        *[query_tokens[c] for c in query_tokens.columns],
        F.coalesce(syn["term"], query_tokens["token"]).alias("term"),
        syn["group_id"],
    )
