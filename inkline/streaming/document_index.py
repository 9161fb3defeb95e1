"""The search index as it is kept current: each update replaces the postings of the documents that it names.

The index holds one digest per document, so a comparison with the catalog finds documents that it lacks or holds in an old state
without reading their text. Field statistics are revised by what an update adds and what it takes away: each term has
its number of documents, and counts as long as there is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.operators import text as X
from inkline.session import materialize
from inkline.streaming.state import BATCH_COLUMN, last_batch, read_live, read_state, schema_of, taken_in, write_batch, write_state

DOCUMENTS_SCHEMA = schema_of("content_id STRING, digest STRING, updated_in BIGINT")
POSTINGS_SCHEMA = schema_of("field STRING, term STRING, content_id STRING, tf BIGINT, dl BIGINT, updated_in BIGINT")
TERMS_SCHEMA = schema_of("field STRING, term STRING, docs BIGINT")
TOTALS_SCHEMA = schema_of("field STRING, n_docs BIGINT, length BIGINT, n_terms BIGINT")
VERSION = ["content_id", "updated_in"]


def with_digest(docs: DataFrame) -> DataFrame:
    """``content_id`` and a digest of all that the index knows of a document. The order of tags counts, and so do repeated ones."""
    state = F.struct("title", "description", "tags", F.unix_micros("updated_at").alias("updated_at"))
    return docs.select("content_id", F.sha2(F.to_json(state, {"ignoreNullFields": "false"}).cast("binary"), 256).alias("digest"))


def read_documents(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    return read_state(spark, f"{root}/documents", DOCUMENTS_SCHEMA, ["content_id"], before).select(*DOCUMENTS_SCHEMA.fieldNames())


def _versioned_postings(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    rows = read_live(spark, f"{root}/postings", POSTINGS_SCHEMA, before)
    return rows.join(read_documents(spark, root, before), VERSION, "left_semi")


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of every document's latest version."""
    return _versioned_postings(spark, root).select(*X.POSTING_COLUMNS)


def read_field_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per field: documents that have it, their mean length, and the number of distinct terms."""
    rows = read_state(spark, f"{root}/totals", TOTALS_SCHEMA, ["field"])
    mean = F.when(F.col("n_docs") > 0, F.col("length") / F.col("n_docs"))
    return rows.select("field", "n_docs", mean.alias("avgdl"), "n_terms")


def update(docs: DataFrame, root: str, number: int) -> None:
    """Put ``docs`` into the index as its update ``number``; updates count up from 0. Repeating the last one changes nothing."""
    spark = docs.sparkSession
    new = materialize(X.postings(docs).withColumn("updated_in", F.lit(number).cast("long")))
    old = _versioned_postings(spark, root, before=number).join(docs.select("content_id"), "content_id", "left_semi").select(*new.columns)
    _revise_statistics(new, old, root, number)
    write_state(with_digest(docs).withColumn("updated_in", F.lit(number).cast("long")), f"{root}/documents", number, ["content_id"])
    earlier = taken_in(spark, f"{root}/postings", POSTINGS_SCHEMA, number)
    if earlier is not None:
        new = new.unionByName(earlier.join(read_documents(spark, root, number + 1), VERSION, "left_semi").drop(BATCH_COLUMN))
    write_batch(new.sortWithinPartitions("field", "term", "content_id"), f"{root}/postings", number)


def _revise_statistics(new: DataFrame, old: DataFrame, root: str, number: int) -> None:
    """Add the new postings of the updated documents to the statistics, and take their old ones away."""
    spark = new.sparkSession
    both = materialize(new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1))))
    changed = both.groupBy("field", "term").agg(F.sum("sign").alias("change"))
    known = read_state(spark, f"{root}/terms", TERMS_SCHEMA, ["field", "term"], before=number)
    was = F.coalesce("docs", F.lit(0))
    terms = materialize(changed.join(known, ["field", "term"], "left").select("field", "term", was.alias("was"), (was + F.col("change")).alias("docs")))
    write_state(terms.select("field", "term", "docs"), f"{root}/terms", number, ["field", "term"])

    zero = F.lit(0).cast("long")
    length = F.when(F.col("field") == X.TAGS, F.count("*")).otherwise(F.max("dl"))
    lengths = both.groupBy("field", "content_id", "sign").agg(length.alias("dl"))
    gained = (F.col("docs") > 0).cast("long") - (F.col("was") > 0).cast("long")
    parts = [
        spark.createDataFrame([(f, 0, 0, 0) for f in X.FIELDS], TOTALS_SCHEMA),
        read_state(spark, f"{root}/totals", TOTALS_SCHEMA, ["field"], before=number).drop(BATCH_COLUMN),
        lengths.select("field", F.col("sign").cast("long").alias("n_docs"), (F.col("sign") * F.col("dl")).alias("length"), zero.alias("n_terms")),
        terms.select("field", zero.alias("n_docs"), zero.alias("length"), gained.alias("n_terms")),
    ]
    totals = parts[0]
    for part in parts[1:]:
        totals = totals.unionByName(part)
    write_state(totals.groupBy("field").agg(*(F.sum(c).alias(c) for c in TOTALS_SCHEMA.fieldNames()[1:])), f"{root}/totals", number, ["field"])


def outdated(catalog: DataFrame, root: str) -> DataFrame:
    """Catalog documents that the index lacks (``missing``) or holds in another state (``stale``): ``content_id`` and ``problem``."""
    held = read_documents(catalog.sparkSession, root).select("content_id", F.col("digest").alias("held"))
    compared = with_digest(catalog).join(held, "content_id", "left").where(~F.col("digest").eqNullSafe(F.col("held")))
    return compared.select("content_id", F.when(F.col("held").isNull(), "missing").otherwise("stale").alias("problem"))


def repair(catalog: DataFrame, root: str) -> DataFrame:
    """Index again what is ``outdated``, and return it. All other documents stay as they are."""
    found = materialize(outdated(catalog, root))
    number = last_batch(catalog.sparkSession, f"{root}/totals", TOTALS_SCHEMA) + 1
    update(catalog.join(found, "content_id", "left_semi"), root, number)
    return found
