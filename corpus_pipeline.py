"""A training corpus from raw documents: good texts, once each, without benchmark passages and personal data, as piece ids.

Each stage takes the session, the documents that the one before it left, and the folder of the raw tables. ``run`` writes
every stage's result to the checkpoint folder and goes on from there, so a lost executor costs one stage at most.
Empty tables, null texts and further columns pass through all stages; each operator says what it does with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm import decontaminate, near_duplicates, personal, pieces, quality
from inkline.session import work_path
from inkline.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    labels, raw = read_table(spark, tables_dir, "labels"), read_table(spark, tables_dir, "documents")
    return quality.keep_good(docs, quality.train(quality.labelled_sample(raw, labels)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id of each group that shares four fifths of its runs of five words."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark text, or the whole of a shorter one."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind, and ``n_chars`` as it then is."""
    redacted = personal.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The id of each document and the ids of its pieces."""
    return pieces.encode_texts(docs, pieces.model_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the table of documents."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, tables_dir)
        made.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{number}")
    return docs
