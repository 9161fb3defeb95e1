"""The content catalog as a keyed table built from its change feed.

Each change carries a whole row. A change with a blank id or title is
rejected. Per content id the accepted change with the greatest topic offset
wins (equal offsets: the later record time) and replaces the whole row, so
its nulls overwrite older values. Readers see a null description as "" and
null tags as an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkline.operators.validate import catalog_accepted

CATALOG_COLUMNS = ["content_id", "title", "description", "tags", "updated_at"]
# Columns a change row contributes to the stored row, plus its order key.
_ROW_FIELDS = ["title", "description", "tags", "updated_at_ms"]
_ORDER_FIELDS = ["topic_offset", "record_ts"]


def accepted_changes(changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    kept = changes.where(catalog_accepted(changes))
    if as_of is not None:
        kept = kept.where(F.col("record_ts") <= as_of)
    return kept


def latest_rows(changes: DataFrame) -> DataFrame:
    """Winning change per content id: (content_id, title, description, tags, updated_at_ms, topic_offset, record_ts).

    ``max_by`` is a partial aggregate, so a hot id is reduced map-side before
    the shuffle.
    """
    winner = F.max_by(
        F.struct(*_ROW_FIELDS, *_ORDER_FIELDS), F.struct(*_ORDER_FIELDS)
    ).alias("w")
    return changes.groupBy("content_id").agg(winner).select("content_id", "w.*")


def present(rows: DataFrame, *more: str) -> DataFrame:
    """Rows as readers see them, with ``more`` columns as they are."""
    return rows.select(
        "content_id",
        "title",
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        F.timestamp_millis("updated_at_ms").alias("updated_at"),
        *more,
    )


def apply_changes(changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The catalog table from the change feed (optionally as it stood at ``as_of``)."""
    return present(latest_rows(accepted_changes(changes, as_of)))


def merge_rows(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold a batch of accepted changes into stored winning rows (same columns as ``latest_rows``).

    Only ids touched by the batch are recomputed; untouched rows pass through.
    """
    changed_ids = changes.select("content_id").distinct()
    untouched = current.join(changed_ids, "content_id", "left_anti")
    touched = current.join(changed_ids, "content_id", "left_semi")
    candidates = touched.unionByName(changes.select("content_id", *_ROW_FIELDS, *_ORDER_FIELDS))
    return untouched.unionByName(latest_rows(candidates))


def history(changes: DataFrame) -> DataFrame:
    """Every version of each title, with the time it was in force.

    A change comes into force when it arrives, unless one of a greater offset was there before. Neighbouring changes
    with the same title, description and tags are one version.
    """
    title = Window.partitionBy("content_id")
    place = F.struct(*_ORDER_FIELDS)
    # The default frame takes in all changes that arrived at the same time.
    winning = accepted_changes(changes).withColumn("winner", F.max(place).over(title.orderBy("record_ts")))
    winning = winning.where(place == F.col("winner")).dropDuplicates(["content_id", "record_ts"])
    shown = present(winning.withColumnRenamed("record_ts", "valid_from"), "valid_from")
    in_time = title.orderBy("valid_from")
    state = F.struct("title", "description", "tags")
    versions = shown.withColumn("before", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("before")))
    return versions.select(
        "content_id",
        F.row_number().over(in_time).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        "title",
        "description",
        "tags",
    )


def lookup(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog rows for a set of ids (exact match); unknown ids give nothing."""
    return catalog.join(ids.select(F.col(ids.columns[0]).alias("content_id")).distinct(), "content_id", "left_semi")


def _has_text_id(value: Column) -> Column:
    """Whether a record's value is a JSON object with a text id."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.id", "variant")) == "STRING", F.lit(False))


def decode_change_records(records: DataFrame) -> DataFrame:
    """Typed catalog changes from change-feed records, as ``change_records`` writes them.

    The id is the payload's, whatever the record's key is. A value that is no JSON object with a text id gives no row.
    """
    found = records.where(_has_text_id(F.col("value"))).select("topic_part", "topic_offset", F.try_parse_json("value").alias("payload"))
    fields = {"content_id": ("id", "string"), "title": ("title", "string"), "description": ("desc", "string"), "tags": ("tags", "array<string>"), "updated_at_ms": ("updatedAt", "bigint")}
    return found.select("topic_part", "topic_offset", *(F.try_variant_get("payload", f"$.{key}", kind).alias(name) for name, (key, kind) in fields.items()))


def decode_outcomes(records: DataFrame) -> DataFrame:
    """How many records of each topic partition ``decode_change_records`` reads, and how many it skips."""
    good = _has_text_id(F.col("value"))
    return records.groupBy("topic_part").agg(F.count_if(good).alias("decoded"), F.count_if(~good).alias("skipped"))


def change_records(changes: DataFrame) -> DataFrame:
    """One change-feed record per accepted change, with the defaults the service fills in."""
    value = F.to_json(
        F.struct(
            F.col("content_id").alias("id"),
            F.col("title").alias("title"),
            F.coalesce("description", F.lit("")).alias("desc"),
            F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
            F.col("updated_at_ms").alias("updatedAt"),
        ),
        {"ignoreNullFields": "false"},
    )
    return accepted_changes(changes).select(
        "topic_part", "topic_offset", F.col("content_id").alias("record_key"), value.alias("value")
    )
