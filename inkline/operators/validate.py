"""Validation of events and catalog changes.

Two rule sets exist. The enforced rules are what the ingest and catalog
endpoints check before accepting a request; the declared contracts (field
patterns, lengths, enumerations) are stricter and only audited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkline.functions.strings import code_points, is_blank

# Actions the ingest endpoint accepts (exact, case-sensitive).
ACCEPTED_ACTIONS = ["view", "like"]
# Declared contract enumerations.
DECLARED_ACTIONS = ["view", "like", "share"]
DECLARED_DEVICE_TYPES = ["mobile", "desktop", "tablet"]
DECLARED_STATUSES = ["draft", "published", "completed", "discontinued"]
# Message of the catalog's not-blank checks.
NOT_BLANK_MESSAGE = "must not be blank"


def error_list(*checks: tuple[Column, str]) -> Column:
    """Array of the names whose check is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def event_errors(
    event_id: Column, content_id: Column, ts: Column, props_present: Column, action: Column, actions: Sequence[str] = ACCEPTED_ACTIONS
) -> Column:
    """Failed enforced event rules, in rule order."""
    return error_list(
        (is_blank(event_id), "eventId"),
        (is_blank(content_id), "contentId"),
        (F.coalesce(ts, F.lit(0)) <= 0, "ts"),
        (~props_present, "props"),
        (props_present & ~F.coalesce(action.isin(*actions), F.lit(False)), "props.action"),
    )


def validate_topic_events(page_events: DataFrame) -> DataFrame:
    """Check every topic record; ``valid`` when no rule fails."""
    errors = event_errors(
        F.col("event_id"),
        F.col("content_id"),
        F.col("ts"),
        F.col("props").isNotNull(),
        F.col("props.action"),
    )
    return page_events.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def valid_topic_events(page_events: DataFrame) -> DataFrame:
    return validate_topic_events(page_events).where("valid")


def catalog_errors(content_id: Column, title: Column) -> Column:
    return error_list((is_blank(content_id), "id"), (is_blank(title), "title"))


def validate_catalog_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("errors", catalog_errors(F.col("content_id"), F.col("title"))).withColumn(
        "valid", F.size("errors") == 0
    )


def catalog_accepted(changes: DataFrame) -> Column:
    return ~is_blank(F.col("content_id")) & ~is_blank(F.col("title"))


def errors_by_field(changes: DataFrame) -> DataFrame:
    """Rejected changes with their messages grouped per field, as the error response does.

    Each record's messages come from that record alone, so grouping is a
    per-row map build (no shuffle).
    """
    checked = validate_catalog_changes(changes).where(~F.col("valid"))
    return checked.select(
        "topic_part",
        "topic_offset",
        F.map_from_entries(
            F.transform(
                "errors",
                lambda f: F.struct(f.alias("key"), F.array_sort(F.array(F.lit(NOT_BLANK_MESSAGE))).alias("value")),
            )
        ).alias("errors"),
    )


_ID_PATTERN = r"^w-[a-zA-Z0-9]+\z"


def catalog_contract_violations(changes: DataFrame) -> DataFrame:
    """Every declared-contract rule each catalog change breaks, as sorted distinct codes."""
    tags = F.col("tags")
    checks = [
        (~F.coalesce(F.col("content_id").rlike(_ID_PATTERN), F.lit(False)), "id:pattern"),
        (~F.coalesce(code_points("title").between(1, 255), F.lit(False)), "title:length"),
        (F.col("description").isNull(), "desc:required"),
        (F.coalesce(code_points("description") > 2000, F.lit(False)), "desc:length"),
        (tags.isNull(), "tags:required"),
        (F.coalesce(F.size(tags) > 20, F.lit(False)), "tags:maxItems"),
        (F.coalesce(F.size(F.array_distinct(tags)) < F.size(tags), F.lit(False)), "tags:unique"),
        (
            F.coalesce(F.exists(tags, lambda t: (code_points(t) == 0) | (code_points(t) > 50)), F.lit(False)),
            "tags:itemLength",
        ),
        (F.coalesce(F.col("updated_at_ms") < 0, F.lit(False)), "updatedAt:minimum"),
        (F.coalesce(code_points("author") > 100, F.lit(False)), "author:length"),
        (F.col("status").isNotNull() & ~F.col("status").isin(DECLARED_STATUSES), "status:enum"),
        (F.coalesce(~F.col("rating").between(0, 5), F.lit(False)), "rating:range"),
        (F.coalesce(F.col("episode_count") < 0, F.lit(False)), "episodeCount:minimum"),
    ]
    return changes.select(
        "topic_part",
        "topic_offset",
        F.array_sort(F.array_distinct(error_list(*checks))).alias("violations"),
    )
