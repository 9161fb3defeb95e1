"""Parse the gateway's raw log lines into typed access records.

An access line reads ``... : gw access rid=<id|null> method=<M> path=<P>``
followed by ``status=<3 digits> [reason]`` or ``error=<message>``. Lines cut
short, warnings, start-up notices and stack traces are not access records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCESS_PATTERN = (
    r" : gw access rid=(\S+) method=(\S+) path=(\S+) "
    r"(?:status=([0-9]{3})(?: (.*))?|error=(.*))$"
)
ACCESS_COLUMNS = ["host", "logged_at", "rid", "method", "path", "status", "reason", "error"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """All lines with ``is_access`` and the parsed access fields (null for other lines)."""
    line = F.col("line")

    def part(i: int):
        return F.regexp_extract(line, ACCESS_PATTERN, i)

    is_access = F.coalesce(line.rlike(ACCESS_PATTERN), F.lit(False))
    is_status = is_access & (part(4) != "")
    return lines.select(
        "host",
        "logged_at",
        "line",
        is_access.alias("is_access"),
        F.when(is_access & (part(1) != "null"), part(1)).alias("rid"),
        F.when(is_access, part(2)).alias("method"),
        F.when(is_access, part(3)).alias("path"),
        F.when(is_status, part(4).cast("int")).alias("status"),
        F.when(is_status, part(5)).alias("reason"),
        F.when(is_access & ~is_status, part(6)).alias("error"),
    )


def access_records(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).where("is_access").select(*ACCESS_COLUMNS)


def non_access_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).where(~F.col("is_access")).select("host", "logged_at", "line")
