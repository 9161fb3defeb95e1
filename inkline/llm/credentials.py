"""Leaked credentials in texts: fixed patterns, and weaker parts that count only where they complete each other."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.spans import SPANS, Span, base_spans, count_kind, digest, joined, span_rows, without_overlaps
from inkline.llm.texts import map_texts
from inkline.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "secret", "endpoint")
# Code points between two parts of one credential, at most.
REACH = 200

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Parts that are too common to be reported alone.
_NAMED = re.compile(r"""(?:username|user|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,}""", re.IGNORECASE)
_KEY_ID = re.compile(r"A[A-Z]{3}[A-Z0-9]{8,}")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_URL = re.compile(r"""(?:https?|ftp|s3|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s"'<>]+""")
# User, password and host of a URL. A port is no password; a password may hold a slash that should have been escaped.
_LOGIN = re.compile(r"://([^:/?#@]*):(?![0-9]{1,5}[/?#])([^/?#]{8,}|[^@]{8,})@(.+)")
_ADDRESS = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?(?![0-9.])")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's pattern that are long enough."""
    lower = text.lower()
    found: list[Span] = []
    if any(word in lower for word in _WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _looks_random(token: str) -> bool:
    """Digits, capitals and small letters mixed, and few repeated characters: unlike words, names and numbers."""
    return bool(re.search(r"[0-9]", token) and re.search(r"[a-z]", token) and re.search(r"[A-Z]", token)) and len(set(token)) >= 12


def near(parts: list[Span], others: list[Span], reach: int) -> list[Span]:
    """Interval semi-join: the ``parts`` at most ``reach`` away from any of ``others``. No pairs are formed."""
    if not parts or not others:
        return []
    starts, ends = (np.array(x) for x in zip(*sorted(s[1:] for s in others), strict=True))
    ends = np.maximum.accumulate(ends)  # the furthest end among all that start up to here
    before = np.searchsorted(starts, [end + reach for _, _, end in parts], "right") - 1
    return [p for p, k in zip(parts, before.tolist(), strict=True) if k >= 0 and ends[k] >= p[1] - reach]


def url_parts(text: str) -> tuple[list[Span], list[Span], list[Span]]:
    """Users, passwords and endpoints of the URLs in a text. Without a password the whole URL is an endpoint."""
    users, passwords, endpoints = [], [], []
    for url in _URL.finditer(text):
        if login := _LOGIN.match(text, text.index("://", url.start()), url.end()):
            users += [("identifier", *login.span(1))] if login[1] else []
            passwords.append(("secret", *login.span(2)))
        endpoints.append(("endpoint", *(login.span(3) if login else url.span())))
    return users, passwords, endpoints


def linked_parts(text: str, base: list[Span], reach: int = REACH) -> list[Span]:
    """Weak parts of credentials that others complete within ``reach``.

    A secret counts next to an identifier or an endpoint, and these count next to a secret.
    """
    identifiers = [("identifier", *m.span()) for m in _KEY_ID.finditer(text) if re.search(r"[0-9]", m[0])]
    if "=" in text or ":" in text:
        identifiers = without_overlaps([("identifier", *m.span()) for m in _NAMED.finditer(text)], []) + identifiers
    endpoints = [("endpoint", *m.span()) for m in _ADDRESS.finditer(text)]
    passwords: list[Span] = []
    if "://" in text:
        users, passwords, hosts = url_parts(text)
        if passwords:
            identifiers, endpoints = (without_overlaps(parts, passwords + users + hosts) for parts in (identifiers, endpoints))
        identifiers, endpoints = identifiers + users, endpoints + hosts
    names = identifiers + endpoints + [s for s in base if s[0] == "access"]
    if not names:
        return []
    weak = [("secret", *m.span()) for m in _SECRET.finditer(text) if _looks_random(m[0])]
    secrets = without_overlaps(weak, names + passwords) + passwords + [s for s in base if s[0] != "access"]
    linked = [s for s in near(secrets, names, reach) if s[0] == "secret"]
    return linked + near(identifiers + endpoints, secrets, reach)


def find_credentials(docs: DataFrame, reach: int = REACH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and its ``spans``: pattern matches, and linked parts that touch none of them.

    Null and empty texts have no spans. Repeated rows give repeated rows, an empty table none.
    """

    def make():
        def spans(texts: list[str]) -> dict[str, list]:
            rows = []
            for text in texts:
                base = pattern_spans(text)
                rows.append(span_rows(KINDS, base, without_overlaps(linked_parts(text, base, reach), base)))
            return {"spans": rows}

        return spans

    return map_texts(docs, make, f"spans {SPANS}", id_col, text_col)


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: pattern matches counted by kind and digested, all spans listed."""
    found = find_credentials(read_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        digest(joined(base_spans(spans))).alias("base_sha256"),
        joined(spans).alias("spans"),
        (F.size(spans) - F.size(base_spans(spans))).cast("long").alias("n_linked"),
    )
