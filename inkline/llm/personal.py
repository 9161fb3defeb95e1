"""Personal data in texts: fixed patterns, and a conditional random field that adds what the patterns miss."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm import chain_crf
from inkline.llm.spans import SPANS, Span, base_spans, count_kind, digest, joined, span_rows, without_overlaps
from inkline.llm.texts import map_texts
from inkline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# For each kind, the tag of a span's first token and that of its other tokens; 0 is outside.
BEGIN = {kind: 2 * i + 1 for i, kind in enumerate(KINDS)}
TRAINING_TEXTS = 400

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are taken whole: a match can only start where one starts, and none is scanned twice.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_TELLING = re.compile(r"[0-9@]")
_SHAPES = ((re.compile(r"[0-9]"), "9"), (re.compile(r"[^\W\d_]"), "a"))
_RUNS = re.compile(r"(.)\1+")


def _emails(text: str) -> list[Span]:
    """Every match holds one @, so they are found from there: back over the local part, on over the domain."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", at + 1)
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's pattern that also pass its check."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_octet, m[0].split(".")))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    for pattern, mark in _SHAPES:
        token = pattern.sub(mark, token)
    return token


def _features(tokens: list[str]) -> list[list[str]]:
    """Word-shape features of each token: its shape, its runs, its digits, and its neighbours' runs."""
    shapes = [_shape(t[:64]) for t in tokens]
    runs = ["", *(_RUNS.sub(r"\1", s) for s in shapes), ""]
    return [
        [f"s{shape}", f"r{runs[i + 1]}", f"n{min(shape.count('9'), 20)}", f"p{runs[i]}", f"f{runs[i + 2]}", f"e{shape[:1]}{shape[-1:]}"]
        for i, shape in enumerate(shapes)
    ]


def _stretches(text: str) -> list[list[tuple[int, int]]]:
    """Tokens with a digit or an @, and two on either side. All kinds need such a character; other tokens are outside by rule."""
    if not _TELLING.search(text):
        return []
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    telling = np.array([_TELLING.search(text, *t) is not None for t in tokens])
    near = np.flatnonzero(np.convolve(telling, np.ones(5), "same") > 0) if len(tokens) > 4 else np.arange(len(tokens))
    return [[tokens[i] for i in part] for part in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1)]


def _tags(stretch: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    tags = [0] * len(stretch)
    for kind, start, end in spans:
        inside = [i for i, (a, b) in enumerate(stretch) if a < end and b > start]
        for i in inside:
            tags[i] = BEGIN[kind] + (i > inside[0])
    return tags


def train_tagger(labelled: list[tuple[str, list[Span]]]) -> chain_crf.ChainModel:
    """Fit the field to texts with marked spans."""
    sequences, tags = [], []
    for text, spans in labelled:
        for stretch in _stretches(text):
            for part in (stretch[i : i + 60] for i in range(0, len(stretch), 60)):
                sequences.append(_features([text[a:b] for a, b in part]))
                tags.append(_tags(part, spans))
    return chain_crf.train(sequences, tags, 2 * len(KINDS) + 1)


def tagged_spans(model: chain_crf.ChainModel, texts: list[str]) -> list[list[Span]]:
    """Spans that the field marks in each text, without punctuation at their ends."""
    stretches = [(i, s) for i, text in enumerate(texts) for s in _stretches(text)]
    decoded = chain_crf.decode(model, [model.indices(_features([texts[i][a:b] for a, b in s])) for i, s in stretches])
    found: list[list[Span]] = [[] for _ in texts]
    for (i, stretch), tags in zip(stretches, decoded, strict=True):
        open_kind = -1
        for (start, end), tag in zip(stretch, tags.tolist(), strict=True):
            kind = (tag - 1) // 2 if tag else -1
            if kind >= 0 and tag % 2 == 0 and kind == open_kind:
                found[i][-1] = (KINDS[kind], found[i][-1][1], end)
            elif kind >= 0:
                found[i].append((KINDS[kind], start, end))
            open_kind = kind
    return [[trimmed for s in spans if (trimmed := _trim(text, s))] for text, spans in zip(texts, found, strict=True)]


def _trim(text: str, span: Span) -> Span | None:
    """The span from its first to its last letter, digit or plus sign; None without a digit or @ inside."""
    kind, start, end = span
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return (kind, start, end) if _TELLING.search(text, start, end) else None


def sample_texts(docs: DataFrame, n: int = TRAINING_TEXTS, text_col: str = "text") -> list[str]:
    """Up to ``n`` distinct texts with a digit or an @: those of least hash. Only hashes are compared, then ``n`` texts read."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    least = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(n).collect()]
    return [r.text for r in hashed.where(F.col("hash").isin(least)).dropDuplicates(["hash"]).orderBy("hash").collect()]


def find_personal_data(docs: DataFrame, model: chain_crf.ChainModel | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and its ``spans``.

    ``model`` is trained on up to ``TRAINING_TEXTS`` texts of ``docs``, marked by the
    patterns, unless given. Its spans are added where they touch no pattern's. Null and
    empty texts have no spans. Repeated rows give repeated rows, an empty table none.
    """
    if model is None:
        model = train_tagger([(text, pattern_spans(text)) for text in sample_texts(docs, text_col=text_col)])

    def make():
        def spans(texts: list[str]) -> dict[str, list]:
            base = [pattern_spans(text) for text in texts]
            added = [without_overlaps(new, old) for new, old in zip(tagged_spans(model, texts), base, strict=True)]
            return {"spans": [span_rows(KINDS, b, a) for b, a in zip(base, added, strict=True)]}

        return spans

    return map_texts(docs, make, f"spans {SPANS}", id_col, text_col)


def redact(docs: DataFrame, model: chain_crf.ChainModel | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in its texts replaced by its kind in brackets; null texts stay null."""
    if model is None:
        model = train_tagger([(text, pattern_spans(text)) for text in sample_texts(docs, text_col=text_col)])

    @F.pandas_udf("string")
    def clean(texts):
        whole = texts.fillna("").tolist()
        added = tagged_spans(model, whole)
        out = []
        for text, known, new in zip(whole, texts.notna(), added, strict=True):
            base = pattern_spans(text)
            parts, end = [], 0
            for kind, start, stop in sorted(base + without_overlaps(new, base), key=lambda s: (s[1], -s[2])):
                if start >= end:
                    parts += [text[end:start], f"[{kind.upper()}]"]
                end = max(end, stop)
            out.append("".join([*parts, text[end:]]) if known else None)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text_col, clean(F.col(text_col).cast("string")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches counted by kind and digested, all spans listed."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    return found.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS),
        digest(joined(base_spans(spans))).alias("base_sha256"),
        joined(spans).alias("spans"),
        (F.size(spans) - F.size(base_spans(spans))).cast("long").alias("n_added"),
    )
