"""License notices in texts: exact names, and short notices with a few typing or scanning errors."""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.texts import map_texts, word_bytes
from inkline.sources.tables import read_table

# License names that count wherever their words stand together.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Short notices, as lower-case words, found with errors too.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution 4 0 international": "cc-by",
    "dedicated to the public domain": "public-domain",
}

# One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 15

PLACES = "array<struct<label:string,start:bigint,end:bigint,errors:int,exact_name:boolean>>"


class Notice:
    """A notice cut into one more piece than it may have errors: one piece is then free of errors, and shows where to look."""

    def __init__(self, text: str, label: str, chars_per_error: int = CHARS_PER_ERROR):
        self.text, self.label = text.encode(), label
        self.errors = len(text) // chars_per_error
        cuts = [len(text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(self.text), self.errors))

    def matches(self, line: bytes) -> list[tuple[int, int, int]]:
        """Start, end and number of errors of each match, by bytes of ``line``."""
        windows = set()
        for offset, piece in self.pieces:
            at = line.find(piece)
            while at >= 0:
                windows.add((max(0, at - offset - self.errors - 1), at - offset + len(self.text) + self.errors + 1))
                at = line.find(piece, at + 1)
        found, end = [], 0
        for start, stop in sorted(windows):
            if (m := self.pattern.search(line, max(start, end - 1), stop)) and m.start() >= end:
                end = m.end()
                found.append((m.start(), end, sum(m.fuzzy_counts)))
        return found


def _name_places(line: bytes) -> list[tuple[int, int, str]]:
    found = []
    for name, label in NAMES.items():
        phrase = b" %b " % name.encode()
        at = line.find(phrase)
        while at >= 0:
            found.append((at + 1, at + len(phrase) - 1, label))
            at = line.find(phrase, at + 1)
    return found


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row, its number of words, and the ``places`` of license names and notices.

    Places are words counted from 0, the end excluded. Null and empty texts have no
    words. Repeated rows give repeated rows, an empty table none.
    """

    def make():
        known = [Notice(text, label) for text, label in notices.items()]

        def scan(texts: list[str]) -> dict[str, list]:
            counts, places = [], []
            for text in texts:
                words = word_bytes(text)
                line = b" %b " % b" ".join(words)
                found = [(a, b, label, 0, True) for a, b, label in _name_places(line)]
                found += [(a, b, n.label, errors, False) for n in known for a, b, errors in n.matches(line)]
                counts.append(len(words))
                # A space stands before each word, so the spaces up to a place tell the word there.
                spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20) if found else np.empty(0, np.int64)
                places.append(
                    [
                        {"label": label, "start": int(np.searchsorted(spaces, a)) - 1, "end": int(np.searchsorted(spaces, b)), "errors": errors, "exact_name": exact}
                        for a, b, label, errors, exact in sorted(found)
                    ]
                )
            return {"n_words": counts, "places": places}

        return scan

    return map_texts(docs, make, f"n_words bigint, places {PLACES}", id_col, text_col)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices of every document. The score is that of the cleanest match: 1 without errors, 0 without a match."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    names = F.filter("places", lambda p: p.exact_name)

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")

    words = F.transform("places", lambda p: 1 / (1 + p.errors.cast("double")))
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda p: p.start)).alias("first_word"),
        F.array_max(F.transform(names, lambda p: p.start)).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(words), F.lit(0.0)).alias("score"),
        F.filter("places", lambda p: ~p.exact_name).alias("notices"),
    )
