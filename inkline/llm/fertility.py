"""Rules for text quality from what a public vocabulary makes of a text, and from its repetitions."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.texts import combine, hash_words, map_texts
from inkline.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A word longer than this is measured in pieces: merging takes time with the square of its length.
PIECE_CHARS = 1000

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """What a text may have: characters per token, share of tokens that are parts of characters, bits of entropy per token."""

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: float


# First and last code point of each script's main blocks, and the band of its texts.
SCRIPTS = {
    "latin": ((0x41, 0x24F),),
    "greek": ((0x370, 0x3FF),),
    "cyrillic": ((0x400, 0x52F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "indic": ((0x900, 0xDFF),),
    "thai": ((0xE00, 0xE7F),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x9FFF),),
    "hangul": ((0xAC00, 0xD7AF), (0x1100, 0x11FF)),
}
BANDS = {
    "latin": Band((2.0, 8.0), 0.05, 4.0),
    "greek": Band((0.8, 8.0), 0.4, 3.5),
    "cyrillic": Band((1.0, 8.0), 0.3, 3.5),
    "hebrew": Band((0.6, 8.0), 0.6, 3.5),
    "arabic": Band((0.7, 8.0), 0.5, 3.5),
    "indic": Band((0.3, 8.0), 0.9, 3.0),
    "thai": Band((0.3, 8.0), 0.9, 3.0),
    "kana": Band((0.4, 6.0), 0.8, 3.5),
    "han": Band((0.3, 6.0), 0.9, 3.5),
    "hangul": Band((0.3, 6.0), 0.9, 3.5),
    "none": Band((1.0, 8.0), 0.3, 4.0),
}


def script_of(text: str) -> str:
    """The script of most letters of a text; none if it has no letter of a known script."""
    if text.isascii():
        return "latin" if re.search(r"[A-Za-z]", text) else "none"
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = {name: sum(int(np.count_nonzero((points >= a) & (points <= b))) for a, b in blocks) for name, blocks in SCRIPTS.items()}
    best = max(counts, key=counts.get)
    return best if counts[best] else "none"


class Vocabulary:
    """A byte-level vocabulary, and which of its tokens are no whole characters."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.partial = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                self.partial[rank] = True

    def tokens(self, text: str) -> np.ndarray:
        parts = [text]
        if max(map(len, text.split()), default=0) > PIECE_CHARS:
            parts = re.split(r"(\S{%d})" % PIECE_CHARS, text)
        return np.concatenate([np.array(self.encoding.encode_ordinary(part), np.int64) for part in parts])


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that occurs at least twice."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    runs, size = hash_words(words), 1
    while size < window:  # runs of twice the size, or of what is left, from two that are known
        step = min(size, window - size)
        runs = combine(runs[:-step], runs[step:])
        size += step
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(runs, again))
    edges[at] += 1
    edges[at + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges) > 0))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            repeated += line in seen
            seen.add(line)
    return repeated


def measure_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, symbols and repetitions of each row's text, and its script, characters per token, byte share and entropy.

    ``vocabulary`` is the path of a file of byte-level token ranks that every executor can open.
    A text without tokens has zeros there. Null counts as empty; repeated rows give repeated rows.
    """

    def make():
        known = Vocabulary(vocabulary)

        def measure(texts: list[str]) -> dict[str, list]:
            rows = []
            for text in texts:
                words = text.encode().split()
                tokens = known.tokens(text)
                _, counts = np.unique(tokens, return_counts=True)
                share = counts / max(1, len(tokens))
                rows.append(
                    (
                        len(words),
                        len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r"),
                        sum(text.count(c) for c in SYMBOLS),
                        repeated_lines(text),
                        repeated_words(words),
                        script_of(text),
                        len(text) / max(1, len(tokens)),
                        float(known.partial[tokens].mean()) if len(tokens) else 0.0,
                        float(-(share * np.log2(share)).sum()) if len(tokens) else 0.0,
                    )
                )
            return dict(zip(names, zip(*rows, strict=True), strict=True))

        return measure

    columns = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, chars_per_token double, byte_share double, token_entropy double"
    names = [c.split()[0] for c in columns.split(", ")]
    return map_texts(docs, make, columns, id_col, text_col)


def judge(measured: DataFrame, bands: dict[str, Band] = BANDS) -> DataFrame:
    """Add ``base_failed`` for short or repetitive texts, and ``kept`` for others inside their script's band."""
    inside = F.lit(False)
    for script, band in bands.items():
        low, high = band.chars_per_token
        fits = F.col("chars_per_token").between(low, high) & (F.col("byte_share") <= band.byte_share) & (F.col("token_entropy") >= band.entropy)
        inside = inside | ((F.col("script") == script) & fits)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & inside)


def text_quality_rules(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Measures and verdict for every document. The vocabulary defaults to a file in the folder named by TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return judge(measure_texts(read_table(spark, tables_dir, "documents"), path))
