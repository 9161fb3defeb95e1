"""Quality of texts: boosted trees over statistics of each text, learned from labelled documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkline.llm import boosted_trees
from inkline.llm.texts import map_texts
from inkline.llm.toxicity import fold
from inkline.sources.tables import read_table

# Labelled documents to learn from, about: more do not change trees of this size.
TRAINING_TEXTS = 12_000
GOOD = 0.7


def _bytes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


_UPPER, _DIGITS, _SPACE, _LINE = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes(" \t"), _bytes("\n")
_STOPS, _SYMBOLS, _BARS, _SHOUTS = _bytes(".,;:"), _bytes("#*$%&<>@^~=_\\/"), _bytes("|"), _bytes("!?")


def statistics(text: str) -> list[float]:
    """Sizes, shares of kinds of characters, and measures of repetition of one text; zeros for an empty one."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    share = counts[counts > 0] / size
    words = raw.split()
    n = max(1, len(words))
    seen = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    kinds = [float(counts[kind].sum()) / size for kind in (_UPPER, _DIGITS, _SPACE, _LINE, _STOPS, _SYMBOLS, _BARS, _SHOUTS)]
    return [
        np.log1p(len(words)),
        len(raw) / n,
        *kinds,
        float(counts[128:].sum()) / size,
        float(-(share * np.log2(share)).sum()),
        len(seen) / n,
        len(seen) / n**0.7,
        max(seen.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
        len(set(zip(words, words[1:], strict=False))) / n,
    ]


N_STATISTICS = len(statistics(""))


def train(labelled: DataFrame, text_col: str = "text") -> boosted_trees.Trees:
    """Fit trees to all rows of ``labelled``: a text and its ``label``. Only labels and statistics reach the driver."""

    def make():
        return lambda texts: {"statistics": [statistics(text) for text in texts]}

    rows = map_texts(labelled, make, "statistics array<double>", "label", text_col).toPandas()
    rows = rows.sort_values(["label", "statistics"], key=lambda c: c.map(tuple) if c.name == "statistics" else c)
    features = np.stack(rows["statistics"].to_list()) if len(rows) else np.zeros((0, N_STATISTICS))
    return boosted_trees.fit(features, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: boosted_trees.Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and the probability ``score`` that its text is good.

    Null counts as empty, and empty texts get the score of their statistics. Repeated rows give repeated rows.
    """

    def make():
        return lambda texts: {"score": model.probability(np.array([statistics(text) for text in texts])).tolist()}

    return map_texts(docs, make, "score double", id_col, text_col)


def keep_good(docs: DataFrame, model: boosted_trees.Trees, least: float = GOOD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    position = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = [text or "" for text in batch.column(position).to_pylist()]
            if texts:
                scores = model.probability(np.array([statistics(text) for text in texts]))
                yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, StructType(docs.schema.fields))


def labelled_sample(docs: DataFrame, labels: DataFrame, n: int = TRAINING_TEXTS) -> DataFrame:
    """``label`` and ``text`` of about ``n`` documents with a quality label, chosen by a hash of their ids."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.lit(max(1, known.count())) < F.lit(1_000_000 * n)
    # The sample has about n rows of two numbers, however large the tables are.
    return docs.select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id").select("label", "text")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out quarter."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train(labelled_sample(docs, labels.where(fold("doc_id", 4) != 2)))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
