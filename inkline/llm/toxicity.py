"""Toxicity of texts: beginnings of words are likelier in toxic texts or in ordinary ones, under two Kneser-Ney models.

A word stands for all of its beginnings and for itself, so endings and compounds share what is known of their stem. Each class has
a model of its own; what discounting frees in either is shared out by counts of both classes together.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.texts import map_texts, word_bytes
from inkline.sources.tables import read_table

# Scripts without spaces between words, and the length of the overlapping runs that stand for words there:
# Chinese and Japanese; Thai, Lao, Burmese and Khmer.
_UNSPACED = (
    (re.compile("[\u3005-\u3007\u3041-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+"), 2),
    (re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]+"), 4),
)
# Longest beginning in characters. A longer word counts by these beginnings and as a whole.
LONGEST = 32
# Taken off every count of a model: what few texts have proves nothing.
DISCOUNT = 4
# Smallest log ratio that counts as evidence. Smaller ones add up to noise over a long text.
CLEAR = 2.0
# Words of no class added to each text, so that few words prove little.
PRIOR_WORDS = 5
CALIBRATION_TEXTS = 20_000


def expressions(text: str) -> list[bytes]:
    """The words of a text, and all runs of characters where words are not set apart."""
    runs: list[bytes] = []
    if not text.isascii():
        for script, size in _UNSPACED:
            for found in script.findall(text):
                runs += [found[i : i + size].encode() for i in range(max(1, len(found) - size + 1))]
            text = script.sub(" ", text)
    return word_bytes(text) + runs


def count_beginnings(labelled: DataFrame) -> DataFrame:
    """How often each beginning of words occurs in the texts of each ``kind``: (size, beginning, counts by kind).

    Kneser-Ney counts contexts, not occurrences; here each text is one context of its words. ``kind`` is 0 for ordinary
    and 1 for toxic texts, 2 and 3 for further ones. Whole words have size 0. Texts are counted by word first, and beginnings are cut
    from distinct words only.
    """

    def make():
        return lambda texts: {"words": [[word.decode() for word in set(expressions(text))] for text in texts]}

    words = map_texts(labelled, make, "words array<string>", "kind").select("kind", F.explode("words").alias("word"))
    kinds = [f"n{kind}" for kind in range(4)]
    counts = words.groupBy("word").agg(*[F.count_if(F.col("kind") == kind).alias(name) for kind, name in enumerate(kinds)])
    word = F.col("word")
    sizes = F.sequence(F.lit(1), F.least(F.char_length(word), F.lit(LONGEST)))
    cuts = F.transform(sizes, lambda n: F.struct(n.alias("size"), word.substr(F.lit(1), n).alias("beginning")))
    whole = F.array(F.struct(F.lit(0).alias("size"), word.alias("beginning")))
    return counts.select(F.inline(F.concat(cuts, whole)), *kinds).groupBy("size", "beginning").agg(*[F.sum(name).alias(name) for name in kinds])


def telling_beginnings(counts: DataFrame) -> DataFrame:
    """Beginnings that clearly speak for toxicity: (size, beginning, first, final), the log ratios of their probabilities in both classes.

    Each class keeps its counts less the discount. What that frees is shared out by the counts of both, so rare beginnings
    get nearly the same probability in both. Those of too few toxic texts have no ratio, nor has any where a class has no texts.
    ``first`` is learned from kinds 0 and 1 only, ``final`` from all.
    """
    models = {"first": ("n0", "n1"), "final": ("n0 + n2", "n1 + n3")}
    sums = [
        F.struct(*[F.struct(F.sum(F.expr(n)).alias("n"), F.sum(F.least(F.expr(n), F.lit(DISCOUNT))).alias("freed")).alias(f"c{k}") for k, n in enumerate(own)]).alias(f"sums_{name}")
        for name, own in models.items()
    ]
    # One row for each size, of which there are at most LONGEST + 1.
    known = counts.join(F.broadcast(counts.groupBy("size").agg(*sums)), "size")
    for name, own in models.items():
        ordinary, toxic = (F.expr(n) for n in own)
        total = [F.col(f"sums_{name}.c{k}") for k in (0, 1)]
        shared = F.try_divide(ordinary + toxic, total[0].n + total[1].n)
        likely = [F.try_divide(F.greatest(n - DISCOUNT, F.lit(0)) + c.freed * shared, c.n) for n, c in zip((ordinary, toxic), total, strict=True)]
        ratio = F.when((toxic > DISCOUNT) & (total[0].n > 0), F.log(F.try_divide(likely[1], likely[0])))
        known = known.withColumn(name, F.when(ratio >= CLEAR, ratio))
    return known.where("first IS NOT NULL OR final IS NOT NULL").select("size", "beginning", "first", "final")


def mean_ratios(docs: DataFrame, known: dict[tuple[bool, str], float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and ``ratio``: the mean over the words of its text, 0 without words.

    ``known`` holds the log ratios of whole words (True) and beginnings (False). A word has the greatest of its own.
    """
    sizes = sorted({len(beginning) for whole, beginning in known if not whole})

    def make():
        def evidence(expression: bytes) -> float:
            word = expression.decode()
            return max([known.get((True, word), 0.0), *(known.get((False, word[:n]), 0.0) for n in sizes if n <= len(word))])

        def score(texts: list[str]) -> dict[str, list]:
            found, ratios = {}, []
            for text in texts:
                words = expressions(text)
                found.update((word, evidence(word)) for word in set(words).difference(found))
                ratios.append(sum(map(found.__getitem__, words)) / (len(words) + PRIOR_WORDS))
            return {"ratio": ratios}

        return score

    return map_texts(docs, make, "ratio double", id_col, text_col)


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of the probability of label 1, by Newton steps with a weak pull to 0."""
    scale = float(np.abs(x).max(initial=0)) or 1.0
    design, weights = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(weights[0]) / scale, float(weights[1])


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, others: DataFrame, calibration: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id of each row and the probability ``score`` that its text is toxic.

    ``labelled`` and ``others`` hold a ``text`` and a ``label`` (1: toxic), and all of their texts are counted in the end. A model of the
    first alone is tried on ``calibration``, a bounded part of the others (by default all), to turn ratios into probabilities.
    Null and empty texts get the score of a text without evidence. Repeated rows give repeated rows.
    """
    kinds = [table.select("text", ((F.col("label") == 1).cast("int") + add).alias("kind")) for table, add in ((labelled, 0), (others, 2))]
    return score_by_kinds(docs, kinds[0].unionByName(kinds[1]), others if calibration is None else calibration, id_col, text_col)


def score_by_kinds(docs: DataFrame, labelled: DataFrame, calibration: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score_toxicity`` for labelled texts in one table, with their ``kind`` as ``count_beginnings`` takes it."""
    told = telling_beginnings(count_beginnings(labelled)).collect()
    first, final = ({(r["size"] == 0, r["beginning"]): r[name] for r in told if r[name] is not None} for name in ("first", "final"))
    known = mean_ratios(calibration, first, "label").toPandas()
    slope, base = fit_logistic(known["ratio"].to_numpy(float), known["label"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("ratio") + F.lit(base))))
    return mean_ratios(docs, final, id_col, text_col).select(id_col, score.alias("score"), F.col("ratio"))


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of each id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, join: str = "merge") -> DataFrame:
    """``fold`` of five, ``label`` and ``text`` of each document with a label.

    Labels grow with the corpus, so they are merged by id at every size; ``join`` may be "broadcast" for a bounded number.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    return docs.select("doc_id", "text").join(known.hint(join), "doc_id").select(fold("doc_id", 5).alias("fold"), "label", "text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth.

    All of these are counted; up to ``CALIBRATION_TEXTS`` texts of one fifth calibrate.
    """
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    known = labelled_texts(docs, labels.where(fold("doc_id", 5) > 0), "toxic")
    others = labels.where((fold("doc_id", 5) == 1) & F.col("toxic").isNotNull())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.lit(max(1, others.count())) < F.lit(1_000_000 * CALIBRATION_TEXTS)
    kinds = known.select("text", ((F.col("label") == 1).cast("int") + F.when(F.col("fold") == 1, 2).otherwise(0)).alias("kind"))
    scored = score_by_kinds(docs, kinds, labelled_texts(docs, others.where(share), "toxic", "broadcast"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "ratio")
