"""Split words that were written together, as learned from how often words stand alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of Hangul syllables only.
HANGUL_WORD = r"^[가-힣]+$"
# What a part costs that is no known word: so much, and again for each of its characters.
UNKNOWN_COST = 10.0


def word_counts(tokens: DataFrame, pattern: str = HANGUL_WORD) -> DataFrame:
    """How often each ``token`` of the pattern occurs: (word, n)."""
    return tokens.where(F.col("token").rlike(pattern)).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def split_compounds(compounds: DataFrame, counts: DataFrame) -> DataFrame:
    """The likeliest two ``parts`` of each distinct ``compound`` of two characters or more.

    Every cut gives two parts, each as likely as it is frequent in ``counts``. Cuts with unknown parts come last, so words
    that hold none still get the cut with the longest known part. Among equal cuts the longer first part wins.
    """
    cut = F.explode(F.sequence(F.lit(1), F.char_length("compound") - 1)).alias("cut")
    cuts = compounds.select("compound").distinct().where(F.char_length("compound") >= 2).select("compound", cut)
    ends = F.array(
        F.struct(F.lit(0).alias("side"), F.expr("substring(compound, 1, cut)").alias("word")),
        F.struct(F.lit(1).alias("side"), F.expr("substring(compound, cut + 1)").alias("word")),
    )
    parts = cuts.select("compound", "cut", F.inline(ends)).join(counts, "word", "left")
    worth = F.coalesce(F.log("n"), -UNKNOWN_COST * (1 + F.char_length("word")))

    def side(k: int) -> Column:
        return F.max(F.when(F.col("side") == k, F.col("word")))

    scored = parts.groupBy("compound", "cut").agg(F.sum(worth).alias("worth"), F.array(side(0), side(1)).alias("parts"))
    return scored.groupBy("compound").agg(F.max_by("parts", F.struct("worth", "cut")).alias("parts"))
