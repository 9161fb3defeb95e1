"""Words written together come apart into the words that stand alone most often."""

from inkline.operators.compounds import split_compounds, word_counts
from tests.conftest import rows


def split(spark, tokens, compounds):
    counts = word_counts(spark.createDataFrame([(t,) for t in tokens], "token string"))
    found = split_compounds(spark.createDataFrame([(c,) for c in compounds], "compound string"), counts)
    return {r.compound: r.parts for r in found.collect()}


def test_the_most_frequent_words_win(spark):
    tokens = ["학교"] * 5 + ["생활"] * 4 + ["학교생"] + ["활"] + ["학교생활"] + ["abc", "웹1"]
    assert split(spark, tokens, ["학교생활", "학교생활"]) == {"학교생활": ["학교", "생활"]}


def test_unknown_parts_and_odd_words(spark):
    found = split(spark, ["학교", "학"], ["학교가자", "나비", "가", "", None])
    assert found == {"학교가자": ["학교", "가자"], "나비": ["나", "비"]}
    assert split(spark, [], ["나비"]) == {"나비": ["나", "비"]}


def test_only_korean_words_are_counted(spark):
    tokens = spark.createDataFrame([("학교",), ("학교",), ("abc",), ("웹1",), (None,)], "token string")
    assert rows(word_counts(tokens)) == [("학교", 2)]
