"""Find the texts of a test set inside a corpus with a positional inverted index, in DataFrame operations only.

The index lists, for each word of the test set, where it stands in the corpus: document and position. Common words
would make most of it, so a posting is stored with the word that follows and only where the two also stand together in
the test set; no phrase of two or more words can lose a posting by that. A phrase is then looked up from its rarest
postings: each one, less its offset in the phrase, says where the phrase would have to start, and only those places are
compared with the other postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkline.session import materialize
from inkline.sources.tables import read_table

WINDOW = 10
# A test set with up to so many distinct word pairs is sent to every executor (about 100 bytes each); larger ones are shuffled.
BROADCAST_PAIRS = 200_000

_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with ASCII in lower case; none for null."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, _NOT_WORDS), lambda w: w != "")


def positions(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per word: ``keys``, ``pos``, the ``word`` and the one ``after`` it, which is empty at the end of a text."""
    each = texts.select(*keys, "words", F.posexplode("words").alias("pos", "word"))
    return each.select(*keys, "pos", "word", F.coalesce(F.get("words", F.col("pos") + 1), F.lit("")).alias("after"))


def item_pairs(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Words of the test set with their neighbours: ``item``, ``pos``, ``word``, ``after`` and the item's number of words ``size``.

    The last word of an item has no neighbour there and is covered by the pair before it. Only an item of one word
    keeps it, with the neighbour left open (null).
    """
    split = items.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("item"), words(F.col(text_col)).alias("words")).distinct()
    each = positions(split.withColumn("size", F.size("words")), "item", "size")
    single = F.col("size") == 1
    return each.where(single | (F.col("pos") < F.col("size") - 1)).withColumn("after", F.when(~single, F.col("after")))


def build_index(docs: DataFrame, pairs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stored postings of the test set's words in ``docs``: ``doc``, ``pos`` and the number ``term`` of the pair.

    ``doc`` is the id with a hash of the text, so that rows that repeat an id stay apart.
    """
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).alias("doc"), words(F.col(text_col)).alias("words"))
    terms = pairs.select("word", "after", "term").distinct()
    if terms.count() <= BROADCAST_PAIRS:
        terms = F.broadcast(terms)
    each = positions(texts, "doc")
    found = each.join(terms.where(F.col("after").isNotNull()), ["word", "after"]).select("doc", "pos", "term")
    single = terms.where(F.col("after").isNull()).select("word", "term")
    return materialize(found.unionByName(each.join(single, "word").select("doc", "pos", "term")))


def find_phrases(index: DataFrame, pairs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places where at least ``window`` consecutive words of an item, or a whole shorter item, stand in a document.

    One row per maximal match: ``doc``, ``item``, first word ``start`` and ``end`` (excluded) in the document.
    """
    span = F.greatest(F.lit(1), F.least(F.lit(window), F.col("size")) - 1)  # pairs in a window; one for a single word
    counted = pairs.join(index.groupBy("term").agg(F.count("*").alias("seen")), "term", "left").fillna(0, ["seen"])
    # The rarest pair of each window, by its start. Neighbouring windows mostly share it.
    starts = counted.select("item", "size", "pos", F.struct("seen", "pos", "term").alias("pair"), F.explode(F.sequence(F.greatest(F.lit(0), F.col("pos") - span + 1), F.col("pos"))).alias("first"))
    inside = starts.where(F.col("first") + span <= F.greatest(F.lit(1), F.col("size") - 1))
    rarest = inside.groupBy("item", "first").agg(F.min("pair").alias("pair"))
    seeds = rarest.where(F.col("pair.seen") > 0).select("item", F.col("pair.pos").alias("offset"), F.col("pair.term").alias("term")).distinct()
    # Offset-adjusted lists: where the item would start in the document.
    aligned = index.join(seeds, "term").select("doc", "item", (F.col("pos") - F.col("offset")).alias("shift")).distinct()
    wanted = aligned.join(pairs.select("item", "size", "term", F.col("pos").alias("offset")), "item")
    wanted = wanted.select("doc", "item", "size", "shift", "offset", "term", (F.col("shift") + F.col("offset")).alias("pos"))
    # Repeated documents have repeated postings.
    matched = wanted.join(index, ["doc", "pos", "term"]).distinct()
    # Runs of consecutive matches have one difference of offset and rank.
    order = Window.partitionBy("doc", "item", "shift").orderBy("offset")
    runs = matched.withColumn("run", F.col("offset") - F.row_number().over(order))
    found = runs.groupBy("doc", "item", "shift", "run").agg(F.min("pos").alias("start"), F.count("*").alias("n"), F.first("size").alias("size"))
    return found.where(F.col("n") >= span).select("doc", "item", "start", F.when(F.col("size") == 1, F.col("start") + 1).otherwise(F.col("start") + F.col("n") + 1).alias("end"))


def find_near(index: DataFrame, pairs: DataFrame, distance: int | None = None, least_share: float = 0.6) -> DataFrame:
    """Documents where ``least_share`` of an item's distinct word pairs stand within ``distance`` words, in any order.

    One row per document, item and stretch of ``distance`` words: ``share`` of the pairs found there. Stretches overlap by half.
    Without a ``distance`` it follows each item's length: two to four times as many words, so that one stretch holds all of a copy.
    """
    width = F.lit(max(1, distance // 2)) if distance else F.pow(F.lit(2), F.ceil(F.log2("size")))
    distinct = pairs.select("item", "term", width.cast("int").alias("width")).distinct()
    sizes = distinct.groupBy("item").agg(F.count("*").alias("all"))
    counted = index.groupBy("term").agg(F.count("*").alias("seen"))
    # A share of the pairs can't be reached without one of the rarest others; only their stretches are looked at.
    rank = F.row_number().over(Window.partitionBy("item").orderBy("seen", "term"))
    ranked = distinct.join(counted, "term", "left").fillna(0, ["seen"]).withColumn("rank", rank).join(sizes, "item")
    rare = ranked.where(F.col("rank") <= F.floor(F.col("all") * (1 - least_share)) + 1).select("item", "term", "width")
    half = F.floor(F.col("pos") / F.col("width"))
    places = index.join(distinct.select("term", "width").distinct(), "term").select("doc", "term", "width", F.explode(F.array(half - 1, half)).alias("stretch")).distinct()
    near = places.join(rare, ["term", "width"]).select("doc", "stretch", "item").distinct()
    inside = near.join(distinct, "item").join(places, ["doc", "stretch", "term", "width"])
    share = inside.groupBy("doc", "item", "stretch").agg(F.count("*").alias("n")).join(sizes, "item")
    return share.select("doc", "item", "stretch", (F.col("n") / F.col("all")).alias("share")).where(F.col("share") >= least_share)


def numbered_pairs(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The test set's pairs with a number ``term`` for each distinct one."""
    return item_pairs(items, id_col, text_col).withColumn("term", F.xxhash64("word", "after"))


def find_contamination(index: DataFrame, pairs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document with a match: ``doc``, the number of words ``n_hit`` inside matches, and the matching ``items``."""
    phrases = materialize(find_phrases(index, pairs, window))
    covered = phrases.select("doc", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos")).distinct()
    hit = covered.groupBy("doc").agg(F.count("*").alias("n_hit"))
    return hit.join(phrases.groupBy("doc").agg(F.collect_set("item.id").alias("items")), "doc")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near``.

    ``items`` are the ids of matching items. ``near`` also has those of changed or reordered copies, each with the greatest
    ``share`` of its word pairs that stand near each other.
    ``docs`` has doc_id and text, ``items`` item_id and text. Null and empty texts have no words and match nothing.
    Repeated rows give repeated rows. Without items nothing matches.
    """
    sizes = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    pairs = materialize(numbered_pairs(items))
    index = build_index(docs, pairs)
    shares = find_near(index, pairs).groupBy("doc", F.col("item.id").alias("item_id")).agg(F.max("share").alias("share"))
    near = shares.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("item_id", "share"))).alias("near"))
    found = find_contamination(index, pairs, window).join(near, "doc", "full")
    found = found.select(F.col("doc.id").alias("id"), F.col("doc.hash").alias("text_hash"), "n_hit", "items", "near")
    both = sizes.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left")
    lists = (F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name) for name in ("items", "near"))
    return both.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), *lists)


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any match, with all their columns."""
    pairs = materialize(numbered_pairs(items))
    found = find_contamination(build_index(docs, pairs), pairs, window).select(F.col("doc.id").alias("found_id"), F.col("doc.hash").alias("found_hash"))
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    return docs.join(found, same, "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in texts of the benchmark, and in which."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "near",
    )


# The same counts by definition: every window of the benchmark compared with every position of the documents.
BENCHMARK_OVERLAP_SQL = r"""
WITH d AS (
    SELECT doc_id, list_filter(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), lambda w: w <> '') AS words
    FROM documents
), i AS (
    SELECT item_id, list_filter(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), lambda w: w <> '') AS words
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, least(10, len(words)) AS size, array_to_string(words[p : p + least(10, len(words)) - 1], ' ') AS phrase
    FROM i, unnest(range(1, greatest(2, len(words) - 8))) AS t(p)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, p, size, array_to_string(words[p : p + size - 1], ' ') AS phrase
    FROM d, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) - size + 2)) AS t(p)
), hits AS (
    SELECT doc_id, item_id, p, size FROM places JOIN windows USING (size, phrase)
), covered AS (
    SELECT doc_id, count(DISTINCT q) AS n_hit FROM hits, unnest(range(p, p + size)) AS t(q) GROUP BY doc_id
), matched AS (
    SELECT doc_id, count(*) AS n_items, string_agg(id, ',' ORDER BY id) AS ids
    FROM (SELECT DISTINCT doc_id, CAST(item_id AS VARCHAR) AS id FROM hits) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM d LEFT JOIN covered USING (doc_id) LEFT JOIN matched USING (doc_id)
"""
