"""Near-duplicate texts by a chosen-path similarity join over their word shingles.

In each of several independent trees a text follows one path: at every level the smallest of its shingles, under a hash
of that tree and level, chooses the branch. Two texts of similarity s choose the same one with probability s, so similar
texts stay together and others part. A node with few texts is compared exhaustively; a larger one compares its texts
with its first one and branches on. Groups of thousands of near copies so give a few links for each text, not all pairs,
and what one tree parts another one joins. What is still apart among texts of large nodes is then searched exactly: two
similar sets share one of their rarest shingles. Every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.llm.components import connected_components
from inkline.llm.texts import combine, hash_words, map_texts, mix
from inkline.session import materialize
from inkline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# A pair of similarity 0.8 shares a node of three levels in one tree with probability 0.5: it is missed by all of 20 once in a million times.
# If that node is small the pair is compared there, otherwise both texts take part in the exact search.
TREES = 20
FIRST_LEVEL = 3
LEVELS = 10
SMALL_NODE = 8
# Shingles are counted in so many cells, one byte each once counted, in slices of so many. The counts only order the exact search: any order finds the same pairs.
COUNT_CELLS = 1 << 22
SLICE_CELLS = 1 << 12
# Copies of one text are dealt with in so many parts.
COPY_PARTS = 64
# Texts with one rare shingle are compared in blocks of about so many.
BLOCK_TEXTS = 500
# Up to so many keys or shingles are sent to every executor (some 50 MB), so that what they choose from need not be shuffled.
BROADCAST_ROWS = 1_000_000

_LOWER = bytes(range(256)).lower()


def shingles(text: str, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted. A text with fewer words is one run, one without words none."""
    hashed = hash_words(text.encode().translate(_LOWER).split())
    if not len(hashed):
        return hashed
    runs = hashed[: max(1, len(hashed) - size + 1)]
    for k in range(1, min(size, len(hashed))):
        runs = combine(runs, hashed[k : k + len(runs)])
    return np.unique(runs)


def paths(found: np.ndarray, trees: int, levels: int) -> np.ndarray:
    """The node of a set at each level from ``FIRST_LEVEL`` on, in every tree."""
    keys = mix(np.arange(1, trees * levels + 1, dtype=np.uint64)) | np.uint64(1)
    chosen = np.array([((found ^ key) * key).min() for key in keys]).reshape(trees, levels)
    nodes = combine(np.arange(trees, dtype=np.uint64), chosen[:, 0])
    out = [nodes]
    for level in range(1, levels):
        out.append(nodes := combine(nodes, chosen[:, level]))
    return np.stack(out[FIRST_LEVEL - 1 :], axis=1)


def shingle_sets(docs: DataFrame, size: int, columns: str, trees: int = TREES) -> DataFrame:
    """``key`` of each row with the chosen ``columns``: n_shingles, set_hash, paths or shingles."""
    wanted = [c.split()[0] for c in columns.split(", ")]

    def make():
        def describe(texts: list[str]) -> dict[str, list]:
            sets = [shingles(text, size) for text in texts]
            made = {
                "n_shingles": lambda s: len(s),
                "set_hash": lambda s: mix(s * np.uint64(3)).sum().tobytes() + mix(s * np.uint64(5)).sum().tobytes() if len(s) else None,
                "paths": lambda s: paths(s, trees, LEVELS).view(np.int64).ravel() if len(s) else None,
                "shingles": lambda s: s.view(np.int64),
            }
            return {name: [made[name](s) for s in sets] for name in wanted}

        return describe

    return map_texts(docs, make, columns, "key")


def candidate_pairs(sets: DataFrame, trees: int = TREES) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of texts that meet in a small node, or of a text and the first one of a large node, in any tree.

    ``sets`` has one row per distinct set: ``key`` and ``paths``. Also returned is the ``key`` of
    each text in any large node: its pairs there are not all compared.
    """
    depth = LEVELS - FIRST_LEVEL + 1
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    rows = sets.select("key", "paths", tree).select("key", F.slice("paths", F.col("tree") * depth + 1, F.lit(depth)).alias("path"))
    found, crowded = [], None
    for level in range(depth):
        node = F.get("path", F.lit(level)).alias("node")
        sizes = rows.select("key", node).groupBy("node").agg(F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1")
        rows = materialize(rows.withColumn("node", node).join(sizes, "node"))
        small = rows.where(F.col("n") <= SMALL_NODE).select("node", "key")
        other = small.withColumnRenamed("key", "b")
        found.append(small.join(other, "node").where("key < b").select(F.col("key").alias("a"), "b"))
        rows = rows.where(F.col("n") > SMALL_NODE)
        found.append(rows.where("key > first").select(F.col("first").alias("a"), F.col("key").alias("b")))
        rows = rows.select("key", "path")
        if crowded is None:  # large nodes of later levels are parts of these
            crowded = rows.select("key").distinct()
        if rows.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.distinct(), crowded


def chosen(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among the distinct ``values``."""
    values = materialize(values)
    return rows.join(F.broadcast(values) if values.count() <= BROADCAST_ROWS else values, column, "left_semi")


def cells(found: np.ndarray) -> np.ndarray:
    """The counting cell of each shingle."""
    return (mix(found.view(np.uint64) + np.uint64(7)) % np.uint64(COUNT_CELLS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each cell are among all ``docs``, on a scale of one byte that rises with the logarithm."""
    read = docs.select(F.coalesce("text", F.lit("")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts[cells(shingles(text, size))] += 1  # a text's shingles are distinct; those in one cell count once
        held = np.flatnonzero(counts)
        for start in range(0, len(held), 100_000):
            part = held[start : start + 100_000]
            yield pa.RecordBatch.from_pydict({"cell": pa.array(part.astype(np.int32)), "n": pa.array(counts[part])})

    def scale(table: pa.Table) -> pa.Table:
        slot, levels = table["slot"][0].as_py(), np.zeros(SLICE_CELLS, np.uint8)
        levels[table["cell"].to_numpy() % SLICE_CELLS] = np.minimum(255, 8 * np.log2(table["n"].to_numpy()) + 1)
        return pa.table({"slot": pa.array([slot], pa.int32()), "levels": pa.array([levels.tobytes()])})

    counted = read.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    slices = counted.withColumn("slot", F.expr(f"cast(cell div {SLICE_CELLS} as int)")).groupBy("slot").applyInArrow(scale, "slot int, levels binary")
    frequencies = np.zeros((COUNT_CELLS // SLICE_CELLS, SLICE_CELLS), np.uint8)
    for row in slices.collect():  # COUNT_CELLS bytes at most
        frequencies[row.slot] = np.frombuffer(row.levels, np.uint8)
    return frequencies.ravel()


def rarest_shingles(docs: DataFrame, size: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """``key``, ``n`` and the ``rarest`` shingles of each set, in one order for all.

    There are so many that a set without any of them is not similar enough: it lacks more than the share that may differ.
    """

    def make():
        def rarest(found: np.ndarray) -> np.ndarray:
            order = np.lexsort((found, frequencies[cells(found)]))
            return found.view(np.int64)[order[: len(found) + 1 + (-percent * len(found) // 100)]]

        def describe(texts: list[str]) -> dict[str, list]:
            sets = [shingles(text, size) for text in texts]
            return {"n": [len(s) for s in sets], "rarest": [rarest(s) for s in sets]}

        return describe

    return map_texts(docs, make, "n int, rarest array<bigint>", "key")


def pairs_apart(docs: DataFrame, components: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of ``docs`` in different ``components`` that may be similar enough, by the rarest shingles they share.

    Of the texts with one shingle, those outside its largest component are compared with all; others are linked already.
    """
    sets = rarest_shingles(docs, size, percent, shingle_frequencies(docs, size)).join(components.withColumnRenamed("node", "key"), "key", "left")
    sets = materialize(sets.withColumn("component", F.coalesce("component", "key")))
    each = sets.select("key", "n", "component", F.posexplode("rarest").alias("pos", "shingle"))
    shared = each.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    each = materialize(chosen(each, shared.select("shingle"), "shingle"))
    parts = each.groupBy("shingle", "component").agg(F.count("*").alias("texts"))
    blocks = parts.groupBy("shingle").agg(F.max(F.struct("texts", "component")).alias("main"), F.sum("texts").alias("texts"))
    blocks = blocks.select("shingle", F.col("main.component").alias("main"), F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int").alias("salts"))
    each = materialize(each.join(blocks, "shingle"))
    right = each.withColumn("salt", F.pmod(F.xxhash64("key"), F.col("salts")).cast("int"))
    left = each.where("component != main").withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    l, r = left.alias("l"), right.alias("r")
    # Two texts outside the largest component meet twice, and count once.
    once = (F.col("r.component") == F.col("r.main")) | (F.col("l.key") < F.col("r.key"))

    def enough(shared, n, m):
        return 100 * shared >= percent * (n + m - shared)

    # What two sets share is at most what follows their first common shingle, and it.
    follow = F.least(F.col("l.n") - F.col("l.pos"), F.col("r.n") - F.col("r.pos"))
    apart = (F.col("l.component") != F.col("r.component")) & once
    same = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.salt") == F.col("r.salt"))
    # So much must follow the first common shingle in both sets, and it. All common ones before one that fits do, too.
    needed = F.lit(percent).cast("long") * (F.col("l.n") + F.col("r.n"))
    likely = reduce(and_, [(100 + percent) * (F.col(f"{x}.n") - F.col(f"{x}.pos")).cast("long") >= needed for x in "lr"])
    met = l.join(r, same & apart & likely).select(F.col("l.key").alias("x"), F.col("r.key").alias("y"), F.col("l.n").alias("n"), F.col("r.n").alias("m"), follow.alias("follow"))
    # At the last common one among the rarest, all before it are counted.
    counted = met.groupBy("x", "y", "n", "m").agg(F.count("*").alias("shared"), F.min("follow").alias("follow"))
    most = F.col("shared") - 1 + F.col("follow")
    return counted.where(enough(most, F.col("n"), F.col("m"))).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def confirm(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets of shingles are similar enough. Only texts in a pair are read into sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    sets = materialize(shingle_sets(chosen(docs, wanted, "key"), size, "shingles array<bigint>"))
    left = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b")


def group_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, trees: int = TREES) -> DataFrame:
    """For each ``key`` of ``docs``: its number of shingles, and ``component``, the smallest key it is linked with directly or not.

    ``docs`` has a ``key`` without nulls or repetitions, and a ``text``. Equal sets, known by 128 bits, are one set from the start. A
    text without words is linked with nothing.
    """
    described = materialize(shingle_sets(docs, size, "n_shingles bigint, set_hash binary, paths array<bigint>", trees))
    copied = described.where("set_hash is not null").select("key", "set_hash", F.pmod(F.xxhash64("key"), F.lit(COPY_PARTS)).alias("part"))
    parts = copied.groupBy("set_hash", "part").agg(F.min("key").alias("least"))
    firsts = parts.groupBy("set_hash").agg(F.min("least").alias("first"))
    copies = copied.join(parts.join(firsts, "set_hash").drop("least"), ["set_hash", "part"]).where("key > first").select(F.col("key").alias("b"), F.col("first").alias("a"))
    copies = materialize(copies)
    distinct = described.where("set_hash is not null").select("key", "paths").join(copies.select(F.col("b").alias("key")), "key", "left_anti")
    pairs, crowded = candidate_pairs(distinct, trees)
    links = confirm(docs, materialize(pairs), size, percent).unionByName(copies.select("a", "b"))
    found = connected_components(links)
    crowd = chosen(docs, crowded, "key")
    more = materialize(confirm(docs, materialize(pairs_apart(crowd, found, size, percent)), size, percent))
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    found = found.withColumnRenamed("node", "key")
    return described.select("key", "n_shingles").join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))


def with_key(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``key`` and ``text`` of rows with an id."""
    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("key"), F.col("text").cast("string").alias("text"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per id of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept`` as its group's first.

    Rows that repeat an id count once, by their greatest text. Rows without an id are left out: nothing could name them.
    """
    once = with_key(docs).groupBy("key").agg(F.max("text").alias("text")) if has_repeats(docs) else with_key(docs)
    found = group_near_duplicates(once, size, percent)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("key") == F.col("component")).alias("kept"))


def has_repeats(docs: DataFrame, id_col: str = "doc_id") -> bool:
    """Whether an id stands in several rows. Only ids are read."""
    ids = docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count()
    return not ids.where("count > 1").isEmpty()


def keep_first(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, with all its columns. Rows without an id all stay."""
    gone = near_duplicates(docs, size, percent).where(~F.col("kept")).select(F.col("doc_id").alias("gone_id"))
    left = docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
    if not has_repeats(docs):
        return left
    return left.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).unionByName(left.where(F.col("doc_id").isNull()))


near_duplicate_pairs_of_words = partial(near_duplicates, size=2)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, by pairs of neighbouring words."""
    return near_duplicate_pairs_of_words(read_table(spark, tables_dir, "documents"))
