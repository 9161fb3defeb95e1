"""A manifest of a dataset: a digest tree over its documents, with the proof that each one belongs to it.

The documents of one source, by id, are the leaves of a tree, and the sources' roots are the leaves of the tree above. A node
is labelled with the interval of leaf ranks that it covers. Ancestors are found from these labels, level by level: a
node lies in the one whose interval contains its own. What the parent's interval has besides is its siblings. Whoever holds
the root can check one document with the digests of the siblings on its path alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkline.llm.ranks import ranked, stored

# Neighbouring nodes under one parent.
FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(values: list[Column]) -> Column:
    """One digest for a row. Each value stands with its length, so that no two rows read alike; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def runs_of_levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The runs of siblings of each level, lowest first, of all trees in ``leaves``.

    ``leaves`` has ``tree``, ``size``, ``rank``, ``digest`` and further columns, which the lowest runs keep in their
    ``members``. A run covers the ranks ``lo`` to ``hi``, and its ``digest`` is that of the node above it.
    """
    own = [c for c in leaves.columns if c not in ("tree", "size", "rank", "digest")]
    nodes = leaves.withColumn("lo", F.col("rank")).withColumn("hi", F.col("rank") + 1)
    levels, width = [], fanout
    while True:
        members = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", *own))).alias("members")
        runs = nodes.groupBy("tree", "size", F.expr(f"lo div {width}").alias("bucket")).agg(members)
        joined = digest(F.array_join("members.digest", ""))
        levels.append(stored(runs.select("tree", "size", F.expr("members[0].lo").alias("lo"), F.element_at("members.hi", -1).alias("hi"), "members", joined.alias("digest")), "runs"))
        nodes = levels[-1].where(F.col("size") > width).select("tree", "size", "lo", "hi", "digest")
        if nodes.isEmpty():
            return levels
        own, width = [], width * fanout


def tree_roots(levels: list[DataFrame], fanout: int) -> DataFrame:
    """``tree`` and the digest of its ``top`` node. A lone leaf is its tree's top itself."""
    tops = []
    for level, runs in enumerate(levels):
        least, most = (fanout**level if level else 0), fanout ** (level + 1)
        top = F.when(F.col("size") == 1, F.expr("members[0].digest")).otherwise(F.col("digest"))
        tops.append(runs.where((F.col("size") > least) & (F.col("size") <= most)).select("tree", top.alias("top")))
    return reduce(DataFrame.unionByName, tops)


def siblings(members: Column, lo: Column, hi: Column) -> Column:
    """Joined digests of the members before and after the one that covers ``lo`` to ``hi``."""

    def join(kept):
        return F.array_join(F.transform(F.filter(members, kept), lambda m: m.digest), "")

    return F.struct(join(lambda m: m.hi <= lo).alias("before"), join(lambda m: m.lo >= hi).alias("after"))


def leaf_paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """All leaves with the ``path`` of siblings from them up to their tree's top, followed by the ``path`` that ``above`` has for their tree.

    Further columns of ``above``, one row for each tree, are passed on.
    """
    more = [c for c in above.columns if c not in ("tree", "path")]
    over = None
    for level in reversed(range(len(levels))):
        runs, width = levels[level], fanout ** (level + 1)
        found = runs.where(F.col("size") <= width).join(above, "tree")
        if over is not None:
            # Each node above holds at most ``fanout`` runs, however large the tree is.
            n, p = runs.where(F.col("size") > width).alias("n"), over.alias("p")
            inside = (F.col("p.lo") <= F.col("n.lo")) & (F.col("n.hi") <= F.col("p.hi"))
            bucket = F.expr(f"n.lo div {width * fanout}") == F.expr(f"p.lo div {width * fanout}")
            path = F.concat(F.array(siblings(F.col("p.members"), F.col("n.lo"), F.col("n.hi"))), F.col("p.path"))
            joined = n.join(p, (F.col("n.tree") == F.col("p.tree")) & bucket & inside)
            found = found.unionByName(joined.select("n.*", path.alias("path"), *(f"p.{c}" for c in more)))
        over = found
    leaves = over.select("tree", "size", "members", "path", *more, F.explode("members").alias("m"))
    own = F.when(F.col("size") > 1, F.array(siblings(F.col("members"), F.col("m.lo"), F.col("m.hi"))))
    path = F.concat(F.coalesce(own, F.slice("path", 1, 0)), F.col("path"))
    return leaves.select("tree", "m.*", *more, path.alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step.before, node, step.after)))


def manifest(docs: DataFrame, received: str = "text", fanout: int = FANOUT) -> DataFrame:
    """One row per document: ``doc_id``, its ``leaf``, its source's ``subroot``, the ``root``, the ``path`` of siblings, and whether it is ``verified``.

    The column ``received`` holds each text as a copy of the dataset has it. ``folded_root`` follows from it and the path, and equals the
    root only if the copy is right. By default that is the text itself.

    A null in any column is a value of its own. Rows that repeat an id stand in the order of their digests, and equal rows are
    leaves of their own. Documents without a source form a tree of their own, the first one. Further columns are not read. An
    empty table gives no rows.
    """
    copied = [F.col(received if c == "text" else c) for c in COLUMNS]
    # An empty name sorts before all others, which start with a letter.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = docs.select(tree, "doc_id", record_digest([F.col(c) for c in COLUMNS]).alias("digest"), record_digest(copied).alias("copy"))
    levels = runs_of_levels(ranked(stored(leaves, "leaves"), "tree", ["doc_id", "digest"]).drop("place"), fanout)

    subroots = tree_roots(levels, fanout).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    upper = runs_of_levels(ranked(subroots, "tree", ["source"]).drop("place"), fanout)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    above = leaf_paths(upper, tree_roots(upper, fanout).select("tree", F.col("top").alias("root"), no_path.alias("path")), fanout)
    above = stored(above.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "subroots")

    found = leaf_paths(levels, above, fanout).withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def path_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the lowest level up, left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""))
