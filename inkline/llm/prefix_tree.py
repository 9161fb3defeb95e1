"""The tree of shared beginnings of conversations, and the tokens that a cache of them saves.

A node stands for a distinct sequence of first turns, and its members are the conversations that begin with it. Sums over whole subtrees come from a
tour around the tree: each node is entered once and left once, and every step knows the next one. The sums from each step to the
end of the tour are found along this list, and what lies between entering and leaving a node is its subtree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkline.llm.ranks import ranked, stored, sums_to_end

WORD = r"[^\x20\x09-\x0D]+"
# Turns of a conversation that one task goes through in order, and a power of two of neighbouring ids that it joins.
CHUNK_TURNS = 4096
CHUNK_ID_BITS = 12

SUBTREE_SUMS = ["n_leaves", "saved_tokens"]


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the ``node`` of its first ``depth`` turns, its ``parent`` node, ``words`` of the last turn, and the ``size`` of the conversation.

    A node is named by 128 bits, the exclusive or of the hashes of its turns, each hashed with its place. So the name of a beginning is a
    running aggregate, found in chunks for conversations of any length.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    read = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")
    )
    placed = ranked(stored(read, "turns"), "conv_id", ["turn", "a", "b"]).withColumn("depth", F.col("rank") + 1)
    placed = placed.select("conv_id", "depth", "size", "words", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "depth", "a").alias("b"), F.expr(f"rank div {CHUNK_TURNS}").alias("chunk"))
    chunk = Window.partitionBy("conv_id", "chunk").orderBy("depth")
    placed = stored(placed.select("*", *(F.bit_xor(c).over(chunk).alias(f"{c}_so_far") for c in "ab")), "turns")
    chunks = placed.groupBy("conv_id", "chunk").agg(*(F.bit_xor(c).alias(c) for c in "ab"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("conv_id", "chunk", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    a, b = (F.col(f"{c}_so_far").bitwiseXOR(F.col(f"{c}_before")) for c in "ab")
    node, parent = F.struct(a.alias("a"), b.alias("b")), F.struct(a.bitwiseXOR(F.col("a")).alias("a"), b.bitwiseXOR(F.col("b")).alias("b"))
    return placed.join(chunks, ["conv_id", "chunk"]).select("conv_id", "depth", "size", "words", node.alias("node"), parent.alias("parent"))


def tour(nodes: DataFrame) -> DataFrame:
    """The steps around the tree: ``id``, ``next``, and what each step counts. Entering node ``place`` is step 2 * place, leaving it the one after.

    ``nodes`` has ``node``, ``parent``, ``place``, its ``rank`` among the ``size`` children of its parent, and its own ``saved``
    tokens. Only the first and last children know their parents' steps, so a node with any number of children is no burden.
    """
    child = nodes.select(F.col("parent").alias("of"), F.col("rank").alias("nth"), (F.col("place") * 2).alias("enter"))
    first = child.where("nth = 0").select(F.col("of").alias("node"), F.col("enter").alias("first_child"))
    after = child.select(F.col("of").alias("parent"), (F.col("nth") - 1).alias("rank"), F.col("enter").alias("next_sibling"))
    up = nodes.select(F.col("node").alias("parent"), (F.col("place") * 2 + 1).alias("leave_parent"))
    last = nodes.where("rank = size - 1").join(up, "parent").select("node", "leave_parent")
    known = nodes.join(first, "node", "left").join(after, ["parent", "rank"], "left").join(last, "node", "left")
    enter, leave, childless = F.col("place") * 2, F.col("place") * 2 + 1, F.col("first_child").isNull()
    steps = F.array(
        F.struct(enter.alias("id"), F.coalesce("first_child", leave).alias("next"), childless.cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens")),
        F.struct(leave.alias("id"), F.coalesce("next_sibling", "leave_parent").alias("next"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")),
    )
    return known.select(F.inline(steps))


def member_digests(ends: DataFrame) -> DataFrame:
    """For each ``node``, the SHA-256 digest of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined in ranges that hold a fixed number of them, and the ranges are read one after the other.
    """
    import hashlib

    import pyarrow as pa

    name = F.concat_ws(":", "node.a", "node.b").alias("name")
    ranges = ends.groupBy(name, F.shiftright("conv_id", CHUNK_ID_BITS).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches):
        current, state = None, None
        for batch in batches:
            names, digests = [], []
            for name, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
                if name == current:
                    state.update(b",")
                else:
                    if current is not None:
                        names.append(current)
                        digests.append(state.hexdigest())
                    current, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "ends_sha256": pa.array(digests, pa.string())})
        if current is not None:
            yield pa.RecordBatch.from_pydict({"name": [current], "ends_sha256": [state.hexdigest()]})

    made = ranges.repartition("name").sortWithinPartitions("name", "part").mapInArrow(run, "name string, ends_sha256 string")
    lanes = F.split("name", ":")
    return made.select(F.struct(lanes[0].cast("long").alias("a"), lanes[1].cast("long").alias("b")).alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id``, its smallest member, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``, and ``ends_sha256`` of the members that end there.

    ``n_leaves`` and ``saved_tokens`` cover the node's whole subtree. A node saves the words of its last turn for each member but
    one. ``conversations`` names further conversations by ``conv_id``, which may have no turns: they are members of the root alone.

    Turns stand in the order of ``turn``, nulls first; of equal ones the order follows from role and text, and repeated rows are repeated turns. A
    null role or text is an empty one. Turns without a conversation are left out, and so are further columns. Without conversations there are no rows.
    """
    rows = stored(beginnings(turns), "beginnings")
    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))).distinct()
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max("parent").alias("parent")
    )
    # No node has the root's parent, so the root is an only child.
    above_root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(-1).cast("long").alias("b"))
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    nodes = nodes.unionByName(top.select(root.alias("node"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("words"), above_root.alias("parent")))
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "nodes")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parents = parents.unionByName(top.select(above_root.alias("parent"), F.lit(None).cast("long").alias("parent_conv_id")))
    nodes = stored(ranked(nodes, "parent", ["conv_id"], parents), "nodes")
    ahead = sums_to_end(stored(tour(nodes), "tour"), SUBTREE_SUMS)
    sign = F.when(F.col("id") % 2 == 0, 1).otherwise(-1)
    subtrees = ahead.groupBy(F.expr("id div 2").alias("place")).agg(*(F.sum(F.col(s) * sign).alias(s) for s in SUBTREE_SUMS))

    ends = rows.where("depth = size").select("node", "conv_id")
    ends = ends.unionByName(ids.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(root.alias("node"), "conv_id"))
    children = nodes.where("rank = 0").select(F.col("parent").alias("node"), F.col("size").alias("n_children"))
    made = nodes.drop("size").join(subtrees, "place").join(children, "node", "left").join(member_digests(ends), "node", "left")
    return made.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), *SUBTREE_SUMS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    )
