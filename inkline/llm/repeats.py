"""Remove passages that stood earlier in the corpus, byte for byte, by prefix-free parsing.

A rolling hash picks triggers in the bytes of each text: of every stretch of ``length`` bytes, the run of ``GRAM`` bytes
with the least hash. Triggers depend on the bytes alone, so equal passages are cut at equal places. The phrase of a
trigger is the text that all stretches with this trigger cover together; neighbouring phrases overlap. Distinct phrases
are the dictionary, and their places in corpus order the parse.

A phrase that stood earlier is a repeat as a whole, whatever follows. A phrase that is new may still begin or end like
others with the same trigger, at the edges of a repeated passage. Only these phrases have their suffixes sorted, up to
``length`` bytes; equal suffixes are then neighbours, ordered by their place in the corpus, and all but the first are repeats.

Each task settles what it can inside a chunk of texts before anything is shuffled, so that a passage or trigger that
stands everywhere sends a row or two for each chunk, not one for each text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkline.llm.texts import chunks, combine, mix
from inkline.session import read_back, work_path
from inkline.sources.tables import read_table

LENGTH = 100
GRAM = 40

# What is known of a phrase: nothing yet; that it stood earlier; or that others share its trigger.
NEW, REPEATED, EDGE = 0, 1, 2


def _doubling(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every ``width`` neighbours, from joins over half as many."""
    whole, done, power, size = None, 0, values, 1
    while True:
        if width & size:
            part = power[done:]
            whole = part if whole is None else join(whole[: len(part)], part[: len(whole)])
            done += size
        if done == width:
            return whole[: max(0, len(values) - width + 1)]
        power, size = join(power[:-size], power[size:]), 2 * size


def phrases(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """For each phrase: hash of its trigger, hash of its bytes, start, and number of stretches that start in it, one at each byte."""
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    letters = mix(np.frombuffer(text, np.uint8) + np.uint64(1))
    grams = _doubling(letters, GRAM, combine)
    stretches = _doubling(letters, length, combine)
    # The upper half of a gram's hash, with its position below: of equal grams, the first one is the trigger.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    trigger = (_doubling(ranked, length - GRAM + 1, np.minimum) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    count = np.diff(np.append(start, len(trigger)))
    # A trigger is in fewer than ``length`` stretches, so the first and the last one hold all bytes of its phrase.
    whole = combine(stretches[start], combine(stretches[start + count - 1], count.astype(np.uint64)))
    return grams[trigger[start]], whole, start, count


def _corpus_order(docs: pa.StructArray) -> np.ndarray:
    """Rows in the order that Spark gives to ``doc``: by id, nulls first, then by hash."""
    table = pa.table({"id": docs.field("id"), "hash": docs.field("hash")})
    return pc.sort_indices(table, sort_keys=[("id", "ascending"), ("hash", "ascending")], null_placement="at_start").to_numpy()


def _state_in_chunk(trigger: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The state of each phrase of a chunk in corpus order, as far as the chunk tells.

    Of a trigger's distinct phrases the least and the greatest stay ``NEW``: they tell other chunks that there are several.
    """
    state = np.full(len(phrase), REPEATED, np.int32)
    _, first = np.unique(phrase, return_index=True)
    state[first] = NEW
    first = first[np.argsort(trigger[first], kind="stable")]
    same = trigger[first[1:]] == trigger[first[:-1]]
    state[first[1:-1][same[1:] & same[:-1]]] = EDGE
    return state


def _join_repeated(row: np.ndarray, start: np.ndarray, count: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries to keep and their counts, once ``repeated`` entries that follow each other in a text are one."""
    follows = repeated[1:] & repeated[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + count[:-1])
    at = np.flatnonzero(np.concatenate([[True], ~follows])[: len(row)])
    return at, np.add.reduceat(count, at) if len(at) else count


def _map_chunks(docs: DataFrame, columns: str, function) -> DataFrame:
    """``doc`` and ``columns`` of the entries that ``function`` makes of the rows of each chunk in corpus order.

    ``docs`` has ``doc``, ``text`` and perhaps more. ``function`` takes the chunk's columns but ``doc``, as lists, and
    returns for each entry the number of its row, and the columns.
    """
    schema = StructType([docs.schema["doc"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for part in chunks(batch.column(1).to_pylist()):
                piece = batch.slice(part.start, part.stop - part.start)
                piece = piece.take(pa.array(_corpus_order(piece.column(0))))
                row, *made = function(*(column.to_pylist() for column in piece.columns[1:]))
                arrays = [piece.column(0).take(pa.array(row)), *map(pa.array, made)]
                yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, arrow, strict=True)], schema=arrow)

    return docs.mapInArrow(run, schema)


def parse(docs: DataFrame, length: int) -> DataFrame:
    """The phrases of ``docs`` (``doc`` and ``text``): ``doc``, ``trigger``, ``phrase``, ``start``, ``count`` and ``state``.

    Phrases whose state is known have hashes of their own in place of the trigger, so that they spread over all tasks.
    """

    def describe(texts):
        made = [phrases(text.encode(), length) for text in texts]
        row = np.repeat(np.arange(len(made)), [len(m[0]) for m in made])
        trigger, phrase, start, count = (np.concatenate(column) for column in zip(*made, strict=True))
        state = _state_in_chunk(trigger, phrase)
        at, count = _join_repeated(row, start, count, state == REPEATED)
        row, trigger, phrase, start, state = (column[at] for column in (row, trigger, phrase, start, state))
        known = state != NEW
        trigger = np.where(known, combine(phrase, start.astype(np.uint64)), trigger)
        return row, trigger.view(np.int64), np.where(known, np.uint64(0), phrase).view(np.int64), start, count, state

    return _map_chunks(docs, "trigger bigint, phrase bigint, start int, count int, state int", describe)


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where stretches of ``length`` bytes start that also start earlier: ``doc``, ``start`` and ``count``, one after the other.

    ``docs`` has ``doc``, a struct that orders the corpus, and ``text``.
    """
    alike = Window.partitionBy("trigger")
    earlier = F.lag("phrase").over(alike.orderBy("phrase", "doc", "start")) == F.col("phrase")
    several = F.min("phrase").over(alike) != F.max("phrase").over(alike)
    state = F.when(F.col("state") != NEW, F.col("state")).when(F.col("earlier"), REPEATED).when(F.col("several"), EDGE)
    parsed = parse(docs, length).withColumn("earlier", earlier).withColumn("several", several)
    found = parsed.select("doc", "start", "count", state.alias("state")).where("state IS NOT NULL")
    path = work_path(docs.sparkSession, "repeats")
    found.write.parquet(path)
    found = read_back(found, path)
    edges = found.where(F.col("state") == EDGE).drop("state")
    return found.where(F.col("state") == REPEATED).drop("state").unionByName(repeated_suffixes(docs, edges, length))


def repeated_suffixes(docs: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Suffixes of the phrases at ``edges`` whose first ``length`` bytes also start an earlier suffix: ``doc``, ``start``, ``count``."""
    wanted = edges.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    joined = docs.join(wanted, "doc").select("doc", "text", "starts", "counts")

    def describe(texts, starts, counts):
        places, suffixes = [], []
        for text, start, count in zip(texts, starts, counts, strict=True):
            at = np.sort(np.concatenate([np.arange(s, s + n) for s, n in zip(start, count, strict=True)]))
            letters = mix(np.frombuffer(text.encode(), np.uint8) + np.uint64(1))
            places.append(at)
            suffixes.append(_doubling(letters, length, combine)[at])
        row = np.repeat(np.arange(len(texts)), list(map(len, places)))
        start, suffix = np.concatenate(places), np.concatenate(suffixes)
        repeated = np.ones(len(row), bool)
        repeated[np.unique(suffix, return_index=True)[1]] = False
        at, count = _join_repeated(row, start, np.ones(len(row), np.int64), repeated)
        row, start, suffix, repeated = row[at], start[at], suffix[at], repeated[at]
        suffix = np.where(repeated, combine(suffix, start.astype(np.uint64)), suffix)
        return row, suffix.view(np.int64), start, count, repeated

    suffixes = _map_chunks(joined, "suffix bigint, start int, count int, repeated boolean", describe)
    order = Window.partitionBy("suffix").orderBy("doc", "start")
    return suffixes.withColumn("rank", F.row_number().over(order)).where("repeated OR rank > 1").select("doc", "start", "count")


def spans(starts: list[int], counts: list[int], length: int) -> list[tuple[int, int]]:
    """The bytes that stretches of ``length`` cover, as maximal runs."""
    if not starts:
        return []
    start, count = np.array(starts), np.array(counts)
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + count)[order] - 1 + length)
    new = np.flatnonzero(start[1:] > end[:-1]) + 1
    return list(zip(start[[0, *new]].tolist(), end[[*(new - 1), -1]].tolist(), strict=True))


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, number of bytes, removed ``spans`` of bytes, and the ``kept`` bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a row of smaller id, or earlier in
    the same text. Rows that repeat an id are ordered by a hash of their texts; rows that repeat both are one row of
    the corpus, each treated alike. A null id comes first, and null and empty texts have no bytes.
    """
    repeated = not docs.groupBy(id_col).count().where("count > 1").isEmpty()
    text_hash = F.xxhash64(text_col) if repeated else F.lit(0).cast("long")
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), text_hash.alias("hash")).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = find_repeats(keyed.dropDuplicates(["doc"]) if repeated else keyed, length)
    found = found.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    joined = keyed.join(found, "doc", "left").select(F.col("doc.id").alias(id_col), "text", "starts", "counts")

    schema = StructType([joined.schema[id_col], *StructType.fromDDL("n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")])

    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            _, texts, starts, counts = (column.to_pylist() for column in batch.columns)
            for part in chunks(texts):
                raw = [text.encode() for text in texts[part]]
                gone = [spans(a or [], b or [], length) for a, b in zip(starts[part], counts[part], strict=True)]
                kept = [b"".join(r[a:b] for a, b in zip([0, *(e for _, e in g)], [*(s for s, _ in g), len(r)], strict=True)) for r, g in zip(raw, gone, strict=True)]
                columns = [batch.column(0).slice(part.start, part.stop - part.start), list(map(len, raw)), [[{"start": a, "end": b} for a, b in g] for g in gone], kept]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return joined.mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document: sizes, and a digest of the bytes that stay."""
    made = remove_repeats(read_table(spark, tables_dir, "documents"))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return made.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
