"""Pack documents into training sequences of equal length.

Each document is cut into whole sequences, and what is left of it is packed with the rests of others, largest first, into the first
sequence that has room. A tournament tree over the room of all sequences finds it. Documents are dealt at random into groups,
each packed by itself. The gaps that remain are filled by cutting the documents of the emptiest sequences.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from inkline.llm.texts import map_texts
from inkline.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
# About so many documents are packed together. Each brings less than one sequence of ids, so a group has at most some 16 MB.
GROUP_DOCUMENTS = 2048
# Words that a process remembers at most before it starts anew, and their greatest length in bytes.
CACHED = 700_000
CACHED_BYTES = 64
ID_BYTES = 4

_LOWER = bytes(range(256)).lower()
# Small Latin letters, which need no normalization, and what may follow them: signs that never join letters to one token.
_PLAIN = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]*)")
# The vocabulary writes bytes as characters: visible ones as they are, the others as those from 256 on, in order.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = dict(zip((b for b in range(256) if b not in _VISIBLE), range(256, 512)))

PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordIds(dict):
    """The ids of each word, as little-endian 32-bit numbers.

    No token of the vocabulary reaches over white space, or from letters to signs, and capitals count as small letters. So the
    ids of a text are those of its words in small letters, and each word is encoded once.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        else:
            if plain:
                found = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(_BYTE_NAMES))]
            else:
                found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= CACHED_BYTES:
            if len(self) >= CACHED:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        data = text.encode()
        # The names of special tokens are written in small letters only.
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.translate(_LOWER)).split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words known to this process, which later tasks go on with."""
    return WordIds(path)


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[int]]:
    """Indexes of ``sizes``, dealt into bins of ``room``: the largest first, each into the first bin with enough room left."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    # Each node holds the most room of any bin below it. The winner of every match stands above the two that played it.
    most = [room] * (2 * leaves)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        node, size = 1, sizes[item]
        while node < leaves:
            node *= 2
            if most[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins


def fill_gaps(bins: list[list[tuple[int, int, int]]], room: int) -> list[list[tuple[int, int, int]]]:
    """Fill the fullest bins with pieces (item, start, length) of the emptiest, cut where needed, so that one at most has a gap.

    That one is split into lengths that are powers of two, which need no padding.
    """
    bins = sorted((list(b) for b in bins), key=lambda b: -sum(n for _, _, n in b))
    last = len(bins) - 1
    for at, pieces in enumerate(bins):
        gap = room - sum(n for _, _, n in pieces)
        while gap and at < last:
            item, start, length = bins[last].pop()
            taken = min(gap, length)
            pieces.append((item, start + length - taken, taken))
            if taken < length:
                bins[last].append((item, start, length - taken))
            elif not bins[last]:
                last -= 1
            gap -= taken
        if gap:
            return bins[:at] + split_by_powers(pieces)
    return bins


def split_by_powers(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """``pieces`` cut into bins whose lengths are different powers of two, largest first."""
    total, made, left = sum(n for _, _, n in pieces), [], list(reversed(pieces))
    for bit in reversed(range(total.bit_length())):
        need = total & (1 << bit)
        if need:
            made.append([])
        while need:
            item, start, length = left.pop()
            taken = min(need, length)
            made[-1].append((item, start, taken))
            if taken < length:
                left.append((item, start + taken, length - taken))
            need -= taken
    return made


def pack(docs: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS, end_id: int = END_ID, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece of a document, with the sequence it stands in: ``doc_id`` and the columns of ``PIECES``.

    A document is the ids of its text and ``end_id``; a null or empty text is that id alone. ``start`` counts the
    document's ids before the piece, ``offset`` those of the sequence. Every id is in exactly one piece. A sequence holds
    ``room`` ids or a smaller power of two, so none needs padding. Rows that repeat an id, or have none, are
    documents of their own. Further columns are not read. An empty table gives no rows.
    """
    groups = max(1, -(-docs.count() // group_documents))
    end = np.array([end_id], "<u4").tobytes()

    def make():
        words = word_ids(vocabulary)

        def describe(texts: list[str]) -> dict[str, list]:
            made = {"doc_tokens": [], "whole": [], "rest": []}
            for text in texts:
                ids = words.of(text) + end
                cut = len(ids) // (room * ID_BYTES) * room * ID_BYTES
                made["doc_tokens"].append(len(ids) // ID_BYTES)
                made["whole"].append([crc32(ids[i : i + room * ID_BYTES]) for i in range(0, cut, room * ID_BYTES)])
                made["rest"].append(ids[cut:])
            return made

        return describe

    encoded = map_texts(docs, make, "doc_tokens bigint, whole array<bigint>, rest binary")
    encoded = encoded.withColumn("pack", F.pmod(F.xxhash64("doc_id", "rest"), F.lit(groups)))
    schema = StructType([encoded.schema["doc_id"], *StructType.fromDDL(PIECES)])

    def pack_group(table: pa.Table) -> pa.Table:
        # Rows come in any order, and are packed alike in each.
        names = [str(i) for i in table["doc_id"].to_pylist()]
        rests, tokens = table["rest"].to_pylist(), table["doc_tokens"].to_pylist()
        table = table.take(pa.array(sorted(range(len(names)), key=lambda i: (names[i], tokens[i], rests[i]))))
        tokens, whole, rests = (table[c].to_pylist() for c in ("doc_tokens", "whole", "rest"))
        sizes = [len(r) // ID_BYTES for r in rests]
        items = [i for i, n in enumerate(sizes) if n]
        bins = [[(items[i], 0, sizes[items[i]]) for i in b] for b in first_fit_decreasing([sizes[i] for i in items], room)]
        rows = [(i, k * room, room, crc, 0) for i, crcs in enumerate(whole) for k, crc in enumerate(crcs)]
        sequences = list(range(len(rows)))
        for number, pieces in enumerate(fill_gaps(bins, room), len(rows)):
            offset = 0
            for i, start, length in pieces:
                ids = memoryview(rests[i])[start * ID_BYTES : (start + length) * ID_BYTES]
                rows.append((i, len(whole[i]) * room + start, length, crc32(ids), offset))
                sequences.append(number)
                offset += length
        item, start, length, crc, offset = np.array(rows, np.int64).reshape(-1, 5).T
        first = table["pack"][0].as_py()
        made = [start, length, crc, np.array(tokens, np.int64)[item], first + groups * np.array(sequences, np.int64), offset]
        return pa.table([table["doc_id"].take(pa.array(item)), *map(pa.array, made)], names=schema.names)

    return encoded.groupBy("pack").applyInArrow(pack_group, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return pack(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
