"""Packed documents against the tokenizer itself, and trees and lists of any length against plain versions."""

import os
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from inkline.llm import packing
from inkline.llm.ranks import ranked, sums_to_end

# Made up for the test: texts of odd shapes.
TEXTS = [None, "", " ", "It's  the SAME line\n" * 3, "ΣΣ é ́x <|endoftext|>y 한국어 text\x1cand\x85more", "word " * 9000, "a" * 3000, "same", "same", "<|ENDOFTEXT|> It's we're DON'T, x`s y_z a1b2 (end).\" --no", "İI K naïve, Straße!"]


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def check(texts, pieces, room=packing.SEQUENCE_TOKENS):
    """Every id of every text is in exactly one piece, and every sequence is gapless and needs no padding."""
    tokenizer = Tokenizer.from_file(vocabulary())
    ids = {k: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_ID], "<u4") for k, t in texts}
    reached, sequences = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        reached[p.doc_id] += p.length
        assert p.ids_crc32 == crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert reached == {k: len(v) for k, v in ids.items()}
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]]
        assert ends[-1] == room or ends[-1] < room and ends[-1] & (ends[-1] - 1) == 0


def test_every_id_is_packed_once(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    check(list(enumerate(TEXTS)), packing.pack(docs, vocabulary()).collect())
    check(list(enumerate(TEXTS)), packing.pack(docs, vocabulary(), room=64, group_documents=2).collect(), room=64)
    assert packing.pack(docs.limit(0), vocabulary()).collect() == []


def test_documents_without_or_with_equal_ids_are_packed(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, "c")], "doc_id bigint, text string")
    assert sum(p.length for p in packing.pack(docs, vocabulary()).collect()) == 11


def test_all_documents_of_a_table(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    check([(r.doc_id, r.text) for r in docs.collect()], packing.packed_documents(spark, tiny).collect())


def test_first_fit_equals_a_plain_search():
    sizes = [int(n) for n in np.random.default_rng(1).integers(1, 60, 300)]
    room, plain = 64, []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = next((b for b in plain if sum(sizes[k] for k in b) + sizes[i] <= room), None)
        plain.append([i]) if fits is None else fits.append(i)
    assert packing.first_fit_decreasing(sizes, room) == plain
    assert packing.first_fit_decreasing([], room) == []


def test_sums_along_a_long_list(spark):
    order = np.random.default_rng(2).permutation(2000).tolist()
    links = [(a, b, i, 1) for i, (a, b) in enumerate(zip(order, [*order[1:], None]))]
    got = sums_to_end(spark.createDataFrame(links, "id bigint, next bigint, x bigint, n bigint"), ["x", "n"], one_task=100, station_every=8)
    assert {r.id: (r.x, r.n) for r in got.collect()} == {a: (sum(range(i, 2000)), 2000 - i) for i, a in enumerate(order)}


def test_ranks_in_groups_over_several_tasks(spark):
    rows = [(g, v) for g in range(3) for v in range(g * 400 + 1)]
    frame = spark.createDataFrame(rows, "g int, v int").repartition(7)
    got = ranked(frame, "g", ["v"], spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "g int, name string")).collect()
    assert sorted((r.g, r.v, r["rank"], r.size, r.name) for r in got) == [(g, v, v, g * 400 + 1, "abc"[g]) for g, v in rows]
    assert sorted(got, key=lambda r: r.place) == sorted(got, key=lambda r: (r.g, r.v))
