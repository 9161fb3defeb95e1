"""Operators over whole corpora: repeats, near duplicates, benchmark overlap, classifiers and the pipeline.

All texts are made up for the tests.
"""

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from inkline.llm import boosted_trees, chain_crf, decontaminate, near_duplicates, quality, repeats, toxicity
from inkline.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "tu", "sa") for b in ("rin", "dol", "vex", "pam", "qua")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(("", "", "s", "ed")) for _ in range(n))


def documents(spark, rows):
    """Rows of id and text, with columns whose names the operators also use."""
    return spark.createDataFrame([(i, text, "en", 1) for i, text in rows], "doc_id bigint, text string, component_id string, n_chars int")


ODD = [(1, None), (2, ""), (3, " \n"), (4, "word"), (5, "word"), (None, prose(1, 30)), (6, prose(1, 30)), (7, prose(2, 30)), (7, prose(2, 30)), (7, "other"), (8, prose(3, 4000))]


def remaining(texts, length=100):
    """By definition: drop each byte under a string of ``length`` bytes that started earlier."""
    seen, out = set(), []
    for text in texts:
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            part = raw[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(part)
        out.append((bytes(b for b, g in zip(raw, gone, strict=True) if not g), (b"\0" + bytes(gone)).count(b"\0\1")))
    return out


def test_repeats_equal_their_definition(spark):
    passage, other = prose(10, 60), prose(11, 25)
    texts = [prose(20, 50), passage, f"{prose(21, 9)} {passage} {prose(22, 9)}", f"{passage[:180]}X{passage[181:]}", "ab" * 400, f"{'é' * 90}{other}", f"{other} {other[3:]} {'é' * 120}", "", "short", passage * 3]
    made = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, enumerate(texts))).collect()}
    for i, (kept, runs) in enumerate(remaining(texts)):
        assert (bytes(made[i].kept), len(made[i].spans)) == (kept, runs), i
        assert made[i].n_bytes == len(texts[i].encode())


def groups_by_definition(texts, size, percent):
    """Smallest linked position of each text, from all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, size):
    pick, texts = random.Random(5), [None, "", "one", "One", "one two"]
    for seed in range(12):
        words = prose(seed, 120).split()
        texts.append(" ".join(words))
        for _ in range(pick.choice((0, 1, 3, 15))):
            copy = list(words)
            for _ in range(pick.choice((0, 1, 2, 4, 9))):
                copy[pick.randrange(len(copy))] = pick.choice(WORDS)
            texts.append(" ".join(copy))
    rows = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, enumerate(texts)), size).collect()}
    assert [rows[i] for i in range(len(texts))] == groups_by_definition(texts, size, 80)


def test_large_groups_of_uneven_copies_equal_all_pairs(spark):
    pick, size = random.Random(8), 2000
    template = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(size):
        own = set(pick.sample(range(100), pick.randint(3, 20)))
        texts.append(" ".join(f"x{i}n{k}" if k in own else word for k, word in enumerate(template)))
    # With runs of one word, each changed word changes one shingle.
    has = np.array([[word[0] == "w" for word in text.split()] for text in texts], dtype=np.int32)
    shared = has @ has.T
    group = np.arange(size)
    for i, j in zip(*np.nonzero(np.triu(100 * shared >= 80 * (200 - shared), 1)), strict=True):
        if group[i] != group[j]:
            group[group == max(group[i], group[j])] = min(group[i], group[j])
    rows = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, enumerate(texts)), 1).collect()}
    assert [rows[i] for i in range(size)] == group.tolist()


def test_components_of_a_long_path(spark):
    order = random.Random(3).sample(range(40), 40)
    links = [(a, b) for a, b in zip(order, order[1:], strict=False)] + [(100, 101), (101, 101), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert {k: v for k, v in found.items() if k != v} == {**{i: 0 for i in range(1, 40)}, 101: 100}


def test_overlap_equals_expected_sql(spark, data_root, tmp_path):
    items = [(1, prose(30, 25)), (2, "mi lo"), (3, "solo"), (4, None), (5, prose(31, 10)), (6, prose(30, 25)), (7, "")]
    texts = [prose(30, 25), f"Ka, {prose(30, 25)[30:]}", "x mi, LO! mi lo", "solo solo", None, prose(31, 10)[:-4], f"{prose(31, 10)} a {prose(31, 10)}", prose(32, 50)]
    docs = documents(spark, enumerate(texts))
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    for folder in (str(tmp_path), os.path.join(data_root, "sf0.001")):
        with duckdb.connect() as db:
            for name in ("documents", "benchmark"):
                path = f"{folder}/{name}.parquet"
                db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path if os.path.isfile(path) else path + '/*.parquet'}')")
            want = sorted(db.execute(decontaminate.BENCHMARK_OVERLAP_SQL).fetchall())
        assert sorted(tuple(r) for r in decontaminate.benchmark_overlap(spark, folder).drop("items", "near").collect()) == want


def test_items_whose_words_stand_near_each_other(spark):
    item = prose(40, 30)
    halves = item.split()
    docs = documents(spark, [(1, " ".join(halves[15:] + halves[:15])), (2, prose(41, 30))])
    pairs = decontaminate.numbered_pairs(spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    near = decontaminate.find_near(decontaminate.build_index(docs, pairs), pairs, 60)
    assert {r.doc.id for r in near.collect()} == {1}


def test_changed_and_reordered_copies_are_listed(spark):
    items = {1: prose(40, 30), 2: prose(42, 200)}
    changed = [word if i % 8 else "other" for i, word in enumerate(items[2].split())]
    parts = [items[1].split()[i : i + 6] for i in range(0, 30, 6)]
    texts = [" ".join(sum(reversed(parts), [])), f"{prose(43, 77)} {' '.join(changed)}", prose(41, 300)]
    found = decontaminate.contamination(documents(spark, enumerate(texts)), spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].n_hit for i in range(3)] == [0, 0, 0]
    assert [[n.item_id for n in rows[i].near] for i in range(3)] == [[1], [2], []]
    assert 0.6 <= rows[1].near[0].share < 1


def test_toxic_words_in_scripts_of_several_bytes(spark):
    # Invented sentences: the telling word stands inside a run without spaces, or differs after its second letter.
    pairs = [("今天我们去公园坏蛋散步", "今天我们去公园朋友散步"), ("это дурной день", "это дубовый день")]
    for toxic, ordinary in pairs:
        labelled = spark.createDataFrame([(1, toxic), (0, ordinary)] * 20, "label int, text string")
        scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, [(1, toxic), (0, ordinary)]), labelled, labelled).collect()}
        assert scores[1] > 0.5 > scores[0]


def test_word_ratios_equal_a_plain_version(spark):
    pick = random.Random(5)
    texts = [(kind, " ".join(pick.choice(WORDS[: 12 + 6 * (kind % 2)]) + pick.choice(("", "s")) for _ in range(12))) for kind in (0, 1, 0, 1, 2, 3) * 15]
    told = toxicity.telling_beginnings(toxicity.count_beginnings(spark.createDataFrame(texts, "kind int, text string"))).collect()
    assert told
    for name, kinds in (("first", (0, 1)), ("final", (0, 1, 2, 3))):
        counts = ({}, {})
        for kind, text in texts:
            for word in set(text.split()) if kind in kinds else ():
                for size, beginning in [(0, word), *((n, word[:n]) for n in range(1, len(word) + 1))]:
                    mine = counts[kind % 2].setdefault(size, {})
                    mine[beginning] = mine.get(beginning, 0) + 1
        expected = {}
        for size, toxic in counts[1].items():
            ordinary = counts[0][size]
            for beginning in toxic:
                n = [side.get(beginning, 0) for side in (ordinary, toxic)]
                if n[1] <= toxicity.DISCOUNT:
                    continue
                all_n = [sum(side.values()) for side in (ordinary, toxic)]
                freed = [sum(min(c, toxicity.DISCOUNT) for c in side.values()) for side in (ordinary, toxic)]
                p = [(max(n[k] - toxicity.DISCOUNT, 0) + freed[k] * sum(n) / sum(all_n)) / all_n[k] for k in (0, 1)]
                if np.log(p[1] / p[0]) >= toxicity.CLEAR:
                    expected[size, beginning] = np.log(p[1] / p[0])
        found = {(r["size"], r.beginning): r[name] for r in told if r[name] is not None}
        assert found.keys() == expected.keys() and np.allclose([found[k] for k in expected], list(expected.values()))


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    bench = spark.createDataFrame([(1, prose(2, 30))], "item_id bigint, text string")
    assert repeats.remove_repeats(docs).count() == len(ODD)
    overlap = decontaminate.contamination(docs, bench)
    assert sorted((r.doc_id, r.n_hit) for r in overlap.collect() if r.n_hit) == [(7, 30), (7, 30)]
    assert decontaminate.remove_contaminated(docs, bench).count() == len(ODD) - 2
    found = near_duplicates.near_duplicates(docs)
    assert {r.doc_id: r.component_id for r in found.collect() if not r.kept} == {5: 4}
    first = near_duplicates.keep_first(docs)
    assert first.columns == docs.columns
    assert sorted(first.toPandas()["doc_id"].dropna()) == [1, 2, 3, 4, 6, 7, 8]


def test_empty_tables(spark):
    docs = documents(spark, ODD).limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert repeats.remove_repeats(docs).isEmpty()
    assert near_duplicates.keep_first(docs).isEmpty()
    assert decontaminate.contamination(docs, items).isEmpty()
    assert {r.n_hit for r in decontaminate.contamination(documents(spark, ODD), items).collect()} == {0}
    model = quality.train(docs.selectExpr("1 AS label", "text"))
    assert model.probability(np.zeros((1, quality.N_STATISTICS)))[0] == 0.5
    labelled = docs.selectExpr("1 AS label", "text")
    assert {r.score for r in toxicity.score_toxicity(documents(spark, ODD), labelled, labelled).collect()} == {0.5}


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).random((3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = boosted_trees.fit(rows[:2000], labels[:2000])
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97


def test_viterbi_equals_trying_all_tag_sequences():
    pick = np.random.default_rng(2)
    model = chain_crf.ChainModel({}, pick.normal(size=(5, 3)), pick.normal(size=(3, 3)))
    sequences = [pick.integers(0, 5, (n, 2)) for n in (1, 4, 6, 2)]
    for sequence, tags in zip(sequences, chain_crf.decode(model, sequences), strict=True):
        scores = model.emit[sequence].sum(axis=1)

        def total(t, scores=scores):
            return sum(scores[i, a] for i, a in enumerate(t)) + sum(model.move[a, b] for a, b in zip(t, t[1:], strict=False))

        every = np.stack(np.meshgrid(*[range(3)] * len(sequence)), axis=-1).reshape(-1, len(sequence))
        assert total(tags) == pytest.approx(max(map(total, every)))


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = quality.quality_scores(spark, folder).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").toPandas()
    assert (good["predicted"] == good["quality"]).mean() > 0.97
    toxic = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").toPandas()
    ones = toxic["toxic"] == 1
    assert toxic.loc[ones, "predicted"].mean() > 0.9
    assert toxic.loc[~ones, "predicted"].mean() < 0.01


def test_pipeline_keeps_clean_texts_and_drops_the_rest(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    hit = {r.doc_id for r in decontaminate.benchmark_overlap(spark, folder).where("contaminated").select("doc_id").collect()}
    first = {r.doc_id for r in near_duplicates.near_duplicates(docs).where("kept").select("doc_id").collect()}
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    assert not kept & hit
    assert len((good & first) - hit - kept) <= 0.05 * len(good)
    digest = hashlib.sha256(str(sorted(kept)).encode()).hexdigest()
    assert digest == hashlib.sha256(str(sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect())).encode()).hexdigest()
