"""Near-duplicate classes against comparing all pairs."""

import random
import tracemalloc

import numpy as np
import pandas as pd

from pitwall.llm import near_duplicates
from pitwall.llm.components import components
from pitwall.llm.near_duplicates import aligned, near_duplicate_classes, one_of_each, shingles, similar


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_alignment_finds_the_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        a = [rng.randrange(12) for _ in range(rng.randrange(1, 60))]
        b = [x for x in a if rng.random() > 0.06] or [1]
        if rng.random() < 0.5:
            b.insert(rng.randrange(len(b) + 1), rng.randrange(12))
        if min(len(a), len(b)) >= 4 / 9 * (len(a) + len(b)):
            assert aligned(np.array(a, np.uint64), np.array(b, np.uint64)) == longest_common(a, b)


def texts(rng):
    """Invented word rows: originals, copies with few or many words changed."""
    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    out = []
    for i in range(25):
        base = words(rng.randrange(60, 400))
        out.append(base)
        for changes in (1, len(base) // 60, len(base) // 4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new"
            out.append(copy)
    passage = words(80)  # shared by many texts that are otherwise different
    out += [words(60) + passage for _ in range(40)]
    return [" ".join(t) for t in out]


def test_long_texts_are_aligned_in_little_memory():
    """Made-up texts of many words that differ near both ends, so nearly all is aligned."""
    a = np.arange(60_000, dtype=np.uint64)
    b = np.r_[a[:5], np.uint64(10**6), a[5:-5], np.uint64(10**6 + 1), a[-5:]]
    tracemalloc.start()
    assert aligned(a, b) == len(a)
    assert tracemalloc.get_traced_memory()[1] < 40e6
    tracemalloc.stop()


def test_classes_equal_those_of_all_pairs(spark):
    docs = texts(random.Random(11))
    docs += docs[:5] * 30  # exact copies
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if root(i) != root(j) and similar(docs[i].encode(), docs[j].encode()):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, class_id string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert found == {i: root(i) for i in range(len(docs))}
    kept = one_of_each(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(found.values())


def test_pairs_within_a_crowd_of_half_similar_texts(spark):
    """Invented texts: all vary one passage, but only two of each family are similar."""
    rng, passage, docs = random.Random(5), [f"w{i}" for i in range(200)], []
    for family in range(60):
        base = list(passage)
        for at in rng.sample(range(0, 200, 10), 6):
            base[at + 5] = f"f{family}"
        docs += [" ".join(base), " ".join([*base, "end"])]
    assert not similar(docs[0].encode(), docs[2].encode()) and similar(docs[0].encode(), docs[1].encode())
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    families = {i for i in range(len(docs)) if found[i] == found[i ^ 1]}
    assert families == set(range(len(docs)))


def test_every_pair_among_filled_in_templates(spark):
    """Invented texts: one template with six fields; two texts of a pair agree in two of them."""
    docs = []
    for i in range(300):
        text = [f"w{k}" for k in range(200)]
        for field in range(6):
            text[15 + 30 * field] = f"pair{i // 2}" if field < 2 else f"own{i}"
        docs.append(" ".join(text))
    assert similar(docs[0].encode(), docs[1].encode()) and not similar(docs[0].encode(), docs[2].encode())
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()} == {i: i - i % 2 for i in range(len(docs))}


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, " \n"), (6, "a b"), (7, "a  b"), (8, "a b"), (None, "a b"),
            (9, long_text), (10, long_text + " end"), (11, "b a"), (11, "b a")]
    found = [(r.doc_id, r.class_id) for r in near_duplicate_classes(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (6, 6), (7, 6), (8, 6), (None, 6), (9, 9), (10, 9), (11, 11), (11, 11)], key=str)
    kept = one_of_each(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 3, 5, 6, 9, 11]
    assert near_duplicate_classes(spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(41)] + [(100 + i, 100) for i in range(30)]


def test_short_texts_are_one_shingle():
    assert len(shingles(b"a b")) == 1 and len(shingles(b"a b c d e f")) == 2 and not len(shingles(b" "))


def test_shingles_of_many_texts_come_in_parts_of_bounded_size():
    texts = pd.Series([" ".join(f"word{i + j}" for j in range(400)).encode() for i in range(2000)])
    parts = list(near_duplicates.shingle_parts(texts))
    assert max(sum(map(len, part)) for part in parts) < near_duplicates.CHUNK_WORDS + 400
    together = [grams for part in parts for grams in part]
    assert len(together) == len(texts)
    assert all((a.view(np.uint64) == near_duplicates.shingles(t)).all() for a, t in zip(together, texts))


def test_texts_that_stay_are_not_shuffled_while_few_go(spark):
    docs = [(i, " ".join(f"t{i // 2 if i < 6 else i}w{k}" for k in range(30)), i) for i in range(40)]
    docs += [docs[20], docs[20], (1, docs[0][1], 99)]
    kept = one_of_each(spark.createDataFrame(docs, "doc_id long, text string, size long"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Window" not in plan
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4, *range(6, 40)]
