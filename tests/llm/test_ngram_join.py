"""Components of nearly equal shingle sets against comparing all pairs."""

import random
import re

from pitwall.llm import ngram_join, set_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                one, other = sorted((root(i), root(j)))
                parent[other] = one
    return [(i, len(s), root(i)) for i, s in enumerate(sets)]


def invented(rng):
    """Made-up word rows: copies with a few words changed, a crowd around one
    text, and a passage that many otherwise different texts share."""
    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    out = []
    for _ in range(40):
        base = words(rng.randrange(3, 300))
        out.append(base)
        for changes in (1, 1, 2, 4):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            out.append(copy)
    crowd, passage = words(180), words(60)
    for i in range(150):
        copy = list(crowd)
        for _ in range(rng.randrange(1, 6)):
            copy[rng.randrange(len(copy))] = f"own{i}"
        out += [copy, words(20) + passage]
    return [" ".join(t) for t in out]


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_ROWS", 20)
    texts = invented(random.Random(8))
    texts += [t.upper() for t in texts[:3]] + [texts[0]] * 40
    texts += [None, "", " \n\t", "One", "one ", "a b", "b a", "a\xa0b c d", "word " * 50, "word " * 60, "long text " * 30_000]
    texts += [" ".join(f"v{i}" for i in range(11)), " ".join(f"v{i}" for i in range(12)), " ".join(f"v{i}" for i in range(10))]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, n int")
    assert sorted(map(tuple, ngram_join.near_copies(df).collect())) == components(texts)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_join.near_copies(spark.createDataFrame([], schema)).count() == 0
    found = ngram_join.near_copies(spark.createDataFrame([(None, "a b c"), (4, "A b c"), (None, "x"), (3, None)], schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 0, 3), (4, 1, 4), (None, 1, 4), (None, 1, None)]


def test_pairs_of_a_crowd_grow_with_the_crowd(spark):
    """Made-up near copies of one text, many of them too different to link with each other."""
    def compared(copies):
        rng, seen = random.Random(3), []
        base = [f"w{i}" for i in range(150)]
        texts = []
        for i in range(copies):
            copy = list(base)
            for at in rng.sample(range(150), rng.randrange(6)):
                copy[at] = f"own{i}"
            texts.append(shingles(" ".join(copy)))
        grams = spark.createDataFrame([(i, len(t), " ".join(g)) for i, t in enumerate(texts) for g in t], "key long, size int, gram string")
        sets = dict(enumerate(texts))

        def verified(pairs):
            rows = pairs.collect()
            seen.append(len(rows))
            return spark.createDataFrame([r for r in rows if len(sets[r.a] & sets[r.b]) >= .9 * len(sets[r.a] | sets[r.b])], "a long, b long")

        set_join.linked_classes(grams, 0.9, verified)
        return sum(seen)

    assert compared(400) < 3 * compared(200)
