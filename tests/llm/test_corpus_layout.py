"""Sharding and mixing: exact laws over small tables with odd rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm.mixing import mixed, mixture
from pitwall.llm.sharding import stratified_shards, stretch_of

SCHEMA = "doc_id long, text string, source string, shard string, t_size string, size string"


def documents(spark, rows):
    """Rows of (id, text, source) with columns whose names the operators use, too."""
    return spark.createDataFrame([(*r, "old", "mine", "big") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, f"text {i} " * (i % 7), "hot" if i % 3 else f"s{i % 4}") for i in range(300)]
    rows += [(None, None, None), (7, "again", None), (7, "again", None), (8, "", "s1"), (9, "long " * 50_000, "s2")]
    return documents(spark, rows)


def test_shards_are_even_gapless_and_follow_the_mixture(odd):
    rows = stratified_shards(odd, 8).collect()
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        sources[r.source][r.shard] += 1
    assert len(rows) == 305 and sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for counts in sources.values():
        # A source strays by one row, and by its share of what the others stray.
        share = sum(counts.values()) / len(rows)
        assert all(abs(counts[s] - sum(counts.values()) / 8) <= 2 + share * len(sources) / 2 for s in range(8))
    assert {r.t_size for r in rows} == {"mine"}


def test_stretches_of_sources_with_billions_of_rows(spark):
    ranks = [(total * 1024 * k // 64 + d, total) for total in (64, 640, 20 * 10**9, 10**12) for k in range(1, 64) for d in (-1, 0, 1)]
    found = spark.createDataFrame(ranks, "r long, t long").select("r", "t", stretch_of("r", "t", 4096)).collect()
    assert all(stretch == r * 4096 // (1024 * t) for r, t, stretch in found)


def test_sharding_few_or_no_rows(spark):
    assert stratified_shards(documents(spark, []), 8).count() == 0
    few = stratified_shards(documents(spark, [(1, "a", "s"), (2, "b", "t")]), 8).collect()
    assert {r.slot for r in few} == {0} and len({r.shard for r in few}) == 2


def shared_out(sizes, weights, repeats=3):
    """Targets by the plain rule: cap, share the excess again, until none is above."""
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(repeats * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: repeats * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > repeats * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mixture_meets_targets(odd):
    rows = mixture(odd).collect()
    assert all(r.size == len((r.text or "").split()) and r.taken == r.copies * r.size and r.copies <= 3 for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    order = sorted(s for s in sizes if s is not None) + [None]
    targets = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    taken = Counter()
    for r in rows:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    for source, target in targets.items():
        longest = max(r.size for r in rows if r.source == source)
        assert abs(taken[source] - target) <= longest / 2 + 1 + 0.002 * target
    again = mixture(odd).select("doc_id", "taken").collect()
    assert Counter(map(tuple, again)) == Counter((r.doc_id, r.taken) for r in rows)


def test_more_sources_than_blocks(spark):
    rows = mixture(documents(spark, [(i, "five words in each text", f"host{i}") for i in range(400)]), weights=(1,), blocks=100).collect()
    assert [r.copies for r in rows] == [1] * 400
    assert max(Counter(r.shards[0] for r in rows).values()) < 100


def test_mix_repeats_rows_as_counted(odd):
    copies = mixture(odd).agg(F.sum("copies")).first()[0]
    mix = mixed(odd)
    assert mix.columns == odd.columns and mix.count() == copies


def test_mixing_without_words(spark):
    assert mixture(documents(spark, [])).count() == 0
    rows = mixture(documents(spark, [(1, None, "a"), (2, " \n", None)])).collect()
    assert [r.taken for r in rows] == [0, 0]
