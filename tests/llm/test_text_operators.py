"""Contamination, quality, tokens, licences, pages, languages and toxicity.

All texts are made up for the tests, insults included.
"""

import random
import re

import numpy as np
import pytest

from pitwall.llm import contamination, language_id, licenses, quality_rules, token_counts, toxicity, url_filter

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "?!"), (5, "word"), (5, "word"), (None, "a b c"), (6, "very long " * 40_000)]
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def frame(spark, rows):
    """The columns ``score`` and ``found`` clash with names that operators use."""
    return spark.createDataFrame([(*r, 1.5, "f") for r in rows], "doc_id long, text string, score double, found string")


def covered(text, items):
    """Hit words and items of a text, by comparing every window."""
    def words(t):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, names = words(text), set(), set()
    for name, item in items:
        other = words(item)
        size = min(10, len(other))
        for i in range(len(other) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == other[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    return len(own), len(hit), sorted(names)


def test_contamination_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 40)  # several blocks of items
    rng = random.Random(5)
    some = [f"w{i}" if i % 3 else f"É{i}" for i in range(6)]
    items = [(str(i), " ".join(rng.choice(some) for _ in range(rng.choice([0, 2, 9, 10, 14])))) for i in range(12)]
    docs = [(i, " ".join(rng.choice(some + ["other", "W1,"]) for _ in range(rng.randrange(120)))) for i in range(60)] + ODD
    docs += [(100 + i, f"Start. {item.upper()} and {item}!") for i, (_, item) in enumerate(items)]
    benchmark = spark.createDataFrame(items + [("none", None)], "item_id string, text string")
    found = contamination.contamination(frame(spark, docs), benchmark).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == covered(r.text, items), r.text
    clean = contamination.decontaminated(frame(spark, [(1, "Keep this. " + "one two three four five six seven eight nine ten"), (2, "clean"), (3, None)]),
                                         spark.createDataFrame([("a", "One two, three four five six seven eight nine ten")], "item_id string, text string"))
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["Keep this. \n", "clean", None]
    assert contamination.contamination(frame(spark, []), benchmark).count() == 0
    assert contamination.contamination(frame(spark, ODD), benchmark.limit(0)).count() == len(ODD)


def test_quality_counts_and_verdicts(spark):
    assert quality_rules.counts("a b c a b c\nx\nx é#".encode())[:5] == (9, 10, 1, 0, 6)
    assert quality_rules.counts(b"x y\nx y\n\n\nx y")[3] == 2
    rng = random.Random(2)

    def prose(n, end=""):
        return " ".join(rng.choice(["the", "of", "and", "house", "river", "walks", "green", "stone", "under", f"n{rng.randrange(999)}"]) + end
                        for _ in range(n))
    rows = [(i, prose(150)) for i in range(300)] + [(1000 + i, prose(150, "%%%")) for i in range(30)]
    judged = {r.doc_id: r for r in quality_rules.judged(frame(spark, rows + [(2000, prose(20)), (2001, "same words here " * 60)])).collect()}
    assert all(judged[i].kept for i in range(300))
    assert not any(judged[1000 + i].kept for i in range(30))
    assert judged[2000].base_failed and judged[2001].base_failed
    assert quality_rules.judged(frame(spark, ODD)).where("kept").count() == 0
    assert quality_rules.judged(frame(spark, [])).count() == 0


def test_tokens_are_the_best_segmentation(spark):
    rng = random.Random(4)
    pieces = {"▁": -3.0, **{c: -5.0 - i / 10 for i, c in enumerate("abcd")}}
    pieces |= {"".join(rng.choice("▁abcd") for _ in range(rng.randrange(2, 5))): -rng.uniform(2, 9) for _ in range(40)}

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(pieces[word[:n]] + s, t - 1) for n in range(1, len(word) + 1) if word[:n] in pieces for s, t in [best(word[n:])]]
        return max(ways)

    trie = token_counts.Trie(pieces)
    for _ in range(300):
        word = "▁" + "".join(rng.choice("abcd") for _ in range(rng.randrange(1, 9)))
        assert trie.count(word) == -best(word)[1]
    counts = [(r.n_pretokens, r.n_tokens) for r in token_counts.token_counts(frame(spark, ODD), pieces).collect()]
    assert counts[:3] == [(0, 0)] * 3 and len(counts) == len(ODD)
    assert trie.count("▁é") == 3  # the mark and two bytes


def test_licenses_by_line_paragraph_and_whole(spark):
    mit = licenses.NOTICES["MIT"][4]
    rows = [(11, "Some text.\nreleased under the mit licence\nMore."), (12, "(c) 2020 Ann Example\n\n" + mit.upper()),
            (13, "Code.\n\n" + mit + "\n\nMore."), (14, "He released it under the MIT License yesterday."), *ODD]
    found = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scanned(frame(spark, rows), licenses.known_digests(spark)).collect()}
    assert found[11] == (["MIT"], False) and found[12] == (["MIT"], True) and found[13] == (["MIT"], False)
    assert all(found[i] == ([], False) for i in (14, 1, 2, 5, 6, None))


def test_hosts_are_linked_by_links_to_them_only(spark):
    html = """<a href="/share?u=http://bad.net/">1</a> <a data-href="http://worse.net/" href="/x">2</a>
              <a href=HTTPS://Good.org/a>3</a> <a href="//near.com/b">4</a> <a href="mailto:x">5</a>"""
    links = url_filter.host_links(spark.createDataFrame([("own.com", html), ("own.com", None)], "host string, html string"))
    assert sorted((r.source, r.target, r.share) for r in links.collect()) == [("own.com", "good.org", 0.5), ("own.com", "near.com", 0.5)]


def test_letters_are_no_numbers():
    assert [language_id.has_letter(t) for t in ("½", "12²_Ⅷ", "½ é", "東", "")] == [False, False, True, True, False]


def test_pages_by_rule_and_by_links(spark):
    rules = url_filter.rule_table(spark, [("block", "bad.net/"), ("allow", "ok.bad.net/en/"), ("allow", "good.org/")])
    link = '<p><a class="x" href="{}">there</a>'
    rows = [("https://WWW.bad.net/a?b#c", None), ("http://ok.bad.net/en/1", ""), ("http://ok.bad.net/de", ""), ("http://notbad.net", ""),
            ("http://farm.com/x", link.format("http://www.bad.net/") * 5), ("http://good.org/", link.format("//friend.com/z")),
            ("http://friend.com/", ""), (None, "x"), ("nothing", "x")]
    found = url_filter.judged(spark.createDataFrame([(*r, "h") for r in rows], "url string, html string, rule_host string"), rules).collect()
    by = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert by["https://WWW.bad.net/a?b#c"] == ("www.bad.net", "/a", "bad.net/", "block")
    assert by["http://ok.bad.net/en/1"][2:] == ("ok.bad.net/en/", "allow")
    assert by["http://ok.bad.net/de"][2:] == ("bad.net/", "block")
    assert by["http://notbad.net"] == ("notbad.net", "", None, "allow")
    assert by["http://farm.com/x"][2:] == (None, "block") and by["http://friend.com/"][2:] == (None, "allow")
    assert by[None] == by["nothing"] == ("", "", None, "allow") and len(found) == len(rows)


def test_distrust_fades_along_a_chain_of_hosts(spark):
    """Each host links to the one before it; the first has 10 blocked pages, the others 5 undecided ones."""
    rows = [(f"http://h0.bad/{i}", "") for i in range(10)]
    rows += [(f"http://h{k}.com/{i}", f'<a href="http://h{k - 1}.{"bad" if k == 1 else "com"}/">x</a>')
             for k in range(1, 11) for i in range(5)]
    found = url_filter.judged(spark.createDataFrame(rows, "url string, html string"), url_filter.rule_table(spark, [("block", "bad/")]))
    blocked = {r.host for r in found.where("verdict = 'block'").collect()}
    distrust = [10 * 0.15 * 0.85 ** k for k in range(11)]
    assert blocked == {"h0.bad"} | {f"h{k}.com" for k in range(1, 11) if distrust[k] > 0.4 * (distrust[k] + 0.15 * 5)}


@pytest.fixture(scope="module")
def corpus(spark, tiny):
    return spark.read.parquet(f"{tiny}/documents.parquet")


def test_languages_of_held_out_texts(spark, corpus):
    model = language_id.fitted(corpus.where("doc_id % 4 != 0"))
    rows = language_id.identified(corpus.where("doc_id % 4 = 0"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = language_id.identified(frame(spark, ODD), model).collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd)
    assert language_id.accepted(frame(spark, ODD[:4]), model).count() == 0


def test_toxic_texts_score_higher(spark):
    rng = random.Random(9)

    def text(toxic):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(40)}" for _ in range(60)]
        if toxic:
            for _ in range(3):
                words[rng.randrange(60)] = "zorgle" + rng.choice(["", "ish", "s"])
        return " ".join(words)
    rows = [(int(i % 5 == 0), text(i % 5 == 0)) for i in range(900)]
    model = toxicity.fitted(spark.createDataFrame(rows[:700] + [(None, "x"), (1, None)], "toxic int, text string"))
    held = rows[700:]
    scores = model.scores([t.encode() for _, t in held])
    assert np.mean((scores >= 0.5) == np.array([label for label, _ in held])) > 0.97
    odd = toxicity.scored(frame(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.fitted(spark.createDataFrame([], "toxic int, text string")).scores([b"x"])[0] < 0.1
