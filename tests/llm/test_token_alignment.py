"""Token alignment against a plain comparison of all tokens of each text."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from pitwall.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The quick brown fox.", "Schöne Grüße, 東京 🙂!", " two  spaces\nand\ttabs ", "<|endoftext|> and <s> are text", None, "",
         "The quick brown fox.", "a", "x" * 300, "unbelievable straightforwardness " * 20, "\x00▁ odd", "ﬁ ligature"]


def brute_force(texts):
    a, b = (make(open(path, "rb").read()) for make, path in zip((token_alignment.byte_level_tokens, token_alignment.piece_tokens), FILES))
    rows, documents = [], Counter()
    for text in texts:
        ids = (list(a[0](" " + text)), b[0](text)) if text else ([], [])
        if any(b"".join(t[i] for i in own) != (" " + text).encode() for own, t in zip(ids, (a[1], b[1])) if text):
            ids = [], []
        spans = []
        for own, tokens in zip(ids, (a[1], b[1])):
            ends = np.cumsum([0, *[len(tokens[i]) for i in own]])
            spans.append([(i, s, e) for i, s, e in zip(own, ends, ends[1:])])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [tuple([i for i, _, e in side if low < e <= high] for side in spans) for low, high in zip([0, *cuts], cuts)]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        documents.update(set(links))
        rows.append((len(ids[0]), len(ids[1]), len(groups), links, sum(len(x) * len(y) for x, y in groups),
                     sha256(written.encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [(na, nb, ng, len(links), shared, digest, sum(documents[x] == most[x[0]] for x in links), sum(documents[x] for x in links))
            for na, nb, ng, links, shared, digest in rows]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabulary files")
@pytest.mark.parametrize("cells, in_memory", [(1 << 20, 1 << 20), (50, 0)])
def test_alignment_equals_brute_force(spark, monkeypatch, cells, in_memory):
    monkeypatch.setattr(token_alignment, "PRODUCT_CELLS", cells)
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", in_memory)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pairs string")
    found = token_alignment.token_links(docs, *FILES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_force(TEXTS)
    assert token_alignment.token_links(docs.limit(0), *FILES).count() == 0


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabulary files")
def test_ids_are_those_of_the_vocabularys_own_library():
    own = pytest.importorskip("tokenizers").Tokenizer.from_file(FILES[0])
    own.encode_special_tokens = True
    encode, _ = token_alignment.byte_level_tokens(open(FILES[0], "rb").read())
    for text in [*filter(None, TEXTS), " " * 1_000_000, "it's 12½ ½x\u2028\u3000 don'T"]:
        assert list(encode(text)) == own.encode(text, add_special_tokens=False).ids


def test_product_equals_that_of_dense_matrices(monkeypatch):
    rng = np.random.default_rng(2)
    starts = [np.r_[0, np.sort(rng.choice(np.arange(1, 60), 20, replace=False)), 60] for _ in "ab"]
    a, b = (token_alignment.Csr(s, np.arange(60)) for s in starts)
    dense = [np.repeat(np.eye(21, dtype=int), np.diff(s), axis=1) for s in starts]
    for cells in (1, 7, 1000):
        monkeypatch.setattr(token_alignment, "PRODUCT_CELLS", cells)
        found = np.concatenate([np.stack(part) for part in token_alignment.product(a, b.turned(60))], axis=1)
        assert (found == np.nonzero(dense[0] @ dense[1].T)).all()
    assert token_alignment.product_sizes(a, b.turned(60)).sum() == 60
