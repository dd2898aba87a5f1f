"""How two tokenizers cut the same texts: overlapping tokens and shared groups.

Which bytes a token holds is a sparse matrix of tokens by bytes.  The product
of one tokenizer's matrix with the other's, turned, has an entry for every two
tokens that overlap.  Where tokens of both end at the same byte, the text falls
into groups; the product of the two group matrices pairs tokens of one group.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from pitwall.llm.rows import stored

PRODUCT_CELLS = 1 << 20  # entries that a product makes at a time
BATCH_BYTES = 1 << 20  # texts are aligned together up to this size
BROADCAST_PAIRS = 2_000_000  # id pairs that executors may hold in memory, about 150 MB
MARK = "▁"  # a space in the pieces of a sentencepiece model
# Byte-level tokens stay within these.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_IDS = np.empty(0, np.int64)
Encoder = Callable[[str], Sequence[int]]
MEASURES = pa.schema({"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
                      "n_group_links": pa.int64(), "groups_sha256": pa.string(),
                      "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32())})


class Csr(NamedTuple):
    """A sparse 0/1 matrix: row ``i`` has ones in columns ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray

    def turned(self, width: int) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Csr(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=width))],
                   rows[np.argsort(self.columns, kind="stable")])


def product_sizes(a: Csr, b: Csr) -> np.ndarray:
    """How many entries each row of ``a`` gathers from the rows of ``b``."""
    sizes = np.r_[0, np.cumsum(np.diff(b.starts)[a.columns])]
    return np.diff(sizes[a.starts])


def product(a: Csr, b: Csr) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of the entries of ``a`` times ``b``, by Gustavson's
    rule: a row of the product gathers the rows of ``b`` that the row of ``a`` names.

    Rows come in blocks of bounded size.  Tokens hold neighbouring bytes, so
    an entry met twice is met twice in a row.
    """
    ends = np.cumsum(product_sizes(a, b))
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + PRODUCT_CELLS, side="right")))
        starts = a.starts[first:last + 1]
        named = a.columns[starts[0]:starts[-1]]
        lengths = b.starts[named + 1] - b.starts[named]
        before = np.cumsum(lengths) - lengths
        gathered = b.columns[np.arange(lengths.sum()) + np.repeat(b.starts[named] - before, lengths)]
        rows = np.repeat(np.repeat(np.arange(first, last), np.diff(starts)), lengths)
        new = np.r_[True, (rows[1:] != rows[:-1]) | (gathered[1:] != gathered[:-1])][:len(rows)]
        yield rows[new], gathered[new]
        first = last


def byte_level_tokens(vocabulary: bytes) -> tuple[Encoder, list[bytes]]:
    """An encoder and every id's bytes, of a byte-level vocabulary in JSON
    whose merges have rising ids.  Special tokens are never made."""
    import tiktoken
    from tokenizers import Tokenizer

    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    merged = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's merges don't have rising ids")
    # Printable bytes stand for themselves, the others for letters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    tokens = [b""] * (max(ids.values()) + 1)
    for token in letters:
        tokens[ids[token]] = bytes([letters[token]])
    names = {i: token for token, i in ids.items()}
    for i in merged:
        tokens[i] = bytes(letters[c] for c in names[i])
    ranks = {token: i for i, token in enumerate(tokens) if token}
    encoding = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cache
    def patient() -> Tokenizer:
        own = Tokenizer.from_str(vocabulary.decode())
        own.encode_special_tokens = True
        return own

    def encode(text: str) -> Sequence[int]:
        try:
            return encoding.encode_to_numpy(text)
        except ValueError:  # a run of white space too long for the faster library's pattern
            return patient().encode(text, add_special_tokens=False).ids

    return encode, tokens


def piece_tokens(model: bytes) -> tuple[Encoder, list[bytes]]:
    """An encoder and every id's bytes, of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace(MARK, " ").encode() for i in range(pieces.get_piece_size())]
    return pieces.encode, tokens


class Aligner:
    """Aligns the tokens of texts under a byte-level vocabulary (A) and a
    sentencepiece model (B)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.encode_a, self.bytes_a = byte_level_tokens(byte_level)
        self.encode_b, self.bytes_b = piece_tokens(pieces)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        # An id as it stands in a list of groups: within its side of a group, and at that side's end.
        self.written = [f"{i}{end}".encode() for tokens, last in ((self.bytes_a, "|"), (self.bytes_b, ";"))
                        for end in (",", last) for i in range(len(tokens))]

    def encoded(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a text; none where the tokens don't spell it."""
        if text:
            whole = (" " + text).encode()
            a, b = np.asarray(self.encode_a(" " + text), np.int64), self.encode_b(text)
            # Byte-level tokens are cut from the text itself, so their length tells whether any of it is missing.
            if self.sizes[0][a].sum() == len(whole) and b"".join(map(self.bytes_b.__getitem__, b)) == whole:
                return a, np.array(b, np.int64)
        return NO_IDS, NO_IDS

    def aligned(self, texts: list[str | None]) -> dict[str, list]:
        """For each text: its tokens, groups, links, the id pairs linked
        (as one number) and how often, and a digest of its groups.

        The texts are aligned as one; both tokenizers' tokens end where a text does.
        """
        encoded = list(zip(*map(self.encoded, texts)))
        counts = [np.array([len(own) for own in side]) for side in encoded]
        ids = [np.concatenate(side) for side in encoded]
        starts = [np.r_[0, np.cumsum(sizes[own])] for sizes, own in zip(self.sizes, ids)]
        width = int(starts[0][-1])
        cuts = np.intersect1d(starts[0], starts[1], assume_unique=True)[1:]
        groups = [np.searchsorted(cuts, s[1:]) for s in starts]
        text_of = np.repeat(np.arange(len(texts)), counts[0])

        held_a, held_b = (Csr(s, np.arange(width)) for s in starts)
        keys, times = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        n_links = np.zeros(len(texts), np.int64)
        for a, b in product(held_a, held_b.turned(width)):
            n_links += np.bincount(text_of[a], minlength=len(texts))
            found, n = np.unique(text_of[a] << 40 | ids[0][a] << 20 | ids[1][b], return_counts=True)
            keys.append(found)
            times.append(n)
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.bincount(place, np.concatenate(times), len(keys)).astype(np.int32)
        parts = np.searchsorted(keys, np.arange(len(texts) + 1) << 40)

        in_a, in_b = (Csr(np.arange(len(g) + 1), g) for g in groups)
        shared = np.bincount(text_of, product_sizes(in_a, in_b.turned(len(cuts))), len(texts)).astype(np.int64)
        grouped = np.bincount(text_of[np.searchsorted(groups[0], np.arange(len(cuts)))], minlength=len(texts))
        return {"n_a": counts[0], "n_b": counts[1], "n_groups": grouped, "n_links": n_links, "n_group_links": shared,
                "groups_sha256": self._digests(ids, groups, counts),
                "pairs": [keys[i:j] & (1 << 40) - 1 for i, j in pairwise(parts)],
                "times": [times[i:j] for i, j in pairwise(parts)]}

    def _digests(self, ids: list[np.ndarray], groups: list[np.ndarray], counts: list[np.ndarray]) -> list[str]:
        """SHA-256 of each text's groups, written like ``1,2|7;3|8,9``."""
        last = [np.r_[g[1:] != g[:-1], True][:len(g)] for g in groups]
        a, b = (len(self.bytes_a), len(self.bytes_b))
        written = np.r_[ids[0] + a * last[0], 2 * a + ids[1] + b * last[1]]
        order = np.argsort(np.r_[2 * groups[0], 2 * groups[1] + 1], kind="stable")
        parts = written[order]
        ends = np.r_[0, np.cumsum(counts[0] + counts[1])]
        return [sha256(b"".join(map(self.written.__getitem__, parts[i:j].tolist()))[:-1]).hexdigest() if j > i else ""
                for i, j in pairwise(ends)]


def token_links(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary file (A) and of a sentencepiece
    model file (B) lie in each document.

    Gives ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups``, of links between overlapping tokens ``n_links`` and between
    tokens of one group ``n_group_links``, and ``groups_sha256``.  Each link
    counts for as many documents as have its two ids linked: ``count_sum`` adds
    these up, ``n_best`` says for how many links no other B id has a higher
    count with the A id.

    A text that is null, empty or changed by a tokenizer has zeros and an empty
    digest.  Repeated rows count as documents of their own.  A text is encoded
    whole, however long, so a task's memory grows with the longest one.
    """
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        vocabularies = a.read(), b.read()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies)
        for batch in batches:
            texts = batch["text"].to_pylist()
            parts = np.cumsum([len(t or "") for t in texts]) // BATCH_BYTES
            for i, j in pairwise([*np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]][:len(parts)]), len(parts)]):
                columns = aligner.aligned(texts[i:j])
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][i:j], batch["doc_id"][i:j], *[pa.array(columns[f.name], f.type) for f in MEASURES]],
                    ["row", "doc_id", *MEASURES.names])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([*rows.schema.fields[:2], *from_arrow_schema(MEASURES).fields])
    links = stored(rows.mapInArrow(measured, schema), "token_links")
    pairs = links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    pairs = stored(pairs, "pairs")
    best = pairs.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("documents").alias("most"))
    pairs = stored(pairs.join(best, F.shiftright("pair", 20) == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair_counts")
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    sums = (links.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(pairs, "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    return links.drop("pairs", "times").join(sums, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])
