"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Their token-byte incidence matrices are sparse (CSR), and
a row-by-row product of one with the transpose of the other gives the tokens that overlap.
Where both sides change at once, a group of tokens ends; the product of the two id-group
incidence matrices then gives how often an id of one tokenizer shares a group with an id of
the other. No token of either reaches from a word into the blank after it, so texts are cut
there, and each distinct piece is encoded and aligned once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.codepoints import chunks
from quarry.llm.rows import saved
from quarry.sources.tables import input_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
CACHED_CHARS = 3_000_000  # characters of known pieces of text per Python worker
BLOCK = 1_000_000
BROADCAST_PAIRS = 2_000_000  # id pairs in several documents, about 100 MB; more are joined by shuffle


class Csr(NamedTuple):
    """Sparse matrix: where each row's entries start (and the end), their columns and values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def incidence(rows: np.ndarray, columns: np.ndarray, width: int) -> tuple[np.ndarray, Csr]:
    """How often each row and column occur together: the distinct rows, and their matrix."""
    cells, times = np.unique(rows * width + columns, return_counts=True)
    distinct, starts = np.unique(cells // width, return_index=True)
    return distinct, Csr(np.append(starts, len(cells)), cells % width, times)


def add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def row_products(left: Csr, right: Csr, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Product of two matrices, row by row: every entry of a left row adds its multiple of the
    right row that it points to. Gives rows, columns (of ``width``) and values, in order. Works in
    blocks, so memory is bounded by the result."""
    rows = np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts))
    reach = np.diff(right.starts)[left.columns]
    ends, low, parts = np.cumsum(reach), 0, []
    while low < len(rows):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK, "right")))
        part, n = slice(low, high), reach[low:high]
        at = ragged(right.starts[left.columns[part]], n)
        parts.append(add_up(np.repeat(rows[part], n) * width + right.columns[at], np.repeat(left.values[part], n) * right.values[at]))
        low = high
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    keys, values = parts[0] if len(parts) == 1 else add_up(*map(np.concatenate, zip(*parts)))
    return keys // width, keys % width, values


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of all given stretches, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Aligner:
    """Aligns a byte-level BPE tokenizer (its JSON) with a piece model that falls back to bytes.

    Known pieces of text have numbers: under these, ``counts`` holds their tokens of both sides
    and their groups, ``written`` the groups in writing, and ``starts`` where their id pairs (first
    id times the size of the second vocabulary, plus the second) begin in ``pairs`` and ``links``.
    Number 0 stands for pieces that a tokenizer doesn't keep byte by byte."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pieces)
        # a byte-level vocabulary writes visible bytes as themselves and numbers the others from 256
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in visible]
        byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for name, token in vocabulary.items():
            self.bytes_a[token] = bytes(byte_of[c] for c in name) if set(name) <= byte_of.keys() else b""
        names = [self.b.id_to_piece(token) for token in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(token) else name.replace("▁", " ").encode() for token, name in enumerate(names)
        ]
        self.lengths = [np.array([len(token) for token in side]) for side in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.counts, self.written, self.starts = np.zeros((1, 3), np.int64), [""], np.zeros(2, np.int64)
        self.pairs, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Encode and align new pieces of text, each of which starts with a blank. To the first
        tokenizer, those that end in a letter or sign are one text, which the next blank cuts again."""
        closed, open_end = [p for p in pieces if not p[-1].isspace()], [p for p in pieces if p[-1].isspace()]
        pieces, texts = closed + open_end, ["".join(closed)] * bool(closed) + open_end
        a = np.concatenate([np.array(e.ids, np.int64) for e in self.a.encode_batch_fast(texts, add_special_tokens=False)])
        b = np.fromiter(chain(*self.b.encode([piece[1:] for piece in pieces], num_threads=1)), np.int64)  # it adds the blank
        whole = "".join(texts).encode()
        if all(b"".join(map(side.__getitem__, ids.tolist())) == whole for side, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            numbers = range(len(self.written), len(self.written) + len(pieces))
            self.add(a, b, np.cumsum([len(piece.encode()) for piece in pieces]))
            self.known.update(zip(pieces, numbers))
            self.size += sum(map(len, pieces))
        elif len(pieces) == 1:
            self.known[pieces[0]] = 0
        else:
            self.learn(pieces[::2])
            self.learn(pieces[1::2])

    def add(self, a: np.ndarray, b: np.ndarray, piece_ends: np.ndarray) -> None:
        """Groups and links of pieces that end at the given bytes of a text, from all its tokens."""
        ends_a, length_b = np.cumsum(self.lengths[0][a]), self.lengths[1][b]
        size, one = int(piece_ends[-1]), np.ones(1, np.int64)
        tokens_bytes = Csr(np.append(0, ends_a), np.arange(size), np.broadcast_to(one, size))
        bytes_tokens = Csr(np.arange(size + 1), np.repeat(np.arange(len(b)), length_b), np.broadcast_to(one, size))
        left, right, _ = row_products(tokens_bytes, bytes_tokens, len(b))
        group = np.cumsum((np.diff(left, prepend=0) > 0) & (np.diff(right, prepend=0) > 0))
        group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        group_a[left], group_b[right] = group, group

        piece = np.searchsorted(piece_ends, ends_a)
        rows, ids_groups = incidence(piece * len(self.bytes_a) + a, group_a, int(group[-1]) + 1)
        _, groups_ids = incidence(group_b, b, len(self.bytes_b))
        row, other, links = row_products(ids_groups, groups_ids, len(self.bytes_b))
        pairs = rows[row] % len(self.bytes_a) * len(self.bytes_b) + other
        ends = np.searchsorted(rows[row] // len(self.bytes_a), np.arange(len(piece_ends)), "right")
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.pairs, self.links = np.concatenate([self.pairs, pairs]), np.concatenate([self.links, links])

        last_a = np.searchsorted(piece, np.arange(len(piece_ends)), "right")
        last_b = np.searchsorted(np.cumsum(length_b), piece_ends) + 1
        until = np.stack([last_a, last_b, group_a[last_a - 1] + 1], 1)
        self.counts = np.concatenate([self.counts, np.diff(until, axis=0, prepend=0)])
        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        signs = np.where(np.diff(side[order], append=-1) != 0, 1 + side[order] % 2, 0).tolist()
        written = [f"{token}{',|;'[sign]}" for token, sign in zip(np.concatenate([a, b])[order].tolist(), signs)]
        cuts = (last_a + last_b).tolist()
        self.written += ["".join(written[low:high])[:-1] for low, high in zip([0, *cuts], cuts)]

    def texts(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its counts and its groups in writing; for all together the distinct id pairs
        of each, with their links, and where each text's begin. Nothing is counted for a text that
        is empty or that a tokenizer changes."""
        if self.size > CACHED_CHARS:
            self.forget()
        cut = [CUT.split(" " + text) if text else [] for text in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            self.learn(list(new))
        found = [[self.known[piece] for piece in pieces] for pieces in cut]
        found = [[] if 0 in numbers else numbers for numbers in found]
        ends = np.cumsum([0, *map(len, found)])
        number = np.fromiter(chain(*found), np.int64, int(ends[-1]))
        counts = np.diff(np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(self.counts[number], 0)])[ends], axis=0)
        written = [";".join([self.written[n] for n in numbers]) for numbers in found]
        length = self.starts[number + 1] - self.starts[number]
        at, space = ragged(self.starts[number], length), len(self.bytes_a) * len(self.bytes_b)
        text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(ends)), length)
        keys, links = add_up(text * space + self.pairs[at], self.links[at])
        return counts, written, keys % space, links, np.searchsorted(keys, np.arange(len(texts) + 1) * space)


@lru_cache(1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One for each Python worker, which keeps what it knows from task to task."""
    return Aligner(byte_level, pieces)


def align_batches(byte_level: str, pieces: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        width = len(both.bytes_b)
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1)):
                counts, written, pairs, links, starts = both.texts(texts)
                fields = [pa.array((pairs // width).astype(np.int32)), pa.array((pairs % width).astype(np.int32)), pa.array(links)]
                linked = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.StructArray.from_arrays(fields, ["a", "b", "links"]))
                columns = [batch.column(0)[done : done + len(texts)], *map(pa.array, counts.T), pa.array(written, pa.string()), linked]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "groups", "linked"])
                done += len(texts)

    return run


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: its id; ``n_a``, ``n_b`` and ``n_groups``, the tokens of the byte-level
    and the piece vocabulary and the groups they form; ``groups``, written ``a1,a2|b1;a3|b2,b3`` with
    token ids; and ``linked``, every pair of ids that share a group, with the number of such token
    pairs.

    A blank is put before each text. Null and empty texts have no tokens, nor do those that a
    tokenizer changes (such as by reading U+2581 as a blank). Each row stands for itself,
    repeated rows and null ids included. ``tokenizer_dir`` defaults to the folder that
    TOKENIZER_DIR names; executors get the content of its two files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, PIECES), "rb") as file:
        pieces = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string, linked array<struct<a: int, b: int, links: long>>"
    return rows.mapInArrow(align_batches(byte_level, pieces), schema).withColumnRenamed("id", id_col)


def link_strength(aligned: DataFrame) -> DataFrame:
    """How well known the links of each document are: per ``row`` (any key of ``aligned``, which
    also has ``linked``) ``n_links``; ``n_best``, those that stand in as many documents as any link
    of their first id; and ``count_sum``, the documents of all links added up. Documents without
    links are left out."""
    pairs = aligned.select("row", F.inline("linked"))
    documents = saved(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")), "linked-ids")
    highest = documents.groupBy("a").agg(F.max("documents").alias("highest"))  # as many rows as the vocabulary has ids
    several = documents.where("documents > 1")
    several = F.broadcast(several) if several.count() <= BROADCAST_PAIRS else several
    known = pairs.join(several, ["a", "b"], "left").join(F.broadcast(highest), "a").withColumn("documents", F.coalesce("documents", F.lit(1)))
    best = F.when(F.col("documents") == F.col("highest"), F.col("links")).otherwise(0)
    return known.groupBy("row").agg(F.sum("links").alias("n_links"), F.sum(best).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Token groups of every document and the strength of its links."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(input_table(spark, root, "documents"))
    aligned = saved(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "linked"), "aligned-tokens")
    strength = aligned.drop("linked").join(link_strength(aligned), "row", "left")
    sums = (F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_links", "n_best", "count_sum"))
    return strength.select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256")
