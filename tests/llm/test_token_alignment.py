"""Token groups and links against the two tokenizers run on whole texts."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm import token_alignment

ODD = ["a  b\n c \t\n  d ", " ", "  ", "<|endoftext|> <s> x</s>", "a▁b c", "don't stop  \u0085 now", "你好 世界 😀", "\x1c \x1f x", "ab " * 400_000, "a" * 300_000]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))


def plain_groups(text, first, second):
    """Groups of ids, from the byte offsets at which tokens of both end."""
    if not text:
        return []
    encoding, other = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    if "▁" in text:  # read as a blank
        return []
    a = [(token, len(name)) for token, name in zip(encoding.ids, encoding.tokens)]  # one character stands for each byte
    b = [(token, 1 if second.is_byte(token) else len(second.id_to_piece(token).replace("▁", " ").encode())) for token in other]
    ends = [set(np.cumsum([n for _, n in side]).tolist()) for side in (a, b)]
    both, groups = ends[0] & ends[1], []
    for side in (a, b):
        found, at = [[]], 0
        for token, n in side:
            found[-1].append(token)
            at += n
            if at in both:
                found.append([])
        groups.append(found[: len(both)])
    return list(zip(*groups))


def test_documents_match_whole_texts(spark, texts, tokenizers):
    texts = [*texts, *ODD, texts[9]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, linked int").repartition(3)
    aligned = token_alignment.align_tokens(docs).withColumnRenamed("doc_id", "row")
    got = {r["row"]: r for r in aligned.drop("linked").collect()}
    strength = {r["row"]: r for r in token_alignment.link_strength(aligned).collect()}
    plain = [plain_groups(text, *tokenizers) for text in texts]
    linked = [collections.Counter() for _ in texts]
    for found, groups in zip(linked, plain):
        for a, b in groups:
            for (x, n), (y, m) in ((p, q) for p in collections.Counter(a).items() for q in collections.Counter(b).items()):
                found[x, y] += n * m
    documents = collections.Counter(pair for found in linked for pair in found)
    highest = collections.defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for i, groups in enumerate(plain):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), written)
        assert tuple(got[i])[1:] == expected, i
        if not groups:
            assert i not in strength
            continue
        sums = [sum(n for n in linked[i].values()), sum(n for p, n in linked[i].items() if documents[p] == highest[p[0]])]
        assert tuple(strength[i])[1:] == (*sums, sum(n * documents[p] for p, n in linked[i].items()))


def test_pairs_joined_by_shuffle_give_the_same(spark, documents, monkeypatch):
    aligned = token_alignment.align_tokens(documents).withColumnRenamed("doc_id", "row")
    broadcast = sorted(map(tuple, token_alignment.link_strength(aligned).collect()))
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, token_alignment.link_strength(aligned).collect())) == broadcast


def test_row_products_match_dense_matrices(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 7)
    pick = np.random.default_rng(3)
    left, right = pick.integers(0, 3, (9, 6)), pick.integers(0, 3, (6, 8))
    sparse = lambda m: token_alignment.Csr(np.append(0, np.cumsum((m > 0).sum(1))), np.nonzero(m)[1], m[m > 0])
    rows, columns, values = token_alignment.row_products(sparse(left), sparse(right), 8)
    dense = np.zeros((9, 8), int)
    dense[rows, columns] = values
    assert (dense == left @ right).all()


def test_empty_tables(spark, no_documents):
    aligned = token_alignment.align_tokens(no_documents).withColumnRenamed("doc_id", "row")
    assert aligned.count() == 0 and token_alignment.link_strength(aligned).count() == 0
