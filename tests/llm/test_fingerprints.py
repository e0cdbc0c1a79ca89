"""Fingerprints against a plain computation, their groups against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from quarry.llm import fingerprints


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, ids, radius=4):
    """Smallest id that steps of up to ``radius`` bits reach from each value."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [min(ids[k] for k, g in enumerate(group) if g == own) for own in group]


def test_documents_match_all_pairs(spark, documents, texts):
    again = documents.withColumn("doc_id", documents["doc_id"] + 1000)
    found = {r["doc_id"]: r for r in fingerprints.simhash_groups(documents.union(again)).collect()}
    plain = [plain_fingerprint(text) for text in texts]
    expected = plain_groups(plain, list(range(len(texts))))
    for i, (value, component) in enumerate(zip(plain, expected)):
        for row in (found[i], found[i + 1000]):
            assert (row["fingerprint"] % 2**64, row["component_id"]) == (value, component)


@pytest.mark.parametrize("groups", [2, 12, 16])
def test_links_connect_what_single_steps_connect(spark, monkeypatch, groups):
    monkeypatch.setattr(fingerprints, "PARITY_GROUPS", groups)
    monkeypatch.setattr(fingerprints, "BLOCK_FINGERPRINTS", 50)
    pick = random.Random(groups)
    values = [0, 2**64 - 1]
    for _ in range(60):  # chains of steps of three to six flipped bits
        values.append(pick.getrandbits(64))
        values += [values[-1] ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(3, 6))) for _ in range(3)]
        values.append(values[-1] ^ sum(1 << bit for bit in pick.sample(range(64), 4)))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    linked = fingerprints.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "value long").repartition(3)).collect()
    group = {v: v for v in signed}
    for a, b in linked:
        assert ((a ^ b) % 2**64).bit_count() <= 4
        group = {v: group[b] if g == group[a] else g for v, g in group.items()}
    expected = plain_groups(values, list(range(len(values))))
    first = {}
    for i, v in enumerate(signed):
        assert first.setdefault(group[v], i) == expected[i]


def test_shards_stay_small_as_documents_grow():
    for count in (10, 10**6, 10**9):
        groups = fingerprints.choose_groups(count, 2)
        assert count * len(fingerprints.parity_changes(groups, 2)) / 2**groups <= fingerprints.SHARD_FINGERPRINTS


def test_odd_tables(spark, no_documents):
    assert fingerprints.simhash_groups(no_documents).count() == 0
    rows = [(None, "one two"), (7, "one two"), (7, "one two"), (None, "three"), (9, None), (8, " \n"), (3, "W " * 700_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS node")
    found = fingerprints.simhash_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 7), (7, 7), (7, 7), (None, None), (9, 8), (8, 8), (3, 3)], key=str)
