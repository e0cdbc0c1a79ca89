"""Near duplicates by SimHash: groups of documents whose fingerprints differ in few bits.

Two fingerprints within the radius have a value halfway between them. So every distinct
fingerprint stands for all its variants within half the radius, and texts that share a
variant are linked. Variants are shuffled by their parities: the 64 bits form groups, and a
variant's shard is the parity of each group. A few flipped bits reach few of the shards, so
a fingerprint travels once to each of those and its variants are written out only there."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graphs import connected_components
from quarry.llm.rows import saved
from quarry.sources.tables import input_table

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
PARITY_GROUPS = 12  # 4,096 shards; more once a shard would exceed SHARD_FINGERPRINTS
SHARD_FINGERPRINTS = 50_000
BLOCK_FINGERPRINTS = 20_000
SHINGLE_BLOCK = 100_000


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit by bit, what more than half of its shingle hashes have. ASCII
    capitals count as small letters, repeated shingles as often as they occur. A text of fewer
    words is one shingle; one without words has the fingerprint zero."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(found))
    spans = list(zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for low in range(0, len(spans), SHINGLE_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[low : low + SHINGLE_BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprint_batches(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return run


def group_masks(groups: int) -> list[int]:
    """The bits of each parity group, as near to equal in number as can be."""
    return [sum(1 << bit for bit in range(group, 64, groups)) for group in range(groups)]


def choose_groups(fingerprints: int, flips: int) -> int:
    """Parity groups with which a shard gets about SHARD_FINGERPRINTS at most."""
    groups = PARITY_GROUPS
    while groups < 30 and fingerprints * len(parity_changes(groups, flips)) / 2**groups > SHARD_FINGERPRINTS:
        groups += 2
    return groups


def parity_changes(groups: int, flips: int) -> list[int]:
    """How the parities can change when up to ``flips`` bits are flipped."""
    return [sum(1 << group for group in changed) for n in range(flips + 1) for changed in combinations(range(groups), n)]


def parity(value: Column, groups: int) -> Column:
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in group_masks(groups)]
    bits = ((F.bit_count(value.bitwiseAND(F.lit(mask).cast("long"))) % 2) * (1 << group) for group, mask in enumerate(signed))
    return reduce(Column.__add__, bits).cast("int")


def flip_table(groups: int, flips: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All sets of up to ``flips`` bits, ordered by how they change the parities: the sets, where
    those of each change begin in them, and how many there are."""
    sets = np.array([sum(1 << bit for bit in bits) for n in range(flips + 1) for bits in combinations(range(64), n)], np.uint64)
    changes = parities(sets, groups)
    order = np.argsort(changes, kind="stable")
    counts = np.bincount(changes, minlength=1 << groups)
    return sets[order], np.cumsum(counts) - counts, counts


def parities(values: np.ndarray, groups: int) -> np.ndarray:
    found = np.zeros(len(values), np.int64)
    for group, mask in enumerate(group_masks(groups)):
        found |= (np.bitwise_count(values & np.uint64(mask)) & 1).astype(np.int64) << group
    return found


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows ordered by shard, handed on in blocks that no shard straddles."""
    shard, value = np.zeros(0, np.int32), np.zeros(0, np.uint64)
    for batch in batches:
        shard = np.concatenate([shard, batch.column(0).to_numpy()])
        value = np.concatenate([value, batch.column(1).to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0  # the last one may go on
        if whole >= BLOCK_FINGERPRINTS:
            yield shard[:whole], value[:whole]
            shard, value = shard[whole:], value[whole:]
    yield shard, value


def link_variants(groups: int, flips: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write out the variants that belong to each shard, and link every fingerprint with the
    smallest one that has the same variant."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, begins, counts = flip_table(groups, flips)
        for shard, value in whole_shards(batches):
            change = parities(value, groups) ^ shard
            n = counts[change]
            place = np.arange(n.sum()) + np.repeat(begins[change] - np.cumsum(n) + n, n)
            owner = np.repeat(value, n)
            yield shared_variants(owner ^ sets[place], owner)

    return run


def shared_variants(variant: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """Distinct links from the owners of each variant to the smallest of them."""
    order = np.argsort(variant)
    variant = variant[order]
    same = np.concatenate([[False], variant[1:] == variant[:-1], [False]])
    several = same[:-1] | same[1:]
    variant, owner = variant[several], owner[order[several]]
    first = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]])[: len(variant)])
    least = np.repeat(np.minimum.reduceat(owner, first) if len(first) else owner, np.diff(first, append=len(owner)))
    linked = np.unique(np.stack([owner, least])[:, owner != least], axis=1).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(linked[0]), pa.array(linked[1])], ["a", "b"])


def close_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` between the distinct values of one column of 64-bit integers, such that
    exactly those are connected that steps of up to ``radius`` bits (an even number) connect."""
    column, flips = fingerprints.columns[0], radius // 2
    groups = choose_groups(fingerprints.count(), flips)
    changes = F.explode(F.lit(parity_changes(groups, flips)))
    sent = fingerprints.select(F.col(column).alias("value"), changes.alias("change"))
    sent = sent.select(parity(F.col("value"), groups).bitwiseXOR(F.col("change")).alias("shard"), "value")
    linked = sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(link_variants(groups, flips), "a long, b long").distinct()
    return linked.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (64-bit integer) and ``component_id``, the
    smallest id among documents that links of up to ``radius`` differing bits connect.

    Texts without words (null, empty, blank) have the fingerprint zero and are linked like any
    other. Repeated rows are all returned. Rows without an id take part; a component of such
    rows only has no id either. An empty table gives none."""
    rows = docs.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = saved(rows.mapInArrow(fingerprint_batches(words), f"id {id_type}, fingerprint long"), "fingerprints")
    distinct = saved(found.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = saved(grouped.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return found.join(components, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and component of every document."""
    found = simhash_groups(input_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
