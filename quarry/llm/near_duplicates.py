"""Near duplicates: a similarity join on sets of word n-grams, with MinHash banding.

Texts whose signatures agree in a band meet in a bucket. Many of them are only half alike, so
the whole signatures are compared there, and only texts that agree in nearly as many places as
similar ones do are connected. Connected texts form a candidate group, and each text's full
n-gram set travels to its group once. There all similarities are computed exactly, and what
leaves is a number of links and one edge per text, never the pairs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graphs import connected_components
from quarry.llm.rows import free_name, row_key, saved, without_rows
from quarry.llm.shingles import mix, slices, window_hashes, word_hashes, word_spans
from quarry.sources.tables import input_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MOST_HASHES = 128
GROUP_WEIGHT = 2_000_000  # n-grams compared in one task, each text counting TEXT_WEIGHT more
TEXT_WEIGHT = 500
BUCKET_TEXTS = 5_000  # texts of one bucket in one block; two blocks are compared in one task
BROADCAST_TEXTS = 500_000  # identifiers of candidate texts, about 50 MB; more are joined by shuffle


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands with which a pair at the threshold
    still shares a band with probability ``recall``, within ``most_hashes`` hash functions."""
    for rows in range(most_hashes, 1, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def least_agreement(hashes: int, similarity: float, recall: float) -> int:
    """Places in which two signatures of ``hashes`` places agree at least, with probability
    ``recall``, if the texts are ``similarity`` alike."""
    missed = 0.0
    for places in range(hashes + 1):
        missed += math.comb(hashes, places) * similarity**places * (1 - similarity) ** (hashes - places)
        if missed > 1 - recall:
            return places
    return hashes


def ngram_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, case ignored. A text with fewer words is
    one n-gram; one without words has none."""
    for _, text, starts in slices(pc.utf8_lower(column.cast(pa.string()))):
        begins, ends, first = word_spans(text, starts)
        words = word_hashes(text, begins, ends)
        windows = window_hashes(words, size)
        for low, high in zip(first, first[1:]):
            yield np.unique(windows[low : high - size + 1] if high - low >= size else window_hashes(words[low:high], max(high - low, 1)))


def signature(ngrams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash signature of a set (never empty)."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(ngrams), 1024):
        np.minimum(low, (ngrams[part : part + 1024, None] * factors).min(0), out=low)
    return mix(low)


def sign(size: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, hashed, places = [], [], [], []
            for ngrams in ngram_sets(batch.column(1), size):
                nodes.append(mix(np.array([mix(ngrams).sum(dtype=np.uint64) + np.uint64(len(ngrams))]))[0])
                sizes.append(len(ngrams))
                minima = signature(ngrams, factors) if len(ngrams) else np.zeros(0, np.uint64)
                hashed.append(window_hashes(minima, rows)[::rows].view(np.int64))
                places.append(minima.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(sizes, pa.int64()),
                    pa.array(hashed, pa.list_(pa.int64())), pa.array(places, pa.binary()),
                ],
                ["row", "node", "size", "bands", "places"],
            )

    return run


def agreeing_texts(node: np.ndarray, places: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Edges that connect all texts whose signatures (rows of ``places``) agree in ``least``
    places or more, directly or through others. A text reached once is not compared with
    texts reached before, so many near copies take few comparisons."""
    apart, reached = np.arange(len(node)), []
    while len(apart):
        if not reached:
            reached, apart = [apart[0]], apart[1:]
        text = reached.pop()
        near = (places[apart] == places[text]).sum(1) >= least
        if near.any():
            yield node[apart[near]], node[text]
            reached.extend(apart[near])
            apart = apart[~near]


def connect(hashes: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges between the texts of each bucket (one row each, with its texts in lists)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            offsets = texts.offsets.to_numpy()
            fields = texts.values
            nodes = fields.field("node").to_numpy()
            places = np.frombuffer(b"".join(fields.field("places").to_pylist()), np.uint8).reshape(-1, hashes)
            large, small = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for low, high in zip(offsets, offsets[1:]):
                for found, text in agreeing_texts(nodes[low:high], places[low:high], least):
                    large.append(found)
                    small.append(np.full(len(found), text))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(large)), pa.array(np.concatenate(small))], ["a", "b"])

    return run


def in_block_pairs(members: DataFrame) -> DataFrame:
    """Each text once for every pair ``i, j`` of its group's ``blocks`` that its ``block`` is in."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return members.withColumn("other", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks")


def attach_ngrams(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([ngrams.view(np.int64) for ngrams in ngram_sets(batch.column(0), size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], sets], [*batch.schema.names[1:], "ngrams"])

    return run


def common_ngrams(sets: pa.ListArray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Number of n-grams that each text in ``rows`` shares with each in ``columns``."""
    owner = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy(zero_copy_only=False))
    _, ngram, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = seen[ngram] > 1
    owner, ngram = owner[shared], (np.cumsum(seen > 1) - 1)[ngram[shared]]
    order = np.argsort(ngram, kind="stable")
    owner, ngram = owner[order], ngram[order]
    common = np.zeros((len(rows), len(columns)), np.float32)
    width = 1024
    for low in range(0, int(ngram[-1]) + 1 if len(ngram) else 0, width):
        part = slice(*np.searchsorted(ngram, [low, low + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], ngram[part] - low] = 1
        for tile in range(0, len(rows), 1024):
            common[tile : tile + 1024] += has[rows[tile : tile + 1024]] @ has[columns].T
    return common


def lowest_linked(linked: np.ndarray, label: np.ndarray, none: int) -> np.ndarray:
    """For each row of ``linked``, the lowest label of the columns it is linked to."""
    tiles = [np.where(linked[low : low + 256], label[None], none).min(1, initial=none) for low in range(0, len(linked), 256)]
    return np.concatenate([np.zeros(0, label.dtype), *tiles])


def compare(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """All similarities within one block of a group of texts, or between two blocks."""

    def run(group: pa.Table) -> pa.Table:
        node, first = np.unique(group["node"].to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
        sets = group["ngrams"].combine_chunks()
        size = pc.list_value_length(sets).to_numpy(zero_copy_only=False).astype(np.float32)
        one_block = group["i"][0].as_py() == group["j"][0].as_py()
        rows, columns = np.flatnonzero(block == group["i"][0].as_py()), np.flatnonzero(block == group["j"][0].as_py())
        common = common_ngrams(sets, rows, columns)
        common *= 1 + similarity
        linked, links = np.empty(common.shape, bool), np.zeros(len(node), np.int64)
        for low in range(0, len(rows), 256):
            tile = rows[low : low + 256]
            near = common[low : low + 256] >= similarity * (size[tile, None] + size[columns]) - 1e-3
            near &= tile[:, None] != columns
            linked[low : low + 256] = near
            links[tile] += near @ copies[columns]
            if not one_block:
                links[columns] += copies[tile] @ near
        label = np.arange(len(node))
        while True:
            lower = label.copy()
            lower[rows] = np.minimum(lower[rows], lowest_linked(linked, label[columns], len(node)))
            lower[columns] = np.minimum(lower[columns], lowest_linked(linked.T, label[rows], len(node)))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        return pa.table({"node": node, "links": links, "linked_to": node[label]})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    similarity: float = SIMILARITY, size: int = NGRAM_WORDS, recall: float = RECALL,
    group_weight: int = GROUP_WEIGHT, bucket_texts: int = BUCKET_TEXTS,
) -> DataFrame:
    """One row per document: its id, ``row`` key, ``class_id`` (smallest id among documents
    that similar pairs connect) and ``n_links`` (other documents at least ``similarity`` alike).

    Texts with the same n-grams are copies: they are compared once and counted as often as
    they occur. Texts without words (null, empty) are copies of each other. Repeated rows
    count as copies. An empty table gives none."""
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    row_type = texts.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, node long, size long, bands array<long>, places binary"
    signed = saved(texts.mapInArrow(sign(size, bands, rows), schema), "signatures")
    classes = saved(signed.groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"), F.min("row").alias("first"),
        F.any_value("bands").alias("bands"), F.any_value("places").alias("places"),
    ), "text-classes")

    members = classes.select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = members.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    buckets = saved(buckets.select("band", "hash", F.ceil(F.col("texts") / bucket_texts).cast("int").alias("blocks")), "buckets")
    met = members.join(buckets, ["band", "hash"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = in_block_pairs(met.join(classes.select("node", "places"), "node"))
    met = met.groupBy("band", "hash", "i", "j").agg(F.collect_list(F.struct("node", "places")).alias("texts"))
    edges = met.select("texts").mapInArrow(connect(bands * rows, least_agreement(bands * rows, similarity, recall)), "a long, b long")
    groups = saved(connected_components(edges).join(classes.drop("bands", "places"), "node"), "candidate-groups")

    weight = F.sum(F.col("size") + TEXT_WEIGHT)
    blocks = groups.groupBy("root").agg(F.ceil(weight / group_weight).cast("int").alias("blocks"))
    placed = groups.join(saved(blocks, "blocks"), "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = saved(placed.select("first", "node", "copies", "root", "block", "blocks"), "placed")
    placed = F.broadcast(placed) if placed.count() <= BROADCAST_TEXTS else placed
    sets = texts.join(placed, F.col("row").eqNullSafe(F.col("first"))).select("text", "node", "copies", "root", "block", "blocks")
    sets = sets.mapInArrow(attach_ngrams(size), "node long, copies long, root long, block int, blocks int, ngrams array<long>")
    compared = saved(in_block_pairs(sets).groupBy("root", "i", "j").applyInArrow(compare(similarity), "node long, links long, linked_to long"), "compared")

    roots = connected_components(compared.select(F.col("node").alias("a"), F.col("linked_to").alias("b")))
    named = roots.join(classes.select("node", "first"), "node")
    named = named.join(named.groupBy("root").agg(F.min("first").alias("class")), "root").select("node", "class")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(links, "node", "left").join(named, "node", "left").select(
        "node", F.coalesce("class", "first").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("row", "node").join(saved(known, "similar-classes"), "node").select(
        F.col("row.id").alias(id_col), "row", F.col("class.id").alias("class_id"), "n_links", F.col("row").eqNullSafe(F.col("class")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id; all columns unchanged. Of
    rows equal in id and text, one stays."""
    found = saved(near_duplicates(docs, id_col, text_col, similarity).select("row", "kept"), "kept-rows")
    repeated = saved(found.where("kept").groupBy("row").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row"), "repeated-rows")
    single = without_rows(docs, found.where(~F.col("kept")).select("row").union(repeated), id_col, text_col)
    key, name = free_name(docs, "row_key"), free_name(docs, "repeated_row")
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    again = keyed.join(repeated.toDF(name), F.col(key).eqNullSafe(F.col(name)), "left_semi")
    return single.union(again.dropDuplicates([key]).drop(key))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(input_table(spark, root, "documents")).select("doc_id", "class_id", "n_links")
