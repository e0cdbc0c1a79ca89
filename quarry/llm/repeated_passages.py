"""Remove passages that an earlier document already has.

Every window of consecutive words is looked up among the windows of all documents. Windows
are dealt to shards by the rarest-looking word triple inside them (the one with the lowest
hash), so equal windows meet in one shard and neighbouring windows mostly stay together. A
task first settles repeats among its own texts and sends on only the earliest occurrences,
so a passage that many documents share does not pile up in its shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import row_key
from quarry.llm.shingles import slices, window_hashes, word_hashes, word_spans
from quarry.sources.tables import input_table

WINDOW_WORDS = 13
TRIPLE = 3
EARLIEST = -(2**63)

RUNS = "shard int, settled boolean, id array<long>, text_hash array<long>, start array<int>, count array<int>, hash array<long>"
SHARDS_PER_PARTITION = 2
SPANS = "id long, text_hash long, start int, end int"


def repeats(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also occur in a text with a smaller id."""
    order = np.lexsort((ids, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = ids[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > first
    return later


def as_lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def deal_windows(size: int, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for done, text, starts in slices(batch.column(2)):
                begins, ends, first = word_spans(text, starts)
                words = word_hashes(text, begins, ends)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                hashes = window_hashes(words, size)
                at = np.flatnonzero(doc[: len(hashes)] == doc[size - 1 :]) if len(hashes) else np.zeros(0, int)
                if not len(at):
                    continue
                triples = window_hashes(words, TRIPLE)
                anchor = np.lib.stride_tricks.sliding_window_view(triples, size - TRIPLE + 1).min(1)[at]
                doc, hashes = doc[at], hashes[at]
                ids, start = all_ids[done + doc], (at - first[doc]).astype(np.int32)
                later = repeats(hashes, ids)
                shard = (anchor % np.uint64(shards)).astype(np.int32)
                for settled, chosen in ((True, np.flatnonzero(later)), (False, np.flatnonzero(~later))):
                    chosen = chosen[np.argsort(shard[chosen], kind="stable")]
                    # neighbouring windows of one shard travel as a run: where it starts and how many they are
                    new = np.flatnonzero((np.diff(at[chosen], prepend=-9) != 1) | (np.diff(shard[chosen], prepend=-1) != 0))
                    count = np.diff(new, append=len(chosen)).astype(np.int32)
                    top = chosen[new]
                    present, runs = np.unique(shard[top], return_index=True)
                    columns = [as_lists(x[top], runs) for x in (ids, all_hashes[done + doc], start)] + [as_lists(count, runs)]
                    columns.append(as_lists(hashes[chosen].view(np.int64), np.append(new, len(chosen))[runs]) if not settled else pa.array([[]] * len(present), pa.list_(pa.int64())))
                    names = ["shard", "settled", "id", "text_hash", "start", "count", "hash"]
                    yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(np.full(len(present), settled)), *columns], names)

    return run


def each_window(runs: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id, text hash and start of every window in the runs."""
    ids, text_hash, start, count = map(np.concatenate, zip(*runs))
    within = np.arange(count.sum(), dtype=np.int32) - np.repeat(np.cumsum(count) - count, count).astype(np.int32)
    return np.repeat(ids, count), np.repeat(text_hash, count), np.repeat(start, count) + within


def match_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated windows of the shards in one partition, as spans of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settled_runs, open_runs, hashes = [], [], []
        for batch in batches:
            settled = batch.column("settled")
            for runs, chosen in ((settled_runs, batch.filter(settled)), (open_runs, batch.filter(pc.invert(settled)))):
                runs.append([chosen.column(c).flatten().to_numpy() for c in ("id", "text_hash", "start", "count")])
                hashes.append(chosen.column("hash").flatten().to_numpy())
        if not hashes:
            return
        settled_windows, (ids, text_hash, start) = each_window(settled_runs), each_window(open_runs)
        later = repeats(np.concatenate(hashes), ids)
        ids, text_hash, start = (np.concatenate([a, b[later]]) for a, b in zip(settled_windows, (ids, text_hash, start)))
        order = np.lexsort((start, text_hash, ids))
        ids, text_hash, start = ids[order], text_hash[order], start[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (text_hash[1:] != text_hash[:-1]) | (start[1:] > start[:-1] + size)
        top = np.flatnonzero(new)
        last = np.append(top[1:], len(ids))[: len(top)] - 1
        columns = [ids[top], text_hash[top], start[top], start[last] + np.int32(size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text_hash", "start", "end"])

    return run


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their spans, the other words joined by single blanks."""
    for batch in batches:
        counts, removed, texts = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            kept, done = [], 0
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                kept += words[done : max(span[0], done)]
                done = max(done, span[1])
            kept += words[done:]
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept))
        columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its integer id, ``n_words``, ``n_removed`` and ``kept`` (the
    words that stay, joined by blanks).

    A word goes if it is in a window of ``size`` words that also starts in a document with a
    smaller id. Words are runs without ASCII white space, compared as they are. Repeats
    inside a document, or between rows with the same id, stay; a row without an id counts as
    the earliest. Null and empty texts have no words. Memory per task follows from the
    number of shuffle partitions, which sets the number of shards."""
    shards = SHARDS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = row_key(id_col, text_col)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(EARLIEST)).alias("id"), key["text_hash"].alias("text_hash"), F.col(text_col).alias("text"))
    dealt = texts.mapInArrow(deal_windows(size, shards), RUNS).repartition(shards, "shard")
    spans = dealt.mapInArrow(match_windows(size), SPANS)
    spans = spans.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, ["id", "text_hash"], "left").select("id", "text", "spans")
    cut = joined.mapInArrow(cut_spans, "id long, n_words long, n_removed long, kept string")
    return cut.withColumn("id", F.nullif("id", F.lit(EARLIEST))).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document and how many repeat an earlier one, with a digest of the rest."""
    cut = remove_repeated_passages(input_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
