"""Remove long passages that occur earlier in a corpus, by sorting suffixes.

A byte goes when a 100-byte string that covers it also starts earlier.  Sorting the
suffixes of all texts would move every byte many times, so texts are first narrowed down
without loss.  Each 100-byte window has the smallest hash of its 32-byte grams as key; equal
windows have equal keys, and windows whose key occurs once can be left out.  The others are cut
out as short segments and grouped by key.  Segments that are equal throughout need only
their first occurrence.  What is left is sorted, a bounded block at a time, in two stages:
suffixes smaller than their successors are sorted directly, and the others are put in place by
scanning the buckets of their first bytes.  Neighbours with a common prefix of 100 bytes are repeats.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import append_columns, read_documents, utf8
from eventide.llm.hashing import span_hashes
from eventide.operators.graph import saved
from eventide.operators.joins import broadcast_if_small
from eventide.session import ship_package

LENGTH = 100
#: Lengths of the grams that keys are made of: the next one serves where a key is crowded, the last is a whole window.
GRAMS = (32, 64, 84, 100)
#: Bytes sorted at once, and distinct segments of one key beyond which it is crowded.
BLOCK, CROWD = 1_000_000, 20_000


def _slide(x: np.ndarray, width: int, best) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        x = best(x[:-step], x[step:])
        size += step
    return x


def window_keys(text: bytes, length: int = LENGTH, gram: int = GRAMS[0]) -> tuple[np.ndarray, np.ndarray]:
    """The key of every window, and the places of the grams that are a key."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    gram = min(gram, length)
    at = np.arange(len(data) - gram + 1)
    grams = span_hashes(data, at, at + gram)
    width = length - gram + 1
    keys = _slide(grams, width, np.minimum)
    around = _slide(np.pad(keys, width - 1), width, np.maximum)
    return keys, grams[grams == around]


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (bytes) in order of their first ``depth`` bytes."""
    n = len(text)
    down = np.ones(n, bool)  # larger than the next suffix; the last one is larger than the empty one
    change = np.flatnonzero(text[1:] != text[:-1])
    if len(change):
        run = np.minimum(np.searchsorted(change, np.arange(n)), len(change) - 1)
        inner = np.arange(n) <= change[-1]
        down[inner] = (text[change] > text[change + 1])[run[inner]]
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    rows = np.flatnonzero(~down)
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    direct = rows[np.argsort(np.ascontiguousarray(windows[rows]).view(f"S{depth}")[:, 0], kind="stable")]
    # In each bucket (first byte) the larger-than-next suffixes come first.
    sizes = np.bincount(text, minlength=256)
    begin = np.cumsum(sizes) - sizes
    ends = np.cumsum(sizes) - np.bincount(text[rows], minlength=256)
    order = np.full(n, -1)
    firsts = text[direct]
    order[ends[firsts] + np.arange(len(direct)) - np.searchsorted(firsts, firsts)] = direct
    out, heads, t, larger = order.tolist(), begin.tolist(), text.tolist(), down.tolist()
    last = t[n - 1]
    out[heads[last]] = n - 1
    heads[last] += 1
    for i in range(n):
        j = out[i] - 1
        if j >= 0 and larger[j]:
            c = t[j]
            out[heads[c]] = j
            heads[c] += 1
    return np.array(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes (``depth`` at most) that each suffix shares with the one before it in ``order``."""
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)
    shared = np.zeros(len(order), np.int64)
    for start in range(1, len(order), 100_000):
        rows = order[start - 1 : start + 100_000]
        differ = windows[rows[1:]] != windows[rows[:-1]]
        shared[start : start + 100_000] = np.where(differ.any(1), differ.argmax(1), depth)
    return shared


def repeated_windows(segments: list[bytes], ranks: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (segment, offset) of which an equal one comes earlier by rank of the text, then by place in it."""
    text = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8)  # no UTF-8 text has this byte
    sizes = np.array([len(s) + 1 for s in segments])
    base = np.cumsum(sizes) - sizes
    order = sort_suffixes(text, length)
    shared = common_prefixes(text, order, length)
    owner = np.searchsorted(base, order, "right") - 1
    offset = order - base[owner]
    whole = offset + length < sizes[owner]
    group = np.cumsum(shared < length)[whole]
    owner, offset = owner[whole], offset[whole]
    by_age = np.lexsort((offset + starts[owner], ranks[owner], group))
    group, owner, offset = group[by_age], owner[by_age], offset[by_age]
    place = starts[owner] + offset
    later = np.zeros(len(group), bool)
    later[1:] = group[1:] == group[:-1]
    # The same place can be in two segments; only other places are repeats.
    first = np.maximum.accumulate(np.where(~later, np.arange(len(group)), 0))
    later &= (ranks[owner] != ranks[owner[first]]) | (place != place[first])
    return owner[later], offset[later]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of equal keys."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts - 1, [len(keys) - 1]])


RUN = "key long, doc_id long, doc_key long, first int, last int, content long"


def _window_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Runs of windows with one key, with a hash of the bytes they cover; only within ``spans`` if the texts have them."""
    spans = "spans" in texts.columns

    def run(batches):
        for batch in batches:
            parts = [[np.zeros(0, np.uint64)] * 5]
            for i, value in enumerate(utf8(batch.column(2))):
                data = np.frombuffer(value, np.uint8)
                for span in batch.column(3)[i].as_py() if spans else [{"first": 0, "last": len(value) - length}]:
                    keys = window_keys(value[span["first"] : span["last"] + length], length, gram)[0]
                    if len(keys):
                        first, last = _runs(keys)
                        own = keys[first]
                        first, last = first + span["first"], last + span["first"]
                        parts.append([own, np.full(len(own), i), first, last, span_hashes(data, first, last + length)])
            key, row, first, last, content = (np.concatenate([p[k].astype(t) for p in parts]) for k, t in enumerate(
                ("u8", "i8", "i4", "i4", "u8")))
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(first),
                pa.array(last), pa.array(content.view(np.int64))], names=["key", "doc_id", "doc_key", "first", "last", "content"])

    return texts.select("doc_id", "doc_key", "text", *["spans"] * spans).mapInArrow(run, RUN)


def _repeated_keys(texts: DataFrame, length: int) -> DataFrame:
    """Keys that stand in more than one place."""
    def count(batches):
        for batch in batches:
            grams = [window_keys(value, length)[1] for value in utf8(batch.column(0))]
            found, n = np.unique(np.concatenate([*grams, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n > 1)], names=["key", "again"])

    return texts.select("text").mapInArrow(count, "key long, again boolean").groupBy("key").agg(
        (F.count("*") > 1).alias("more"), F.max("again").alias("again")).where("more or again").select("key")


def _with_spans(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that have some of ``runs``, with a list of them as ``spans``."""
    lists = runs.groupBy("doc_key").agg(F.collect_list(F.struct("first", "last", "key")).alias("spans"))
    return texts.join(lists, "doc_key")


def _sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """``doc_key``, ``start``, ``stop`` of what repeats among the distinct ``spans`` with the same key."""
    def cut(batches):
        for batch in batches:
            for doc_id, doc_key, value, spans in zip(*(batch.column(i).to_pylist() for i in range(4))):
                data, n = value.encode(), len(spans)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["key"] for r in spans], pa.int64()), pa.array([doc_id] * n, pa.int64()), pa.array([doc_key] * n, pa.int64()),
                    pa.array([r["first"] for r in spans], pa.int32()),
                    pa.array([data[r["first"] : r["last"] + length] for r in spans], pa.binary())],
                    names=["key", "doc_id", "doc_key", "start", "segment"])

    def flush(block):
        segments, starts = [r["segment"] for r in block], np.array([r["start"] for r in block])
        ages = [(r["doc_id"] is not None, r["doc_id"] or 0, r["doc_key"]) for r in block]
        ranks = _ranks(ages)
        owner, offset = repeated_windows(segments, ranks, starts, length)
        order = np.lexsort((offset, owner))
        owner, offset = owner[order], offset[order]
        cut = np.ones(len(owner) + 1, bool)
        cut[1:-1] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
        at = np.flatnonzero(cut)
        keys = np.array([r["doc_key"] for r in block], np.int64)
        first, last = at[:-1], at[1:] - 1
        return pa.RecordBatch.from_arrays([
            pa.array(keys[owner[first]]), pa.array(starts[owner[first]] + offset[first], pa.int32()),
            pa.array(starts[owner[last]] + offset[last] + length, pa.int32())], names=["doc_key", "start", "stop"])

    def run(batches):
        block, size, key = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["key"] != key and size > BLOCK:
                    yield flush(block)
                    block, size = [], 0
                key = row["key"]
                block.append(row)
                size += len(row["segment"])
        if block:
            yield flush(block)

    rows = texts.select("doc_id", "doc_key", "text", "spans").mapInArrow(
        cut, "key long, doc_id long, doc_key long, start int, segment binary")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_key long, start int, stop int")


def _ranks(ages: list[tuple]) -> np.ndarray:
    place = {age: i for i, age in enumerate(sorted(set(ages)))}
    return np.array([place[a] for a in ages])


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_key``, ``start``, ``stop`` (bytes) of all parts of distinct texts that occur earlier; parts may overlap."""
    keys = saved(_repeated_keys(texts, length), "repeated-keys")
    runs, found = saved(_window_runs(texts, length, GRAMS[0]).join(keys, "key", "left_semi"), "runs"), []
    for longer in (*GRAMS[1:], None):
        runs = runs.withColumn("at", F.struct("doc_id", "doc_key", "first"))
        oldest = runs.groupBy("key", "content").agg(F.min("at").alias("oldest"))
        marked = saved(runs.join(oldest, ["key", "content"]), "marked-runs")
        found.append(marked.where("not (at <=> oldest)").select(
            "doc_key", F.col("first").alias("start"), (F.col("last") + length).alias("stop")))
        own = marked.where("at <=> oldest").select("key", "doc_id", "doc_key", "first", "last")
        # A key's only run can still repeat within itself, if it has more than one window.
        sizes = own.groupBy("key").agg(F.count("*").alias("n"), F.max(F.col("last") - F.col("first")).alias("more"))
        own = saved(own.join(sizes.where("n > 1 or more > 0").select("key", "n"), "key"), "distinct-runs")
        few = F.lit(True) if longer is None else F.col("n") <= CROWD
        found.append(saved(_sorted_repeats(_with_spans(texts, own.where(few)), length), "repeats"))
        crowded = own.where(~few)
        if crowded.isEmpty():
            break
        runs = saved(_window_runs(_with_spans(texts, crowded), length, longer), "runs")
    return reduce(DataFrame.union, found)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document ``n_bytes``, ``removed`` (runs with ``start`` and ``stop`` byte) and ``kept``, the bytes left.

    Earlier means in a document with a smaller id, or further up in the same one; what repeats is judged
    on the texts as given.  Null texts are empty, and a null id is the smallest.  Different texts
    with the same id follow each other in a fixed order; rows that repeat both id and text count as one
    document and are treated alike.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    # Of equal texts only the first is searched; the others go whole.
    same = docs.select("doc_id", "doc_key", F.md5("text").alias("digest"))
    firsts = saved(same.groupBy("digest").agg(F.min(F.struct("doc_id", "doc_key")).alias("first")).select(
        F.col("first.doc_key").alias("doc_key")), "first-texts")
    texts = docs.join(broadcast_if_small(firsts), "doc_key", "left_semi")
    parts = find_repeats(texts, length).groupBy("doc_key").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    marked = firsts.join(parts, "doc_key", "left").withColumn("searched", F.lit(True))

    def compute(values, searched, lists):
        sizes, runs, kept = [], [], []
        for value, own, spans in zip(utf8(values), searched.to_pylist(), lists.to_pylist()):
            edge = np.zeros(len(value) + 1, np.int64)
            if spans:
                np.add.at(edge, [s["start"] for s in spans], 1)
                np.add.at(edge, [s["stop"] for s in spans], -1)
            gone = np.cumsum(edge)[:-1] > 0 if own or len(value) < length else np.ones(len(value), bool)
            turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
            sizes.append(len(value))
            runs.append([{"start": int(a), "stop": int(b)} for a, b in zip(turns[::2], turns[1::2])])
            kept.append(np.frombuffer(value, np.uint8)[~gone].tobytes())
        return sizes, runs, kept

    return append_columns(docs.join(marked, "doc_key", "left"), ["text", "searched", "parts"],
                          "n_bytes long, removed array<struct<start:long,stop:long>>, kept binary", compute).select(
        "doc_id", "n_bytes", "removed", "kept")


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much of it occurs earlier in the corpus, and a digest of what is left."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
