"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Items (test questions and answers) and documents are normalised alike:
A-Z becomes a-z, and words are runs of ASCII letters, digits and non-ASCII
characters.  Every window of ten consecutive item words is a pattern; an item
with fewer words is one pattern.  Each document is scanned once, and what is
found is mapped back to its words and to byte offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import append_columns, read_documents, utf8

WINDOW_WORDS = 10
#: Item text that one automaton holds; more items are scanned for in further passes.
AUTOMATON_BYTES = 4_000_000

_KEPT = {*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)}
_NORMAL = bytes(c if c in _KEPT else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


def item_windows(items: list[tuple[int, bytes]], width: int) -> dict[str, tuple[int, tuple]]:
    """Pattern -> (number of words, ids of the items that hold it)."""
    owners = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(1, len(words) - width + 1) if words else 0):
            owners[tuple(words[start : start + width])].add(item_id)
    return {(b" " + b" ".join(w) + b" ").decode("latin-1"): (len(w), tuple(ids)) for w, ids in owners.items()}


@lru_cache(maxsize=1)
def _automaton(shared):
    machine = ahocorasick.Automaton()
    for pattern, value in shared.value.items():
        machine.add_word(pattern, value)
    machine.make_automaton()
    return machine


def scan(machine, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, merged hit runs as (first word, word after the last), and the items found."""
    words = words_of(text)
    if not words or not len(machine):
        return len(words), [], set()
    line = b" " + b" ".join(words) + b" "
    found = list(machine.iter(line.decode("latin-1")))
    if not found:
        return len(words), [], set()
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(gaps, [end for end, _ in found])
    runs = sorted((int(end) - value[0], int(end)) for end, (_, value) in zip(ends, found))
    return len(words), merge(runs), {item for _, (_, ids) in found for item in ids}


def merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted half-open runs with those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for first, last in runs:
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets in the original text at which its words start and end."""
    inside = np.frombuffer(b" " + text.translate(_NORMAL) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    width: int = WINDOW_WORDS,
) -> DataFrame:
    """Add to each document which of its words occur in a benchmark passage.

    Added columns: ``n_words``; ``hit_runs``, the hit words as runs with
    ``first`` and ``last`` word (half-open) and the ``start`` and ``stop`` byte
    offsets in the original text; ``hit_items``, the ids of items of which a
    window occurs.  Null or empty texts have no words and no hits, nor has an
    item without words.  An item with a null id marks words but is not listed.
    Items that repeat count once.

    The items are split into shards of bounded size; usually there is one.
    Only a shard's patterns are ever in memory, and documents are not moved.
    """
    rows = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where(
        F.col("text").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // AUTOMATON_BYTES + 1
    found = docs.withColumns({
        "hit_runs": F.expr("cast(array() as array<struct<first:int,last:int,start:int,stop:int>>)"),
        "hit_items": F.expr("cast(array() as array<bigint>)")})
    for shard in range(shards):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard)
        windows = item_windows([(r["id"], r["text"].encode()) for r in own.collect()], width)
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        found = append_columns(
            found, [text, "hit_runs", "hit_items"],
            "n_words long, hit_runs array<struct<first:int,last:int,start:int,stop:int>>, hit_items array<bigint>",
            _scanner(shared))
    return found


def _scanner(shared):
    def compute(texts, earlier_runs, earlier_items):
        machine = _automaton(shared)
        counts, all_runs, all_items = [], [], []
        for value, before, known in zip(utf8(texts), earlier_runs.to_pylist(), earlier_items.to_pylist()):
            n, runs, items = scan(machine, value)
            spans = before
            if runs:
                runs = merge(sorted(runs + [(r["first"], r["last"]) for r in before]))
                starts, stops = word_offsets(value)
                spans = [{"first": a, "last": b, "start": int(starts[a]), "stop": int(stops[b - 1])} for a, b in runs]
            counts.append(n)
            all_runs.append(spans)
            all_items.append(sorted({*known, *items} - {None}))
        return counts, all_runs, all_items

    return compute


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words benchmark passages cover, and a digest of the items found.

    Used to see which documents leak test questions or answers, and how much.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    ids = F.array_sort(F.transform("hit_items", lambda x: x.cast("string")))
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    return find_benchmark_passages(docs, items).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, max_share: float = 0.0) -> DataFrame:
    """Keep the documents of which at most ``max_share`` of the words lie in benchmark passages."""
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    return find_benchmark_passages(docs, items).where(n_hit <= F.col("n_words") * max_share).select(*docs.columns)
