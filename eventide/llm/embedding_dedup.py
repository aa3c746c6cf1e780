"""Near-duplicate vectors by a flat, robust-pruned neighbour graph.

Equal vectors are one node.  Nodes go to the shards of their nearest centres, so shards
overlap.  Each shard builds its own pruned graph, and a node's neighbour lists from all
its shards are united.  Every node is then searched for from its shard's medoid: a greedy walk
finds its surroundings, and the range expands over all neighbours within reach.  A sample
compared with all rows measures recall; below the target, the graph is built anew with more overlap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import append_columns
from eventide.operators.graph import connected_components, saved
from eventide.operators.joins import broadcast_if_small
from eventide.session import ship_package

COSINE = 0.98
#: Aimed at nodes per shard, and most centres per label; beyond those, shards grow.
SHARD, CENTRES = 500, 4_096
DEGREE, SLACK, BEAM = 16, 1.2, 24
#: Rows searched for at once, which bounds a task's memory.
BLOCK = 256
#: Vectors drawn to place centres, and to measure recall.
SAMPLE, AUDIT, RECALL = 20_000, 200, 0.95


def unit(vectors) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_graph(x: np.ndarray, seed: int = 1) -> np.ndarray:
    """Neighbours of each row (-1: none): of its nearest and some random rows, those that no nearer neighbour stands for."""
    n = len(x)
    rnd, near = np.random.default_rng(seed), min(2 * DEGREE, n - 1)
    graph = np.full((n, DEGREE), -1)
    for start in range(0, n, 256):
        rows = np.arange(start, min(start + 256, n))
        sims = x[rows] @ x.T
        sims[np.arange(len(rows)), rows] = -np.inf
        close = np.argpartition(-sims, near - 1, axis=1)[:, :near] if near else np.zeros((len(rows), 0), int)
        pool = np.concatenate([close, rnd.integers(0, n, (len(rows), DEGREE))], 1)
        away = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(sims, pool, 1)))
        order = np.argsort(away, 1)
        pool, away = np.take_along_axis(pool, order, 1), np.take_along_axis(away, order, 1)
        among = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("aid,ajd->aij", x[pool], x[pool])))
        open_ = np.isfinite(away)
        for k in range(DEGREE):
            best = open_.argmax(1)
            has = open_.any(1)
            at = np.flatnonzero(has)
            graph[rows[at], k] = pool[at, best[at]]
            open_[at] &= SLACK * among[at, best[at]] > away[at]
            open_[at, best[at]] = False
    return graph


def range_search(x: np.ndarray, graph: np.ndarray, cosine: float) -> np.ndarray:
    """Pairs (row, other) within reach, found by walking the graph for every row, a block of rows at a time."""
    medoid = int(np.argmax(x @ x.mean(0)))
    found = [_reached(x, graph, cosine, start, min(start + BLOCK, len(x)), medoid) for start in range(0, len(x), BLOCK)]
    return np.concatenate(found)


def _reached(x: np.ndarray, graph: np.ndarray, cosine: float, start: int, stop: int, medoid: int) -> np.ndarray:
    """Pairs of the rows from ``start`` to ``stop`` with all others within reach."""
    own, n = x[start:stop], len(x)
    kept = np.full((len(own), 1), medoid)
    sims = (own @ x[medoid])[:, None]
    done = np.zeros((len(own), 1), bool)
    active = np.arange(len(own))
    while len(active):
        open_ = np.where(done[active], -np.inf, sims[active])
        best = open_.argmax(1)
        go = np.isfinite(open_[np.arange(len(active)), best])
        active, best = active[go], best[go]
        if not len(active):
            break
        done[active, best] = True
        new = graph[kept[active, best]]
        value = np.einsum("ard,ad->ar", x[new], own[active])
        value[(new < 0) | (new[:, :, None] == kept[active][:, None, :]).any(2)] = -np.inf
        if kept.shape[1] < BEAM:
            more = BEAM - kept.shape[1]
            kept = np.pad(kept, ((0, 0), (0, more)), constant_values=-1)
            sims = np.pad(sims, ((0, 0), (0, more)), constant_values=-np.inf)
            done = np.pad(done, ((0, 0), (0, more)), constant_values=True)
        all_ids, all_sims = np.concatenate([kept[active], new], 1), np.concatenate([sims[active], value], 1)
        all_done = np.concatenate([done[active], np.zeros(new.shape, bool)], 1)
        top = np.argpartition(-all_sims, BEAM - 1, 1)[:, :BEAM]
        kept[active], sims[active], done[active] = (np.take_along_axis(a, top, 1) for a in (all_ids, all_sims, all_done))
        done[active] |= ~np.isfinite(sims[active])

    # The range expands from what is within reach; each pair is compared once.
    hit = sims >= cosine
    near, seen = np.zeros((2, len(own), n), bool)
    near[np.repeat(np.arange(len(own)), hit.sum(1)), kept[hit]] = True
    seen |= near
    rows, others = np.nonzero(near)
    while len(rows):
        fresh = np.zeros((len(own), n), bool)
        for at in range(0, len(rows), 64 * BLOCK):
            new = graph[others[at : at + 64 * BLOCK]]
            real = new >= 0
            fresh[np.repeat(rows[at : at + 64 * BLOCK], real.sum(1)), new[real]] = True
        rows, others = np.nonzero(fresh & ~seen)
        seen |= fresh
        good = np.zeros(len(rows), bool)
        for at in range(0, len(rows), 64 * BLOCK):
            part = slice(at, at + 64 * BLOCK)
            good[part] = np.einsum("ad,ad->a", own[rows[part]], x[others[part]]) >= cosine
        rows, others = rows[good], others[good]
        near[rows, others] = True
    rows, others = np.nonzero(near)
    pairs = np.stack([rows + start, others], 1)
    return pairs[pairs[:, 0] != pairs[:, 1]]


def _centres(nodes: DataFrame) -> dict[int, np.ndarray]:
    """For each label, centres from a bounded sample, moved a few times to the mean of what is nearest."""
    counts = {r["label"]: r["count"] for r in nodes.groupBy("label").count().orderBy(F.desc("count")).limit(SAMPLE).collect()}
    total = sum(counts.values())
    sample = nodes.select("label", "vector").orderBy(F.xxhash64("node")).limit(SAMPLE).toPandas() if total else pd.DataFrame({"label": []})
    centres = {}
    for label, rows in sample.groupby("label"):
        x = unit(rows["vector"])
        c = x[: min(CENTRES, -(-counts.get(label, 0) // SHARD) or 1)]
        for _ in range(5):
            nearest = (x @ c.T).argmax(1)
            c = np.array([x[nearest == i].mean(0) if (nearest == i).any() else c[i] for i in range(len(c))])
        centres[int(label)] = c
    return centres


def _shards(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """One row for each node and shard; a label without centres is one shard."""
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def compute(labels, vectors):
        own = []
        for label, vector in zip(labels.to_pylist(), vectors.to_pylist()):
            c = shared.value.get(label)
            own.append([0] if c is None else np.argsort(-(c @ unit([vector])[0]))[:overlap].tolist())
        return [own]

    return append_columns(nodes, ["label", "vector"], "shards array<int>", compute).select(
        "label", F.explode("shards").alias("shard"), "node", "vector")


def _search(members: DataFrame, cosine: float) -> DataFrame:
    """Pairs of nodes (``a``, ``b``, both ways) within reach of each other in some shard."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["node"].to_numpy()
        graph = pruned_graph(unit(rows["vector"]))
        return pd.DataFrame({"node": ids, "near": [ids[g[g >= 0]] for g in graph]})

    lists = members.groupBy("label", "shard").applyInPandas(build, "node long, near array<long>")
    united = saved(lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        ids, x = rows["node"].to_numpy(), unit(rows["vector"])
        source = np.repeat(np.arange(len(ids)), rows["near"].map(len))
        target = np.concatenate(rows["near"].to_list()).astype(np.int64)
        at = np.minimum(np.searchsorted(ids, target), len(ids) - 1)
        here = ids[at] == target
        # Edges lead both ways, so every node can be reached.
        edges = np.unique(np.concatenate([source[here] * len(ids) + at[here], at[here] * len(ids) + source[here]]))
        a, b = edges // len(ids), edges % len(ids)
        order = np.lexsort((-np.einsum("ed,ed->e", x[a], x[b]), a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        graph = np.full((len(ids), max(1, min(6 * DEGREE, place.max(initial=0) + 1))), -1)
        fits = place < graph.shape[1]
        graph[a[fits], place[fits]] = b[fits]
        found = range_search(x, graph, cosine)
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    found = members.join(united, "node").groupBy("label", "shard").applyInPandas(walk, "a long, b long")
    return found.union(found.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def measure_recall(nodes: DataFrame, links: DataFrame, cosine: float, size: int = AUDIT) -> float:
    """The share of true links of a sample of nodes, compared with all rows, that was found."""
    sample = nodes.orderBy(F.xxhash64("node", F.lit(3))).limit(size).toPandas()
    if not len(sample):
        return 1.0
    shared = nodes.sparkSession.sparkContext.broadcast(
        {label: (own["node"].to_numpy(), unit(own["vector"])) for label, own in sample.groupby("label")})

    def compare(batches):
        for batch in batches:
            for label, rows in batch.groupby("label"):
                if label in shared.value:
                    (own, x), ids = shared.value[label], rows["node"].to_numpy()
                    b, a = np.nonzero((unit(rows["vector"]) @ x.T >= cosine) & (ids[:, None] != own))
                    yield pd.DataFrame({"a": own[a], "b": ids[b]})

    true = nodes.mapInPandas(compare, "a long, b long")
    row = true.join(links.withColumn("found", F.lit(1)), ["a", "b"], "left").agg(F.count("*"), F.count("found")).first()
    return row[1] / row[0] if row[0] else 1.0


def link_vectors(
    rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = COSINE,
) -> DataFrame:
    """Per vector ``n_links``, ``component_id`` (the smallest id that links reach) and ``kept`` (whether that is its own).

    Vectors link when their labels are equal and their cosine, in double precision, is at least
    ``cosine``.  Vectors that are null, empty, zero or hold null or non-finite components, and those
    without a label, link with nothing; nor do vectors of different lengths.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"), F.col(label).cast("long").alias("label"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.withColumns({"node": F.when(usable, F.xxhash64("label", "vector")), "label": F.xxhash64("label", F.size("vector"))})
    nodes = saved(rows.where("node is not null").groupBy("node", "label").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest")), "vectors")

    centres, overlap = _centres(nodes), 2
    most = max((len(c) for c in centres.values()), default=1)
    while True:
        links = saved(_search(saved(_shards(nodes, centres, overlap), "members"), cosine), "links")
        if overlap >= most or measure_recall(nodes, links, cosine) >= RECALL:
            break
        overlap *= 2

    sizes = nodes.select("node", "copies", "smallest")
    others = links.join(sizes.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    labelled = sizes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = labelled.join(smallest, "component").join(others, "node", "left").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return rows.select("vec_id", "node").join(broadcast_if_small(found), "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near duplicates within their label, and which one of each group to keep."""
    return link_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
