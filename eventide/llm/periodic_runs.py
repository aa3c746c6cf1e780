"""Stretches of text that repeat a few words over and over, of any length.

A run is a stretch of consecutive words in which words one period apart are equal, at
least four periods long, and which no neighbouring word extends.  Its period is the smallest.

Runs are sought per octave of periods (1, 2 to 3, 4 to 7, ...).  Each document is cut into
overlapping tiles, longer ones for longer periods, and only tiles with a repeated block of
words are kept.  The tiles are dealt over all tasks and solved alone: at borders one octave
apart, the Z-function forwards and backwards tells how far each period holds around the
border.  The pieces found are brought together by document and period and stitched
where they overlap.  So neither a long document nor a long run needs a task of its own.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import append_columns, utf8
from eventide.llm.hashing import mix, span_hashes, word_bounds

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Texts are hashed together up to so many bytes, which bounds the memory of a task; a tile of short periods has about so many words.
GROUP_BYTES, TILE_WORDS = 1 << 18, 4096

TILES = "array<struct<octave: long, at: long, first: long, borders: long, words: array<long>>>"
FRAGMENTS = "array<struct<period: long, start: long, stop: long>>"
RUNS = "array<struct<start: long, period: long, length: long>>"


def _tiles(texts: list[bytes]) -> list[list[tuple]]:
    """For each text the tiles that may hold a part of a run."""
    found: list[list[tuple]] = [[] for _ in texts]
    if not texts:
        return found
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return found
    # One more word behind each text, equal to no other, keeps repeats from going on into the next text.
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, starts, "right")
    counts = np.bincount(owner, minlength=len(texts))
    begins = np.concatenate([[0], np.cumsum(counts + 1)])
    words = mix(np.arange(1, begins[-1] + 1, dtype=np.uint64))
    words[np.arange(len(starts)) + owner] = span_hashes(data, starts, ends)
    blocks, octave = words, 1
    while LEAST_PERIODS * octave <= counts.max():
        # A run repeats two whole blocks side by side at the same distance, which is one of this octave.
        rows = len(blocks) // octave
        ahead = np.zeros((rows + 1) * octave, np.uint64)
        ahead[: len(blocks) - octave] = blocks[octave : len(ahead) + octave]
        same = ahead.reshape(-1, octave)[:rows] == blocks[: rows * octave : octave, None]
        hits = np.flatnonzero((same[:-1] & same[1:]).any(axis=1))
        if len(hits):
            most = max(1, TILE_WORDS // octave)
            texts_hit = np.searchsorted(begins, hits * octave, "right") - 1
            cuts = (np.diff(hits) > 3) | (np.diff(texts_hit) > 0) | (np.diff(hits // most) > 0)
            for group in np.split(np.arange(len(hits)), np.flatnonzero(cuts) + 1):
                first, last, text = int(hits[group[0]]), int(hits[group[-1]]) + 2, int(texts_hit[group[0]])
                begin, end = int(begins[text]), int(begins[text]) + int(counts[text])
                low, high = max(begin, (first - 1) * octave), min(end, (last + 3) * octave)
                found[text].append((octave, low - begin, first * octave - low, last - first + 1, words[low:high].view(np.int64)))
        blocks = mix(blocks[:-octave] * np.uint64(0x9E3779B97F4A7C15) + blocks[octave:])
        octave *= 2
    return found


def _tiles_by_text(texts):
    """The tiles of each text of an Arrow column, in order; a group of texts is hashed at a time."""
    group, size = [], 0
    for value in texts:
        text = (value.as_py() or "").encode()
        if group and size + len(text) > GROUP_BYTES:
            yield from _tiles(group)
            group, size = [], 0
        group.append(text)
        size += len(text)
    yield from _tiles(group)


def repeat_tiles(texts) -> list[list[dict]]:
    """The tiles of an Arrow column of texts as values of a column."""
    names = ("octave", "at", "first", "borders", "words")
    # Copies of the words let go of the arrays that they were cut from.
    return [[dict(zip(names, (*tile[:-1], tile[-1].copy()))) for tile in tiles] for tiles in _tiles_by_text(texts)]


def z_function(words: list) -> list[int]:
    """For each position, how many words from there on equal the first words."""
    n = len(words)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def solve_tile(octave: int, at: int, first: int, borders: int, words: list) -> list[dict]:
    """Where the words of a tile equal those one period on, for the periods of an octave.

    Reports the smallest periods only, and stretches of at least an octave.
    """
    found: list[dict] = []
    current: dict[int, dict] = {}
    for border in range(first, min(len(words), first + borders * octave), octave):
        forward = z_function(words[border : border + 3 * octave])
        behind = words[max(0, border - octave) : border][::-1]
        backward = z_function([*behind, None, *words[border : border + 2 * octave - 1][::-1]])
        # The reversed words end at the border's right; counted from their end they stand at fixed places.
        smallest = 1
        for period in range(octave, min(2 * octave, len(forward))):
            while smallest < period and forward[smallest] + smallest < period:
                smallest += 1
            after = min(forward[period], octave)
            place = len(backward) - period
            before = min(backward[place], len(behind)) if place > len(behind) else 0
            if after + before < octave or (smallest < period and period % smallest == 0):
                continue
            start, stop = at + border - before, at + border + after
            known = current.get(period)
            if known and start <= known["stop"]:
                known["stop"] = max(stop, known["stop"])
            else:
                current[period] = {"period": period, "start": start, "stop": stop}
                found.append(current[period])
    return found


def _solve(octaves, at, first, borders, words) -> list:
    places = zip(octaves.to_pylist(), at.to_pylist(), first.to_pylist(), borders.to_pylist())
    # A tile's words become Python numbers only while it is solved.
    return [[solve_tile(*place, words[i].as_py()) for i, place in enumerate(places)]]


def find_runs(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per run: the document's ``keys``, ``start`` (number of its first word), ``period`` and ``length``.

    Words are separated by ASCII white space.  Null, empty and short texts have no runs.  Equal
    rows share their runs; rows with equal keys but different texts must be told apart by a further key.
    """
    tiled = append_columns(docs.select(*keys, text), [text], f"_tiles {TILES}", lambda texts: [repeat_tiles(texts)])
    tiles = tiled.select(*keys, F.inline("_tiles")).repartition(*keys, "octave", "at")
    solved = append_columns(tiles, ["octave", "at", "first", "borders", "words"], f"_fragments {FRAGMENTS}", _solve)
    fragments = solved.select(*keys, F.inline("_fragments"))
    one = Window.partitionBy(*keys, "period").orderBy("start", "stop")
    reach = F.max("stop").over(one.rowsBetween(Window.unboundedPreceding, -1))
    begun = fragments.withColumn("_new", F.when(F.col("start") <= reach, 0).otherwise(1))
    runs = begun.withColumn("_run", F.sum("_new").over(one)).groupBy(*keys, "period", "_run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"))
    length = F.col("stop") - F.col("start") + F.col("period")
    return runs.select(*keys, "start", "period", length.alias("length")).where(
        (F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period")))


def with_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``runs``, the runs of each text by start and period; an empty list where there are none.

    All rows and columns stay; only documents that may have runs are moved.
    """
    keyed = docs.drop("runs").withColumn("_text_hash", F.xxhash64(text))
    keys = [doc_id, "_text_hash"]
    marked = append_columns(keyed, [text], "_tiled boolean", lambda texts: [[bool(t) for t in _tiles_by_text(texts)]])
    runs = find_runs(keyed, keys, text).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).select(
        F.col(doc_id).alias("_id"), F.col("_text_hash").alias("_hash"), "runs")
    tiled = marked.where("_tiled").join(runs, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    quiet = marked.where("not _tiled").withColumn("runs", F.lit(None).cast(RUNS))
    columns = [F.col(f"`{c}`") for c in keyed.columns if c != "_text_hash"]
    return tiled.select(*columns, "runs").unionByName(quiet.select(*columns, "runs")).withColumn(
        "runs", F.coalesce("runs", F.array().cast(RUNS)))


def collapse(text: bytes, runs: list[dict]) -> bytes:
    """The words of a text joined by single spaces, of each run only the first period."""
    words = text.split()
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            dropped[run["start"] + run["period"]] += 1
            dropped[run["start"] + run["length"]] -= 1
        words = [word for word, gone in zip(words, np.cumsum(dropped).tolist()) if not gone]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", collapsed: str = "collapsed") -> DataFrame:
    """Add each text with its runs cut down to one period, and the ``runs``; a null text becomes an empty one."""
    return append_columns(with_runs(docs, doc_id, text), [text, "runs"], f"`{collapsed}` string",
                          lambda texts, runs: [[collapse(t, r).decode() for t, r in zip(utf8(texts), runs.to_pylist())]])


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""

    def compute(texts, runs):
        rows = []
        for text, found in zip(texts, runs):
            text, found = (text.as_py() or "").encode(), found.as_py()
            top = min(found, key=lambda r: (-r["length"], r["start"], r["period"]), default=None)
            best = (top["start"], top["length"], top["period"], 1000 * top["length"] // top["period"]) if top else (None,) * 4
            lines = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in found)
            rows.append((len(found), *best, sha256(lines.encode()).hexdigest(), sha256(collapse(text, found)).hexdigest()))
        return list(zip(*rows)) if rows else [[]] * 7

    added = ("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
             "collapsed_sha256 string")
    out = append_columns(with_runs(docs.select("doc_id", "text")), ["text", "runs"], added, compute)
    return out.drop("text", "runs")
