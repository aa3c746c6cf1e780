"""Toxicity scores from a small bidirectional gated recurrent network, trained with numpy.

A word's input is an embedding of the word plus the mean of embeddings of its character
trigrams, so inflected and compound forms are seen as well.  The network reads
overlapping windows of words in both directions, and attention weights pool a window's
states into one score.  A document's score is that of its worst window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import append_columns, read_documents, utf8
from eventide.llm.hashing import mix, span_hashes, word_bounds

WINDOW, STEP = 48, 32
SIZE, WORD_ROWS, GRAM_ROWS = 12, 1 << 14, 1 << 15
#: Labelled documents of each class that the network learns from, and passes over them.
PER_CLASS, EPOCHS = 1_200, 5
#: Longer texts (in bytes) are scored but not learnt from.
LEARN_BYTES = 20_000


def features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word's embedding; rows of all its trigrams in a row; and where each word's begin."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return starts, starts, starts
    words = (span_hashes(data, starts, ends) % np.uint64(WORD_ROWS)).astype(np.int32)
    wide = data.astype(np.uint64)
    codes = mix((wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:]) % np.uint64(GRAM_ROWS)
    # One trigram around each byte of a word; the white space beside it marks its ends.
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    inner = np.cumsum(inside)[1 : len(data) - 1] > 0
    lengths = ends - starts
    return words, codes[inner].astype(np.int32), np.cumsum(lengths) - lengths


def _sigmoid(x):
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Network:
    """Parameters, forward and backward pass; all arrays are (time, window, unit)."""

    def __init__(self, seed: int = 7):
        rnd = np.random.default_rng(seed)
        make = lambda *shape: (rnd.standard_normal(shape) * 0.3).astype(np.float32)
        self.p = {"word": make(WORD_ROWS, SIZE) * 0.1, "gram": make(GRAM_ROWS, SIZE), "att": make(2 * SIZE), "out": make(2 * SIZE),
                  "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"x{way}": make(SIZE, 3 * SIZE), f"h{way}": make(SIZE, 3 * SIZE), f"c{way}": np.zeros(3 * SIZE, np.float32)}

    def inputs(self, words, grams, at):
        sums = np.add.reduceat(self.p["gram"][grams], at, axis=0)
        lengths = np.diff(np.append(at, len(grams)))[:, None]
        return self.p["word"][words] + sums / np.sqrt(lengths)

    def _read(self, x, live, way, keep):
        """One direction of the recurrence; ``live`` is 0 where a window has no word."""
        given = x @ self.p["x" + way] + self.p["c" + way]
        h, states, trail = np.zeros(x.shape[1:], np.float32), np.empty_like(x), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            past = h @ self.p["h" + way]
            gates = _sigmoid(given[t, :, : 2 * SIZE] + past[:, : 2 * SIZE])
            new = np.tanh(given[t, :, 2 * SIZE :] + gates[:, SIZE:] * past[:, 2 * SIZE :])
            z = gates[:, :SIZE] * live[t, :, None]
            if keep:
                trail.append((t, h, past, gates, new))
            h = h + z * (new - h)
            states[t] = h
        return states, trail

    def forward(self, x, live, keep=False):
        (sf, tf), (sb, tb) = self._read(x, live, "f", keep), self._read(x, live, "b", keep)
        s = np.concatenate([sf, sb], 2)
        score = np.where(live > 0, s @ self.p["att"], -1e9)
        weight = np.exp(score - score.max(0)) * live
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = (weight[:, :, None] * s).sum(0)
        return pooled @ self.p["out"] + self.p["bias"][0], (s, weight, pooled, tf, tb)

    def gradients(self, x, live, target):
        logit, (s, weight, pooled, tf, tb) = self.forward(x, live, True)
        d = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
        g = {"out": d @ pooled, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.p["out"]
        d_weight = (s * d_pooled).sum(2)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["att"] = np.einsum("tb,tbk->k", d_score, s)
        d_s = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["att"]
        d_x = np.zeros_like(x)
        for way, trail, own in (("f", tf, d_s[:, :, :SIZE]), ("b", tb, d_s[:, :, SIZE:])):
            into, recur = self.p["x" + way], self.p["h" + way]
            g["x" + way], g["h" + way], g["c" + way] = np.zeros_like(into), np.zeros_like(recur), np.zeros(3 * SIZE, np.float32)
            carry = np.zeros(x.shape[1:], np.float32)
            for t, h, past, gates, new in reversed(trail):
                dh, on = carry + own[t], live[t, :, None]
                z, r = gates[:, :SIZE], gates[:, SIZE:]
                d_new = dh * z * on * (1 - new**2)
                d_given = np.concatenate([dh * (new - h) * on * z * (1 - z), d_new * past[:, 2 * SIZE :] * r * (1 - r), d_new], 1)
                d_past = d_given.copy()
                d_past[:, 2 * SIZE :] *= r
                carry = dh * (1 - z * on) + d_past @ recur.T
                g["h" + way] += h.T @ d_past
                g["x" + way] += x[t].T @ d_given
                g["c" + way] += d_given.sum(0)
                d_x[t] += d_given @ into.T
        return g, d_x


def windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window its document and first word; the last window of a text ends with it."""
    counts = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STEP)), 0)
    owner = np.repeat(np.arange(len(n_words)), counts)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    return owner, np.minimum(first, np.maximum(0, n_words[owner] - WINDOW))


class Texts:
    """The features of some texts, laid end to end, and their windows."""

    def __init__(self, texts: list[bytes]):
        parts = [features(t) for t in texts]
        counts = np.array([len(p[0]) for p in parts], np.int64)
        sizes = np.array([len(p[1]) for p in parts], np.int64)
        self.words = np.concatenate([p[0] for p in parts] + [np.zeros(0, np.int32)]).astype(np.int32)
        self.grams = np.concatenate([p[1] for p in parts] + [np.zeros(0, np.int32)]).astype(np.int32)
        shift = np.repeat(np.cumsum(sizes) - sizes, counts)
        self.at = np.concatenate([p[2] for p in parts] + [np.zeros(0, np.int64)]).astype(np.int64) + shift
        self.owner, first = windows(counts)
        base = np.cumsum(counts) - counts
        self.first, self.last = first + base[self.owner], (base + counts)[self.owner]

    def places(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (time, window) of the chosen windows, and 1 where there is a word."""
        at = self.first[chosen] + np.arange(WINDOW)[:, None]
        live = at < self.last[chosen]
        return np.where(live, at, self.first[chosen]), live.astype(np.float32)

    def logits(self, net: Network, block: int = 2048) -> np.ndarray:
        """The score of every window."""
        if not len(self.owner):
            return np.zeros(0, np.float32)
        x = net.inputs(self.words, self.grams, self.at)
        made = []
        for start in range(0, len(self.owner), block):
            at, live = self.places(np.arange(start, min(start + block, len(self.owner))))
            made.append(net.forward(x[at], live)[0])
        return np.concatenate(made)


def worst(owner: np.ndarray, logits: np.ndarray, n: int) -> np.ndarray:
    """The highest score among each text's windows; -inf without any."""
    top = np.full(n, -np.inf, np.float32)
    np.maximum.at(top, owner, logits)
    return top


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit a network to labelled texts.

    At first every window takes its document's label; later only the worst window of each
    text does, as one insult makes a text toxic and the rest of it may be harmless.
    """
    net, data, rnd = Network(seed), Texts(texts), np.random.default_rng(seed)
    m = {k: np.zeros_like(v) for k, v in net.p.items()}
    v = {k: np.zeros_like(x) for k, x in net.p.items()}
    step = 0
    for epoch in range(epochs if len(data.owner) else 0):
        if epoch < 2:
            order = rnd.permutation(len(data.owner))[: 8 * len(texts)]
        else:
            logits = data.logits(net)
            best = worst(data.owner, logits, len(texts))
            order = rnd.permutation(np.flatnonzero(logits == best[data.owner]))
        for start in range(0, len(order), 64):
            chosen = order[start : start + 64]
            at, live = data.places(chosen)
            used, back = np.unique(at, return_inverse=True)
            ends = np.append(data.at, len(data.grams))
            own = [np.arange(ends[w], ends[w + 1]) for w in used]
            lengths = np.array([len(o) for o in own])
            grams, begin = data.grams[np.concatenate(own)], np.cumsum(lengths) - lengths
            x = net.inputs(data.words[used], grams, begin)[back.reshape(at.shape)]
            g, d_x = net.gradients(x, live, labels[data.owner[chosen]].astype(np.float32))
            d_word = np.zeros((len(used), SIZE), np.float32)
            np.add.at(d_word, back.ravel(), d_x.reshape(-1, SIZE))
            rows = {"word": (data.words[used], d_word), "gram": (grams, np.repeat(d_word / np.sqrt(lengths)[:, None], lengths, 0))}
            step += 1
            for k, grad in g.items():
                _adam(net.p[k], m[k], v[k], grad, step)
            for k, (at_rows, grad) in rows.items():
                distinct, inverse = np.unique(at_rows, return_inverse=True)
                total = np.zeros((len(distinct), SIZE), np.float32)
                np.add.at(total, inverse, grad)
                for part, new in zip((net.p[k], m[k], v[k]), _moved(net.p[k][distinct], m[k][distinct], v[k][distinct], total, step)):
                    part[distinct] = new
    if 0 < labels.sum() < len(labels):
        net.p["bias"] -= _cut(worst(data.owner, data.logits(net), len(texts)), labels)
    return net


def _cut(scores: np.ndarray, labels: np.ndarray) -> np.float32:
    """The score that best parts the two classes: the middle of the gap with the fewest errors by rate."""
    order = np.argsort(scores, kind="stable")
    y, s = labels[order], np.maximum(scores[order], -30)
    errors = np.cumsum(y) / max(1, y.sum()) + 1 - np.cumsum(1 - y) / max(1, (1 - y).sum())
    best = np.flatnonzero(errors[:-1] <= errors[:-1].min() + 1e-9)
    return np.float32((s[best] + s[best + 1])[np.argmax(s[best + 1] - s[best])] / 2)


def _moved(p, m, v, grad, step, rate=0.01):
    m = 0.9 * m + 0.1 * grad
    v = 0.99 * v + 0.01 * grad**2
    return p - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6), m, v


def _adam(p, m, v, grad, step):
    p[...], m[...], v[...] = _moved(p, m, v, grad, step)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> tuple[list[bytes], np.ndarray]:
    """Up to ``per_class`` texts of each label (``doc_id``, ``toxic``), chosen by a hash of their ids."""
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picks = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(picks[0].union(picks[1])), "doc_id")
    rows = chosen.where(F.octet_length("text") <= LEARN_BYTES).orderBy("doc_id", "text").limit(2 * per_class).collect()
    return [r["text"].encode() for r in rows], np.array([r["toxic"] for r in rows], np.int64)


def score_toxicity(docs: DataFrame, net: Network, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a text is toxic, by its worst window; null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def compute(texts):
        values, scores = utf8(texts), []
        start = 0
        while start < len(values):  # about a megabyte at a time
            stop, size = start, 0
            while stop < len(values) and (stop == start or size + len(values[stop]) <= 1_000_000):
                size += len(values[stop])
                stop += 1
            data = Texts(values[start:stop])
            top = worst(data.owner, data.logits(shared.value), stop - start).astype(np.float64)
            scores.append(np.where(np.isfinite(top), _sigmoid(top), 0.0))
            start = stop
        return [np.concatenate(scores) if scores else []]

    return append_columns(docs, [text], f"`{score}` double", compute)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from four fifths of the labels; the rest are ``held_out`` to measure by."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out)
    net = train(*labelled_sample(docs, labels))
    return score_toxicity(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
