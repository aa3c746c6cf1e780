"""Log-likelihood of whole documents under a recurrent language model.

A gated recurrent network reads a document word by word; its state is carried from window to
window, so each word is judged by all before it.  The output softmax is factored: first
the word's class (words of like frequency), then the word within it.  The most frequent words have
weights of their own.  All others form one class, in which a word's share follows its count in
the corpus.  Those counts cover all training text and are joined by word, except for a
bounded table of frequent words that every task holds.  The network learns from all training text too:
in each round every task trains a copy on its own texts, and the copies are averaged.
"""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import append_columns, read_documents, utf8
from eventide.llm.hashing import word_hashes
from eventide.operators.graph import saved
from eventide.session import ship_package

END = np.uint64(0xE17D)
UNITS, CLASSES, CLASS_WORDS = 16, 64, 64
WORDS = (CLASSES - 1) * CLASS_WORDS
#: Frequent words whose counts every task holds.
FREQUENT = 1 << 17
#: Each epoch over the whole training text is one round.
LANES, STEPS, EPOCHS = 64, 32, 2
#: Little text is read more often, until so many windows have been learnt from.
LEAST_WINDOWS = 800
#: A task has at least so many words to learn from, if there are as many, and holds about so many at a time.
TASK_WORDS = LEAST_WINDOWS * LANES * STEPS
SMOOTH = 0.1


def tokens(text: bytes) -> np.ndarray:
    """Hashes of the words, then the end mark."""
    return np.append(word_hashes(text), END)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, end marks included."""
    ship_package(docs.sparkSession)

    def count(batches):
        for batch in batches:
            found, n = np.unique(np.concatenate([tokens(v) for v in utf8(batch.column(0))] or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sigmoid(x):
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_softmax(x):
    x = x - x.max(-1, keepdims=True)
    return x - np.log(np.exp(x).sum(-1, keepdims=True))


class Model:
    """Frequent words with their counts, and the network over the first ``WORDS`` of them."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, seed: int = 3):
        """``words`` by falling count; ``total`` and ``distinct`` tokens of the whole training text."""
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.ids = np.minimum(order, WORDS)
        self.total, self.distinct = total, distinct
        own = np.zeros(WORDS)
        own[: len(counts)] = counts[:WORDS]
        self.rest = total - own.sum() + SMOOTH * (max(0, distinct - WORDS) + 1)
        rnd = np.random.default_rng(seed)
        make = lambda *shape: (rnd.standard_normal(shape) * 0.2).astype(np.float32)
        own = own.reshape(CLASSES - 1, CLASS_WORDS) + SMOOTH
        self.p = {
            "e": make(WORDS + 1, UNITS), "x": make(UNITS, 3 * UNITS), "h": make(UNITS, 3 * UNITS), "c": np.zeros(3 * UNITS, np.float32),
            # With output weights of zero the model is the corpus's word frequencies.
            "class": np.zeros((UNITS, CLASSES), np.float32), "class0": np.log(np.append(own.sum(1), self.rest)).astype(np.float32),
            "word": np.zeros((CLASSES - 1, UNITS, CLASS_WORDS), np.float32), "word0": np.log(own).astype(np.float32)}

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's id in the network (``WORDS`` for all others) and its count, 0 unless it is frequent."""
        if not len(self.words):
            return np.full(len(hashes), WORDS), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.ids[at], WORDS), np.where(known, self.counts[at], 0)

    def step(self, h, given):
        past = h @ self.p["h"]
        gates = _sigmoid(given[:, : 2 * UNITS] + past[:, : 2 * UNITS])
        new = np.tanh(given[:, 2 * UNITS :] + gates[:, UNITS:] * past[:, 2 * UNITS :])
        return h + gates[:, :UNITS] * (new - h), past, gates, new

    def log_probability(self, h: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability after state ``h``; of its class alone for words without weights."""
        group, place = np.divmod(ids, CLASS_WORDS)
        out = _log_softmax(h @ self.p["class"] + self.p["class0"])[np.arange(len(ids)), group]
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(CLASSES))
        for k in range(CLASSES - 1):
            own = order[ends[k] : ends[k + 1]]
            if len(own):
                out[own] += _log_softmax(h[own] @ self.p["word"][k] + self.p["word0"][k])[np.arange(len(own)), place[own]]
        return out

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Sum over each text's word ids of the log probability, the state carried to its end."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        given = self.p["e"] @ self.p["x"] + self.p["c"]
        total = np.zeros(len(texts))
        h = np.zeros((len(texts), UNITS), np.float32)
        for start in range(0, lengths.max(initial=0), STEPS):
            states, ids, owner = [], [], []
            lanes = int((lengths > start).sum())
            block = np.full((lanes, STEPS), WORDS)
            for i in range(lanes):
                part = texts[order[i]][start : start + STEPS]
                block[i, : len(part)] = part
            for t in range(min(STEPS, lengths[order[0]] - start)):
                live = int((lengths > start + t).sum()) if lengths[order[lanes - 1]] <= start + t else lanes
                states.append(h[:live].copy())
                ids.append(block[:live, t])
                owner.append(order[:live])
                h[:live] = self.step(h[:live], given[block[:live, t]])[0]
            total += np.bincount(np.concatenate(owner), self.log_probability(np.concatenate(states), np.concatenate(ids)), len(texts))
        return total

    def gradients(self, h: np.ndarray, ids: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Backpropagation through one window (time, lane); the last state is handed on without a gradient."""
        p, g = self.p, {k: np.zeros_like(v) for k, v in self.p.items()}
        trail, n = [], ids.size
        for row in ids:
            before = h
            h, past, gates, new = self.step(h, p["e"][row] @ p["x"] + p["c"])
            trail.append((before, past, gates, new))
        states = np.concatenate([t[0] for t in trail])
        flat = ids.ravel()
        group, place = np.divmod(flat, CLASS_WORDS)
        d = _log_softmax(states @ p["class"] + p["class0"])
        loss = -d[np.arange(n), group].sum()
        d = np.exp(d)
        d[np.arange(n), group] -= 1
        g["class"], g["class0"] = states.T @ d / n, d.mean(0)
        d_h = d @ p["class"].T
        for k in np.unique(group[group < CLASSES - 1]):
            own = np.flatnonzero(group == k)
            d = _log_softmax(states[own] @ p["word"][k] + p["word0"][k])
            loss -= d[np.arange(len(own)), place[own]].sum()
            d = np.exp(d)
            d[np.arange(len(own)), place[own]] -= 1
            g["word"][k], g["word0"][k] = states[own].T @ d / n, d.sum(0) / n
            d_h[own] += d @ p["word"][k].T
        d_h = d_h.reshape(*ids.shape, UNITS) / n
        carry = np.zeros_like(h)
        for t in range(len(ids) - 1, -1, -1):
            before, past, gates, new = trail[t]
            z, r = gates[:, :UNITS], gates[:, UNITS:]
            d_new = carry * z * (1 - new**2)
            d_given = np.concatenate([carry * (new - before) * z * (1 - z), d_new * past[:, 2 * UNITS :] * r * (1 - r), d_new], 1)
            d_past = d_given.copy()
            d_past[:, 2 * UNITS :] *= r
            g["h"] += before.T @ d_past
            g["x"] += p["e"][ids[t]].T @ d_given
            g["c"] += d_given.sum(0)
            np.add.at(g["e"], ids[t], d_given @ p["x"].T)
            carry = carry * (1 - z) + d_past @ p["h"].T + d_h[t]
        return g, h, loss / n

    def learn(self, texts: list[np.ndarray], epochs: int = EPOCHS, rate: float = 0.004, least: int = LEAST_WINDOWS) -> list[float]:
        """Truncated backpropagation over texts laid end to end in parallel lanes; the loss of each window.

        The last lane is filled up from the start of the texts.
        """
        stream = np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
        lanes = min(LANES, max(1, len(stream) // STEPS))
        length = -(-len(stream) // lanes)
        rows = np.resize(stream, (lanes, length)).T
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        losses: list[float] = []
        for _ in range(max(epochs, least // -(-length // STEPS)) if length else 0):
            h = np.zeros((lanes, UNITS), np.float32)
            for start in range(0, length, STEPS):
                g, h, loss = self.gradients(h, rows[start : start + STEPS])
                losses.append(loss)
                k = len(losses)
                for name, grad in g.items():
                    m[name] += 0.1 * (grad - m[name])
                    v[name] += 0.01 * (grad**2 - v[name])
                    self.p[name] -= (rate / (1 - 0.9**k) * m[name] / (np.sqrt(v[name] / (1 - 0.99**k)) + 1e-5)).astype(np.float32)
        return losses


def fit(train: DataFrame, counts: DataFrame) -> Model:
    """A model of the texts ``train`` (``doc_id``, ``text``) whose words have these ``counts``."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    model = Model(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), *total)
    for _ in range(EPOCHS if model.total else 0):
        _learn_round(train.select("text").coalesce(max(1, model.total // TASK_WORDS)), model)
    return model


def _learn_round(train: DataFrame, model: Model) -> None:
    """Train a copy of ``model`` on the texts of each partition, and give it the average of their weights by words learnt."""
    ship_package(train.sparkSession)
    shared = train.sparkSession.sparkContext.broadcast(model)
    least = LEAST_WINDOWS if model.total < TASK_WORDS else 0

    def run(batches):
        own = copy(shared.value)
        own.p = {name: x.copy() for name, x in own.p.items()}
        texts, held, learnt = [], 0, 0
        for batch in batches:
            for value in utf8(batch.column(0)):
                texts.append(own.look_up(tokens(value))[0])
                held += len(texts[-1])
                if held > TASK_WORDS:
                    own.learn(texts, 1, least=least)
                    texts, held, learnt = [], 0, learnt + held
        own.learn(texts, 1, least=least)
        learnt += held
        if learnt:
            flat = np.concatenate([x.ravel() for x in own.p.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat * learnt), pa.array(np.full(len(flat), learnt))], names=["at", "x", "n"])

    # One row for each weight, however many tasks there are.
    rows = train.mapInArrow(run, "at int, x double, n long").groupBy("at").agg((F.sum("x") / F.sum("n")).alias("x")).toArrow()
    flat = np.zeros(rows.num_rows, np.float32)
    flat[rows["at"].to_numpy()] = rows["x"].to_numpy()
    start = 0
    for name, x in model.p.items():
        model.p[name] = flat[start : start + x.size].reshape(x.shape)
        start += x.size
    shared.unpersist()


def score_texts(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """Add log10 probabilities of each whole text: ``score`` by the model, ``base_score`` by smoothed word counts.

    Also added: ``n_tokens`` (words and the end mark) and ``n_known``, those that ``counts`` has.  A null
    text is an empty one: the end mark alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        own, columns = shared.value, [[], [], [], []]
        ids = []
        for value in utf8(texts):
            words = tokens(value)
            found, n = own.look_up(words)
            ids.append(found)
            for column, x in zip(columns, (len(words), int((n > 0).sum()), float(np.log10(n[n > 0] + SMOOTH).sum()), words[n == 0].view(np.int64))):
                column.append(x)
            # Frequent words without weights of their own: their share of the last class.
            columns[2][-1] = (columns[2][-1], float(np.log10(n[(n > 0) & (found == WORDS)] + SMOOTH).sum()))
        scores = own.score(ids) / np.log(10)
        unweighted = [int((i == WORDS).sum()) for i in ids]
        return (columns[0], columns[1], [a for a, _ in columns[2]], [s + b - k * np.log10(own.rest) for s, (_, b), k in
                zip(scores.tolist(), columns[2], unweighted)], columns[3])

    kept = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]
    rows = append_columns(docs, [text], "n_tokens long, n_known long, base_score double, score double, _rare array<long>", compute)
    rows = saved(rows.select(*kept, "n_tokens", "n_known", "base_score", "score", "_rare").withColumn(
        "_row", F.monotonically_increasing_id()), "scores")
    rare = rows.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left").groupBy("_row").agg(
        F.count("n").alias("_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("_logs"))
    base = float(np.log10(model.total + SMOOTH * (model.distinct + 1)))
    logs = F.coalesce("_logs", F.lit(0.0))
    return rows.join(rare, "_row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + logs - F.col("n_tokens") * base).alias("base_score"), (F.col("score") + logs).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; the rest are ``held_out`` to compare models by."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = read_documents(spark, data_dir).select("doc_id", held_out.alias("held_out"), "text")
    train = docs.where(~held_out)
    counts = saved(word_counts(train), "word-counts")
    model = fit(train, counts)
    return score_texts(docs, model, counts).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
