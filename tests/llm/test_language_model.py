"""The language model: gradients, probabilities that sum to one, and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np

from eventide.llm import language_model as lm


def small_model():
    words = np.arange(1, 5001, dtype=np.uint64)
    return lm.Model(words, np.arange(5000, 0, -1), 5000 * 5001 // 2 + 70, 5070)


def test_gradients_match_differences():
    model, rnd = small_model(), np.random.default_rng(0)
    model.p = {k: (v + rnd.standard_normal(v.shape) * 0.1).astype(np.float64) for k, v in model.p.items()}
    ids, h = rnd.choice([0, 1, 70, 4031, lm.WORDS], (6, 4)), rnd.standard_normal((4, lm.UNITS))
    grads = model.gradients(h, ids)[0]
    for name, at in (("e", (70, 3)), ("x", (1, 20)), ("h", (2, 40)), ("c", (5,)), ("class", (3, 1)), ("word", (0, 2, 1)), ("word0", (1, 6))):
        model.p[name][at] += 1e-4
        up = model.gradients(h, ids)[2]
        model.p[name][at] -= 2e-4
        down = model.gradients(h, ids)[2]
        model.p[name][at] += 1e-4
        assert abs((up - down) / 2e-4 - grads[name][at]) < 1e-5, name


def test_probabilities_sum_to_one_and_state_is_carried():
    model = small_model()
    model.learn([np.random.default_rng(1).integers(0, 30, 20_000)], epochs=1)
    h = np.random.default_rng(2).standard_normal((1, lm.UNITS)).astype(np.float32)
    ids = np.arange(lm.WORDS + 1)
    assert abs(np.exp(model.log_probability(np.repeat(h, len(ids), 0), ids).astype(float)).sum() - 1) < 1e-3
    texts = [np.arange(k) % 50 for k in (0, 1, 31, 32, 33, 200)]
    alone = [model.score([t])[0] for t in texts]
    np.testing.assert_allclose(model.score(texts), alone, rtol=1e-4)
    halves = model.score([texts[5][:100], texts[5][100:]]).sum()
    assert abs(halves - alone[5]) > 1e-3


def test_scores_match_counts_and_beat_them(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 40)
    rnd = random.Random(6)
    follow = {f"w{i}": [f"W{(i * 7 + k) % 60}" for k in (1, 2)] for i in range(60)}

    def text(n):
        words = ["w1"]
        for _ in range(n):
            words.append(rnd.choice(follow[words[-1].lower()]))
        return " ".join(words) + rnd.choice(["", f" rare{rnd.randint(0, 99)}"])

    rows = [(i, text(rnd.randint(5, 300))) for i in range(300)] + [(300, None), (301, ""), (302, "new\x0bwords"), (5, "w1 w1"), (5, "w1 w1")]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, Other double")
    train = docs.where("doc_id < 250")
    counts = lm.word_counts(train).cache()
    got = lm.score_texts(docs, lm.fit(train, counts), counts).collect()
    split = lambda t: [*(t or "").lower().split(), None]
    n = Counter(w for i, t in rows if i < 250 for w in split(t))
    total, norm = sum(n.values()), sum(n.values()) + 0.1 * (len(n) + 1)
    want = sorted((i, len(split(t)), sum(w in n for w in split(t)), round(sum(math.log10((n[w] + 0.1) / norm) for w in split(t)), 6)) for i, t in rows)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == want
    held = [(r["score"], r["base_score"]) for r in got if 250 <= r["doc_id"] < 300]
    assert sum(s for s, _ in held) > 0.8 * sum(b for _, b in held)
    empty = docs.limit(0)
    none = lm.word_counts(empty).cache()
    assert lm.score_texts(empty, lm.fit(empty, none), none).count() == 0
    assert lm.score_texts(docs, lm.fit(empty, none), none).count() == len(rows)


def test_long_texts_are_learnt_from(spark):
    # Made-up texts in which each word says which one follows.
    docs = spark.createDataFrame([(i, " ".join(f"word{(i + k * 7) % 50}" for k in range(4000))) for i in range(6)], "doc_id long, text string")
    train = docs.where("doc_id < 5")
    counts = lm.word_counts(train).cache()
    got = lm.score_texts(docs.where("doc_id = 5"), lm.fit(train, counts), counts).first()
    assert got["score"] > 0.5 * got["base_score"]
