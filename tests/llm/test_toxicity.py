"""The toxicity network: gradients, windows and held-out accuracy."""

import random

import numpy as np

from eventide.llm import toxicity
from eventide.llm.toxicity import Network, Texts, labelled_sample, score_toxicity, train, windows


def test_gradients_match_differences():
    net = Network(1)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    rnd = np.random.default_rng(0)
    x, live = rnd.standard_normal((5, 3, toxicity.SIZE)), np.ones((5, 3))
    live[3:, 1] = 0
    target = np.array([1.0, 0.0, 1.0])

    def loss():
        logit = net.forward(x, live)[0]
        return np.mean(np.log1p(np.exp(logit)) - target * logit)

    grads, d_x = net.gradients(x, live, target)
    for name in ("xf", "hf", "cb", "hb", "att", "out", "bias"):
        flat = net.p[name].reshape(-1)
        i, eps = rnd.integers(len(flat)), 1e-3
        flat[i] += eps
        up = loss()
        flat[i] -= 2 * eps
        down = loss()
        flat[i] += eps
        assert abs((up - down) / (2 * eps) - grads[name].reshape(-1)[i]) < 1e-4, name


def test_windows_cover_every_word():
    for n in (0, 1, 47, 48, 49, 80, 81, 500):
        owner, first = windows(np.array([3, n]))
        mine = first[owner == 1]
        covered = {w for f in mine for w in range(f, min(f + toxicity.WINDOW, n))}
        assert covered == set(range(n))


def test_learns_words_and_stems(spark):
    # Made-up texts; "bad" words here are nonsense stems.
    rnd = random.Random(1)
    words = ["la", "tor", "min", "sel", "ovi", "ren", "quo", "das"]

    def text(toxic):
        body = ["".join(rnd.choices(words, k=rnd.randint(1, 3))) for _ in range(rnd.randint(20, 150))]
        for _ in range(2 * toxic):
            body[rnd.randrange(len(body))] = rnd.choice(["Zukk", "grobb"]) + rnd.choice(words)
        return " ".join(body)

    rows = [(i, text(i % 2), i % 2) for i in range(700)]
    docs = spark.createDataFrame([(i, t, 9) for i, t, _ in rows] + [(None, None, 9), (900, "", 9)], "doc_id long, text string, Score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] * 2 + [(3, None)], "doc_id long, toxic int")
    net = train(*labelled_sample(docs, labels))
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, net).collect()}
    assert got[None] == got[900] == 0
    held = [(got[i] >= 0.5) == y for i, _, y in rows if i % 5 == 0]
    assert np.mean(held) > 0.9
    assert score_toxicity(docs.limit(0), net).count() == 0
    assert len(Texts([]).logits(train([], np.zeros(0, int)))) == 0
