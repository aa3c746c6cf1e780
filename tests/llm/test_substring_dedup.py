"""Repeated passages against a search over all windows."""

import random

import numpy as np
import pytest

from eventide.llm import substring_dedup
from eventide.llm.substring_dedup import remove_repeats, sort_suffixes


def test_suffixes_are_in_order():
    rnd = np.random.default_rng(1)
    for n in (1, 2, 5, 300):
        for letters in (1, 2, 5):
            text = rnd.integers(97, 97 + letters, n).astype(np.uint8)
            data = text.tobytes()
            assert [data[i : i + 400] for i in sort_suffixes(text, 400)] == sorted(data[i:] for i in range(n))


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_matches_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    monkeypatch.setattr(substring_dedup, "BLOCK", 2_000)
    rnd = random.Random(7)
    fresh = lambda n: "".join(rnd.choices("abcdefg é\n", k=n))
    passages = [fresh(n) for n in (70, 99, 100, 130, 400)]
    texts = [None, "", "x" * 99, "ab" * 200, "ab" * 170, "y" * 100, "y" * 101, passages[4], passages[4]]
    for _ in range(40):
        texts.append("".join(rnd.choice([fresh(rnd.randint(0, 60)), rnd.choice(passages), passages[4][rnd.randint(0, 200):]]) for _ in range(5)))
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    shuffled = rnd.sample(rows, len(rows))
    seen, want = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        want[key] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    docs = spark.createDataFrame([(*r, 0) for r in shuffled], "doc_id long, text string, Removed int").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], sum(x["stop"] - x["start"] for x in r["removed"]), bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0
