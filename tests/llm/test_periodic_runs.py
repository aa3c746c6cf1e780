"""Periodic runs against a search through all periods and starts."""

import random

import pytest

from eventide.llm import periodic_runs
from eventide.llm.periodic_runs import collapse_runs, with_runs


def all_runs(words):
    """Every stretch whose smallest period repeats four times or more, by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up_texts(count, seed=4):
    rnd = random.Random(seed)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "\ta\x0b" + "b a " * 3000, "x " * 9000, "a a " * 7]
    for _ in range(count):
        words = []
        while len(words) < rnd.choice([20, 100, 1500]):
            block = rnd.choices("abc" if rnd.random() < 0.5 else "abcdefghijklmnopqrstuvwxyz", k=rnd.choice([1, 2, 3, 5, 8, 13, 40, 100]))
            words += (block * rnd.choice([1, 1, 2, 4, 5, 9]))[: rnd.choice([None, None, -1])]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile_words", [4096, 16])
def test_runs_equal_all_pairs_search(tile_words, spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile_words)
    for text in made_up_texts(150, tile_words):
        data = (text or "").encode()
        found = {}
        for octave, at, first, borders, words in periodic_runs._tiles([b"b a b a b", data, b"a b a b a"])[1]:
            for part in periodic_runs.solve_tile(octave, at, first, borders, words.tolist()):
                found.setdefault(part["period"], []).append((part["start"], part["stop"]))
        runs = []
        for period, parts in found.items():
            merged = []
            for start, stop in sorted(parts):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(stop, merged[-1][1])
                else:
                    merged.append([start, stop])
            runs += [(s, period, e - s + period) for s, e in merged if e - s >= 3 * period and e - s + period >= 6]
        assert sorted(runs) == all_runs(data.split()), text


def test_runs_and_collapsed_texts_of_a_table(spark):
    texts = made_up_texts(60)
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[7], "no id"), (7, texts[7], "twice"), (7, texts[6], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string").repartition(5)
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (row["text"] or "").encode().split()
        runs = all_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert with_runs(docs.limit(0)).count() == 0
