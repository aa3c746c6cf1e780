"""Benchmark passages against a search over all windows."""

import random
import re

import pytest

from eventide.llm import decontamination
from eventide.llm.decontamination import drop_contaminated, find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for key, item in items:
        w = words(item)
        for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {key} - {None}
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("automaton_bytes", [4_000_000, 300])
def test_matches_all_windows(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    rnd = random.Random(2)
    pool = ["Ab", "b", "été", "É", "c3", "中"]
    items = [(i, " ".join(rnd.choices(pool, k=k))) for i, k in enumerate([3, 9, 10, 11, 25, 40])]
    items += [(1, items[1][1]), (7, None), (8, "?!"), (None, "null id item")]
    docs = [None, "", "...", "a null\nID, item here"]
    for _ in range(40):
        cut = rnd.choice([t for _, t in items if t])
        docs.append("x, " * rnd.randint(0, 2) + cut.replace(" ", rnd.choice([" ", "\n-", "  "]))[rnd.randint(0, 3):] + " b Ab" * rnd.randint(0, 9))
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(docs)], "doc_id long, text string, N_WORDS int")
    for row in find_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect():
        n, hit, found = brute(row["text"], items)
        assert row["n_words"] == n
        assert {w for r in row["hit_runs"] for w in range(r["first"], r["last"])} == hit
        assert row["hit_items"] == found
        for run in row["hit_runs"]:
            part = row["text"].encode()[run["start"] : run["stop"]].decode()
            assert words(part) == words(row["text"])[run["first"] : run["last"]]


def test_clean_documents_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "two three"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "three four")], "item_id long, text string")
    assert {r["doc_id"] for r in drop_contaminated(docs, items).collect()} == {2, 3}
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0
