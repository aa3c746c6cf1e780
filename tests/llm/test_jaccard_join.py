"""The similarity join and connected components against all-pairs searches."""

import random
from pathlib import Path

from eventide.llm.jaccard_join import keep_one_per_class, link_similar
from eventide.operators.graph import connected_components
from eventide.session import scratch_path


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_repeats(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (300, 300)]
    links += [(rnd.randint(200, 260), rnd.randint(200, 260)) for _ in range(40)] + links[:5]
    rnd.shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_classes_equal_all_pairs(spark):
    rnd = random.Random(4)
    docs = [None, "", " \n", "one", "One", "one two", "Some common words here"]
    common = " ".join(f"c{i}" for i in range(30))
    for _ in range(12):
        base = [f"w{rnd.randint(0, 400)}" for _ in range(rnd.randint(60, 160))]
        for _ in range(rnd.randint(3, 9)):
            own = list(base)
            for _ in range(rnd.randint(0, 3)):
                own[rnd.randrange(len(own))] = f"x{rnd.randint(0, 99)}"
            docs.append(" ".join(own) + rnd.choice(["", "", " " + common]))
    rnd.shuffle(docs)
    table = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, Prefix int")
    sets = {i * 3: shingles(t, 4) for i, t in enumerate(docs)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(sets, links)
    assert len(set(want.values())) < len(docs) - 10
    got = link_similar(table).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), want[k]) for k in sets}


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(5, text, "a"), (2, text + " end", "b"), (9, "other words", "c"), (None, None, "d")],
                                 "doc_id long, text string, source string")
    assert {r["source"] for r in keep_one_per_class(docs).collect()} == {"b", "c", "d"}
    assert keep_one_per_class(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text, "first"), (4, text, "copy"), (4, "a text of its own", "other")],
                                 "doc_id long, text string, _text_key string")
    assert sorted(r["_text_key"] for r in keep_one_per_class(docs).collect()) == ["first", "other"]


def test_repeated_rows_and_missing_ids_share_one_set(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (None, text), (3, text), (3, text), (8, text + " end"), (9, "other"), (9, "other"), (None, "alone")]
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in got) == [
        (0, 1, 0), (0, 47, 3), (0, 47, 3), (3, 47, 3), (3, 47, 3), (8, 48, 3), (9, 1, 9), (9, 1, 9)]


def test_texts_without_near_copies_leave_no_sets_in_files(spark):
    rnd = random.Random(5)
    docs = [(i, " ".join(f"{rnd.randrange(1 << 12):x}" for _ in range(1000))) for i in range(300)]
    docs.append((300, docs[7][1] + " end"))
    folder = Path(scratch_path(spark, "x").removeprefix("file:")).parent
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    got = {r["doc_id"]: r["component_id"] for r in link_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(300)} | {300: 7}
    assert size() - before < sum(len(text) for _, text in docs) / 2
