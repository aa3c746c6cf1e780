"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Two sets that are similar enough share an element among the first few of each, in any
order that all sets use (the prefix).  Elements that only one set has come first and match
nothing, then the others by how many sets have them, so passages that many documents quote
seldom make pairs.

Most texts have no near copy, and a part of their elements is enough to show it: two similar
sets have few elements that the other lacks.  Only sets that may have a partner are compared.

The join works on groups instead of documents:

1. documents with the same set are one set, and sets with the same size and prefix one group;
2. groups that share a prefix element are pairs, kept if sizes and prefixes allow a link;
3. pairs are expanded to member sets, whose whole sets are compared.

A first round compares each group only with one hub per prefix element, the group with the
fewest elements of its own.  That links most copies.  The second round compares all the
rest, but only sets that the first left in different components, so thousands of copies of
a text never meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import append_columns, read_documents, utf8
from eventide.llm.hashing import shingle_hashes
from eventide.operators.graph import connected_components, saved
from eventide.operators.joins import broadcast_if_small

WORDS = 4
PERCENT = 85


def _prefix_length(n: str, percent: int) -> str:
    """Sets that agree on fewer than ``percent`` of the larger one can't link; one element more must be shared."""
    return f"({n} - ceil({percent} * {n} / 100) + 1)"


def _signatures(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Add ``n_shingles``, ``n_low`` (those among the low elements) and ``set_key``, a hash of the whole set, to each document."""

    def compute(texts):
        own = [shingle_hashes(value, words) for value in utf8(texts)]
        return [len(x) for x in own], [len(_low(x, percent)) for x in own], [_digest(x) for x in own]

    return append_columns(docs, [text], "n_shingles long, n_low long, set_key binary", compute)


def _low(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The elements with low hashes, about twice as many as a set may have that a similar one lacks."""
    share = min(100, 2 * (100 - percent))
    return hashes[: np.searchsorted(hashes, np.uint64(share * ((1 << 64) - 1) // 100), "right")]


def _digest(hashes: np.ndarray) -> bytes:
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _elements(docs: DataFrame, owners: DataFrame, words: int, part: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> DataFrame:
    """``set_id``, ``n`` and ``elements`` (or a ``part`` of them) of each distinct set, from the text of one document that has it.

    Sets take several times the room of their texts, so they are made where the texts lie.
    """
    wanted = broadcast_if_small(owners.select("set_id", "first.copies", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key")))
    found = docs.join(wanted, F.expr("text_key = key and doc_id <=> id")).select("set_id", "text", "copies")
    texts = found.where("copies = 1").union(found.where("copies > 1").dropDuplicates(["set_id"])).drop("copies")

    def compute(texts):
        return [[part(shingle_hashes(value, words)).view(np.int64) for value in utf8(texts)]]

    return append_columns(texts, ["text"], "elements array<long>", compute).select(
        "set_id", F.size("elements").cast("long").alias("n"), "elements")


def _with_partners(docs: DataFrame, owners: DataFrame, words: int, percent: int) -> DataFrame:
    """The sets that may have a similar one, as far as their low elements tell.

    A set with more elements of its own than two similar sets differ by has no partner.
    """
    low = _elements(docs, owners, words, lambda hashes: _low(hashes, percent)).select(F.explode("elements").alias("h"), "set_id")
    shared = low.withColumn("f", F.count("*").over(Window.partitionBy("h"))).where("f > 1").groupBy("set_id").agg(
        F.count("*").alias("n_shared"))
    return saved(owners.join(shared, "set_id", "left").where(
        f"n_low - coalesce(n_shared, 0) < {_prefix_length('n_shingles', percent)}").drop("n_shared"), "partners")


def _grouped(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id``, ``group_key``, ``n``, ``own`` and ``prefix`` of each set that shares an element of its prefix.

    ``prefix`` leaves out the ``own`` elements that no other set has.
    """
    # Elements are counted where they lie, so that all of them move only once.
    elements = sets.select(F.explode("elements").alias("h"), "set_id").withColumn("f", F.count("*").over(Window.partitionBy("h")))
    shared = elements.where("f > 1").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("f", "h"))).alias("shared"))
    prefixes = sets.select("set_id", "n").join(shared, "set_id").withColumn("own", F.expr("n - size(shared)")).where(
        f"own < {_prefix_length('n', percent)}").select(
        "set_id", "n", "own", F.expr(f"slice(shared.h, 1, int({_prefix_length('n', percent)} - own))").alias("prefix"))
    # A set with an element of its own in the prefix is alone in its group.
    key = "if(own = 0, md5(concat_ws(',', string(n), cast(prefix as array<string>))), string(set_id))"
    return saved(prefixes.withColumn("group_key", F.expr(key)), "groups")


def _sizes_allow(n: str, m: str, percent: int) -> Column:
    return F.expr(f"100 * least({n}, {m}) >= {percent} * greatest({n}, {m})")


def _prefixes_allow(common: str, n: str, m: str, percent: int) -> Column:
    """Whatever two sets share lies in both prefixes or behind the end of the one that ends first."""
    behind = f"greatest({n} - {_prefix_length(n, percent)}, {m} - {_prefix_length(m, percent)})"
    return F.expr(f"({common} + {behind}) * {100 + percent} >= {percent} * ({n} + {m})")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``: set ids) whose whole sets are similar enough."""
    pairs = saved(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    whole = saved(sets.select("set_id", "elements").join(broadcast_if_small(wanted), "set_id", "left_semi"), "sets")
    left = whole.select(F.col("set_id").alias("a"), F.col("elements").alias("x"))
    right = whole.select(F.col("set_id").alias("b"), F.col("elements").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    linked = 100 * common >= percent * (F.size("x") + F.size("y") - common)
    return saved(pairs.join(left, "a").join(right, "b").where(linked).select("a", "b"), "verified")


def _hub_pairs(groups: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of set ids: each group's first member with that of one hub per element, and members with their group's first."""
    hubs = postings.groupBy("h").agg(F.min(F.struct("own", "group_key", "n")).alias("hub"))
    near = postings.join(hubs, "h").where(_sizes_allow("n", "hub.n", percent)).where("group_key <> hub.group_key").select(
        "group_key", F.col("hub.group_key").alias("hub_key")).distinct()
    first = groups.groupBy("group_key").agg(F.min_by(F.struct("set_id", "n", "prefix"), "set_id").alias("x"))
    between = near.join(first, "group_key").join(
        first.select(F.col("group_key").alias("hub_key"), F.col("x").alias("y")), "hub_key").where(
        _prefixes_allow("size(array_intersect(x.prefix, y.prefix))", "x.n", "y.n", percent))
    within = groups.join(first, "group_key").where("set_id <> x.set_id")
    return between.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).union(
        within.select("set_id", "x.set_id"))


def _remaining_pairs(groups: DataFrame, postings: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs of set ids that may link and that ``links`` leaves in different components."""
    member = saved(_labelled(groups.select("set_id", "group_key"), links), "labelled")
    parts = saved(postings.drop("own").join(member.select("group_key", "component").distinct(), "group_key"), "parts")
    main = parts.groupBy("h", "component").count().groupBy("h").agg(
        F.max_by("component", "count").alias("main"), F.count("*").alias("components")).where("components > 1")
    part = F.struct("group_key", "component", "n")
    rest = parts.join(main.select("h", "main"), "h").where("component <> main").select("h", "main", part.alias("x"))
    # Every element that two parts share gives one row, so the rows of a pair count what their prefixes share.
    met = rest.join(parts.select("h", part.alias("y")), "h").where(
        "x.component <> y.component and (y.component = main or x.component < y.component)").where(
        _sizes_allow("x.n", "y.n", percent))
    pairs = met.groupBy(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).agg(
        F.count("*").alias("common")).where(_prefixes_allow("common", "x.n", "y.n", percent))
    ends = [member.select(F.col("group_key").alias(f"{end}_group"), F.col("component").alias(f"{end}_component"),
                          F.col("set_id").alias(end)) for end in ("a", "b")]
    return pairs.select(
        F.col("x.group_key").alias("a_group"), F.col("x.component").alias("a_component"),
        F.col("y.group_key").alias("b_group"), F.col("y.component").alias("b_component"),
    ).join(ends[0], ["a_group", "a_component"]).join(ends[1], ["b_group", "b_component"]).select("a", "b")


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` to each set."""
    found = connected_components(links).withColumnRenamed("node", "set_id")
    return sets.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def _classified(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` and ``component_id`` for each row of ``doc_id``, ``text``."""
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    signed = saved(_signatures(docs, "text", words, percent).drop("text"), "signatures")
    owners = signed.where("n_shingles > 0").groupBy("set_key", "n_shingles", "n_low", "doc_id", "text_key").agg(F.count("*").alias("copies")).groupBy(
        "set_key").agg(F.min("doc_id").alias("holder"), F.min(F.struct("doc_id", "text_key", "copies")).alias("first"),
                       F.first("n_shingles").alias("n_shingles"), F.first("n_low").alias("n_low"))
    owners = saved(owners.withColumn("set_id", F.monotonically_increasing_id()), "owners")
    sets = saved(_elements(docs, _with_partners(docs, owners, words, percent), words), "distinct")
    groups = _grouped(sets, percent)
    postings = saved(groups.select(F.explode("prefix").alias("h"), "group_key", "n", "own").distinct(), "postings")
    links = _verified(_hub_pairs(groups, postings, percent), sets, percent)
    links = links.union(_verified(_remaining_pairs(groups, postings, links, percent), sets, percent))

    labels = saved(_labelled(owners.select("set_id", "set_key", "holder"), links), "labelled")
    smallest = labels.groupBy("component").agg(F.min("holder").alias("component_id"))
    named = labels.join(smallest, "component").select("set_key", "component_id")
    return signed.select("doc_id", "text_key", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def link_similar(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT,
) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id that a chain of links reaches.

    A document's set holds its distinct runs of ``words`` words (A-Z as a-z); a
    shorter text is one run.  Two documents link when their intersection is at least
    ``percent`` per cent of their union.  Null and empty texts have no set and are
    their own component.  Rows that share an id are separate documents; all rows are returned.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return _classified(docs, words, percent).drop("text_key")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other, by four-word shingles at 85 per cent."""
    return link_similar(read_documents(spark, data_dir))


def keep_one_per_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Drop all but the document with the smallest id of each class of near copies.

    Rows are told apart by id and text: a row stays when its id is its component's, and a
    row with a text of its own stays whatever becomes of others with its id.  Of rows that
    agree in both, and of near copies under one id, all stay.  Rows with a null id always stay.
    """
    classes = _classified(docs.select("doc_id", "text"), words, percent).where("component_id < doc_id")
    dropped = classes.select("doc_id", "text_key").distinct()
    spare = "_text_key"
    while spare in {name.lower() for name in docs.columns}:
        spare = f"_{spare}"
    dropped = dropped.withColumnRenamed("text_key", spare)
    return docs.withColumn(spare, F.xxhash64("text")).join(broadcast_if_small(dropped), ["doc_id", spare], "left_anti").select(
        *docs.columns)
