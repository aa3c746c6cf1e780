"""Which tokens of two tokenizers cover the same text, and which pair up most often.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the text
falls into groups.  To find these places, the shorter list of token ends drives a search
in the longer one: steps that double until they pass the end sought, then a binary search
between the last two.  The places found also say which tokens of the longer list each token
of the shorter one overlaps.  Each overlap is a link; links are counted over all texts, so
that each token of the second tokenizer has its most frequent partner in the first.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_left
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventide.llm.batches import append_columns, read_documents
from eventide.llm.bpe import byte_symbols
from eventide.llm.sentence_pieces import SPACE
from eventide.operators.graph import saved

#: The split pattern of byte-level vocabularies.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tasks look counts up in a table of at most so many pairs (about 100 MB); a larger one is joined.
TABLE_PAIRS = 8_000_000
#: Texts whose links a task holds at a time.
ROWS = 1_000


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Groups and links of two token lists over the same bytes, given where their tokens end.

    A group is the numbers of tokens of either list up to its end; a link is a pair of
    token numbers whose bytes overlap.
    """
    swap = len(ends_a) > len(ends_b)
    short, long = (ends_b, ends_a) if swap else (ends_a, ends_b)
    groups, links = [], []
    at = first = 0
    last = len(long) - 1
    for i, end in enumerate(short):
        if long[at] < end:
            step = 1
            while at + step < last and long[at + step] < end:
                step *= 2
            at = bisect_left(long, end, at + step // 2, min(at + step, last))
        for j in range(first, at + 1):
            links.append((j, i) if swap else (i, j))
        first = at
        if long[at] == end:
            first = at + 1
            groups.append((first, i + 1) if swap else (i + 1, first))
            at = min(first, last)
    return groups, links


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary with those of a sentence-piece model."""

    #: Words remembered before a worker starts afresh, and the longest word kept.
    LIMIT, LONGEST = 150_000, 64

    def __init__(self, byte_level: str, pieces: bytes):
        import tiktoken

        spec = json.loads(byte_level)
        level = spec["pre_tokenizer"]
        if (spec["model"]["type"], level["type"], level["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("the first vocabulary must be byte-level BPE")
        special = {token["content"] for token in spec["added_tokens"]}
        value = {symbol: b for b, symbol in enumerate(byte_symbols())}
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.width = self.second.get_piece_size()
        self.space = self.second.piece_to_id(SPACE)
        self.lengths_a = {i: len(t) for t, i in ranks.items()}
        self.lengths_b = [1 if self.second.is_byte(i) else len(self.second.id_to_piece(i).replace(SPACE, " ").encode())
                          for i in range(self.width)]
        self.names = [str(i) for i in range(max(self.width, 1 + max(self.lengths_a)))]
        self.words: dict[str, tuple] = {}

    def word(self, word: str) -> tuple:
        """Numbers of tokens and groups, the groups' ids as text, and the links' id pairs as bytes, of a space and a word."""
        a = self.first.encode_ordinary(" " + word)
        b = self.second.encode(word) if word else [self.space]
        groups, links = align(list(accumulate(map(self.lengths_a.__getitem__, a))), list(accumulate(map(self.lengths_b.__getitem__, b))))
        names_a, names_b = [[self.names[i] for i in ids] for ids in (a, b)]
        parts = []
        i = j = 0
        for k, m in groups:
            parts.append(f"{','.join(names_a[i:k])}|{','.join(names_b[j:m])}")
            i, j = k, m
        known = (len(a), len(b), len(groups), ";".join(parts), array("q", [a[i] * self.width + b[j] for i, j in links]).tobytes())
        if len(word) <= self.LONGEST:
            if len(self.words) >= self.LIMIT:
                self.words.clear()
            self.words[word] = known
        return known

    def text(self, text: str) -> tuple:
        """As :meth:`word` for a whole text, with a digest in place of the groups."""
        if not text or SPACE in text:  # the pieces write this sign as a space, so their bytes differ from the text
            return 0, 0, 0, "", b""
        # Both tokenizers cut before a space that follows other than white space.
        if re.search(r"\s ", " " + text):
            words = [part[1:] for part in re.findall(r" (?:[^ ]|(?<=\s) )*", " " + text)]
        else:
            words = text.split(" ")
        rows = [known or self.word(word) for word, known in zip(words, map(self.words.get, words))]
        a, b, groups, texts, links = zip(*rows)
        return sum(a), sum(b), sum(groups), sha256(";".join(texts).encode()).hexdigest(), b"".join(links)


@lru_cache(maxsize=1)
def _aligner(shared) -> Aligner:
    return Aligner(*shared.value)


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str, text: str = "text") -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links`` to each text.

    The first tokenizer reads a space and the text, as the second one adds a space itself.
    ``links`` has one number for each pair of tokens that overlap: the first id times the size
    of the second vocabulary, plus the second id.  Null and empty texts, and those that the
    second tokenizer does not give back as they are, have no tokens.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def compute(texts):
        aligner = _aligner(shared)
        counts, links, lengths = [], [], [0]
        for value in texts:
            *row, found = aligner.text(value.as_py() or "")
            counts.append(row)
            links.append(found)
            lengths.append(len(found) // 8)
        values = pa.array(np.frombuffer(b"".join(links), np.int64))
        columns = list(zip(*counts)) if counts else [[]] * 4
        return [*columns, pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), values)]

    return append_columns(docs, [text], "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>", compute, ROWS)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``pair``, ``n`` (its links in all texts) and ``best``: whether no pair with the same second id has more."""
    counts = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    second = Window.partitionBy(F.col("pair") % width)
    return counts.withColumn("best", F.col("n") == F.max("n").over(second))


def score_links(aligned: DataFrame, counts: DataFrame, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Add to each text ``n_links``, ``n_best`` (links that are their second id's most frequent) and ``count_sum``.

    ``aligned`` has ``doc_id``, ``groups_sha256`` and ``links``.  A table of counts that is small enough goes to
    all tasks; a larger one is joined with the links.
    """
    if counts.count() > table_pairs:
        keys = ["doc_id", "groups_sha256"]
        each = aligned.dropDuplicates(keys).select(*keys, F.explode("links").alias("pair")).join(counts, "pair")
        sums = each.groupBy(*keys).agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
        sums = sums.select(F.col("doc_id").alias("_id"), F.col("groups_sha256").alias("_sha"), "n_best", "count_sum")
        joined = aligned.join(sums, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("groups_sha256") == F.col("_sha")), "left")
        return joined.drop("_id", "_sha").withColumn("n_links", F.size("links").cast("long")).fillna(0, ["n_best", "count_sum"])
    table = counts.toArrow()
    order = np.argsort(table["pair"].to_numpy())
    columns = [table[name].to_numpy()[order] for name in ("pair", "n", "best")]
    shared = aligned.sparkSession.sparkContext.broadcast(columns)

    def compute(links):
        _aligner.cache_clear()  # a worker that aligned texts before no longer needs its words
        pairs, n, best = shared.value
        offsets = links.offsets.to_numpy()
        at = np.searchsorted(pairs, links.values.to_numpy()[offsets[0] : offsets[-1]])
        offsets = offsets - offsets[0]
        sums = [np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[offsets] for values in (best, n)]
        return [np.diff(offsets).astype(np.int64), *map(np.diff, sums)]

    return append_columns(aligned, ["links"], "n_links long, n_best long, count_sum long", compute, ROWS)


def alignment_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: tokens of either tokenizer, groups, links, and how common its links are in the whole corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = saved(align_tokens(read_documents(spark, data_dir).select("doc_id", "text"), *files).drop("text"), "aligned")
    width = SentencePieceProcessor(model_file=files[1]).get_piece_size()
    return score_links(aligned, saved(pair_counts(aligned, width), "pair-counts")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
