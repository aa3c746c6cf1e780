"""Byte-pair encoding and decoding with forced boundaries.

A pair of neighbouring symbols that stands inside no token of the vocabulary can
never be merged across, whatever merges happen around it.  Such pairs are certain
cuts: a word is cut at them, the fragments are encoded independently and
their ids put in a row.  Fragments repeat far more often than words or texts, so
each worker remembers their ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.batches import append_columns, read_documents


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Codec:
    """Encodes and decodes texts with a vocabulary file of the tokenizers library.

    Takes files whose model is BPE over byte-level symbols with an end-of-word suffix,
    and whose tokens never cross white space: NFC, white-space folding and lower case
    first, then a split pattern.  ``encode`` and ``decode`` equal the library's with
    ``add_special_tokens=False`` and ``skip_special_tokens=False``.
    """

    #: Words and fragments remembered before a worker starts afresh, and the longest word kept.
    LIMIT, LONGEST = 500_000, 64

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if (model["type"], kinds, split["type"], level["type"], spec["decoder"]) != (
                "BPE", ["NFC", "Replace", "Lowercase"], "Split", "ByteLevel", None):
            raise ValueError("this vocabulary file needs steps that the codec does not have")
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {tuple(pair if isinstance(pair, list) else pair.split(" ")): i for i, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.symbols = byte_symbols()
        self.inside = {pair for token in map(self.split_symbols, self.ids) for pair in zip(token, token[1:])}
        self.words: dict[str, list[int]] = {"": []}
        self.fragments: dict[tuple, list[int]] = {}

    def split_symbols(self, token: str) -> list[str]:
        """A token's symbols; the end-of-word suffix belongs to the last one."""
        if not token.endswith(self.suffix) or token == self.suffix:
            return list(token)
        body = token[: -len(self.suffix)]
        return [*body[:-1], body[-1] + self.suffix]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        words = self.words
        for word in text.replace("\n", " ").split(" "):
            ids += words[word] if word in words else self._word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))

    def _word(self, word: str) -> list[int]:
        ids: list[int] = []
        for i, part in enumerate(self.specials(word)):
            if i % 2:
                ids.append(self.special[part])
                continue
            low = part.lower() if part.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            for piece in self.pieces(low):
                ids += self._piece(piece)
        if len(word) <= self.LONGEST:
            if len(self.words) >= self.LIMIT:
                self.words = {"": []}
            self.words[word] = ids
        return ids

    def _piece(self, piece: str) -> list[int]:
        symbols = [self.symbols[b] for b in piece.encode()]
        symbols[-1] += self.suffix
        ids: list[int] = []
        start = 0
        inside = self.inside
        for i in range(1, len(symbols) + 1):
            if i == len(symbols) or (symbols[i - 1], symbols[i]) not in inside:
                fragment = tuple(symbols[start:i])
                known = self.fragments.get(fragment)
                if known is None:
                    known = self._merge(list(fragment))
                    if len(fragment) <= self.LONGEST:
                        if len(self.fragments) >= self.LIMIT:
                            self.fragments = {}
                        self.fragments[fragment] = known
                ids += known
                start = i
        return ids

    def _merge(self, parts: list[str]) -> list[int]:
        """Join the pair that was learnt first, over and over, until none is left."""
        if len(parts) > self.LONGEST:
            return self._merge_long(parts)
        rank, never = self.ranks.get, len(self.ranks)
        scores = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while scores and (best := min(scores)) < never:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(scores):
                scores[i] = rank((parts[i], parts[i + 1]), never)
        return [self.ids[p] for p in parts]

    def _merge_long(self, parts: list[str]) -> list[int]:
        """The same over a heap, so that a run of many thousand letters takes no quadratic time."""
        from heapq import heapify, heappop, heappush

        rank, n = self.ranks.get, len(parts)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        alive = [True] * n
        while heap:
            _, i, pair = heappop(heap)
            j = right[i]
            if not alive[i] or j >= n or (parts[i], parts[j]) != pair:
                continue
            parts[i] += parts[j]
            alive[j] = False
            right[i] = right[j]
            if right[i] < n:
                left[right[i]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < n and (r := rank((parts[a], parts[b]))) is not None:
                    heappush(heap, (r, a, (parts[a], parts[b])))
        return [self.ids[p] for p, live in zip(parts, alive) if live]


@lru_cache(maxsize=1)
def _codec(shared) -> Codec:
    return Codec(shared.value)


def _share(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text (null and empty texts: none)."""
    shared = _share(docs.sparkSession, tokenizer_file)

    def compute(texts):
        codec = _codec(shared)
        return [[codec.encode(value or "") for value in texts.to_pylist()]]

    return append_columns(docs, [text], f"`{ids}` array<int>", compute)


def decode_ids(rows: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for (null and empty lists: empty)."""
    shared = _share(rows.sparkSession, tokenizer_file)

    def compute(lists):
        codec = _codec(shared)
        return [[codec.decode(value or []) for value in lists.to_pylist()]]

    return append_columns(rows, [ids], f"`{text}` string", compute)


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them.

    Two runs, or two libraries, tokenize a corpus alike if these rows are equal.
    """
    from hashlib import sha256

    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = _share(spark, vocabulary)
    numbers = np.arange(1 << 16).astype(str).tolist()

    def compute(texts):
        codec = _codec(shared)
        counts, ids_digests, text_digests = [], [], []
        for value in texts.to_pylist():
            ids = codec.encode(value or "")
            counts.append(len(ids))
            ids_digests.append(sha256(" ".join(map(numbers.__getitem__, ids)).encode()).hexdigest())
            text_digests.append(sha256(codec.decode(ids).encode()).hexdigest())
        return counts, ids_digests, text_digests

    docs = append_columns(read_documents(spark, data_dir).select("doc_id", "text"), ["text"],
                          "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
