"""SentencePiece encoding and decoding with a table of each prefix's last token.

A byte-pair encoding has a useful property: the last token of a prefix is the same
whatever text follows the prefix.  So one pass from left to right fills a table with the
last token of every prefix.  An automaton over all pieces finds the tokens that end at a
position; the right one is the only token that can stand behind the last token of the
prefix before it.  The ids are then read off the table backwards, from the end of the text.
The time grows with the length of the text, also for a text without spaces.

No piece holds a space behind another character, nor a letter next to a mark or digit.  So
a text is certainly cut there, and the parts are encoded alone.  They repeat, and each
worker remembers their ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.batches import append_columns, read_documents

#: The character that stands for a space inside pieces.
SPACE = "▁"


class PieceCodec:
    """Encodes and decodes texts as the sentencepiece library does with a BPE model file.

    Takes models that leave texts as they are but for a space in front, and write
    characters outside the vocabulary as bytes.  ``encode`` equals the library's without
    sampling, ``decode`` its decode of a list of ids.
    """

    #: Words and parts remembered before a worker starts afresh, pairs and steps likewise, and the longest word kept.
    LIMIT, PAIRS, LONGEST = 300_000, 2_000_000, 64
    #: Bits of a token id, for writing a pair of tokens as one number.
    BITS = 24

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.end = library.eos_id()
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        hidden = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        self.pieces = {library.id_to_piece(i): i for i in ids if i not in hidden}
        self.surfaces = [self.raw.get(i, b"") if i in hidden else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.surfaces[library.unk_id()] = " ⁇ ".encode()
        # Pieces merge in the order of their scores; a single character is there from the start.
        self.rank = {p: -library.get_score(i) if len(p) > 1 else float("-inf") for p, i in self.pieces.items()}
        self.text = {i: p for p, i in self.pieces.items()}
        self.plain = {p.replace(SPACE, " "): i for p, i in self.pieces.items()}
        self.halves = {i: self._last_merge(p) for p, i in self.pieces.items() if len(p) > 1}
        #: The automaton's states are the beginnings of pieces; a text is in the longest one that it ends with.
        self.states = {p[:n].replace(SPACE, " ") for p in self.pieces for n in range(len(p) + 1)}
        self.steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self.words: dict[str, list[int]] = {}
        self.parts: dict[str, list[int]] = {}
        self.pairs: dict[int, bool] = {}
        # Numerals such as a raised 2 count as marks here, as pieces join them with marks.
        numerals = "".join({c for p in self.pieces for c in p if c.isnumeric() and not c.isalpha()})
        others = rf"\W\d_{re.escape(numerals)}"
        self.cut = re.compile(rf" *[^{others}]+| *(?:(?! )[{others}])+| +").findall
        probe = "Ａ quick  test, ﬁne: 北京 \U0001F600 12.5\n "
        if self.encode(probe) != library.encode(probe) or any(len(self.cut(p.replace(SPACE, " "))) > 1 for p in self.pieces):
            raise ValueError("this model needs steps that the codec does not have")

    def _last_merge(self, piece: str) -> tuple[int, int]:
        """The two tokens whose merge completes ``piece``, found by merging its characters."""
        parts = list(piece)
        while len(parts) > 2:
            scores = [self.rank.get(a + b, float("inf")) for a, b in zip(parts, parts[1:])]
            i = scores.index(min(scores))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.pieces[parts[0]], self.pieces[parts[1]]

    def step(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """The state after a state and one more character, and the tokens that end there, the longest first."""
        state = text
        while state not in self.states:
            state = state[1:]
        ends = [(len(state) - i, self.plain[state[i:]]) for i in range(len(state)) if state[i:] in self.plain]
        if len(self.steps) >= self.PAIRS:
            self.steps.clear()
        known = self.steps[text] = (state, ends)
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``: no merge ever joins them across their border.

        Goes back through the merges that made the two tokens, the latest first.  The symbols
        at the border merge if their own merge comes before the next one inside either token;
        of equal merges the leftmost comes first.
        """
        if len(self.pairs) >= self.PAIRS:
            self.pairs.clear()
        known = self.pairs[left << self.BITS | right] = self._fits(left, right)
        return known

    def _fits(self, a: int, b: int) -> bool:
        never = float("inf")
        next_a = next_b = never
        while True:
            across = self.rank.get(self.text[a] + self.text[b], never)
            if across < next_a and across <= next_b and across < never:
                return False
            made_a, made_b = self.rank[self.text[a]], self.rank[self.text[b]]
            if made_a > made_b:
                next_a, a = made_a, self.halves[a][1]
            elif b in self.halves:
                next_b, b = made_b, self.halves[b][0]
            else:
                return True

    def encode_part(self, part: str) -> list[int]:
        """The ids of a part of a text that begins and ends at certain cuts, its spaces written as spaces."""
        last: list = [None]
        sizes = [1]
        steps, known, bits = self.steps.get, self.pairs.get, self.BITS
        state = ""
        for end, character in enumerate(part, 1):
            text = state + character
            state, ends = steps(text) or self.step(text)
            for size, token in ends:
                before = last[end - size]
                # No token ends behind a character outside the vocabulary, and nothing merges with one.
                if before is None:
                    break
                fits = known(before << bits | token)
                if self.fits(before, token) if fits is None else fits:
                    break
            else:
                size, token = 1, None
            last.append(token)
            sizes.append(size)
        ids = []
        at = len(part)
        while at:
            if last[at] is None:
                ids += [self.bytes[b] for b in reversed(part[at - 1].encode())]
            else:
                ids.append(last[at])
            at -= sizes[at]
        ids.reverse()
        return ids

    def word(self, word: str) -> list[int]:
        """The ids of a space and a word, put together from parts with certain cuts between them."""
        ids: list[int] = []
        for part in self.cut(" " + word):
            known = self.parts.get(part)
            if known is None:
                known = self.encode_part(part)
                self._keep(self.parts, part, known)
            ids += known
        self._keep(self.words, word, ids)
        return ids

    def _keep(self, known: dict, text: str, ids: list[int]) -> None:
        if len(text) <= self.LONGEST:
            if len(known) >= self.LIMIT:
                known.clear()
            known[text] = ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = text.replace(SPACE, " ")
        # Single spaces are the rule; only a text with runs of them needs the slower way.
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [word[1:] for word in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        ids = list(map(self.words.get, words))
        if None in ids:
            ids = [self.word(word) if known is None else known for word, known in zip(words, ids)]
        return list(chain.from_iterable(ids))

    def decode(self, ids: list[int]) -> str:
        data = b"".join(map(self.surfaces.__getitem__, ids))
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = "".join(self._characters(data))
        first = next((i for i in ids if self.surfaces[i]), None)
        return text[1:] if text.startswith(" ") and first in self.text else text

    @staticmethod
    def _characters(data: bytes):
        """The characters of UTF-8 bytes; each byte that belongs to none becomes U+FFFD."""
        at = 0
        while at < len(data):
            for size in (1, 2, 3, 4):
                try:
                    yield data[at : at + size].decode()
                    at += size
                    break
                except UnicodeDecodeError:
                    continue
            else:
                yield "�"
                at += 1


@lru_cache(maxsize=1)
def codec_of(shared) -> PieceCodec:
    """The codec of a broadcast model, built once in each worker."""
    return PieceCodec(shared.value)


def share_model(spark: SparkSession, model_file: str):
    """Send a model file (some hundred kilobytes) to the tasks."""
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids", end: bool = True) -> DataFrame:
    """Add the ids of each text, with the end id behind them unless ``end`` is false.

    Null and empty texts have no other ids.  Repeated rows stay; a column named like ``ids`` is replaced.
    """
    shared = share_model(docs.sparkSession, model_file)

    def compute(texts):
        codec = codec_of(shared)
        tail = [codec.end] if end else []
        return [[codec.encode(value or "") + tail for value in texts.to_pylist()]]

    return append_columns(docs, [text], f"`{ids}` array<int>", compute)


def decode_pieces(rows: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that ids stand for; control ids stand for nothing, null and empty lists for an empty text."""
    shared = share_model(rows.sparkSession, model_file)

    def compute(lists):
        codec = codec_of(shared)
        return [[codec.decode(value or []) for value in lists.to_pylist()]]

    return append_columns(rows, [ids], f"`{text}` string", compute)


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids with the end id, and digests of the ids and of the text decoded from them."""
    shared = share_model(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def compute(texts):
        codec = codec_of(shared)
        numbers = [str(i) for i in range(len(codec.surfaces))]
        counts, ids_digests, text_digests = [], [], []
        for value in texts.to_pylist():
            ids = codec.encode(value or "") + [codec.end]
            counts.append(len(ids))
            ids_digests.append(sha256(" ".join(map(numbers.__getitem__, ids)).encode()).hexdigest())
            text_digests.append(sha256(codec.decode(ids).encode()).hexdigest())
        return counts, ids_digests, text_digests

    docs = append_columns(read_documents(spark, data_dir).select("doc_id", "text"), ["text"],
                          "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
    return docs.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
