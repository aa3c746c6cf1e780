"""Token ids as flat binary files with 64-bit document offsets.

``write_token_files`` lays a corpus out as a training job reads it: each part
has ``<part>.ids`` (unsigned integers of 2 or 4 bytes, little-endian),
``<part>.offsets`` (where each document starts in the part, then the part's
length, 64 bits) and ``<part>.docs`` (document ids, 64 bits).  Documents stand
in ascending id order across the parts.  A part's place in the whole corpus is
the sum of the lengths of the parts before it, so parts are written
independently and a lost one is simply written again.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import read_documents
from eventide.llm.bpe import byte_symbols
from eventide.session import scratch_path, ship_package

END_ID = 1
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|*#$%&]*)").fullmatch
_SYMBOLS = byte_symbols()


class WordIds(dict):
    """Token ids of white-space separated words, as bytes, made by the tokenizers library on first use.

    The vocabulary's tokens never cross a space or a line feed, so a text's ids are
    those of its words in a row, and a repeated word costs one lookup.
    """

    #: Words remembered by a Python worker before it starts afresh, and the longest of them.
    LIMIT, LONGEST = 700_000, 64

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.full = Tokenizer.from_str(tokenizer_json)
        self.full.no_truncation()
        self.full.no_padding()
        self.dtype = np.dtype("<u2" if self.full.get_vocab_size() <= 65_536 else "<u4")
        self.tokenize = self.full.model.tokenize

    def __missing__(self, word: str) -> bytes:
        simple = _LATIN_WORD(word)
        if not simple:
            ids = self.full.encode(word, add_special_tokens=False).ids
        elif simple[2]:
            # The split pattern always parts letters from the punctuation behind them.
            ids = None
        else:
            # Latin letters need no normalising but lower case, and are one piece.
            letters = word.lower()
            if not letters.isascii():
                letters = "".join([_SYMBOLS[b] for b in letters.encode()])
            ids = [token.id for token in self.tokenize(letters)]
        data = self[simple[1]] + self[simple[2]] if ids is None else np.array(ids, self.dtype).tobytes()
        if len(word) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
                self[""] = b""
            self[word] = data
        return data

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(shared) -> WordIds:
    return WordIds(shared.value)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID,
) -> DataFrame:
    """Encode every text, write the files below ``folder``, and return the manifest: one row per part.

    The manifest (``part``, ``n_docs``, ``n_tokens``, ``base``, ``width`` in bytes) is
    also kept as ``<folder>/manifest``.  ``end_id`` closes each document.  A null or
    empty text gives the end id alone; rows that share a document id stay
    separate, ordered by their text; a null id is written as the smallest
    64-bit integer.  ``folder`` must be new and reachable from all executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    schema = "part string, n_docs long, n_tokens long, width int"

    def write(batches):
        words = _word_ids(shared)
        end = np.array([end_id], words.dtype).tobytes()
        store, path = _open(folder)
        lengths, ids, out, name = [], [], None, ""
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if out is None:
                    name = f"{key if key is not None else 'null'}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(f"{path}/{name}.ids")
                data = words.encode(value or "") + end
                out.write(data)
                lengths.append(len(data) // words.dtype.itemsize)
                ids.append(-(2**63) if key is None else key)
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        for kind, values in (("offsets", offsets), ("docs", np.array(ids, "<i8"))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as side:
                side.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([name]), "n_docs": pa.array([len(ids)], pa.int64()),
            "n_tokens": pa.array([int(offsets[-1])], pa.int64()), "width": pa.array([words.dtype.itemsize], pa.int32())})

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    parts = rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, schema)
    # Written once: a task that runs again leaves its first files unnamed here.
    parts.write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts").transform(_with_bases, folder)


def _with_bases(parts: DataFrame, folder: str) -> DataFrame:
    """Prefix sums over one row per part; parts are ordered by their first document."""
    first = F.regexp_extract("part", r"^(-?\d+)-", 1).try_cast("long")
    before = Window.orderBy(first.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    based = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    based.write.parquet(f"{folder}/manifest")
    return parts.sparkSession.read.parquet(f"{folder}/manifest")


def open_part(folder: str, part: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of one part, memory-mapped where the store has local paths."""
    store, path = _open(folder)

    def load(kind: str, dtype: str) -> np.ndarray:
        name = f"{path}/{part}.{kind}"
        if os.path.isfile(name):
            return np.memmap(name, dtype, "r")
        with store.open_input_file(name) as f:
            return np.frombuffer(f.read_buffer(), dtype)

    return load("ids", f"<u{width}"), load("offsets", "<i8"), load("docs", "<i8")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` in the whole corpus, ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian 32-bit integers, whatever the file's width.
    """
    ship_package(spark)
    manifest = spark.read.parquet(f"{folder}/manifest").select("part", "base", "width")

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = open_part(folder, row["part"], row["width"])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([None if d == -(2**63) else d for d in docs.tolist()], pa.int64()),
                    "start": pa.array(offsets[:-1] + row["base"], pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets), pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    slots = max(1, manifest.count())
    return manifest.repartition(slots).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_ranges(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the checkpoint folder and list each one's place, length and checksum."""
    folder = scratch_path(spark, "token-files")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_documents(spark, data_dir), folder, vocabulary)
    return read_token_files(spark, folder)
