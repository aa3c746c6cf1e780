"""Token files and the BPE codec against the tokenizers library."""

import random
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.bpe import Codec, decode_ids, encode_texts
from eventide.llm.token_files import WordIds, read_token_files, write_token_files

# Made-up texts: odd white space, case pairs, combining marks, special tokens inside words.
ODD = [None, "", " ", "The thing, the thing.", "It's ÉTÉ!! naïve <|endoftext|>x", "ä ̈b\x85c\xa0d\x1ce f",
       "ΣΑΣ İ ß ﬁ 12² 中文 😀", "thing" * 900, "word " * 3000, "\x00~\n\n\t.", "The thing, the thing."]


def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_encoders_equal_the_library_on_random_texts(vocabulary):
    whole, text = library(vocabulary), open(vocabulary, encoding="utf-8").read()
    codec, words = Codec(text), WordIds(text)
    words.LIMIT = codec.LIMIT = 50  # forgetting words must not change anything
    rnd = random.Random(5)
    pieces = ["th", "ing", "A", "É", "é", "́", "Σ", "'re", "'S", "1", "--", ".", " ", "\n", "　", "<|endoftext|>", "<|"]
    for _ in range(3000):
        value = "".join(rnd.choices(pieces, k=rnd.randint(0, 12)))
        ids = whole.encode(value, add_special_tokens=False).ids
        assert codec.encode(value) == ids
        assert np.frombuffer(words.encode(value), words.dtype).tolist() == ids
        assert codec.decode(ids) == whole.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_columns(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, Token_IDs string")
    rows = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library(vocabulary).encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library(vocabulary).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("texts", [ODD, []])
def test_token_files_round_trip(spark, vocabulary, tmp_path, texts):
    rows = [(i * 7 % 11, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "twice")] * bool(texts)
    folder = f"file://{tmp_path}/{uuid.uuid4().hex}"
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    write_token_files(docs, folder, vocabulary)
    found = read_token_files(spark, folder).orderBy("start").collect()
    start = 0
    expected = []
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library(vocabulary).encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
