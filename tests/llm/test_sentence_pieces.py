"""The codec of sentence pieces against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from eventide.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces

# Made-up texts: runs of spaces, other white space, characters outside the vocabulary, the space sign itself.
ODD = [None, "", " ", "   ", "\n", "The thing, the thing.", "  two  spaces   here ", "▁sign▁ of ▁▁space", "<s> </s> <0x41> <unk>",
       "naïve ÉTÉ ṩ 中文字符 \U0001F600\U0001F468‍\U0001F469", "\x00\x01~\t\r\n", "thing" * 900, "ab " * 3000, "a" * 5000,
       " " * 1000, "The thing, the thing."]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_codec_equals_the_library_on_random_texts(model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as f:
        codec = PieceCodec(f.read())
    codec.LIMIT = codec.PAIRS = 50  # forgetting words and pairs must not change anything
    rnd = random.Random(5)
    pieces = ["th", "ing", "A", "É", "e", "aa", "tion", "1", "--", ".", " ", "  ", "▁", "\n", "中", "\U0001F600", "ṩ", "://", "ab", "²", ".", "٣", "ª"]
    for n in range(6000):
        if n % 2:
            text = "".join(rnd.choices(pieces, k=rnd.randint(0, 14)))
        else:  # the texts of random tokens side by side, most of which merge anew
            text = "".join(library.id_to_piece(rnd.randrange(259, len(codec.surfaces))) for _ in range(rnd.randint(1, 6)))
        ids = library.encode(text)
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids)
    for _ in range(3000):
        ids = [rnd.choice([rnd.randrange(259), rnd.randrange(len(codec.surfaces))]) for _ in range(rnd.randint(0, 6))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_encode_and_decode_columns(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, Piece_IDs string")
    rows = decode_pieces(encode_pieces(docs, model), model).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library.encode(row["text"] or "") + [library.eos_id()]
        assert row["piece_ids"] == ids
        assert row["decoded"] == library.decode(ids)
    assert encode_pieces(docs.limit(0), model).count() == 0
