"""Token alignment against both libraries and a comparison of all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm.bpe import byte_symbols
from eventide.llm.token_alignment import align, align_tokens, pair_counts, score_links

# Made-up texts: runs of white space, signs in several bytes, the space sign, repeated rows.
ODD = [None, "", " ", "a", "The thing, the thing.", "  two \n  spaces\t here \n", "▁sign", "It's 12.5% naïve 中文字符 \U0001F600!",
       "<|endoftext|> </s> <0x41>", "x\x85 y\x1c z　 w", "thing" * 300, "ab " * 500, "The thing, the thing.", "intern ation alization"]


def test_align_equals_all_pairs():
    rnd = random.Random(3)
    for _ in range(2000):
        n = rnd.randint(1, 60)
        a, b = ([*sorted(rnd.sample(range(1, n), rnd.randint(0, min(n - 1, most)))), n] for most in rnd.sample([3, 40], 2))
        groups, links = align(a, b)
        assert groups == [(a.index(e) + 1, b.index(e) + 1) for e in a if e in b]
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        assert sorted(links) == [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x[0] < y[1] and y[0] < x[1]]


@pytest.mark.parametrize("table_pairs", [10**6, 0])
def test_counts_equal_the_libraries(spark, table_pairs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    value = {symbol: b for b, symbol in enumerate(byte_symbols())}
    rnd = random.Random(8)
    pieces = ["th", "ing", " ", "  ", "\n", "É", "'s", "12", ".", "中", " a", "tion"]
    texts = ODD + ["".join(rnd.choices(pieces, k=rnd.randint(1, 30))) for _ in range(300)]

    def expected(text):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(map(value.__getitem__, first.id_to_token(i))) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            return 0, 0, 0, "", []
        ends = [[sum(map(len, tokens[: i + 1])) for i in range(len(tokens))] for tokens in (bytes_a, bytes_b)]
        groups, i, j = [], 0, 0
        for end in ends[0]:
            if end in ends[1]:
                k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
                groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
                i, j = k, m
        links = [(a[x], b[y]) for x, e in enumerate(ends[0]) for y, f in enumerate(ends[1])
                 if e - len(bytes_a[x]) < f and f - len(bytes_b[y]) < e]
        return len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links

    rows = [expected(t) for t in texts]
    counts = Counter(link for row in rows for link in row[4])
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(n, top.get(b, 0))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, N_A int").repartition(4)
    aligned = align_tokens(docs, *files).cache()
    found = score_links(aligned, pair_counts(aligned, second.get_piece_size()), table_pairs).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, (a, b, groups, digest, links) in zip(found, rows):
        assert (row.n_a, row.n_b, row.n_groups, row.groups_sha256, row.n_links) == (a, b, groups, digest, len(links)), row.text
        assert row.n_best == sum(counts[link] == top[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
    assert align_tokens(docs.limit(0), *files).count() == 0
