"""Token files and their offset codes: exact round trips against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gaffer.llm import token_files
from gaffer.llm.common import hash_limit
from gaffer.llm.elias_fano import EliasFano

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size,step", [(0, 1), (1, 1), (1, 10**12), (700, 1), (5000, 3), (3000, 900), (300, 2**40)])
def test_selected_numbers_equal_the_encoded_ones(size, step):
    rng = np.random.default_rng(size)
    values = np.cumsum(rng.integers(0, step + 1, size))
    codes, rest = EliasFano.from_bytes(EliasFano.encode(values).to_bytes() + b"rest")
    assert rest == b"rest"
    assert codes.select(0, size).tolist() == values.tolist()
    for first in range(0, size, 97):
        assert codes.select(first, first + 300).tolist() == values[first : first + 300].tolist()
        assert codes.below(int(values[first])) == np.searchsorted(values, values[first])
    if size >= 3000:
        bits = 8 * len(codes.to_bytes()) / size
        assert bits <= 2.3 + np.log2(values[-1] / size + 1)


def test_tokenising_by_pieces_equals_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encode = token_files.piece_ids(open(TOKENIZER, encoding="utf-8").read()).encode
    rng = random.Random(8)
    letters = ["a", "A", "b", "é", ".", ",", " ", " ", "\n", "'", "<|", "s", "1", "\x01", "\0", "\xa0", " ", "ß", "×", "€", "-", "\t", "字"]
    words = ["it's", "Ça", "va", "end.", "one,", "x..", "2024", "(a)", "don't", "I'll", "\n\n", "a"]
    for k in range(4000):
        some = letters if k % 2 else words
        text = ("" if k % 2 else " ").join(rng.choice(some) for _ in range(rng.randrange(1, 25)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == want, ascii(text)


def test_files_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "READ_TOKENS", 64)
    monkeypatch.setattr(token_files, "SPLIT_TOKENS", 500)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    long = "Ça va, it's 2024... " * 400
    rows = [(5, None), (-3, ""), (2**62, "x"), (7, long), (7, "same id"), (7, "same id"), (None, "no id"), (9, "<|endoftext|> A. b")]
    rows += [(100 + k, "word " * (k % 9)) for k in range(200)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, ids string").repartition(3)
    index = token_files.write_tokens(docs, TOKENIZER, f"{scratch}/tokens")
    got = sorted(token_files.read_tokens(index, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    found = [(r.doc_id, np.frombuffer(bytes(r.ids), "<u4").tolist()) for r in got]
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    order = [-(2**63) if i is None else i for i, _ in found]
    assert order == sorted(order)
    assert [r.start for r in got] == [sum(len(x) for _, x in found[:k]) for k in range(len(found))]
    none = token_files.write_tokens(docs.limit(0), TOKENIZER, f"{scratch}/none")
    assert none.count() == 0 and token_files.read_tokens(none, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("total", [30_000, 10**9, 10**12])
def test_samples_keep_their_size_at_any_total(total):
    share = (hash_limit(20_000, total) + 2**63) / 2**64
    assert share * total == pytest.approx(20_000, rel=1e-6)
