"""Packed sequences: every id once and in place, with the ids of the tokenizers library."""

import itertools
import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from burstwatch.llm.packing import byte_pairs, hilbert_keys, pack


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(points, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1).max() == 1


def test_ids_equal_those_of_the_tokenizers_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        ours = byte_pairs(file.read())
    theirs = Tokenizer.from_file(tokenizer_file)
    theirs.encode_special_tokens = True
    marker = json.load(open(tokenizer_file, encoding="utf-8"))["added_tokens"][0]["content"]
    texts = ["", " ", "it's  1,000 　 x\r\n\n", "a" * 5000, "中文" * 900, f"say {marker}!", "\x00\x1c\x85 \U0001f600é"]
    for text in texts:
        assert ours.encode_ordinary(text) == theirs.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece(spark, tokenizer_file):
    rows = [(i, "some words " * (i * i), None) for i in range(20)] + [(20, None, 1), (21, "", 1), (None, "same", 1), (None, "same", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    pieces = pack(docs, tokenizer_file, length=64).collect()
    theirs = Tokenizer.from_file(tokenizer_file)
    wanted = sorted(np.array([*theirs.encode(text or "").ids, 0], "<u4").tobytes() for _, text, _ in rows)

    # Laid end to end, the sequences give back the documents, each directly after the other.
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    found, place = [], 0
    for piece in pieces:
        assert piece.sequence_id * 64 + piece.offset == place and len(piece.ids) == 4 * piece.length
        place += piece.length
        if piece.start == 0:
            found.append(b"")
        assert len(found[-1]) == 4 * piece.start
        found[-1] += bytes(piece.ids)
    assert sorted(found) == wanted
    assert {p.doc_id: p.doc_tokens for p in pieces}[20] == 1


def test_an_empty_table_gives_no_pieces(spark, tokenizer_file):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0
