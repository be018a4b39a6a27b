"""Packed sequences hold every token id once, without padding. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from emotide.llm import packing
from emotide.llm.token_ids import TextEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, length int, sequence_id string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_get_the_ids_of_whole_texts(tokenizer):
    encoder = TextEncoder(default_tokenizer())
    rng = random.Random(3)
    letters = "ab 'st\n\t  é字🙂1２.,-͸  "
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "end <|endoftext|> of text", "it's  we'll\r\n x", "word " * 300_000]
    for text in texts:
        assert encoder.encode(text).tolist() == _ids(tokenizer, text), repr(text)[:80]


def test_every_id_lies_in_one_full_sequence(spark, tokenizer):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["tree", "stone", "riverbank", "é"], k=rng.randint(1, 90))) for _ in range(60)]
    texts += [None, "", "long " * 5000, texts[0], texts[0]]
    rows = [(i, text, 7, "clash") for i, text in enumerate(texts)] + [(None, "no id", 1, None)]
    pieces = packing.pack_documents(
        spark.createDataFrame(rows, SCHEMA).repartition(3), default_tokenizer(), length=64, group_tokens=900
    ).cache()
    found, places = {}, {}
    for row in pieces.collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] > 0
        found.setdefault(row["doc_id"], []).append((row["start"], ids, row["doc_tokens"]))
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"], ids))
    for doc_id, text, *_ in rows:
        parts = sorted(found[doc_id])
        ids = [number for _, part, _ in parts for number in part]
        assert ids == [*_ids(tokenizer, text), 0] and {part[2] for part in parts} == {len(ids)}
        assert [start for start, *_ in parts] == [sum(len(p[1]) for p in parts[:k]) for k in range(len(parts))]
    sizes = []
    for parts in map(sorted, places.values()):
        assert [offset for offset, *_ in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))]
        sizes.append(sum(part[1] for part in parts))
    assert all(size <= 64 and size & (size - 1) == 0 for size in sizes)
    joined = {row["sequence_id"]: row for row in packing.sequences(pieces).collect()}
    assert joined.keys() == places.keys()
    for name, parts in places.items():
        assert np.frombuffer(joined[name]["ids"], "<u4").tolist() == [i for p in sorted(parts) for i in p[2]]
        assert joined[name]["lengths"] == [p[1] for p in sorted(parts)]


def test_long_pieces_go_to_the_cheapest_sequences():
    placed = list(packing.assign([700, 700, 300, 300, 48], 1024))
    assert [(piece, place) for piece, _, _, place, _ in placed] == [(0, 0), (1, 1), (2, 0), (3, 1), (4, 0), (4, 1)]
    assert list(packing.assign([], 1024)) == [] and packing.rooms(1024 + 5, 1024) == [1024, 4, 1]


def test_an_empty_table_has_no_sequences(spark):
    empty = packing.pack_documents(spark.createDataFrame([], SCHEMA), default_tokenizer())
    assert empty.count() == 0 and packing.sequences(empty).count() == 0
