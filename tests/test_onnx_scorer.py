"""The ONNX scorer end to end, with a tiny hand-built model and tokenizer.

The model is made up for the test: logits = (sum of token ids) x W, so the
expected label and probability can be computed by hand.
"""

from __future__ import annotations

import math
import os
import struct
import tempfile

import pytest

from emotide.functions.scorers import OnnxEmotionScorer
from emotide.operators.inference import classify, long_text_emotions

LABELS = ["calm", "tense", "bright"]
WEIGHTS = [0.05, -0.02, 0.01]


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(num: int, wire: int, payload: bytes) -> bytes:
    return _varint((num << 3) | wire) + payload


def _int(num: int, value: int) -> bytes:
    return _field(num, 0, _varint(value))


def _bytes(num: int, value: bytes) -> bytes:
    return _field(num, 2, _varint(len(value)) + value)


def _str(num: int, value: str) -> bytes:
    return _bytes(num, value.encode())


def _value_info(name: str, elem_type: int, dims: list) -> bytes:
    shape = b"".join(
        _bytes(1, _str(2, d) if isinstance(d, str) else _int(1, d)) for d in dims
    )
    tensor = _int(1, elem_type) + _bytes(2, shape)
    return _str(1, name) + _bytes(2, _bytes(1, tensor))


def _node(op: str, inputs: list, outputs: list, attrs: bytes = b"") -> bytes:
    body = b"".join(_str(1, i) for i in inputs) + b"".join(_str(2, o) for o in outputs)
    return body + _str(4, op) + attrs


def tiny_model() -> bytes:
    """ONNX bytes: input_ids (int64 [batch, seq]) -> logits (float [batch, 3])."""
    cast = _node("Cast", ["input_ids"], ["ids_f"], _bytes(5, _str(1, "to") + _int(3, 1) + _int(20, 2)))
    reduce = _node(
        "ReduceSum", ["ids_f"], ["total"],
        _bytes(5, _str(1, "axes") + _int(8, 1) + _int(20, 7)) + _bytes(5, _str(1, "keepdims") + _int(3, 1) + _int(20, 2)),
    )
    matmul = _node("MatMul", ["total", "w"], ["logits"])
    weight = _int(1, 1) + _int(1, len(LABELS)) + _int(2, 1) + _str(8, "w") + _bytes(9, struct.pack("<3f", *WEIGHTS))
    graph = (
        _bytes(1, cast) + _bytes(1, reduce) + _bytes(1, matmul) + _str(2, "tiny") + _bytes(5, weight)
        + _bytes(11, _value_info("input_ids", 7, ["batch", "seq"]))
        + _bytes(11, _value_info("attention_mask", 7, ["batch", "seq"]))
        + _bytes(12, _value_info("logits", 1, ["batch", len(LABELS)]))
    )
    return _int(1, 7) + _bytes(8, _str(1, "") + _int(2, 11)) + _bytes(7, graph)


@pytest.fixture(scope="module")
def model_dir():
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace

    folder = tempfile.mkdtemp(prefix="onnx-scorer-")
    vocab = {"[PAD]": 0, "[UNK]": 1, "calm": 2, "storm": 30, "sun": 7}
    tok = Tokenizer(WordLevel(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    tok.save(os.path.join(folder, "tokenizer.json"))
    with open(os.path.join(folder, "model.onnx"), "wb") as fh:
        fh.write(tiny_model())
    with open(os.path.join(folder, "labels.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LABELS) + "\n")
    return folder


def expected(ids: list[int]) -> tuple[str, float]:
    logits = [sum(ids) * w for w in WEIGHTS]
    top = max(range(len(logits)), key=lambda i: logits[i])
    z = sum(math.exp(v - logits[top]) for v in logits)
    return LABELS[top], 1.0 / z


def test_onnx_scorer_through_the_udf(spark, model_dir):
    texts = [(1, "calm"), (2, "storm storm sun"), (3, "unknown words here"), (4, "storm " * 600)]
    df = spark.createDataFrame(texts, "post_id long, sentence string")
    scorer = OnnxEmotionScorer(model_dir, batch_size=2, max_length=8)
    rows = {r["post_id"]: r for r in classify(df, scorer).collect()}
    ids = {1: [2], 2: [30, 30, 7], 3: [1, 1, 1], 4: [30] * 8}
    for pid, token_ids in ids.items():
        label, prob = expected(token_ids)
        assert rows[pid]["label"] == label
        assert rows[pid]["score"] == pytest.approx(prob, rel=1e-5)


def test_long_texts_are_labelled_from_all_passages(spark, model_dir):
    texts = [(1, "calm " * 6), (2, "storm sun " * 3 + "calm"), (3, "calm " * 13)]
    df = spark.createDataFrame(texts, "post_id long, sentence string")
    found = long_text_emotions(df, OnnxEmotionScorer(model_dir, max_length=6)).orderBy("post_id").collect()
    assert [(row["post_id"], row["tokens"], row["passages"]) for row in found] == [(2, 7, 2), (3, 13, 3)]
    # the last passage of the third text has one token, so it counts a sixth of the others
    chances = [[math.exp(sum(ids) * w) for w in WEIGHTS] for ids in ([2] * 6, [2] * 6, [2])]
    mean = [sum(n * row[k] / sum(row) for n, row in zip((6, 6, 1), chances)) / 13 for k in range(len(WEIGHTS))]
    assert found[1]["label"] == LABELS[mean.index(max(mean))]
    assert found[1]["score"] == pytest.approx(max(mean), abs=1e-5)


def test_the_tokenizer_gets_few_long_texts_at_once(model_dir, monkeypatch):
    scorer, given = OnnxEmotionScorer(model_dir, max_length=512), []

    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch(self, texts):
            given.append(sum(map(len, texts)))
            return self.tokenizer.encode_batch(texts)

    tokenizer = Watched(scorer.tokenizer())
    monkeypatch.setattr(scorer, "tokenizer", lambda: tokenizer)
    texts = ["storm " * 600, "calm"] * 300
    found = scorer.load()(texts)
    assert sum(given) == sum(map(len, texts)) and max(given) <= 500_000
    assert [row[0]["label"] for row in found] == [expected([30] * 600)[0], expected([2])[0]] * 300
