"""The keyword scorer and the model UDF path."""

from __future__ import annotations

import pathlib
import sys
import uuid

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from table_helpers import tables
from emotide.functions.scorers import KeywordScorer, Scorer
from emotide.operators import inference
from emotide.operators.inference import classify, flatten_predictions, score_sentences
from emotide.operators.prepare import prepare_sentences
from emotide.operators.summary import format_report, format_report_flat, label_frequencies
from emotide.session import read_table

EXAMPLES = [
    ("love happy", "joy", 0.613822),
    ("hate", "anger", 0.368981),
    ("afraid sad", "fear", 0.299196),
    ("the debate", "neutral", 0.291875),
    ("HATE hate, Sorry", "anger", None),
    ("lovely hateful", "neutral", None),
]


@pytest.mark.parametrize("force_udf", [False, True])
def test_examples(spark, force_udf):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(EXAMPLES)], "post_id long, sentence string")
    rows = {r["post_id"]: r for r in classify(df, KeywordScorer(), force_udf=force_udf).collect()}
    for i, (_, label, score) in enumerate(EXAMPLES):
        assert rows[i]["label"] == label
        if score is not None:
            assert round(rows[i]["score"], 6) == score


def test_expression_and_udf_paths_agree(spark):
    sentences = prepare_sentences(read_table(spark, tables("sf0.01"), "posts"), keep=("post_id",))
    fast = classify(sentences, KeywordScorer()).select("post_id", "sentence", "label", F.round("score", 12).alias("s"))
    slow = classify(sentences, KeywordScorer(), force_udf=True).select(
        "post_id", "sentence", "label", F.round("score", 12).alias("s")
    )
    assert fast.exceptAll(slow).count() == 0
    assert slow.exceptAll(fast).count() == 0


# The test doubles below live in this test module, which Python workers
# cannot import; ship them by value instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Fussy(Scorer):
    """Test double: fails on chosen texts with a chosen exception."""

    def __init__(self, bad: str, exc: type, predictions=None):
        self.bad, self.exc, self.predictions = bad, exc, predictions

    def cache_key(self):
        return ("fussy", self.bad, self.exc.__name__, repr(self.predictions))

    def load(self):
        bad, exc, preds = self.bad, self.exc, self.predictions

        def predict(texts):
            if bad in texts:
                if exc is UnicodeDecodeError:
                    raise UnicodeDecodeError("utf-8", b"\xff", 0, 1, "made-up failure for the test")
                raise exc("made-up failure for the test")
            return [list(preds) if preds is not None else [{"label": "joy", "score": 0.5}] for _ in texts]

        return predict


def test_decode_errors_skip_only_that_row(spark):
    df = spark.createDataFrame([(1, "fine"), (2, "broken"), (3, "also fine")], "post_id long, sentence string")
    kept = score_sentences(df, _Fussy("broken", UnicodeDecodeError)).collect()
    assert sorted(r["post_id"] for r in kept) == [1, 3]
    rejects = score_sentences(df, _Fussy("broken", UnicodeDecodeError), keep_rejects=True)
    errors = {r["post_id"]: r["error"] for r in rejects.collect()}
    assert errors[1] is None and errors[2].startswith("UnicodeDecodeError")


def test_a_bad_text_is_found_by_halving():
    calls = []

    def predict(texts):
        calls.append(len(texts))
        if "broken" in texts:
            raise UnicodeDecodeError("utf-8", b"\xff", 0, 1, "made-up failure for the test")
        return [[{"label": "joy", "score": 0.5}] for _ in texts]

    texts = pd.Series([f"text {i}" for i in range(9999)] + ["broken", None, "text 3"])
    analyses, errors = inference._predict_batch(predict, texts)
    assert len(calls) <= 2 * 14 + 1
    assert [i for i, error in enumerate(errors) if error] == [9999]
    assert [i for i, analysis in enumerate(analyses) if analysis is None] == [9999, 10000]


def test_each_distinct_sentence_is_scored_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(inference, "REPEATS_PER_TASK", 40)
    rows = [(i, "hate" if i % 3 else f"love {i % 10}") for i in range(900)] + [(1, "hate"), (1, "hate"), (2, None)]
    df = spark.createDataFrame(rows, "post_id long, sentence string")
    folder = str(tmp_path)

    class Noting(KeywordScorer):
        """Test double: writes down what it scores."""

        def load(self):
            predict = super().load()

            def noting(texts):
                (pathlib.Path(folder) / uuid.uuid4().hex).write_text("\n".join(texts))
                return predict(texts)

            return noting

        def cache_key(self):
            return (folder,)

    found = inference.classify_distinct(df, Noting())
    expected = classify(df.where("sentence is not null"), KeywordScorer(), force_udf=True)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    scored = [text for file in tmp_path.iterdir() for text in file.read_text().split("\n")]
    assert sorted(scored) == sorted({text for _, text in rows if text})


def test_other_errors_fail_the_job(spark):
    df = spark.createDataFrame([(1, "fine"), (2, "broken")], "post_id long, sentence string")
    with pytest.raises(Exception, match="made-up failure"):
        score_sentences(df, _Fussy("broken", ValueError)).collect()


def test_several_or_no_predictions(spark):
    df = spark.createDataFrame([(1, "two"), (2, "none")], "post_id long, sentence string")
    two = _Fussy("never", ValueError, [{"label": "joy", "score": 0.03125}, {"label": "fear", "score": 0.5}])
    analysed = score_sentences(df.where("post_id = 1"), two)
    flat = flatten_predictions(analysed)
    assert sorted(r["label"] for r in flat.collect()) == ["fear", "joy"]
    report = format_report(analysed).first()["report"]
    assert report.split("\n") == [
        "Sentence: two",
        "Sentiment Analysis: Label - joy, Score - 0.0312",
        "Sentiment Analysis: Label - fear, Score - 0.5000",
        "-" * 80,
    ]
    empty = score_sentences(df.where("post_id = 2"), _Fussy("never", ValueError, []))
    assert format_report(empty).first()["report"] == "Sentence: none\n" + "-" * 80
    assert flatten_predictions(empty).count() == 0


def test_report_of_flat_rows(spark):
    df = spark.createDataFrame([(1, "love happy\nsecond line")], "post_id long, sentence string")
    report = format_report_flat(classify(df, KeywordScorer())).first()["report"]
    assert report == (
        "Sentence: love happy\nsecond line\nSentiment Analysis: Label - joy, Score - 0.6138\n" + "-" * 80
    )


def test_frequencies_sum_to_sentences(spark):
    posts = read_table(spark, tables("sf0.001"), "posts")
    scored = classify(prepare_sentences(posts, keep=("post_id", "ingested_at")), KeywordScorer())
    freq = label_frequencies(scored)
    assert freq.agg(F.sum("frequency")).first()[0] == scored.count()


def test_results_ignore_partitioning(spark):
    posts = read_table(spark, tables("sf0.01"), "posts")
    one = classify(prepare_sentences(posts.coalesce(1)), KeywordScorer()).groupBy("label").count()
    many = classify(prepare_sentences(posts.repartition(13)), KeywordScorer()).groupBy("label").count()
    assert sorted(one.collect()) == sorted(many.collect())


def test_daily_counts_sum_to_label_frequencies(spark):
    from emotide.operators.summary import emotion_over_time

    posts = read_table(spark, tables("sf0.01"), "posts").where(F.col("created_at").isNotNull())
    scored = classify(prepare_sentences(posts, keep=("post_id", "created_at", "ingested_at")), KeywordScorer())
    daily = emotion_over_time(scored).groupBy("label").agg(F.sum("frequency").alias("f"))
    totals = label_frequencies(scored).select("label", F.col("frequency").alias("f"))
    assert sorted(daily.collect()) == sorted(totals.collect())
