"""Physical plan shapes: no needless shuffles, no Python on the fast path."""

from __future__ import annotations


from table_helpers import tables
from emotide.functions.scorers import KeywordScorer
from emotide.operators.inference import classify, score_sentences
from emotide.operators.prepare import prepare_sentences
from emotide.plans import reports
from emotide.session import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_and_keyword_scoring_stay_in_one_jvm_stage(spark):
    posts = read_table(spark, tables("sf0.01"), "posts")
    plan = plan_of(classify(prepare_sentences(posts), KeywordScorer()))
    assert "Exchange" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)" in plan


def test_model_udf_runs_once_per_row(spark):
    posts = read_table(spark, tables("sf0.01"), "posts")
    scored = score_sentences(prepare_sentences(posts, keep=("post_id",)), KeywordScorer(), force_udf=True)
    assert plan_of(scored).count("ArrowEvalPython") == 1


def test_label_counts_aggregate_before_the_shuffle(spark):
    plan = plan_of(reports.label_frequencies(spark, tables("sf0.01")))
    assert "partial_count" in plan and "partial_min" in plan


def test_top_k_reports_limit_before_the_shuffle(spark):
    for report in (reports.top_authors_by_emotion, reports.hashtag_daily_top, reports.sample_posts_for_review):
        assert "WindowGroupLimit" in plan_of(report(spark, tables("sf0.01")))
    assert "TakeOrderedAndProject" in plan_of(reports.prolific_authors(spark, tables("sf0.01")))


def test_arrow_batch_size_does_not_change_results(spark):
    sentences = prepare_sentences(read_table(spark, tables("sf0.01"), "posts"), keep=("post_id",))
    default = classify(sentences, KeywordScorer(), force_udf=True).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = classify(sentences, KeywordScorer(), force_udf=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(default) == sorted(small)
