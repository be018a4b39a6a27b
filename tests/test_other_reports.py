"""Reports whose result is approximate, random or learned, checked by their guarantees."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_helpers import tables
from emotide.functions.text import step_sql
from emotide.operators import annotations as an
from emotide.operators import tags
from emotide.plans import annotation_reports, reports
from emotide.plans import tables as tb
from emotide.session import read_table


def test_heavy_hitters_guarantees(spark):
    folder = tables("sf0.01")
    pairs = tags.hashtag_rows(read_table(spark, folder, "posts"))
    exact = {r[0]: r[1] for r in pairs.groupBy("hashtag").count().collect()}
    n = sum(exact.values())
    got = {r["hashtag"]: r["posts"] for r in reports.heavy_hitter_hashtags(spark, folder).collect()}
    for tag, count in exact.items():
        if count > 0.01 * n:
            assert tag in got
        if count < 0.005 * n:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.005 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # A capacity far below the number of distinct items still bounds the error.
    items = spark.createDataFrame(
        [("hot",)] * 400 + [("warm",)] * 150 + [(f"cold{i}",) for i in range(450)], "item string"
    ).repartition(4)
    got = {r["item"]: r["posts"] for r in tags.heavy_hitters(items, "item", support=0.1, error=0.05, capacity=20).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 400) <= 50 and abs(got["warm"] - 150) <= 50


def test_approx_quantiles_within_rank_error(spark):
    folder = tables("sf0.01")
    scored = reports.classify_emotion(spark, folder)
    by_label = {}
    for r in scored.select("label", "score").collect():
        by_label.setdefault(r[0], []).append(r[1])
    for r in reports.approx_score_quantiles(spark, folder).collect():
        values = sorted(by_label[r["label"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_distinct_authors_within_bounds(spark):
    folder = tables("sf0.01")
    exact = (
        reports._scored(spark, folder)
        .where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"), "label")
        .agg(F.count_distinct("author_id").alias("exact"))
    )
    joined = exact.join(reports.approx_distinct_authors_daily(spark, folder), ["day", "label"], "full_outer").collect()
    for r in joined:
        assert r["exact"] is not None and r["authors"] is not None
        limit = 1 if r["exact"] < 20 else 0.05 * r["exact"]
        assert abs(r["authors"] - r["exact"]) <= limit


def test_sample_per_label(spark):
    folder = tables("sf0.01")
    scored = reports.classify_emotion(spark, folder)
    sizes = {r[0]: r[1] for r in scored.groupBy("label").count().collect()}
    sample = reports.sample_posts_for_review(spark, folder, k=50).collect()
    got = Counter(r["label"] for r in sample)
    assert got == {label: min(50, n) for label, n in sizes.items()}
    pool = Counter((r["label"], r["post_id"], r["sentence"], r["score"]) for r in scored.select("label", "post_id", "sentence", "score").collect())
    for row, times in Counter(tuple(r) for r in sample).items():
        assert pool[row] >= times


def test_cleaning_audit_matches_step_by_step(spark):
    folder = tables("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW posts AS SELECT * FROM read_parquet('{os.path.join(folder, 'posts.parquet')}')")
    steps = ["emoji", "tags", "links", "trim"]
    expr = "tweet_text"
    cols = ["tweet_text AS s0"]
    for i, s in enumerate(steps):
        expr = step_sql(s, expr)
        cols.append(f"{expr} AS s{i + 1}")
    rows = con.execute(
        f"SELECT {', '.join(cols)} FROM posts WHERE lang = 'en' AND tweet_text IS NOT NULL AND tweet_text <> ''"
    ).fetchall()
    expected = {}
    for i, s in enumerate(steps):
        changed = sum(r[i] != r[i + 1] for r in rows)
        removed = sum(len(r[i]) - len(r[i + 1]) for r in rows)
        emptied = sum(r[i + 1] == "" and r[i] != "" for r in rows)
        expected[s] = (changed, removed, emptied)
    got = {r["step"]: (r["rows_changed"], r["chars_removed"], r["emptied"]) for r in reports.cleaning_audit(spark, folder).collect()}
    assert got == expected


def test_incremental_runs_equal_one_full_scoring(spark):
    folder = tables("sf0.01")
    posts = read_table(spark, folder, "posts")
    staged = tempfile.mkdtemp(prefix="posts-parts-") + "/parts"
    posts.withColumn("_part", F.ntile(5).over(Window.orderBy("ingested_at", "post_id"))).write.partitionBy("_part").parquet(staged)
    source = tempfile.mkdtemp(prefix="posts-source-")
    out = tempfile.mkdtemp(prefix="incremental-")
    for i in range(1, 6):
        for name in os.listdir(f"{staged}/_part={i}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{staged}/_part={i}/{name}", f"{source}/posts-{i}-{name}")
        if i in (2, 5):
            tb.start_incremental_scoring(spark, source, out, file_glob="posts-*.parquet").awaitTermination()
    got = tb.read_scored(spark, out)
    full = tb.scored_stream(posts)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_higher_counts_win_among_versions_of_one_time(spark):
    # made-up versions: the one with more retweets was created earlier
    names = "post_id long, created_at timestamp_ntz, author_id long, lang string, tweet_text string, retweet_count long"
    names += ", favorite_count long, is_retweet boolean, in_reply_to_id long"
    day, stamp = dt.datetime(2025, 8, 1), dt.datetime(2025, 8, 9)
    few, many = (1, day + dt.timedelta(days=2), 7, "en", "z", 1, 9, True, 5), (1, day, 7, "en", "a", 5, None, False, None)
    posts = spark.createDataFrame([(*few, stamp), (*many, stamp)], names + ", ingested_at timestamp_ntz")
    none = spark.createDataFrame([], names + ", arrived_at timestamp_ntz")
    assert [tuple(row) for row in tb.merge_posts(posts, none).collect()] == [(*many, stamp, "posts")]


def test_upsert_is_idempotent(spark):
    folder = tables("sf0.01")
    from emotide.streaming import feed_jobs

    feed_posts = feed_jobs.current_posts(spark, feed_jobs.run_ingest(spark, folder))
    table = tempfile.mkdtemp(prefix="posts-table-") + "/posts"
    base = read_table(spark, folder, "posts")
    first = tb.upsert_posts(spark, table, base, feed_posts)
    second = tb.upsert_posts(spark, table, base, feed_posts)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    ids = base.select("post_id").union(feed_posts.select("post_id")).distinct().count()
    assert first.count() == ids
    # A feed version with a later stamp wins.
    newest = feed_posts.join(base.groupBy("post_id").agg(F.max("ingested_at").alias("t")), "post_id", "left")
    expect_feed = newest.where(F.col("t").isNull() | (F.col("arrived_at") >= F.col("t"))).count()
    assert first.where(F.col("origin") == "feed").count() == expect_feed


def test_dawid_skene_agrees_with_unanimous_posts(spark):
    folder = tables("sf0.01")
    estimates = annotation_reports.infer_true_labels(spark, folder, rounds=5)
    majority = annotation_reports.annotation_majority(spark, folder)
    unanimous = majority.where((F.col("agreement") == 1.0) & (F.col("annotators") >= 2))
    joined = unanimous.join(estimates.withColumnRenamed("label", "em"), "post_id")
    total = joined.count()
    same = joined.where(F.col("em") == F.col("label")).count()
    assert total > 0 and same / total > 0.9
    probs = estimates.agg(F.min("probability"), F.max("probability")).first()
    assert 0 < probs[0] and probs[1] <= 1.0 + 1e-9


def test_calibration_is_monotone(spark):
    table = annotation_reports.calibrate_scores(spark, tables("sf0.01")).orderBy("score_from").collect()
    cal = [r["calibrated"] for r in table]
    assert all(b >= a - 1e-9 for a, b in zip(cal, cal[1:]))
    assert all(0 <= c <= 1 for c in cal)


def test_trained_classifier_beats_the_majority_class(spark):
    folder = tables("sf0.1")
    predictions = annotation_reports.train_emotion_classifier(spark, folder)
    ann = read_table(spark, folder, "annotations")
    labels = read_table(spark, folder, "emotion_labels")
    gold = an.annotation_majority(ann, labels).select("post_id", F.col("label").alias("gold"))
    scored = predictions.join(gold, "post_id")
    accuracy = scored.agg(F.avg((F.col("label") == F.col("gold")).cast("double"))).first()[0]
    posts = reports.dedup_posts(spark, folder).where(F.col("tweet_text").isNotNull()).select("post_id").join(gold, "post_id")
    train = posts.where(F.pmod("post_id", 5) != 0)
    test = posts.where(F.pmod("post_id", 5) == 0)
    top = train.groupBy("gold").count().orderBy(F.desc("count"), "gold").first()[0]
    baseline = test.agg(F.avg((F.col("gold") == F.lit(top)).cast("double"))).first()[0]
    assert predictions.count() == test.count()
    assert accuracy >= baseline + 0.10
