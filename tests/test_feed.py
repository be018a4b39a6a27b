"""Feed validation and the streaming jobs, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import shutil
import tempfile
from collections import Counter

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from table_helpers import tables
from emotide.functions.scorers import KeywordScorer
from emotide.functions.text import clean_text_sql
from emotide.sources import feed as fd
from emotide.streaming import feed_jobs as fj

TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$")
HASHTAG = regex.compile(r"#([\p{L}\p{N}_]+)")


def parse_time(value):
    if not isinstance(value, str) or not TIME.match(value):
        return None
    base, _, frac = value[:-1].partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return t + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else t


def reason(payload):
    if payload is None or payload == "":
        return "null_payload", None
    try:
        obj = json.loads(payload)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    pid = obj.get("id")
    if not isinstance(pid, int) or isinstance(pid, bool) or not -(2**63) <= pid < 2**63:
        return "bad_id", None
    created = parse_time(obj.get("created_at"))
    if created is None:
        return "bad_time", None
    return None, dict(obj, created=created)


@pytest.fixture(scope="module")
def feed_rows(spark):
    rows = spark.read.parquet(os.path.join(tables("sf0.01"), "feed.parquet")).orderBy("delivery_id").collect()
    out = []
    for r in rows:
        why, obj = reason(r["payload"])
        out.append((r, why, obj))
    return out


def test_feed_validation(spark, feed_rows):
    counts = Counter()
    seen = set()
    for r, why, _ in feed_rows:
        if why is None:
            why = "duplicate" if r["payload"] in seen else "ok"
            seen.add(r["payload"])
        counts[why] += 1
    got = {r["reason"]: r["deliveries"] for r in fj.feed_validation(spark, tables("sf0.01")).collect()}
    assert got == dict(counts)


def test_ingest_and_quarantine(spark, feed_rows):
    latest = {}
    refused = {}
    for r, why, obj in feed_rows:
        if why is not None:
            refused[r["delivery_id"]] = why
        else:
            latest[obj["id"]] = (r["delivery_id"], obj)
    out = fj.run_ingest(spark, tables("sf0.01"))
    posts = {r["post_id"]: r for r in fj.current_posts(spark, out).collect()}
    assert set(posts) == set(latest)
    for pid, (delivery, obj) in latest.items():
        row = posts[pid]
        assert row["delivery_id"] == delivery
        assert row["tweet_text"] == obj.get("text")
        assert row["created_at"] == obj["created"]
        assert row["author_id"] == (obj.get("user") or {}).get("id")
    q = {r["delivery_id"]: r["reason"] for r in fj.quarantined(spark, out).collect()}
    assert q == refused


def test_dedup_and_hourly_hashtags(spark, feed_rows):
    kept = {}
    for r, why, obj in feed_rows:
        if why is None and r["payload"] not in kept:
            kept[r["payload"]] = (r["delivery_id"], obj)
    out = fj.run_dedup(spark, tables("sf0.01"))
    got = {r["delivery_id"] for r in fj.kept_deliveries(spark, out).collect()}
    assert got == {d for d, _ in kept.values()}
    hourly = Counter()
    for _, obj in kept.values():
        hour = obj["created"].replace(minute=0, second=0, microsecond=0)
        for tag in {t.lower() for t in HASHTAG.findall(obj.get("text") or "")}:
            hourly[(hour, tag)] += 1
    counts = {(r[0], r[1]): r[2] for r in fj.hourly_hashtags(fj.kept_deliveries(spark, out)).collect()}
    assert counts == dict(hourly)


def _clean(texts):
    con = duckdb.connect()
    return [con.execute(f"SELECT {clean_text_sql('?')}", [t]).fetchall()[0][0] for t in texts]


def test_payloads_are_validated_after_one_parse(spark):
    feed = spark.range(1).selectExpr("id as delivery_id", "string(id) as payload")
    valid = fd.with_reason(feed).where("reason is null").select("delivery_id")
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1


def test_clean_posts_and_daily_emotions(spark, feed_rows):
    valid = [(r, obj) for r, why, obj in feed_rows if why is None]
    eligible = [(r, obj) for r, obj in valid if obj.get("lang") == "en" and obj.get("text") not in (None, "")]
    cleaned = dict(zip([r["delivery_id"] for r, _ in eligible], _clean([obj["text"] for _, obj in eligible])))
    expected = {(d, s) for d, s in cleaned.items() if s != ""}
    got = {(r["delivery_id"], r["sentence"]) for r in fj.stream_clean_posts(spark, tables("sf0.01")).collect()}
    assert got == expected

    latest = {}
    for r, obj in valid:
        latest[obj["id"]] = (r["delivery_id"], obj)
    predict = KeywordScorer().load()
    daily = Counter()
    for delivery, obj in latest.values():
        sentence = cleaned.get(delivery)
        if sentence:
            daily[(obj["created"].date(), predict([sentence])[0][0]["label"])] += 1
    got = {(r["day"], r["label"]): r["frequency"] for r in fj.stream_daily_emotions(spark, tables("sf0.01")).collect()}
    assert got == dict(daily)


def test_late_arrivals(spark, feed_rows):
    expected = {}
    running = None
    for r, why, obj in feed_rows:
        if why is not None:
            continue
        if running is not None:
            watermark = running - dt.timedelta(hours=1)
            if obj["created"] < watermark:
                expected[r["delivery_id"]] = int((watermark - obj["created"]).total_seconds() // 1)
        running = obj["created"] if running is None else max(running, obj["created"])
    got = {r["delivery_id"]: r["behind_seconds"] for r in fj.stream_late_arrivals(spark, tables("sf0.01")).collect()}
    assert got == expected


def test_small_buckets_give_the_same_watermarks(spark):
    feed = spark.read.parquet(os.path.join(tables("sf0.01"), "feed.parquet"))
    valid = fd.parse_posts(fd.with_reason(feed).where(F.col("reason").isNull()))
    wide, _ = fj.late_deliveries(valid)
    narrow, _ = fj.late_deliveries(valid, bucket_width=7)
    assert sorted(wide.collect()) == sorted(narrow.collect())


def test_given_maxima_spare_a_second_look_at_the_deliveries(spark):
    valid = spark.range(100).selectExpr("id as delivery_id", "id as post_id", "timestamp_ntz'2020-01-01' - make_dt_interval(id % 9) as created_at")
    maxima = spark.createDataFrame(fj.bucket_maxima(valid, 7).collect(), "_bucket bigint, _bmax timestamp_ntz")
    late, newest = fj.late_deliveries(valid, bucket_width=7, maxima=maxima)
    looks = [df._jdf.queryExecution().optimizedPlan().toString().count("Range (") for df in (late, newest)]
    assert looks == [1, 0]
    expected, maximum = fj.late_deliveries(valid)
    assert sorted(late.collect()) == sorted(expected.collect()) and newest.collect() == maximum.collect()


def test_late_arrivals_carry_the_maximum_over_a_batch_without_valid_messages(spark):
    # messages made up for this test
    times = ["2020-01-02T00:00:00Z", None, "2020-01-01T00:00:00Z"]
    src, out = tempfile.mkdtemp(prefix="feed-late-"), tempfile.mkdtemp(prefix="late-")
    for i, time in enumerate(times):
        payload = f'{{"id": {i}, "created_at": "{time}"}}' if time else None
        row = spark.createDataFrame([(i, 0, None, payload)], fd.FEED_SCHEMA)
        row.coalesce(1).write.parquet(f"{src}/feed-{i}.parquet")
        fj._finish(fj.start_late_arrivals(fd.read_feed_stream(spark, src), out))
    assert [r["delivery_id"] for r in spark.read.parquet(f"{out}/late").collect()] == [2]


def _split_feed(spark, parts):
    """Copy the feed into several files, in delivery order, in a fresh folder."""
    src = tempfile.mkdtemp(prefix="feed-parts-")
    feed = spark.read.parquet(os.path.join(tables("sf0.01"), "feed.parquet"))
    staged = tempfile.mkdtemp(prefix="feed-staged-") + "/parts"
    feed.withColumn("_part", F.floor(F.col("delivery_id") * parts / 2101)).write.partitionBy("_part").parquet(staged)
    files = []
    for i in range(parts):
        part_dir = os.path.join(staged, f"_part={i}")
        for name in sorted(os.listdir(part_dir)):
            if name.endswith(".parquet"):
                files.append(os.path.join(part_dir, name))
    return src, files


def test_restart_neither_loses_nor_repeats(spark):
    src, files = _split_feed(spark, 4)
    out = tempfile.mkdtemp(prefix="restart-")
    for i, path in enumerate(files):
        shutil.copy(path, os.path.join(src, f"feed-{i:03d}.parquet"))
        if i in (1, len(files) - 1):
            # Each run stops when the files present so far are processed.
            fj._finish(fj.start_dedup(fd.read_feed_stream(spark, src, max_files=1), out))
            fj._finish(fj.start_daily_emotions(fd.read_feed_stream(spark, src, max_files=1), out + "/daily"))
    once = fj.run_dedup(spark, tables("sf0.01"))
    kept = fj.kept_deliveries(spark, out).select("delivery_id")
    single = fj.kept_deliveries(spark, once).select("delivery_id")
    assert sorted(kept.collect()) == sorted(single.collect())
    counts = fj.daily_counts(spark, out + "/daily")
    full = fj.stream_daily_emotions(spark, tables("sf0.01"))
    assert sorted(counts.collect()) == sorted(full.collect())
