"""Streams give the same rows for a table in one file and in a folder of part files."""

from __future__ import annotations

import os

import pytest
from table_helpers import rows_of, tables

from emotide.plans.tables import incremental_scoring
from emotide.streaming.feed_jobs import ingest_feed_stream, stream_clean_posts


@pytest.fixture(scope="module")
def folder_layout(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("feed", "posts"):
        table = spark.read.parquet(os.path.join(tables("sf0.001"), f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("job", [ingest_feed_stream, stream_clean_posts, incremental_scoring])
def test_layout_does_not_matter(spark, folder_layout, job):
    expected = rows_of(job(spark, tables("sf0.001")).collect())
    assert expected and rows_of(job(spark, folder_layout).collect()) == expected
