"""Mixing and line removal, and all corpus operators on empty tables and clashing columns. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emotide.llm import contamination, language, line_spread, mixing, near_duplicates, quality, secrets, sharding

SCHEMA = "doc_id long, text string, lang string, source string, doc string, line int, node int, item int, tokens int"


def _docs(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2, 3, 4) for row in rows], SCHEMA)


def test_expected_sample_meets_the_targets(spark):
    rows = [(i, "word " * (5 + i % 7), "en" if i % 3 else "de", "web" if i % 4 else "books") for i in range(400)]
    targets = {"source": {"web": 0.6, "books": 0.4}, "lang": {"en": 0.5, "de": 0.5}}
    found = mixing.mixed(_docs(spark, rows), targets, F.length("text"), share=0.3).toPandas()
    mass = found["sample_probability"] * found["text"].str.len()
    assert mass.sum() / found["text"].str.len().sum() == pytest.approx(0.3, abs=1e-6)
    for name, shares in targets.items():
        assert (mass.groupby(found[name]).sum() / mass.sum()).to_dict() == pytest.approx(shares, abs=1e-6)
    assert len(found) == 400 and 60 < found["sampled"].sum() < 180


def test_lines_of_many_sites_stay_once(spark):
    rows = [(i, f"own {i}\n\n shared line \nfew", "en", f"s{i}" if i < 6 else "s0") for i in range(9)]
    rows = [(i, text if i < 4 else text.replace("few", "none"), lang, site) for i, text, lang, site in rows]
    rows += [(20, None, None, None), (21, "", "en", None)]
    found = {r["doc_id"]: r for r in line_spread.without_boilerplate(_docs(spark, rows), min_sites=5).collect()}
    texts = [found[i]["text"] for i in range(9)]
    assert sum("shared line" in text for text in texts) == 1
    assert all(f"own {i}\n" in text for i, text in enumerate(texts))
    assert sum("few" in text for text in texts) == 4  # four sites only
    assert sum("none" in text for text in texts) == 5  # s4, s5 and s0 only
    assert (found[20]["text"], found[21]["text"], found[20]["n_lines"]) == (None, "", 0)


def test_white_space_around_shared_lines_does_not_matter(spark):
    rows = [(i, f"own {i}\n" + ("\tshared line\r" if i % 2 else "shared line \v"), "en", f"s{i}") for i in range(8)]
    texts = [row["text"] for row in line_spread.without_boilerplate(_docs(spark, rows), min_sites=5).collect()]
    assert sum("shared" in text for text in texts) == 1


def test_lines_match_a_plain_count_of_sites(spark):
    rng = random.Random(6)
    lines = [f"line {i}" for i in range(30)]
    rows = [
        (i, "\n".join(rng.choices(lines, [9] * 3 + [1] * 27, k=rng.randint(0, 6))), "en", f"s{rng.randrange(9)}")
        for i in range(120)
    ]
    sites, holders = {}, {}
    for doc_id, text, _, site in rows:
        for line in filter(None, text.split("\n")):
            sites.setdefault(line, set()).add(site)
            holders.setdefault(line, []).append(doc_id)
    found = {row["doc_id"]: row["text"] for row in line_spread.without_boilerplate(_docs(spark, rows), 6).collect()}
    left = [line for text in found.values() for line in text.split("\n") if line]
    for line, where in sites.items():
        assert left.count(line) == (1 if len(where) >= 6 else len(holders[line])), line


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (1, None, None, None), (None, "a b", None, "s")]])
def test_odd_tables_keep_their_rows(spark, rows):
    docs, items = _docs(spark, rows), spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates.near_duplicates(docs),
        contamination.contamination(docs, items),
        contamination.without_passages(docs, items),
        quality.judged(docs, docs.select("doc_id").limit(0)),
        secrets.secret_spans(docs),
        line_spread.without_boilerplate(docs),
        mixing.mixed_by_topic(docs),
        sharding.shuffled_shards(docs),
        language.with_language(docs, language.learned_languages(docs)),
    ]
    assert [result.count() for result in results] == [len(rows)] * len(results)
