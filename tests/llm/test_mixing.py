"""Topics and shares of sampled documents. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emotide.llm import mixing, topics

SCHEMA = "doc_id long, text string, lang string, source string"


def _subjects(n: int) -> list[tuple]:
    rng = random.Random(3)
    words = {0: "goal match team player league coach".split(), 1: "flour oven sugar butter dough bake".split()}
    kinds = [int(i % 10 == 0) for i in range(n)]
    return [(i, " ".join(["the", "and", *rng.choices(words[kind], k=12)]), "en", "web") for i, kind in enumerate(kinds)]


def test_a_dominant_subject_is_rebalanced(spark):
    found = mixing.mixed_by_topic(spark.createDataFrame(_subjects(300), SCHEMA)).toPandas()
    found["cooking"] = found["doc_id"] % 10 == 0
    assert found.groupby("topic")["cooking"].nunique().max() == 1
    assert found["topic"].nunique() > 1
    chance = found.groupby("cooking")["sample_probability"].mean()
    assert chance[True] > 1.2 * chance[False]


def test_topics_are_learned_from_whole_texts(spark):
    opening = "so it was and so it is " * 1000
    rows = [(i, opening + text, lang, source) for i, text, lang, source in _subjects(60)]
    found = topics.with_topic(spark.createDataFrame(rows, SCHEMA), topics=2).toPandas()
    assert found.groupby(found["doc_id"] % 10 == 0)["topic"].nunique().tolist() == [1, 1]
    assert found["topic"].nunique() == 2


def test_words_of_any_script(spark):
    text = "Don't \u00abGR\u00dc\u00dfE\u00bb a_b\u3001\u4f60\u597d 3\u20134 \u0e01"
    expected = "don t gr\u00fc\u00dfe a b \u4f60 \u597d 3 4 \u0e01"
    assert {word.decode() for word in topics.words(text)} == set(expected.split())
    assert topics.words(None) == topics.words("...") == set()


def test_given_topics_are_kept(spark):
    rows = [(*row, "rare" if row[0] % 10 == 0 else "common") for row in _subjects(100)]
    found = mixing.mixed_by_topic(spark.createDataFrame(rows, SCHEMA + ", topic string")).toPandas()
    assert (found["topic"] == ["rare" if i % 10 == 0 else "common" for i in found["doc_id"]]).all()


def _tail(n: int) -> list[tuple]:
    small = [(i, "word " * 4, "de" if i % 3 else "en", f"s{i}") for i in range(n)]
    return small + [(n + i, "word " * 40, "en" if i % 5 else "de", "large") for i in range(n)]


def test_every_small_source_has_its_own_target(spark):
    docs = spark.createDataFrame(_tail(1500), SCHEMA)
    found = mixing.tempered_targets(docs, ["source"], F.length("text")).toPandas().set_index("source")["share"]
    assert len(found) == 1501 and found.sum() == pytest.approx(1)
    assert found["s7"] / found["large"] == pytest.approx((20 / (1500 * 200)) ** 0.7)


def test_spark_jobs_give_the_weights_of_memory(spark, monkeypatch):
    docs = spark.createDataFrame(_tail(40), SCHEMA)
    targets = [mixing.tempered_targets(docs, [name], F.length("text")) for name in ("source", "lang")]
    here = mixing.mixed(docs, targets, F.length("text")).toPandas().set_index("doc_id")["expected_copies"]
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    monkeypatch.setattr(mixing, "STILL", 1e-5)
    apart = mixing.mixed(docs, targets, F.length("text")).toPandas().set_index("doc_id")["expected_copies"]
    assert apart.to_dict() == pytest.approx(here.to_dict(), rel=1e-3)


def test_rare_categories_reach_their_targets_by_copies(spark):
    rows = [(i, "word " * 10, "en", "rare" if i % 50 == 0 else "web") for i in range(1000)]
    targets = {"source": {"rare": 0.3, "web": 0.7}}
    docs = mixing.mixed(spark.createDataFrame(rows, SCHEMA), targets, F.length("text"))
    shares = spark.createDataFrame(list(targets["source"].items()), "source string, share double")
    found = mixing.reached_shares(docs, shares, F.length("text")).toPandas().set_index("source")
    assert found["expected"].to_dict() == pytest.approx(targets["source"])
    assert found["drawn"].to_dict() == pytest.approx(targets["source"], abs=0.05)


def test_a_given_topic_reaches_its_own_target(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(5, 15), "en" if i % 3 else "de", "web") for i in range(900)]
    rows = [(*row, "rare" if row[0] % 10 == 0 or row[2] == "de" and row[0] % 4 == 0 else "common") for row in rows]
    docs = spark.createDataFrame(rows, SCHEMA + ", topic string")
    found = mixing.mixed_by_topic(docs)
    for name in ("lang", "topic"):
        targets = mixing.tempered_targets(docs, [name], F.ceil(F.length("text") / 4))
        shares = mixing.reached_shares(found, targets, F.col("tokens")).toPandas()
        assert shares["expected"].tolist() == pytest.approx(shares["target"].tolist(), abs=1e-3)


def test_copies_have_a_limit_and_others_fill_the_sample(spark):
    rows = [(0, "word " * 10, "en", "tiny")] + [(i, "word " * 10, "en", "web") for i in range(1, 2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mixed(docs, {"source": {"tiny": 0.05, "web": 0.95}}, F.length("text"), max_copies=4).toPandas()
    assert found["copies"].max() == found["copies"][found["source"] == "tiny"].item() == 4
    assert found["expected_copies"].sum() == pytest.approx(1000, rel=1e-6)
    full = mixing.mixed(docs, {"source": {"tiny": 0.5, "web": 0.5}}, F.length("text"), share=9, max_copies=4).toPandas()
    assert (full["copies"] == 4).all()


def test_sampled_documents_keep_the_columns_they_had(spark):
    rows = [(*row, 7, "mine", 0.5) for row in _subjects(60)]
    docs = spark.createDataFrame(rows, SCHEMA + ", tokens int, sampled string, copies double")
    found = mixing.sampled_documents(docs)
    assert found.schema == docs.schema
    assert set(map(tuple, found.collect())) <= set(rows)
