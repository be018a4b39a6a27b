"""Distributed batch emotion inference.

Two physical paths, one result:

* scorers that can be written as Spark expressions (:meth:`Scorer.annotate`)
  are applied as plain projections, so inference fuses with cleaning in one
  codegen stage;
* any other scorer runs inside an iterator pandas UDF: rows cross to Python
  once, in Arrow batches, and the model is loaded once per Python worker.

The UDF returns ``STRUCT<analysis ARRAY<STRUCT<label, score>>, error>``.
When a batch raises :class:`UnicodeDecodeError`, it is halved until only the
undecodable texts are marked with an error and skipped, so one bad text costs
about two calls for each doubling of the batch; any other exception fails the task (and, after retries, the job).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emotide.functions.scorers import OnnxEmotionScorer, Scorer, loaded, runs
from emotide.session import broadcast_if_small, ensure_importable, stored

REPEATS_PER_TASK = 100_000
#: Rows with the same sentence that one task may join with its prediction.

PREDICTION_TYPE = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())]
)
ANALYSIS_TYPE = T.ArrayType(PREDICTION_TYPE)
RESULT_TYPE = T.StructType(
    [T.StructField("analysis", ANALYSIS_TYPE), T.StructField("error", T.StringType())]
)


def _predict_halves(predict, batch: list[str]) -> list[tuple]:
    """(analysis, error) of each text. A batch that can't be decoded is halved until its bad texts stand alone."""
    try:
        return [(analysis, None) for analysis in predict(batch)]
    except UnicodeDecodeError as exc:
        if len(batch) == 1:
            return [(None, f"UnicodeDecodeError: {exc}")]
    middle = len(batch) // 2
    return _predict_halves(predict, batch[:middle]) + _predict_halves(predict, batch[middle:])


def _predict_batch(predict, texts: pd.Series) -> tuple[list, list]:
    """Analyses and errors of a batch; each distinct text is scored once."""
    distinct = list(dict.fromkeys(text for text in texts if text is not None))
    found = dict(zip(distinct, _predict_halves(predict, distinct))) if distinct else {}
    rows = [found.get(text, (None, None)) for text in texts]
    return [analysis for analysis, _ in rows], [error for _, error in rows]


def analysis_udf(scorer: Scorer):
    """An iterator pandas UDF mapping texts to ``RESULT_TYPE`` structs."""

    @F.pandas_udf(RESULT_TYPE)
    def analyse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = loaded(scorer)
        for texts in batches:
            analyses, errors = _predict_batch(predict, texts)
            yield pd.DataFrame({"analysis": analyses, "error": errors})

    # Marked nondeterministic so the optimizer never evaluates it twice when
    # a filter and a projection both refer to its output.
    return analyse.asNondeterministic()


def score_sentences(
    df: DataFrame,
    scorer: Scorer,
    sentence_col: str = "sentence",
    keep_rejects: bool = False,
    force_udf: bool = False,
) -> DataFrame:
    """Pair each sentence with its analysis (a list of predictions).

    Rows the model could not decode are skipped, or kept with their
    ``error`` when ``keep_rejects`` is set.
    """
    cols = list(df.columns)
    annotated = None if force_udf else scorer.annotate(df, sentence_col)
    if annotated is not None:
        analysis = F.when(
            F.col(sentence_col).isNotNull(),
            F.array(F.struct(F.col("label"), F.col("score"))),
        )
        out = annotated.select(*cols, analysis.alias("analysis"))
        return out.withColumn("error", F.lit(None).cast("string")) if keep_rejects else out
    ensure_importable(df.sparkSession)
    out = df.withColumn("_result", analysis_udf(scorer)(F.col(sentence_col)))
    if not keep_rejects:
        out = out.where(F.col("_result.error").isNull())
    select = cols + [F.col("_result.analysis").alias("analysis")]
    if keep_rejects:
        select.append(F.col("_result.error").alias("error"))
    return out.select(*select)


def classify_distinct(df: DataFrame, scorer: Scorer, sentence_col: str = "sentence") -> DataFrame:
    """:func:`classify` for costly models: each distinct sentence is scored once in the whole table.

    The predictions come back by a join on the sentence's hash. Rows of a sentence that is
    repeated very often are dealt over many tasks, each with a copy of its prediction.
    """
    spark, key = df.sparkSession, F.sha2(sentence_col, 256)
    keyed = df.withColumn("_key", key)
    counts = keyed.where(F.col(sentence_col).isNotNull()).groupBy("_key").agg(
        F.first(sentence_col).alias("_sentence"), F.count("*").alias("_rows")
    )
    scored = stored(score_sentences(counts, scorer, "_sentence", force_udf=True).drop("_sentence"), "distinct-sentences")
    salted = scored.withColumn("_parts", F.ceil(F.col("_rows") / REPEATS_PER_TASK).cast("int"))
    often = broadcast_if_small(salted.where("_parts > 1").select("_key", "_parts"))
    part = F.pmod(F.xxhash64(*df.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = keyed.join(often, "_key", "left").withColumn("_part", part)
    copies = salted.select("_key", "analysis", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    joined = dealt.join(copies, ["_key", "_part"])
    return flatten_predictions(joined.select(*df.columns, "analysis"))


def long_text_emotions(sentences: DataFrame, scorer: OnnxEmotionScorer) -> DataFrame:
    """Label the sentences that are too long for one input of the model, from their whole text.

    Adds ``tokens`` (without the marks around each input), ``passages`` (inputs that the text
    is split into), label and score.
    """
    ensure_importable(sentences.sparkSession)

    @F.pandas_udf(T.StructType([T.StructField("tokens", T.LongType()), T.StructField("room", T.LongType())]))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = scorer.tokenizer()
        room = scorer.max_length - tokenizer.num_special_tokens_to_add(False)
        for texts in batches:
            sizes = [len(found) for run in runs(texts) for found in tokenizer.encode_batch(run, add_special_tokens=False)]
            yield pd.DataFrame({"tokens": sizes, "room": room})

    # a token has at least one byte, which rules out most texts
    long = sentences.where(F.octet_length("sentence") > scorer.max_length - 8)
    long = long.withColumn("_size", measure.asNondeterministic()("sentence")).where("_size.tokens > _size.room")
    passages = F.ceil(F.col("_size.tokens") / F.col("_size.room")).cast("int")
    measured = long.select(*sentences.columns, F.col("_size.tokens").alias("tokens"), passages.alias("passages"))
    return classify(measured, scorer)


def flatten_predictions(df: DataFrame, analysis_col: str = "analysis") -> DataFrame:
    """One row per sentence and prediction: ``label`` and ``score`` columns."""
    keep = [c for c in df.columns if c != analysis_col]
    return df.select(*keep, F.inline(F.col(analysis_col)))


def classify(
    df: DataFrame, scorer: Scorer, sentence_col: str = "sentence", force_udf: bool = False
) -> DataFrame:
    """Add ``label`` and ``score``: one row per sentence and prediction.

    For expression scorers this is a few projections with no Python and no
    exchange; other scorers go through :func:`score_sentences`.
    """
    if not force_udf:
        annotated = scorer.annotate(df, sentence_col)
        if annotated is not None:
            return annotated
    return flatten_predictions(score_sentences(df, scorer, sentence_col, force_udf=True))
