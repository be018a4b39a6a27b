"""From raw posts to clean sentences: filters, projection and cleaning.

All steps are narrow transformations: they compile into a single stage with
no shuffle, and the language and text filters reach the Parquet scan as
pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emotide.functions.text import clean_text, clean_text_sql, with_clean_text

DEFAULT_LANG = "en"


def filter_language(df: DataFrame, lang: str = DEFAULT_LANG, lang_col: str = "lang") -> DataFrame:
    """Rows whose language tag equals ``lang`` exactly (case-sensitive).

    Null tags fail the comparison and are dropped; repeated rows stay.
    """
    return df.where(F.col(lang_col) == F.lit(lang))


def text_present(text_col: str = "tweet_text") -> Column:
    """True when the text is neither null nor the empty string."""
    c = F.col(text_col)
    return c.isNotNull() & (c != F.lit(""))


def filter_text_present(df: DataFrame, text_col: str = "tweet_text") -> DataFrame:
    """Drop rows whose text is null or ''. Whitespace-only text is kept."""
    return df.where(text_present(text_col))


def project_text(df: DataFrame, text_col: str = "tweet_text", keep: Sequence[str] = ()) -> DataFrame:
    """Keep only the text column and the columns the caller names."""
    return df.select(*keep, text_col)


def drop_empty_cleaned(df: DataFrame, sentence_col: str = "sentence") -> DataFrame:
    """Drop rows whose cleaned text is empty."""
    return df.where(F.col(sentence_col) != F.lit(""))


def eligible_condition(
    lang: str = DEFAULT_LANG, lang_col: str = "lang", text_col: str = "tweet_text"
) -> Column:
    """True for rows in language ``lang`` with text present (null counts as false)."""
    return F.coalesce((F.col(lang_col) == F.lit(lang)) & text_present(text_col), F.lit(False))


def eligible(
    df: DataFrame, lang: str = DEFAULT_LANG, lang_col: str = "lang", text_col: str = "tweet_text"
) -> DataFrame:
    """Rows in language ``lang`` with text present: the input of cleaning."""
    return filter_text_present(filter_language(df, lang, lang_col), text_col)


def prepare_sentences(
    df: DataFrame,
    keep: Sequence[str] = ("post_id", "created_at"),
    lang: str = DEFAULT_LANG,
    lang_col: str = "lang",
    text_col: str = "tweet_text",
    sentence_col: str = "sentence",
) -> DataFrame:
    """Clean sentences of the eligible rows, one row per surviving input row.

    Language filter, text filter, the four cleaning steps, then rows whose
    cleaned text is empty are dropped. Repeated rows and sentences stay.
    ``keep`` names the input columns carried beside the sentence.
    """
    rows = eligible(df, lang, lang_col, text_col).select(*keep, F.col(text_col).alias("_text"))
    cleaned = with_clean_text(rows, "_text", "_cleaned")
    # A Filter on the cleaned text would be pushed below its projection and
    # recompute the regexes; exploding a zero-or-one element array drops
    # emptied rows with a single evaluation.
    return cleaned.select(
        *keep, F.explode(F.array_remove(F.array(F.col("_cleaned")), F.lit(""))).alias(sentence_col)
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of cleaned batches by column name; duplicates are kept."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def count_rows_read(df: DataFrame) -> DataFrame:
    """One row with the number of input rows, before any filter."""
    return df.agg(F.count(F.lit(1)).alias("rows_read"))


def stage_row_counts(
    df: DataFrame, lang: str = DEFAULT_LANG, lang_col: str = "lang", text_col: str = "tweet_text"
) -> DataFrame:
    """Rows read and rows left after each preparation filter, in one pass.

    Conditional counts over a single scan: each executor emits four partial
    counts, so the only exchange carries one row per task.
    """
    in_lang = F.col(lang_col) == F.lit(lang)
    has_text = in_lang & text_present(text_col)
    kept = has_text & (clean_text(text_col) != F.lit(""))
    return df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.coalesce(in_lang, F.lit(False))).alias("after_language"),
        F.count_if(F.coalesce(has_text, F.lit(False))).alias("after_text"),
        F.count_if(F.coalesce(kept, F.lit(False))).alias("after_clean"),
    )


# DuckDB statements of the same results over a ``posts`` view.
_ELIGIBLE_SQL = "lang = 'en' AND tweet_text IS NOT NULL AND tweet_text <> ''"

FILTER_LANGUAGE_SQL = """
SELECT post_id, created_at, author_id, lang, tweet_text, ingested_at FROM posts WHERE lang = 'en'
"""

FILTER_TEXT_PRESENT_SQL = """
SELECT post_id, lang, tweet_text, ingested_at FROM posts
WHERE tweet_text IS NOT NULL AND tweet_text <> ''
"""

PROJECT_TEXT_SQL = "SELECT post_id, tweet_text FROM posts"

COUNT_ROWS_READ_SQL = "SELECT count(*) AS rows_read FROM posts"

DROP_EMPTY_CLEANED_SQL = f"""
SELECT post_id, sentence FROM (
  SELECT post_id, {clean_text_sql('tweet_text')} AS sentence FROM posts WHERE {_ELIGIBLE_SQL}
) AS c WHERE sentence <> ''
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT count(*) AS rows_read,
  count(*) FILTER (WHERE lang = 'en') AS after_language,
  count(*) FILTER (WHERE {_ELIGIBLE_SQL}) AS after_text,
  count(*) FILTER (WHERE {_ELIGIBLE_SQL} AND {clean_text_sql('tweet_text')} <> '') AS after_clean
FROM posts
"""
