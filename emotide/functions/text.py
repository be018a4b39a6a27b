"""Column functions that clean post text and pull tokens out of it.

Every function maps a string Column to a Column and runs as a built-in
JVM expression (``regexp_replace``, ``btrim``, ``regexp_extract_all``), so
a chain of them stays inside one whole-stage-codegen span and never ships
rows to Python.

The four cleaning steps must run in the order of :func:`clean_text`:
deleting a match joins its neighbours, so a different order gives a
different result (``'#taghttp://a.b'`` becomes ``'://a.b'``).

The character classes are spelled out instead of using ``\\w``, ``\\S`` or
``trim``, whose meaning differs between Java, Python and DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters, numbers (any N category) and underscore.
WORD_CLASS = r"\p{L}\p{N}_"

# Whitespace, as Python's str.isspace() defines it: U+0009-U+000D,
# U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. Zero-width space U+200B is not whitespace.
SPACE_CLASS = (
    r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The same 29 characters as a plain string, for trimming.
SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The "emoji" class: U+200D, U+231A, U+23CF, U+23E9 and everything from
# U+24C2 up to U+10FFFF. It knowingly covers CJK scripts, U+FE0F and the
# whole supplementary plane; lower symbols such as (c), TM and U+23F0 stay.
EMOJI_CLASS = r"\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}"

EMOJI_PATTERN = f"[{EMOJI_CLASS}]+"
# A sigil with the longest run of word characters after it; no left boundary.
TAG_PATTERN = f"[@#][{WORD_CLASS}]+"
# A word-initial 'http' in any case, with the whole non-space run after it.
# The letter comes before the look-behind (which re-checks the character
# ahead of it), so the engine rejects most positions on one comparison.
URL_PATTERN = f"[Hh](?<![{WORD_CLASS}][Hh])[Tt][Tt][Pp][^{SPACE_CLASS}]+"
HASHTAG_PATTERN = f"#([{WORD_CLASS}]+)"
MENTION_PATTERN = f"@([{WORD_CLASS}]+)"
WORD_RUN_PATTERN = f"[^{SPACE_CLASS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_emoji(c: Column | str) -> Column:
    """Delete every character of the wide emoji class."""
    return F.regexp_replace(_col(c), F.lit(EMOJI_PATTERN), F.lit(""))


def strip_mentions_hashtags(c: Column | str) -> Column:
    """Delete each ``@`` or ``#`` together with the word run after it."""
    return F.regexp_replace(_col(c), F.lit(TAG_PATTERN), F.lit(""))


def strip_urls(c: Column | str) -> Column:
    """Delete each word-initial ``http`` (any case) up to the next whitespace."""
    return F.regexp_replace(_col(c), F.lit(URL_PATTERN), F.lit(""))


def trim_whitespace(c: Column | str) -> Column:
    """Trim Unicode whitespace from both ends; inner runs stay."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


# Cheap necessary conditions for each step to change a text. They compare
# bytes without decoding, so rows that cannot match skip the regex (whose
# per-row cost is dominated by converting the text to a Java string).


def may_hold_emoji(c: Column) -> Column:
    """False for pure-ASCII text, which holds no character of the emoji class."""
    return F.length(c) != F.octet_length(c)


def may_hold_tags(c: Column) -> Column:
    return c.contains("@") | c.contains("#")


def may_hold_links(c: Column) -> Column:
    return F.lower(c).contains("http")


GUARDED_STEPS = (
    (may_hold_emoji, strip_emoji),
    (may_hold_tags, strip_mentions_hashtags),
    (may_hold_links, strip_urls),
)


def _guarded(guard, step, c: Column) -> Column:
    return F.when(guard(c), step(c)).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """The four cleaning steps in their fixed order. Null stays null."""
    out = _col(c)
    for guard, step in GUARDED_STEPS:
        out = _guarded(guard, step, out)
    return trim_whitespace(out)


def sql_literal(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _guarded_sql(step: str, c: str) -> str:
    """Spark SQL of one guarded cleaning step applied to column ``c``."""
    if step == "emoji":
        guard, pattern = f"length({c}) <> octet_length({c})", EMOJI_PATTERN
    elif step == "tags":
        guard, pattern = f"(contains({c}, '@') OR contains({c}, '#'))", TAG_PATTERN
    else:
        guard, pattern = f"contains(lower({c}), 'http')", URL_PATTERN
    return f"CASE WHEN {guard} THEN regexp_replace({c}, {sql_literal(pattern)}, '') ELSE {c} END"


def with_clean_text(df, text_col: str, out_col: str):
    """``df`` plus ``out_col`` = :func:`clean_text` of ``text_col``, one projection per step.

    Separate projections keep each intermediate text computed once (the
    optimizer does not merge projections that would repeat a regex). The
    steps are written as SQL expressions, one call each to build.
    """
    df = df.select("*", F.expr(_guarded_sql("emoji", f"`{text_col}`")).alias("_clean"))
    for step in ("tags", "links"):
        df = df.withColumn("_clean", F.expr(_guarded_sql(step, "`_clean`")))
    trim = F.expr(f"btrim(`_clean`, {sql_literal(SPACE_CHARS)})")
    return df.withColumn(out_col, trim).drop("_clean")


def hashtags(c: Column | str) -> Column:
    """Distinct lower-cased hashtags (without '#') of a raw text, as an array."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1), lambda t: F.lower(t)
        )
    )


def mentions(c: Column | str) -> Column:
    """Every lower-cased mention handle (without '@') of a raw text, repeats kept."""
    return F.transform(
        F.regexp_extract_all(_col(c), F.lit(MENTION_PATTERN), 1), lambda t: F.lower(t)
    )


def links(c: Column | str) -> Column:
    """Every run that :func:`strip_urls` would delete, in text order."""
    return F.regexp_extract_all(_col(c), F.lit(f"({URL_PATTERN})"), 1)


def link_host(link: Column | str) -> Column:
    """Lower-cased host of a link: text after '://' up to '/', '?', '#' or end.

    Null when the link has no '://'.
    """
    link = _col(link)
    host = F.regexp_extract(link, r"://([^/?#]*)", 1)
    return F.when(F.instr(link, "://") > 0, F.lower(host))


def emoji_code_points(c: Column | str) -> Column:
    """Code points (as ints) of every character the emoji step deletes, repeats kept."""
    chars = F.regexp_extract_all(_col(c), F.lit(f"([{EMOJI_CLASS}])"), 1)
    # Spark's ascii() returns the code point of the first character.
    return F.transform(chars, lambda ch: F.ascii(ch))


def code_point_length(c: Column | str) -> Column:
    """Number of Unicode code points (Spark's length counts code points)."""
    return F.length(_col(c))


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(f"({WORD_RUN_PATTERN})"), 1))


# ---------------------------------------------------------------------------
# DuckDB spellings of the same steps, used to state expected results in SQL.
# RE2 has no lookbehind, so the link step keeps the preceding character with
# a capture group instead.

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def clean_text_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`clean_text` applied to ``expr``."""
    e = f"regexp_replace({expr}, '{EMOJI_PATTERN}', '', 'g')"
    t = f"regexp_replace({e}, '{TAG_PATTERN}', '', 'g')"
    u = (
        f"regexp_replace({t}, '(^|[^{WORD_CLASS}])[Hh][Tt][Tt][Pp][^{SPACE_CLASS}]+', "
        "'\\1', 'g')"
    )
    return f"trim({u}, {_sql_str(SPACE_CHARS)})"


def hashtags_sql(expr: str) -> str:
    """DuckDB expression for :func:`hashtags`."""
    return (
        f"list_distinct(list_transform(regexp_extract_all({expr}, "
        f"'#([{WORD_CLASS}]+)', 1), lambda t: lower(t)))"
    )


def step_sql(name: str, expr: str) -> str:
    """DuckDB expression of one cleaning step ('emoji', 'tags', 'links' or 'trim')."""
    if name == "emoji":
        return f"regexp_replace({expr}, '{EMOJI_PATTERN}', '', 'g')"
    if name == "tags":
        return f"regexp_replace({expr}, '{TAG_PATTERN}', '', 'g')"
    if name == "links":
        return (
            f"regexp_replace({expr}, '(^|[^{WORD_CLASS}])[Hh][Tt][Tt][Pp][^{SPACE_CLASS}]+', "
            "'\\1', 'g')"
        )
    return f"trim({expr}, {_sql_str(SPACE_CHARS)})"


STRIP_EMOJI_SQL = f"SELECT post_id, {step_sql('emoji', 'tweet_text')} AS text FROM posts"
STRIP_MENTIONS_HASHTAGS_SQL = f"SELECT post_id, {step_sql('tags', 'tweet_text')} AS text FROM posts"
STRIP_URLS_SQL = f"SELECT post_id, {step_sql('links', 'tweet_text')} AS text FROM posts"
TRIM_WHITESPACE_SQL = f"SELECT post_id, {step_sql('trim', 'tweet_text')} AS text FROM posts"
CLEAN_TEXT_SQL = f"SELECT post_id, {clean_text_sql('tweet_text')} AS text FROM posts"
