"""Secrets in texts: known forms, and tokens that pass tests of randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emotide.session import stored, table_path

# The first two letters of the names are looked at ahead, which rules out most places cheaply.
ASSIGN = (
    r"(?=[AaPpSsTt][AaEeOoPp])"
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "random"]

TOKEN = r"[A-Za-z0-9+/_-]{12,}"
FALSE_DISCOVERIES = 0.001
BINS = 400
BLOCK = 256
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/-_"


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, stop, found), in code points.

    The lengths of the matches and of the texts between them add up to the
    places. The list grows in blocks, since every addition copies the list it
    adds to.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )
    kind = "array<struct<start:int,stop:int,found:string>>"
    empty = F.array().cast(kind)
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("full"), empty.alias("last"))

    def placed(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["found"])
        one = F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("found"))
        begins = F.size(done["last"]) == BLOCK
        full = F.when(begins, F.concat(done["full"], F.array(done["last"]))).otherwise(done["full"])
        last = F.concat(F.when(begins, empty).otherwise(done["last"]), F.array(one))
        added = F.struct(stop.alias("at"), full.alias("full"), last.alias("last"))
        return F.when(pair["found"].isNull(), done).otherwise(added)  # the text after the last match

    found = F.aggregate(pairs, first, placed, lambda done: F.flatten(F.concat(done["full"], F.array(done["last"]))))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def with_evidence(tokens: DataFrame) -> DataFrame:
    """Add ``evidence`` that ``found`` is random and not ordinary text: -10 log10 of a p-value.

    The encoding (hexadecimal or base 64) sets the alphabet. Three statistics
    are compared with what ordinary words and numbers give: how often two
    characters are equal (the chi-squared statistic for uniform use of the
    alphabet, rescaled), how often the class of character changes (runs), and
    how far neighbours are apart in the alphabet (serial correlation). Their
    mean z-score is a valid test even where the three depend on each other.
    """
    n = F.length("found")
    places = F.transform(F.split("found", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    classes = F.translate("found", ALPHABET, "0" * 10 + "a" * 26 + "A" * 26 + "+" * 4)
    tokens = tokens.withColumns(
        {"n": n, "hex": F.col("found").rlike("^([0-9a-f]+|[0-9A-F]+)$"), "places": F.filter(places, lambda p: p > 0)}
    )
    equal = sum(
        (F.col("n") - F.length(F.replace("found", F.lit(c)))) * (F.col("n") - F.length(F.replace("found", F.lit(c))) - 1)
        for c in ALPHABET
    ) / (F.col("n") * (F.col("n") - 1))
    runs = F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1
    steps = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.abs(b - a))
    apart = F.aggregate(steps, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) / (F.col("n") - 1)

    def ordinary(hexadecimal: float, other: float) -> Column:
        return F.when(F.col("hex"), hexadecimal).otherwise(other)

    rate, size = ordinary(0.1, 0.065), ordinary(16.0, 66.0)
    z_equal = (rate - equal) / F.sqrt(2 * rate / (F.col("n") * (F.col("n") - 1)))
    z_runs = (runs / (F.col("n") - 1) - 0.15) / F.sqrt(0.1275 / (F.col("n") - 1))
    z_apart = (apart / size - ordinary(0.2, 0.12)) / (ordinary(0.2, 0.09) / F.sqrt(F.col("n") - 1))
    z = F.greatest((z_equal + z_runs + z_apart) / 3, F.lit(0.0))
    # the upper tail of the normal distribution is close to exp(-0.717 z - 0.416 z^2) / 2
    evidence = 10 * (0.717 * z + 0.416 * z * z + 0.6931) / 2.302585
    return tokens.withColumn("evidence", F.least(F.floor(evidence), F.lit(BINS)).cast("int")).drop("places", "hex")


def discoveries(tokens: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Tokens that are random at a false-discovery rate controlled per class of length.

    In each class (a doubling of length) the least evidence is sought at which
    the expected number of ordinary tokens is at most ``rate`` of all those
    found. The counts per class and evidence are a small table.
    """
    tokens = tokens.withColumn("size", F.floor(F.log2("n")).cast("int"))
    counts = tokens.groupBy("size", "evidence").count()
    above = Window.partitionBy("size").orderBy(F.desc("evidence"))
    expected = F.sum("count").over(Window.partitionBy("size")) * F.pow(F.lit(10.0), -F.col("evidence") / 10)
    cut = (
        counts.withColumn("share", expected / F.sum("count").over(above))
        .where(F.col("share") <= rate)
        .groupBy("size")
        .agg(F.min("evidence").alias("least"))
    )
    return tokens.join(F.broadcast(cut), "size").where("evidence >= least")  # at most 31 rows


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every text: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    Spans read kind:start:end in code points, end exclusive, ordered by start.
    ``base_sha256`` digests the spans of the three known forms. ``random``
    spans are further tokens that pass the randomness tests. Null and empty
    texts have none; equal rows get equal results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), text.alias("text"))
    tokens = keyed.select("doc", F.explode(_matches(F.col("text"), TOKEN)).alias("one")).select("doc", "one.*").distinct()
    tokens = stored(with_evidence(tokens).drop("found"), "tokens")
    random = (
        discoveries(tokens)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", F.lit(3).alias("kind"), "stop")).alias("random"))
    )

    def ordered(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["stop"]))

    assigned = F.filter(
        _matches(F.col("text"), ASSIGN),
        lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 12,
    )
    spans = keyed.select(
        "doc_id",
        "doc",
        ordered(assigned, 0).alias("assign"),
        ordered(_matches(F.col("text"), ACCESS), 1).alias("access"),
        ordered(_matches(F.col("text"), HEX), 2).alias("hex"),
    ).withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    added = F.expr(
        "filter(coalesce(random, array()), r -> not exists(base, b -> b.start < r.stop and r.start < b.stop))"
    )

    def joined(array: Column) -> Column:
        names = F.array(*[F.lit(kind) for kind in KINDS])
        return F.array_join(
            F.transform(array, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
        )

    return spans.join(random, "doc", "left").select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base", added))).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_spans(spark.read.parquet(table_path(folder, "documents")))
