"""Language identification by cross-parsing texts against samples of each language."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emotide.session import ensure_importable, table_path

SAMPLE_TEXTS = 64
SAMPLE_CHARS = 40_000
#: A language's automaton is built from at most this many characters of this many texts.

CHECK_TEXTS = 256
STEADY = 500
MARGIN = 2.0
#: This many further texts show what a language usually costs per letter. Texts vary less the
#: longer they are, up to 500 letters; those beyond twice the 99th percentile are strange.

LANE = 512
SLICE_CHARS = 2_000_000
UNKNOWN = "und"

GAP, BREAK, PAD = 0x00, 0xFE, 0xFF
#: Between words, between texts and behind a text. UTF-8 has no such bytes in letters.
STAY, NEVER = 0, 1
#: The first two columns of an automaton's table: stay in a state, and match nothing.


@cache
def _lower_letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0 for none."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def _letters(text: str) -> np.ndarray:
    """Bytes of the lower-case letters of a text, with a single 0 for each run of anything else.

    Bytes instead of letters keep the automata narrow in every script.
    """
    codes = _lower_letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[(codes > 0) | np.concatenate(([True], codes[:-1] > 0))] if len(codes) else codes
    return np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)


def suffix_automaton(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``symbols``.

    ``table[state, symbol]`` is the next state, or -1 where the string read so
    far plus the symbol doesn't occur. State 0 is the start.
    """
    table = np.full((2 * len(symbols) + 2, alphabet), -1, np.int32)
    link, length = [-1], [0]
    last = 0
    for symbol in symbols.tolist():
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and table[at, symbol] < 0:
            table[at, symbol] = new
            at = link[at]
        if at >= 0:
            target = int(table[at, symbol])
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(link)
                table[copy] = table[target]
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and table[at, symbol] == target:
                    table[at, symbol] = copy
                    at = link[at]
        last = new
    return table[: len(link)].copy()


class LanguageModel:
    """Suffix automata of sample texts, one per language."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        self.languages = sorted(samples)
        self.tables, self.bits, self.columns = [], [], []
        self.usual: dict[str, tuple[float, float]] = {}
        for lang in self.languages:
            parts = [np.append(_letters(text), np.uint8(BREAK)) for text in samples[lang]]
            sample = np.concatenate(parts)[:SAMPLE_CHARS]
            used = np.setdiff1d(sample, [BREAK])
            # bytes that the sample lacks match nothing
            column = np.full(256, NEVER, np.uint8)
            column[used] = np.arange(len(used)) + 2
            column[PAD] = STAY
            table = suffix_automaton(column[sample], len(used) + 2)
            table[:, NEVER] = -1
            table[:, STAY] = np.arange(len(table))
            self.tables.append(table)
            self.columns.append(column)
            self.bits.append(np.log2(len(sample) + 1))

    def costs(self, texts: list[np.ndarray]) -> np.ndarray:
        """Bits that each text takes in phrases of each language's sample.

        A phrase is the longest match from where the last one ended. Texts are
        parsed side by side in lanes of 512 bytes; a lane starts a phrase.
        """
        lanes = [max(1, -(-len(text) // LANE)) for text in texts]
        owner = np.repeat(np.arange(len(texts)), lanes)
        grid = np.full((sum(lanes), LANE), PAD, np.uint8)
        flat, start = grid.reshape(-1), 0
        for text, count in zip(texts, lanes):
            flat[start : start + len(text)] = text
            start += count * LANE
        grid = np.ascontiguousarray(grid.T)
        out = np.empty((len(texts), len(self.tables)))
        for number, table in enumerate(self.tables):
            width, steps = table.shape[1], table.reshape(-1)
            state = np.zeros(len(owner), np.int64)
            phrases = np.ones(len(owner), np.int64)
            for column in self.columns[number][grid].astype(np.int64):
                after = steps[state * width + column]
                ended = np.flatnonzero(after < 0)
                phrases[ended] += 1
                after[ended] = np.maximum(table[0, column[ended]], 0)
                state = after.astype(np.int64)
            out[:, number] = np.bincount(owner, phrases, len(texts)) * self.bits[number]
        return out

    def judge(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float], list[int]]:
        """Language, score (0 to 1), bits per byte in that language, and length of each text."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rates, sizes = [0.0] * len(texts), [0] * len(texts)
        waiting: list[tuple[int, np.ndarray]] = []
        size = 0
        for number, text in enumerate([*texts, None]):
            if text:
                letters = _letters(text)
                if letters.any() and self.languages:
                    waiting.append((number, letters))
                    size += len(letters)
            if waiting and (size >= SLICE_CHARS or number == len(texts)):
                for (at, letters), cost in zip(waiting, self.costs([letters for _, letters in waiting])):
                    best = int(cost.argmin())
                    names[at] = self.languages[best]
                    rest = np.delete(cost, best)
                    scores[at] = float(1 - cost[best] / rest.min()) if len(rest) else 1.0
                    rates[at], sizes[at] = float(cost[best] / len(letters)), len(letters)
                waiting, size = [], 0
        return names, scores, rates, sizes

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text."""
        return self.judge(texts)[:2]

    def learn_usual_costs(self, texts: dict[str, list[str]]) -> None:
        """Set what texts of each language cost per letter, from texts outside the samples."""
        for lang, some in texts.items():
            names, _, rates, sizes = self.judge(some)
            own = np.array([name == lang for name in names])
            if own.any():
                rate, size = np.array(rates)[own], np.array(sizes)[own]
                middle = float(np.median(rate))
                excess = (rate - middle) * np.sqrt(np.minimum(size, STEADY))
                self.usual[lang] = middle, MARGIN * max(float(np.quantile(excess, 0.99)), 1.0)

    def strange(self, name: str, rate: float, size: int) -> bool:
        """Whether a text costs far more than texts of its best language do."""
        middle, limit = self.usual.get(name, (0.0, np.inf))
        return bool((rate - middle) * min(size, STEADY) ** 0.5 > limit)


def learned_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the texts labelled with a language in ``lang``.

    Per language the 64 distinct texts with the least hashes give up to 40,000
    bytes of letters in all, from their first 2,500 characters each; the next 256 show what the language usually costs. Rows
    without a language or text are ignored.
    """
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = rows.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order))
    chosen = chosen.where(F.col("rank") <= SAMPLE_TEXTS + CHECK_TEXTS)
    piece = F.substring("text", 1, SAMPLE_CHARS // 16)
    found = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash", "rank").agg(F.min(piece).alias("text"))
    samples: dict[str, list[str]] = {}
    others: dict[str, list[str]] = {}
    for row in found.orderBy("lang", "hash").collect():
        kind = samples if row["rank"] <= SAMPLE_TEXTS else others
        kind.setdefault(row["lang"], []).append(row["text"])
    model = LanguageModel(samples)
    model.learn_usual_costs(others)
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, reject: bool = False, names: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, or ``names``, judged from the whole ``text`` alone.

    The language whose sample describes the text in the fewest bits wins; the
    score is the share of bits it saves over the next one. Null texts, texts
    without a letter, and all texts under a model without languages are
    ``und`` with score 0. Ties go to the first language by name. Columns of these
    names are replaced. With ``reject``, texts that cost far
    more than is usual in their best language are ``und`` with score 0, too.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop(*names)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores, rates, sizes = shared.value.judge(batch.column("text").to_pylist())
            for at, judged in enumerate(zip(found, rates, sizes)):
                if reject and shared.value.strange(*judged):
                    found[at], scores[at] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names, *names],
            )

    schema = StructType([*docs.schema.fields]).add(names[0], "string").add(names[1], "double")
    return docs.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, labelled: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Documents in a language of the labelled ones, with ``lang`` set to it; other columns stay."""
    found = with_language(docs, learned_languages(labelled), reject=True, names=("__lang", "__score"))
    kept = found.where((F.col("__lang") != UNKNOWN) & (F.col("__score") >= min_score))
    return kept.withColumn("lang", F.col("__lang")).select(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = learned_languages(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
