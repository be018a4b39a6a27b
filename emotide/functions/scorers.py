"""Emotion scorers: the pluggable model behind batch inference.

A scorer is a small picklable object. Executors call :meth:`Scorer.load`
once per Python worker (cached by :meth:`Scorer.cache_key`) and get a
function from a list of texts to one prediction list per text, each
prediction a ``{"label": str, "score": float}`` dict.

A scorer whose rule can be written with Spark's built-in functions may also
add its ``label`` and ``score`` columns with :meth:`Scorer.annotate`. Inference then stays inside
the JVM (whole-stage codegen, no Arrow round trip); otherwise it runs as an
Arrow-batched pandas UDF (see :mod:`emotide.operators.inference`).

:class:`KeywordScorer` is a deterministic test double, not an emotion
model: it exists so that every analytic over scored posts has an exact,
reproducible expected result. :class:`OnnxEmotionScorer` runs an exported
transformer classifier.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emotide.sources.shared_files import open_file

Prediction = dict
BatchFn = Callable[[Sequence[str]], list[list[Prediction]]]


class Scorer:
    """Base class of all scorers."""

    def cache_key(self) -> tuple:
        return (type(self).__name__,)

    def load(self) -> BatchFn:
        raise NotImplementedError

    def annotate(self, df: DataFrame, sentence_col: str) -> DataFrame | None:
        """``df`` with ``label`` and ``score`` added by Spark expressions.

        Scorers that cannot be written as Spark expressions return None and
        run through the pandas UDF instead.
        """
        return None


# Labels of the stand-in keyword scorer in tie-breaking order, with the cue
# words that raise each label's logit. neutral has no cues and a fixed logit.
KEYWORD_CUES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("anger", ("hate", "angry")),
    ("fear", ("afraid", "scared")),
    ("joy", ("love", "happy")),
    ("sadness", ("sad", "sorry")),
)
NEUTRAL_LABEL = "neutral"
NEUTRAL_LOGIT = 0.5

_ASCII_WORD = re.compile(r"[A-Za-z]+")


class KeywordScorer(Scorer):
    """Softmax over cue-word counts; one prediction per text.

    Tokens are maximal runs of ASCII letters, lower-cased. A label's logit
    is the number of tokens among its cues (repeats count); neutral's logit
    is 0.5. The prediction is the label with the largest logit (ties to the
    earlier label) with its softmax probability as score.
    """

    def __init__(self, cues=KEYWORD_CUES, neutral=NEUTRAL_LABEL, neutral_logit=NEUTRAL_LOGIT):
        self.cues = tuple((label, tuple(words)) for label, words in cues)
        self.neutral = neutral
        self.neutral_logit = float(neutral_logit)

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for label, _ in self.cues) + (self.neutral,)

    def cache_key(self) -> tuple:
        return (type(self).__name__, self.cues, self.neutral, self.neutral_logit)

    # -- Python batch function (the pandas-UDF path) ----------------------
    def load(self) -> BatchFn:
        cue_of = {w: i for i, (_, words) in enumerate(self.cues) for w in words}
        labels = self.labels
        neutral_logit = self.neutral_logit

        def predict(texts: Sequence[str]) -> list[list[Prediction]]:
            out = []
            for text in texts:
                logits = [0.0] * len(self.cues) + [neutral_logit]
                for tok in _ASCII_WORD.findall(text):
                    i = cue_of.get(tok.lower())
                    if i is not None:
                        logits[i] += 1.0
                best = max(logits)
                idx = logits.index(best)
                total = 0.0
                for v in logits:
                    total += math.exp(v)
                out.append([{"label": labels[idx], "score": math.exp(best) / total}])
            return out

        return predict

    # -- Spark expression path ---------------------------------------------
    def annotate(self, df: DataFrame, sentence_col: str) -> DataFrame:
        all_cues = [w for _, words in self.cues for w in words]
        s = f"`{sentence_col}`"
        # Only sentences whose lower-cased text contains a cue as a substring
        # can hold a cue token, so the others skip the regex entirely.
        may_hold = " OR ".join(f"contains(`_lower`, '{w}')" for w in all_cues)
        # One regex pass finds the cue tokens (any case); they are ASCII, so
        # lower-casing their joined text is exact.
        pattern = "(?<![A-Za-z])((?i:" + "|".join(all_cues) + "))(?![A-Za-z])"
        cues = (
            f"CASE WHEN {may_hold} THEN split(lower(concat_ws(' ', regexp_extract_all({s}, '{pattern}', 1))), ' ') "
            "ELSE CAST(array() AS ARRAY<STRING>) END"
        )

        def count_of(words: tuple[str, ...]) -> str:
            rest = "`_cues`"
            for w in words:
                rest = f"array_remove({rest}, '{w}')"
            return f"CAST(size(`_cues`) - size({rest}) AS DOUBLE)"

        logits = [count_of(words) for _, words in self.cues] + [f"CAST({self.neutral_logit!r} AS DOUBLE)"]
        labels = ", ".join(f"'{lb}'" for lb in self.labels)
        denom = " + ".join(f"exp(`_logits`[{i}])" for i in range(len(logits)))
        # Each intermediate is its own projection: the optimizer does not
        # merge projections that would recompute an expensive expression.
        return (
            df.select("*", F.lower(F.col(sentence_col)).alias("_lower"))
            .withColumn("_cues", F.expr(cues))
            .withColumn("_logits", F.expr(f"array({', '.join(logits)})"))
            .withColumns(
                {
                    "label": F.expr(
                        f"element_at(array({labels}), CAST(array_position(`_logits`, array_max(`_logits`)) AS INT))"
                    ),
                    "score": F.expr(f"exp(array_max(`_logits`)) / ({denom})"),
                }
            )
            .drop("_lower", "_cues", "_logits")
        )


def keyword_score_sql(expr: str, scorer: KeywordScorer | None = None) -> tuple[str, str]:
    """DuckDB expressions ``(label, score)`` equal to the keyword scorer."""
    scorer = scorer or KeywordScorer()
    words = f"regexp_extract_all(lower({expr}), '[a-z]+')"
    logit_sql = []
    for _, cues in scorer.cues:
        inlist = ", ".join(f"'{w}'" for w in cues)
        logit_sql.append(f"len(list_filter({words}, lambda t: t IN ({inlist})))::DOUBLE")
    logit_sql.append(f"{scorer.neutral_logit}::DOUBLE")
    v = "[" + ", ".join(logit_sql) + "]"
    labels = "[" + ", ".join(f"'{lb}'" for lb in scorer.labels) + "]"
    label = f"({labels})[list_position({v}, list_max({v}))]"
    score = f"exp(list_max({v})) / list_sum(list_transform({v}, lambda t: exp(t)))"
    return label, score


CHARS_AT_ONCE = 500_000
#: A tokenizer keeps some hundred bytes for each token of the texts that it gets at once.


def runs(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts that follow each other, in lists of limited length in all; a longer text stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > CHARS_AT_ONCE:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


_WORKER_CACHE: dict = {}


def loaded(scorer: Scorer) -> BatchFn:
    """The scorer's batch function, loaded once per Python worker."""
    key = scorer.cache_key()
    fn = _WORKER_CACHE.get(key)
    if fn is None:
        fn = scorer.load()
        _WORKER_CACHE[key] = fn
    return fn


class OnnxEmotionScorer(Scorer):
    """A transformer text classifier exported to ONNX, run on executors.

    The model is ``model.onnx``, ``tokenizer.json`` and ``labels.txt`` (one
    label per line, in logit order), in ``model_dir``, which every executor must be
    able to read. Texts over ``max_length`` tokens are scored
    in windows, whose probabilities are averaged by their token counts (without
    the marks that the tokenizer adds to each window).
    Windows of similar length go to the model in mini-batches of
    ``batch_size``. Each text gets the top label and its probability.
    """

    def __init__(
        self,
        model_dir: str,
        batch_size: int = 32,
        max_length: int = 512,
    ):
        self.model_dir = model_dir
        self.batch_size = int(batch_size)
        self.max_length = int(max_length)

    def cache_key(self) -> tuple:
        return (type(self).__name__, self.model_dir, self.batch_size, self.max_length)

    def _file(self, name: str) -> bytes:
        with open_file(f"{self.model_dir}/{name}") as file:
            return file.read()

    def tokenizer(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self._file("tokenizer.json").decode())
        found.no_padding()
        found.no_truncation()
        return found

    def load(self) -> BatchFn:
        import numpy as np
        import onnxruntime

        tok = self.tokenizer()
        marks = tok.num_special_tokens_to_add(False)
        tok.enable_truncation(self.max_length)
        labels = [line.strip() for line in self._file("labels.txt").decode().splitlines() if line.strip()]
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # Spark runs a worker per core
        session = onnxruntime.InferenceSession(self._file("model.onnx"), options, providers=["CPUExecutionProvider"])
        input_names = {i.name for i in session.get_inputs()}
        pad = tok.token_to_id("<pad>") or 0
        batch_size = self.batch_size

        def score(texts: list[str]) -> list[list[Prediction]]:
            windows = [
                (number, window.ids)
                for number, first in enumerate(tok.encode_batch(texts))
                for window in (first, *first.overflowing)
            ]
            windows.sort(key=lambda window: len(window[1]))  # similar lengths need little padding
            total = np.zeros((len(texts), len(labels)))
            for start in range(0, len(windows), batch_size):
                chunk = windows[start : start + batch_size]
                sizes = np.array([len(ids) for _, ids in chunk])
                mask = (np.arange(max(1, sizes.max())) < sizes[:, None]).astype(np.int64)
                ids = np.full(mask.shape, pad, np.int64)
                ids[mask > 0] = np.concatenate([ids for _, ids in chunk])
                feed = {"input_ids": ids}
                if "attention_mask" in input_names:
                    feed["attention_mask"] = mask
                logits = session.run(None, feed)[0]
                probs = np.exp(logits - logits.max(axis=1, keepdims=True))
                probs *= np.maximum(sizes - marks, 1)[:, None] / probs.sum(axis=1, keepdims=True)
                np.add.at(total, [number for number, _ in chunk], probs)
            total /= total.sum(axis=1, keepdims=True)
            return [[{"label": labels[row.argmax()], "score": float(row.max())}] for row in total]

        def predict(texts: Sequence[str]) -> list[list[Prediction]]:
            return [found for run in runs(texts) for found in score(run)]

        return predict
