"""Token ids of texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import regex

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: How byte-level tokenizers split a text before they look for tokens.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\\t-\\r \\x85\\xa0"
LATIN_WORD = re.compile(
    f" ?[{LETTERS}]+| ?[{DIGITS}]+|'(?:s|t|re|ve|m|ll|d)"
    f"| ?[^{SPACES}{LETTERS}{DIGITS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
#: The same split for texts without characters from U+0250 on, at twice the speed.
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)).difference(PRINTED)))}
#: In the vocabulary, these bytes are written as letters from U+0100 on, and all others as themselves.
LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
WINDOW_CHARS = 1_000_000
CACHED_WORDS = 1_000_000
#: Words that a worker keeps, in some 200 MB; beyond that it starts afresh.


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _windows(text: str) -> Iterator[str]:
    """Cut a long text where no word spans the cut: before a single space."""
    start = 0
    while len(text) - start > WINDOW_CHARS:
        gap = LONE_SPACE.search(text, start + WINDOW_CHARS)
        if gap is None:
            break
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:] if start else text


class UnknownCharacter(Exception):
    """A word holds a character that the Unicode tables at hand don't know."""


class Words(dict):
    """Ids by word, filled on demand."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, word: str) -> bytes:
        return self.find(word)


class TextEncoder:
    """Encodes texts with a tokenizer file, without adding special tokens.

    Byte-level tokenizers encode every word by itself, so its ids are kept and
    used again. A text is encoded whole if it holds one of the tokenizer's added
    tokens or a character that is newer than the Unicode tables at hand, as is
    every text by a tokenizer of another kind.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split = settings.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and settings.get("normalizer") is None
        )
        self.added = [token["content"] for token in settings.get("added_tokens", [])]
        self.known = Words(self._new_word)

    def _new_word(self, word: str) -> bytes:
        if not word.isascii() and any(unicodedata.category(char) == "Cn" for char in word):
            raise UnknownCharacter(word)
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        # the same for plain words, but quicker
        plain = word.isascii() and word.isprintable()
        signs = word.replace(" ", "Ġ") if plain else word.encode().decode("latin-1").translate(BYTE_SIGNS)
        found = self.model.tokenize(signs)
        ids = self.known[word] = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text, as little-endian unsigned 32-bit integers; a null text has none."""
        text = text or ""
        if self.by_word and not any(token in text for token in self.added):
            try:
                pattern = LATIN_WORD if text.isascii() or not BEYOND_LATIN.search(text) else WORD
                words = (pattern.findall(window) for window in _windows(text))
                return np.frombuffer(b"".join([b"".join(map(self.known.__getitem__, found)) for found in words]), "<u4")
            except UnknownCharacter:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TextEncoder(path)
