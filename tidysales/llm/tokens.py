"""Token ids of many texts at once, with byte-pair vocabularies that mark word ends.

Texts repeat their words, so each distinct word of a batch is encoded once and its ids
are copied to every occurrence. The ids equal those of ``tokenizers`` for the same file.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from tidysales.llm.words import split_words

WORD_END = "</w>"
LONG_PIECE = 200


class Tokens(NamedTuple):
    """Ids of several texts: text k has ids[starts[k]:starts[k+1]]."""

    ids: np.ndarray
    starts: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, reversed."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class WordTokenizer:
    """Encoder for one vocabulary file whose normalizer lower-cases and drops white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [token["content"] for token in spec["added_tokens"]]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.plain = Tokenizer.from_file(path)
        letters = _byte_letters()
        ranks, self.ends = {}, np.zeros(len(spec["model"]["vocab"]) + len(self.special), bool)
        for token, number in spec["model"]["vocab"].items():
            if token in self.special:
                continue
            closed = token.endswith(WORD_END) and token != WORD_END
            # No piece holds a space, so a trailing one can stand for the word end.
            spelled = bytes(letters[c] for c in token.removesuffix(WORD_END)) if closed else bytes(letters[c] for c in token)
            ranks[spelled + b" " * closed] = number
            self.ends[number] = closed
        self.fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after another, and where each word's ids start."""
        odd: dict[int, list[int]] = {}
        parts: list[str] = []
        counts = np.zeros(len(words), np.int64)
        for k, word in enumerate(words):
            # Libraries disagree on which characters of the newest scripts are letters; to Python these are unprintable.
            if len(word) > LONG_PIECE or not word.isprintable() or "<" in word and any(s in word for s in self.special):
                odd[k] = self.plain.encode(word, add_special_tokens=False).ids
                continue
            if not word.isascii():
                # Lower-casing letter by letter: a final sigma is no special case.
                word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
            found = self.pieces(word.lower())
            counts[k] = len(found)
            parts += found
        ids = np.array(self.fast.encode_ordinary(" ".join(parts) + " ") if parts else [], np.uint32)
        after = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        starts = after[np.concatenate([[0], np.cumsum(counts)])]
        if odd:
            runs = [ids[a:b] for a, b in zip(starts, starts[1:])]
            for k, own in odd.items():
                runs[k] = np.array(own, np.uint32)
            ids = np.concatenate(runs)
            starts = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
        return ids, starts

    def encode(self, texts: pa.Array) -> Tokens:
        """Ids of every text; a null or blank text has none."""
        words = split_words(texts)
        ids, starts = self._distinct(words.vocabulary.to_pylist())
        lengths = np.diff(starts)[words.codes]
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        source = np.repeat(starts[:-1][words.codes] - ends[:-1], lengths) + np.arange(ends[-1])
        return Tokens(ids[source], ends[words.starts])

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids every text has."""
        words = split_words(texts)
        lengths = np.diff(self._distinct(words.vocabulary.to_pylist())[1])[words.codes]
        return np.diff(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)[words.starts])


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """The encoder for ``path``, kept for the life of a Python worker."""
    return WordTokenizer(path)
