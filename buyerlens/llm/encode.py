"""Tokens of whole texts, at a speed that suits a large corpus.

``PieceEncoder`` encodes each distinct piece of text once per task. A piece starts at a space that follows a character other than white space. The
pre-tokenizers of byte-level and word-end BPE always begin a token there, so the
ids of a text are those of its pieces in a row. A tokenizer whose tokens run
from a word into the next space must not be used here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np

KEPT_PIECES = 400_000  # pieces remembered by a task; it starts afresh beyond that
_BLANK_BEFORE_SPACE = re.compile(r"\s ")
_BOUNDARY = re.compile(r"(?<=\S)(?= )")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    import os

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Tokenizer.from_file(path)


def pieces(text: str) -> list[str]:
    """Cut a text where a token begins in any case; the pieces in a row are the text."""
    if _BLANK_BEFORE_SPACE.search(text):
        return _BOUNDARY.split(text)
    head, *rest = text.split(" ")
    spaced = [" " + word for word in rest]
    return [head, *spaced] if head else spaced


class PieceEncoder:
    """Encodes texts with the tokenizer at ``path``; ``keep`` turns a piece's ids into what is remembered of it."""

    def __init__(self, path: str, keep: Callable[[list[int]], object]):
        self.tokenizer, self.keep, self.known = load_tokenizer(path), keep, {}

    def __call__(self, texts: Iterable[str]) -> list[list]:
        """For each text, what is kept of each of its pieces."""
        cut = [pieces(text) for text in texts]
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        known = self.known
        new = list({piece for row in cut for piece in row if piece not in known})
        for begin in range(0, len(new), 10_000):
            some = new[begin : begin + 10_000]
            for piece, encoding in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[piece] = self.keep(encoding.ids)
        return [[known[piece] for piece in row] for row in cut]


_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_TEXT = 200_000  # characters; longer texts go to the slower library, which bears words of any length


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _fast_encoding(path: str):
    """A faster encoder of a byte-level BPE file whose ids are in the order of its merges."""
    import tiktoken

    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {x["content"] for x in spec["added_tokens"]}
    letters = _byte_of_letter()
    vocabulary = {word: id_ for word, id_ in spec["model"]["vocab"].items() if word not in special}
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or any(vocabulary[word] != 256 + k for k, word in enumerate(merged)):
        raise ValueError(f"{path} is not a byte-level BPE file with ids in the order of its merges")
    ranks = {bytes(letters[c] for c in word): id_ for word, id_ in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}), special


def byte_level_ids(path: str, text: str) -> np.ndarray:
    """The ids that the tokenizer file gives a text, without added special tokens, as 32-bit numbers."""
    encoding, special = _fast_encoding(path)
    if len(text) > _LONG_TEXT or any(word in text for word in special):
        return np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4")
    return np.array(encoding.encode_ordinary(text), "<u4")
