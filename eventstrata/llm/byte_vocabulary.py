"""A byte-level pair-merging vocabulary file, and the cutting of texts into independent units."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import regex

#: How the vocabulary's library splits text before merging; no merge crosses a split.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = regex.compile(PIECE_PATTERN)
_AWKWARD_SPACE = re.compile(r" (?:\s|\Z)")
_SAFE_SPACE = re.compile(r"(?<=\S) | (?=\S)")


def default_tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class ByteVocabulary:
    """Tokens as bytes by id, merges in order of rank, and the special strings with their ids."""

    tokens: dict[int, bytes]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> ByteVocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel" or content["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
            raise ValueError(f"{path} has special strings that take in their surroundings")
        letters = byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: plain(t) for t, i in content["model"]["vocab"].items() if t not in special}
        return cls(tokens, [(plain(a), plain(b)) for a, b in merges], special)

    def special_pattern(self) -> re.Pattern | None:
        """Matches the special strings, longer ones first; None if there are none."""
        strings = sorted(self.special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, strings)) + ")") if strings else None


def pieces(text: str) -> list[str]:
    return _PIECES.findall(text)


def spaced_units(text: str) -> list[str]:
    """The text cut before spaces where a piece always begins; the space itself is left out.

    Units after the first belong with the space before them. A piece begins at a space that follows a
    visible character or comes before one, so each unit splits into the same pieces alone as in the text.
    """
    return (_SAFE_SPACE.split if _AWKWARD_SPACE.search(text) else lambda t: t.split(" "))(text)


class UnitCache(dict):
    """Results by string, computed when first asked for.

    When it is full it starts afresh but keeps its former content at hand, so strings in use survive.
    """

    LIMIT = 100_000

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.former: dict = {}

    def __missing__(self, string: str):
        if len(self) >= self.LIMIT:
            self.former = dict(self)
            self.clear()
        value = self.former.get(string)
        if value is None:
            value = self.compute(string)
        self[string] = value
        return value

    def forget(self) -> None:
        self.clear()
        self.former = {}
