"""Byte-level BPE token ids of whole texts, with the ids of frequent words kept."""

from __future__ import annotations

import json
import os
from array import array

import tiktoken
from tokenizers import Tokenizer

PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
KEPT_WORDS, KEPT_CHARS, LONG_CHARS = 400_000, 40, 1000


def definition(path: str | None = None) -> str:
    """The text of a tokenizer file, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary: Latin-1 ones for themselves, others from 256."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def vocabulary(source: str) -> dict[bytes, int]:
    """The pieces of a tokenizer file's text as bytes, without its special tokens."""
    parsed, characters = json.loads(source), byte_characters()
    special = {t["content"] for t in parsed["added_tokens"]}
    return {
        bytes(characters[c] for c in piece): number
        for piece, number in parsed["model"]["vocab"].items()
        if piece not in special
    }


class _Unsplittable(Exception):
    """White space meets white space, so words can't be encoded one by one."""


class Encoder(dict):
    """Token ids as little-endian 32-bit bytes; as a dict, those of words that follow a space."""

    def __init__(self, source: str):
        super().__init__()
        self._ranks = tiktoken.Encoding(
            "words", pat_str=PATTERN, mergeable_ranks=vocabulary(source), special_tokens={}
        )
        self._whole = Tokenizer.from_str(source)
        self._added = [token.content for token in self._whole.get_added_tokens_decoder().values()]

    def _encode(self, text: str) -> bytes:
        # The rank encoder takes quadratic time over one long word.
        if len(text) > LONG_CHARS and max(map(len, text.split()), default=0) > LONG_CHARS:
            return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._ranks.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        ids = self._encode(" " + word)
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text; a special token that stands in it, such as ``<|endoftext|>``, is read as that token."""
        if any(token in text for token in self._added):
            return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *words = text.split(" ")
        if words and (not first or first[-1].isspace()):
            return self._encode(text)
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            return self._encode(text)


_encoders: dict[int, Encoder] = {}


def encoder(source: str) -> Encoder:
    """This process's encoder for a tokenizer file's text."""
    if (key := hash(source)) not in _encoders:
        _encoders[key] = Encoder(source)
    return _encoders[key]
