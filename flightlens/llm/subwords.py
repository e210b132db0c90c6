"""Subword ids of whole texts, fast: every distinct word is encoded once per worker.

The tokenizer file is a byte-level BPE with a word-end mark that drops white
space, so the ids of a text are the ids of its white-space-separated words in
order. Words repeat, so a dictionary from word to ids does most of the work.
"""

from __future__ import annotations

import json
import unicodedata
from array import array

import regex
import tiktoken
from tokenizers import Tokenizer

#: Words made of these only need no care for special tokens, odd white space or case rules.
_PLAIN = regex.compile(r"[!-;=-~À-įı-ɏ]+")
#: How the tokenizer splits a word before merging.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: A byte that UTF-8 never uses stands for the word-end mark.
_WORD_END = b"\xff"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Maps texts (UTF-8 bytes) to little-endian unsigned 32-bit ids, equal to the tokenizer's own."""

    #: Words remembered per worker; later new words are encoded each time.
    REMEMBERED = 1_000_000

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        symbol = _byte_of_symbol()
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {}
        for token, rank in vocabulary.items():
            if token not in special:
                stem = token.removesuffix("</w>")
                ranks[bytes(symbol[c] for c in stem) + (_WORD_END if stem != token else b"")] = rank
        merges = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.merge = merges._core_bpe.encode_single_piece
        self.known: dict[bytes, bytes] = {}

    def ids_of(self, word: bytes) -> bytes:
        """The packed ids of one word, worked out anew."""
        text = word.decode("utf-8", "replace")
        if word.isascii() and b"<" not in word:
            text = text.lower()
        elif _PLAIN.fullmatch(text):
            text = unicodedata.normalize("NFC", text).lower()
        else:
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        if text.isalpha():
            return array("I", self.merge(text.encode() + _WORD_END)).tobytes()
        return array("I", [i for part in _PARTS.findall(text) for i in self.merge(part.encode() + _WORD_END)]).tobytes()

    def word(self, word: bytes) -> bytes:
        packed = self.ids_of(word)
        if len(self.known) < self.REMEMBERED:
            self.known[word] = packed
        return packed

    def __call__(self, text: bytes) -> bytes:
        known = self.known.get
        return b"".join([known(w) or self.word(w) for w in text.lower().split()])


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for the tokenizer file at ``path``, which every worker can read."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
