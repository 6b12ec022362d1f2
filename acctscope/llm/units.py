"""Encode texts with a tokenizer file, each distinct unit of text only once.

A unit is a stretch of text at whose end the tokenizer splits anyway: a run of
letters and digits, or what else lies before the next white space, each with the
white space before it where the tokenizer keeps that. The ids of a text are
therefore those of its units in order, and a process that remembers units calls
the tokenizer only for new ones.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

# the characters with the Unicode property White_Space
WHITE = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{WHITE}]*[^\\W_]+|[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
BARE_UNIT = re.compile(f"[^\\W_]+|[^{WHITE}]+")
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, to that byte.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from 256 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(own)]
    return {chr(byte): byte for byte in own} | {chr(256 + n): byte for n, byte in enumerate(others)}


SYMBOLS = {byte: symbol for symbol, byte in byte_symbols().items()}


class UnitEncoder:
    """Texts to token ids as little-endian unsigned 32-bit integers.

    ``encode_units`` gives the ids of each of a list of units, which ``units_of``
    cuts from a text. At most ``REMEMBERED`` short units are kept between calls.
    """

    def __init__(self, encode_units: Callable[[list[str]], Sequence], units_of: Callable[[str], list[str]] = UNIT.findall):
        self.encode_units, self.units_of = encode_units, units_of
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        units = [self.units_of(text) for text in texts]
        new = list(set().union(*units).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*units))
        self.known.update(zip(new, (np.asarray(ids, "<u4").tobytes() for ids in self.encode_units(new)), strict=True))
        found = [b"".join(map(self.known.__getitem__, parts)) for parts in units]
        for unit in new:
            if len(unit) > LONGEST_REMEMBERED:
                del self.known[unit]
        return found


class FileEncoder(UnitEncoder):
    """A ``tokenizers`` file, as ``encode`` without special tokens, truncation and padding.

    Texts that spell a special token or hold letters new to Unicode go to the
    library as a whole, as do all texts where a file's steps before the merges are
    others than the ones known here. With
    ``special_as_text``, a special token's spelling is ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers

        self.whole, self.parts = Tokenizer.from_file(path), Tokenizer.from_file(path)
        for tokenizer in (self.whole, self.parts):
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = special_as_text
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        steps = content["normalizer"] or {"normalizers": []}
        self.steps = [step["type"] for step in steps.get("normalizers", [steps])]
        self.special = [] if special_as_text else [token["content"] for token in content["added_tokens"]]
        if self.steps == ["NFC", "Replace", "Lowercase"]:
            # units are composed and in lower case already
            self.parts.normalizer = normalizers.Sequence([])
            self.special = [token.lower() for token in self.special]
        self.model = self.parts.model
        super().__init__(self.ids_of, BARE_UNIT.findall if self.steps else UNIT.findall)

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.steps not in ([], ["NFC", "Replace", "Lowercase"]):
            return [self._whole(text) for text in texts]
        ready = [_lower(unicodedata.normalize("NFC", text)) for text in texts] if self.steps else texts
        plain = [_settled(text) and not any(token in text for token in self.special) for text in ready]
        found = super().encode([text if own else "" for text, own in zip(ready, plain, strict=True)])
        return [ids if own else self._whole(text) for ids, own, text in zip(found, plain, texts, strict=True)]

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids_of(self, units: list[str]) -> list[Sequence[int]]:
        """The ids of texts that are words to the tokenizer, with the white space before them."""
        found: list = [None] * len(units)
        others = []
        for n, unit in enumerate(units):
            word = unit[1:] if unit[0] == " " else unit
            # one run of Latin letters is one word to the merges, without the steps before them
            if word.isalpha() and (word.isascii() or max(word) < "ɐ"):
                spelled = unit.replace(" ", SYMBOLS[32]) if unit.isascii() else "".join(map(SYMBOLS.__getitem__, unit.encode()))
                found[n] = [token.id for token in self.model.tokenize(spelled)]
            else:
                others.append(n)
        for n, own in zip(others, self.parts.encode_batch_fast([units[n] for n in others], add_special_tokens=False), strict=True):
            found[n] = own.ids
        return found


@lru_cache(maxsize=1)
def _newer_letters() -> re.Pattern:
    """Letters, digits and unassigned characters that old Unicode tables lack: two libraries may not agree on them."""
    old = unicodedata.ucd_3_2_0.category
    codes = [code for code in range(0x250, 0x40000) if old(chr(code)) == "Cn" and (chr(code).isalnum() or unicodedata.category(chr(code)) == "Cn")]
    starts = [code for code, before in zip(codes, [0, *codes], strict=False) if code != before + 1]
    ends = [code for code, after in zip(codes, [*codes[1:], 0], strict=True) if after != code + 1]
    return re.compile("[" + "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends, strict=True)) + "]")


def _settled(text: str) -> bool:
    """Whether all its letters are ones that every tokenizer knows."""
    return text.isascii() or max(text) < "ɐ" or not _newer_letters().search(text)


def _lower(text: str) -> str:
    """Lower case letter by letter: the form of a sigma doesn't depend on its place."""
    return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


@lru_cache(maxsize=4)
def file_encoder(path: str, special_as_text: bool = False) -> FileEncoder:
    """The process's encoder for a ``tokenizers`` file."""
    return FileEncoder(path, special_as_text)


def vocabulary_size(path: str) -> int:
    """The number of ids that a tokenizer file can give, special tokens included."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(path).get_vocab(with_added_tokens=True).values()) + 1
