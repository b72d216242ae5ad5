"""Token ids of whole texts, from a ``tokenizers`` file, fast enough for a corpus.

Byte-pair tokenizers treat the words of a text one by one, so a worker encodes
each word once and remembers its ids. New words are taken apart where the
tokenizer itself would, between letters and other characters, and runs of
letters go straight to its byte-pair model.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimsight.llm.texts import BoundedCache

_LONG_SPACE = re.compile(r" (?=\s|$)")
_BEFORE_WORD = re.compile(r" (?=\S)")
_RUN = re.compile(r"[^\W\d_]+|[\W\d_]+")
#: Words whose ids must agree before the short way is taken with a tokenizer.
_SAMPLES = ["a", "River", "harbors", "señor", "Écoles", "straße", "stone,", "(maple)", "12b", "end.\nNext", "x-1", "река!"]


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: its own where printable, else one from 256 on."""
    printable, others = set(ByteLevel.alphabet()), iter(range(256, 512))
    return {b: chr(b) if chr(b) in printable else chr(next(others)) for b in range(256)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``Tokenizer.encode`` without special tokens would.

    A text may be cut before any single space that a word follows: there the
    space either starts the next token or is dropped. Longer white space stays
    in one piece.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model, normalizer = self._tokenizer.model, self._tokenizer.normalizer
        self._normalise = normalizer.normalize_str if normalizer else str
        self._lowers = self._normalise("Ab") == "ab"
        self._byte_letters = _byte_letters()
        self._keeps_spaces = self._encode(" a") != self._encode("a")
        # Where these occur, what surrounds a run of letters can change how it is cut.
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._entangled = re.compile("|".join(["'", " ", r"\s\s", *special]))
        self._runs = BoundedCache(self._encode_run)
        lead = " " if self._keeps_spaces else ""
        self._by_runs = all(self._join_runs(lead, w) == self._encode(lead + w) for w in _SAMPLES)
        self._words = BoundedCache(self._encode_word)

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _encode_run(self, run: str) -> bytes:
        """Ids of normalised letters, with or without a space before them, or of anything without letters."""
        if not run.lstrip(" ").isalpha():
            return self._encode(run)
        tokens = self._model.tokenize(run.encode().decode("latin-1").translate(self._byte_letters))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def _join_runs(self, lead: str, word: str) -> bytes:
        # Whole words, as a letter and the accent after it may become one.
        plain = self._normalise(word) if not word.isascii() else word.lower() if self._lowers else word
        if plain.isalpha():
            return self._encode_run(lead + plain)
        if not plain.isascii() and self._normalise(plain) != plain:
            return self._encode(lead + word)  # accents that change places when normalised again
        first, *others = _RUN.findall(plain)
        return self._runs[lead + first] + b"".join(map(self._runs.__getitem__, others))

    def _encode_word(self, word: str) -> bytes:
        lead = " " if self._keeps_spaces else ""
        if not word or not self._by_runs or self._entangled.search(word):
            return self._encode(lead + word)
        return self._join_runs(lead, word)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes; none for null."""
        if not text:
            return b""
        if not self._keeps_spaces:
            return b"".join(map(self._words.__getitem__, text.split(" ")))
        words = _BEFORE_WORD.split(text) if _LONG_SPACE.search(text) else text.split(" ")
        return self._encode(words[0]) + b"".join(map(self._words.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process, which keeps the words it knows from one task to the next."""
    return TextEncoder(tokenizer_file)
