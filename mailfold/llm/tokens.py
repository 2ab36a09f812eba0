"""Tokenizer files as fast encoders inside tasks.

The file is read where the job is planned and travels with the tasks, so
executors need no copy.  Tokenizers that treat words on their own (white space
is dropped and words end in a marker) are applied once per distinct word of a
task; all others encode whole texts.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from array import array

from .batches import worker_state

PROBE = ("ab", "c.", "Ünit", "7")
REMEMBERED = 1_000_000  # distinct words kept by a Python worker


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """(kind, contents) of a tokenizer file: .json for tokenizers, .model for sentencepiece."""
    with open(path, "rb") as f:
        return os.path.splitext(path)[1].lstrip("."), f.read()


def version_digest(spec: tuple[str, bytes]) -> str:
    return hashlib.sha256(spec[0].encode() + b":" + spec[1]).hexdigest()


def _byte_letters() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters for themselves, the others for the code points from 256 on, in order."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


def plain_letters(word: bytes) -> str:
    """A word of small letters in normal form as the vocabulary spells it; "" for any other word."""
    if word.isalpha():  # bytes: ASCII letters only
        return word.decode()
    text = word.decode("utf-8", "replace")
    if text.isalpha() and text.islower() and text == text.lower() and unicodedata.is_normalized("NFC", text):
        return word.decode("latin-1").translate(BYTE_LETTERS)
    return ""


class Encoder:
    """Ids of whole texts exactly as the tokenizer's library gives them, without added tokens."""

    def __init__(self, spec: tuple[str, bytes]):
        kind, content = spec
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._one = None  # ids of a plain small-letter word, straight from the model
        if kind == "json":
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(content.decode("utf-8"))
            tokenizer.no_truncation()
            tokenizer.no_padding()
            model = tokenizer.model
            self._many = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self._one = lambda word: [t.id for t in model.tokenize(word)]
        elif kind == "model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._many = lambda texts: model.encode(texts, num_threads=1)
        else:
            raise ValueError(f"unknown tokenizer file kind: {kind}")
        apart = [i for ids in self._many(list(PROBE)) for i in ids]
        self.by_word = all(self._many([gap.join(PROBE)])[0] == apart for gap in (" ", "\n", " \t\r\n "))
        self._folds = (self.by_word and self._one is not None
                       and self._many(["Ab, aB."])[0] == [i for w in ("ab", ",", "ab", ".") for i in self._one(w)]
                       and self._many(["\u00e9t\u00e0"])[0] == self._one(plain_letters("\u00e9t\u00e0".encode())))
        self._words: dict[bytes, bytes] = {}
        self._counts: dict[bytes, int] = {}

    def _values(self, text: bytes, known: dict, value) -> list:
        """The value of every word of the text; words seen before are looked up."""
        words = text.split()
        found = list(map(known.get, words))
        if None not in found:
            return found
        new = self._learn({w for w, v in zip(words, found) if v is None}, known, value)
        return [new[w] if v is None else v for w, v in zip(words, found)]

    def _learn(self, words: set[bytes], known: dict, value) -> dict:
        """Values of new words.  Distinct stems are encoded once; frequent words come early, so
        that a full memory keeps what it has."""
        if not self._folds:
            new = dict(zip(words, map(value, self._many([w.decode("utf-8", "replace") for w in words]))))
        else:
            new, whole = {}, []
            for word in words:
                if b"<" in word:  # might hold a special string, which is told apart by its case
                    whole.append(word)
                    continue
                small, stop = word.lower(), b""
                if small[-1:] in (b".", b",") and len(small) > 1:
                    small, stop = small[:-1], small[-1:]
                base = known.get(small) or new.get(small)
                if base is None or stop and not small.isalpha():
                    letters = plain_letters(small)
                    if not letters:
                        whole.append(word)
                        continue
                    base = new[small] = value(self._one(letters))
                if stop:
                    base = base + (known.get(stop) or new.setdefault(stop, value(self._one(stop.decode()))))
                new[word] = base
            if whole:
                new.update(zip(whole, map(value, self._many([w.decode("utf-8", "replace") for w in whole]))))
        if len(known) < REMEMBERED:
            known.update(new)
        return new

    def ids(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return array("I", self._many([text.decode("utf-8", "replace")])[0]).tobytes()
        return b"".join(self._values(text, self._words, lambda ids: array("I", ids).tobytes()))

    def count(self, text: bytes) -> int:
        if not self.by_word:
            return len(self._many([text.decode("utf-8", "replace")])[0])
        return sum(self._values(text, self._counts, len))


def worker_encoder(spec: tuple[str, bytes]) -> Encoder:
    """The encoder of this Python worker, which keeps its known words from task to task."""
    return worker_state(version_digest(spec), lambda: Encoder(spec))
