"""Token ids of texts, with a memory of the words already encoded."""

from __future__ import annotations

import string
from array import array
from codecs import charmap_decode

from tokenizers import Tokenizer, pre_tokenizers

REMEMBERED = 350_000  # words, and word stems, per Python worker: about 100 MB together
MARKS = string.punctuation.encode()
PROBES = ("Straße", "ñandú.", "end!!", "ÉTÉ,", "a", "The?!", "|", "À")


class WordEncoder:
    """Encodes texts with the tokenizer of a ``tokenizers`` JSON file.

    Where the tokenizer drops white space, words between ASCII white space are
    encoded on their own and remembered.  Where it also lower-cases and splits
    letters from punctuation, plain words go straight to its BPE model, which
    skips most of the cost.  Both shortcuts are tried on probe words first; a
    tokenizer that answers differently gets whole texts or whole words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}
        self.letters = _byte_letters()
        self.by_word = self._whole(" \n".join(PROBES)) == b"".join(map(self._whole, PROBES))
        self.plain = self.by_word and all(self._plain(p.encode()) == self._whole(p) for p in PROBES)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: bytes) -> bytes | None:
        """Ids of Latin-1 letters with punctuation after them; None for any other word."""
        stem = word.rstrip(MARKS)
        marks = word[len(stem):]
        ids = self._stem(stem.lower()) if stem else b""
        return ids if ids is None or not marks else ids + self._model(marks)

    def _stem(self, stem: bytes) -> bytes | None:
        if (ids := self.stems.get(stem)) is not None:
            return ids
        if not stem.isalpha():
            letters = stem.decode()
            if not letters.isalpha() or max(letters) > "ÿ":
                return None
            stem = letters.lower().encode()
        return self._model(stem)

    def _model(self, part: bytes) -> bytes:
        if (ids := self.stems.get(part)) is None:
            if len(self.stems) >= REMEMBERED:
                self.stems.clear()
            found = self.model.tokenize(charmap_decode(part, "strict", self.letters)[0])
            ids = self.stems[part] = array("I", [t.id for t in found]).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned 32-bit integers in the machine's byte order; none for null."""
        if not self.by_word:
            return self._whole(text or "")
        words, known = (text or "").encode("utf-8", "replace").split(), self.words
        found = list(map(known.get, words))
        if None in found:
            if len(known) >= REMEMBERED:
                known.clear()
            for at, (word, ids) in enumerate(zip(words, found)):
                if ids is None:
                    found[at] = known.get(word) or self._learn(word)
        return b"".join(found)

    def _learn(self, word: bytes) -> bytes:
        ids = self._plain(word) if self.plain else None
        ids = self.words[word] = self._whole(word.decode()) if ids is None else ids
        return ids


def _byte_letters() -> str:
    """The character that byte-level models use for each byte of Latin-1 letters in UTF-8."""
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    table = [chr(k) for k in range(256)]
    for letter in map(chr, range(128, 256)):
        for byte, written in zip(letter.encode(), level.pre_tokenize_str(letter)[0][0]):
            table[byte] = written
    return "".join(table)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept between the batches of a task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
