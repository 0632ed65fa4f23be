"""Token ids of whole texts, looked up word by word.

For a vocabulary that drops white space, the ids of a text are those of its words in a row, and A-Z
may be read as a-z where it lower-cases. Words repeat, so each is tokenized once and remembered.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words with their own fast way: letters that stay as they are under NFC and lower-casing.
PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,]?)")
#: Byte-level vocabularies write these bytes as characters of their own, all others as Latin-1.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(SHOWN))}
#: Special strings may stand in a text; their case counts.
SPECIAL = b"<|"


class WordVocabulary:
    """Ids of words by the tokenizer file at ``path``, with at most ``most`` of them remembered."""

    def __init__(self, path: str, most: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._encoded("A b.") != [*self._encoded("a"), *self._encoded("b"), *self._encoded(".")]:
            raise ValueError(f"{path}: the ids of a text are not those of its lower-cased words")
        self.model, self.most, self.known = self.tokenizer.model, most, {}

    def _encoded(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def ids(self, word: bytes) -> bytes:
        """The ids of one word as 32-bit integers, worked out anew."""
        text = word.decode()
        plain = PLAIN.fullmatch(text)
        if not plain:
            return array("I", self._encoded(text)).tobytes()
        letters = plain[1].encode().decode("latin-1").translate(LETTERS)
        end = self.word(plain[2].encode()) if plain[2] and len(word) > 1 else b""
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes() + end

    def word(self, word: bytes) -> bytes:
        """The same, from memory if the word is known."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= self.most:
                self.known.clear()
            found = self.known[word] = self.ids(word)
        return found

    def text(self, data: bytes) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        words, known, word = words_of(data), self.known.get, self.word
        return b"".join([known(w) or word(w) for w in words])


def words_of(data: bytes) -> list[bytes]:
    """The words of a text as the vocabulary reads them."""
    return data.split() if SPECIAL in data else data.lower().split()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordVocabulary:
    """The vocabulary in ``path``, loaded once by each Python process."""
    return WordVocabulary(path)
