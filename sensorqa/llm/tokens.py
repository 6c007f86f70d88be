"""Token ids of whole texts, remembering the ids of words already seen."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words remembered before the memory is emptied, and the longest word remembered.
WORDS_KEPT, LONGEST_KEPT = 400_000, 48
#: Characters of a text that are split into words at once.
PORTION = 1 << 20
MARKS = frozenset(".,;:!?")
_SPACE = re.compile(r"[ \t\n\r]")


class WordIds(dict):
    """Maps a word without white space to its ids, as little-endian unsigned 32-bit numbers.

    For tokenizers that split at white space and drop it, so that a text's ids
    are those of its words in order.  A word is tokenized when first asked for.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model

    def __missing__(self, word: str) -> bytes:
        bare, mark = word[:-1], word[-1:]
        if mark in MARKS and bare.isalpha():  # letters and marks never share a token
            ids = self[bare] + self[mark]
        elif word.isascii() and word.isalpha():  # needs no normalisation but lower case
            ids = array("I", [t.id for t in self._model.tokenize(word.lower())]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """Ids of the whole text, worked on in portions that end at white space."""
        done = []
        start = 0
        while start < len(text):
            space = _SPACE.search(text, start + PORTION) if len(text) - start > PORTION else None
            end = space.start() if space else len(text)
            words = text[start:end].replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            done.append(b"".join(map(self.__getitem__, words)))
            start = end + 1
        return b"".join(done)


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One memory of words per tokenizer in each Python process."""
    return WordIds(definition)
