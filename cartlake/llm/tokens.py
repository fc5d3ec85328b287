"""Token ids of texts, as packed little-endian 32-bit integers."""

from __future__ import annotations

import os
from array import array
from operator import attrgetter

import regex
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: where byte-level BPE cuts a text into pieces that it encodes on their own
_PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_ID = attrgetter("id")
_LONG = 64
_ENCODERS: dict[int, WordCachingEncoder] = {}


def vocabulary_json(tokenizer_dir: str | None = None) -> str:
    """The text of the vocabulary file in ``tokenizer_dir`` (default: the folder that
    ``TOKENIZER_DIR`` names). The driver reads it once; tasks get the text, since
    executors need not see the driver's folders."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> list[str]:
    """Byte-level BPE writes each byte as one visible character: printable Latin-1 as
    itself, the other bytes in order from code point 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class WordCachingEncoder:
    """Encodes texts with a byte-level BPE vocabulary, merging each distinct word once.

    A text in which every space stands alone is the sequence of its space-separated words,
    and words repeat. New words go to the BPE model piece by piece, which spares the
    tokenizer's bookkeeping of offsets; texts with runs of white space around a space, or
    with the name of an added token, go to the tokenizer as a whole. The ids are the tokenizer's own in either case.

    A full cache becomes the older one, from which words still in use come back, so at most
    about twice ``max_cached`` words are held and frequent ones are never merged again. Words
    over ``_LONG`` characters are not held, which keeps the default under about 60 MB."""

    def __init__(self, vocabulary: str, max_cached: int = 150_000):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.max_cached = max_cached
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {mark: self._piece(mark) for mark in ",."}
        self.newline = self._piece("\n")

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # only the space is written otherwise
            letters = piece.replace(" ", self.letters[32])
        else:
            letters = "".join(map(self.letters.__getitem__, piece.encode()))
        return array("I", list(map(_ID, self.model.tokenize(letters)))).tobytes()

    def _start(self, text: str) -> bytes:
        """The ids of a text that no space precedes."""
        if text.isalpha():
            return self._piece(text)
        return b"".join(map(self._piece, _PIECES.findall(text)))

    def _known(self, word: str) -> bytes:
        """The ids of a space and a word, from the cache where it has them."""
        ids = self.cache.get(word) or self.older.get(word) or self._word(word)
        if len(word) <= _LONG:
            self.cache[word] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if word.isalpha():
            return self._piece(" " + word)
        if word[-1] in self.marks and word[:-1].isalpha():  # the mark is a piece of its own
            return self._known(word[:-1]) + self.marks[word[-1]]
        first, *lines = word.split("\n")
        if lines and all(x and not x[0].isspace() and not x[-1].isspace() for x in (first, *lines)):
            return self.newline.join([self._known(first), *map(self._start, lines)])
        return self._start(" " + word)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null and empty texts have none."""
        if not text:
            return b""
        if any(name in text for name in self.added):
            return self._whole(text)
        first, *words = text.split(" ")
        if len(self.cache) > self.max_cached:
            self.older, self.cache = self.cache, {}
        cache = self.cache
        found = list(map(cache.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        # an empty word, or white space at a word's edge, is white space beside a space
        if first[-1:].isspace() or any(not (w := words[i]) or w[0].isspace() or w[-1].isspace() for i in new):
            return self._whole(text)
        for i in new:
            found[i] = self._known(words[i])
        return self._start(first) + b"".join(found)


def encoder(vocabulary: str) -> WordCachingEncoder:
    """The Python worker's encoder for a vocabulary."""
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordCachingEncoder(vocabulary)
    return _ENCODERS[key]


def forget_words() -> None:
    """Frees the words that :func:`encoder` holds in this worker. Workers live for many tasks,
    also of later stages that encode nothing, so every task frees them at its end. The
    tokenizer itself stays, since loading one again leaks some of its memory each time."""
    for held in _ENCODERS.values():
        held.cache, held.older = {}, {}
