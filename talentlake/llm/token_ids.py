"""Token ids of whole texts, encoding every distinct word once per worker.

A tokenizer never merges across the boundary before a space that follows a
visible character, so a text can be cut there and the ids of its chunks can be
joined. Corpora repeat their words, hence most chunks come from a cache of
bounded size that keeps the words in use. Texts in which white space is followed
by a space (where that cut would be unsafe) and texts that spell out a special token
are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

CACHE_ENTRIES = 200_000
_UNSAFE_GAP = re.compile(r"\s ")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
_FIRST_SPECIAL_LETTER = "\u0130"  # from here on, letters may change with their neighbours or become several
_MARKS = ".,;:!?*%$#&|"


class _Cache(dict):
    """Computes missing entries. A full cache is set aside and replaces the one
    set aside before; entries still in use come back from there."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute, self._set_aside = compute, {}

    def __missing__(self, key: str) -> bytes:
        value = self._set_aside.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= CACHE_ENTRIES:
            self._set_aside = dict(self)
            self.clear()
        self[key] = value
        return value


class _Letters(dict):
    """How the tokenizer writes each letter, for ``str.translate``."""

    def __init__(self, split: Callable[[str], list[str]]):
        self._split = split

    def __missing__(self, code: int) -> str:
        self[code] = "".join(self._split(chr(code)))
        return self[code]


class WordCachedTokenizer:
    """Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._normalizer, self._splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self.vocabulary_size)]
        self._letters = _Letters(self._split)
        self._space = self._split(" a")[0][:-1]
        self._chunks, self._pieces = _Cache(self._encode_chunk), _Cache(self._encode_piece)
        self._after_space = _Cache(lambda word: self._encode_chunk(" " + word))  # saves building a string per word
        self._counts = _Cache(self._count)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers."""
        if self._needs_whole(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        first, *rest = text.split(" ")
        return np.frombuffer(self._chunks[first] + b"".join(map(self._after_space.__getitem__, rest)), dtype="<u4")

    def count_stretches(self, text: str) -> tuple[list[int], list[int]]:
        """Numbers of characters and of ids of the stretches of ``text``, which is cut
        before every space that follows a visible character."""
        if self._needs_whole(text):
            stretches = _SAFE_CUT.split(text)
            return list(map(len, stretches)), list(map(self._counts.__getitem__, stretches))
        first, *rest = text.split(" ")
        chars = [len(first), *[len(word) + 1 for word in rest]]
        ids = [len(self._chunks[first]) // 4, *[len(x) // 4 for x in map(self._after_space.__getitem__, rest)]]
        at = 1 if text.startswith(" ") else 0  # nothing stands before that space
        return chars[at:], ids[at:]

    def _count(self, stretch: str) -> int:
        if not stretch or " " in stretch[1:] or self._needs_whole(stretch):
            return len(self.encode(stretch))
        return len(self._known(stretch)) // 4

    def _needs_whole(self, text: str) -> bool:
        return _UNSAFE_GAP.search(text) is not None or any(token in text for token in self._added)

    def _encode_chunk(self, chunk: str) -> bytes:
        word = chunk[1:] if chunk.startswith(" ") else chunk
        if word.isalpha() and (word.isascii() or max(word) < _FIRST_SPECIAL_LETTER):  # a run of letters is one piece, letter by letter
            return self._encode_piece((self._space if word is not chunk else "") + word.translate(self._letters))
        line_end = chunk.find("\n", 1)
        if line_end > 0 and not chunk[line_end - 1].isspace() and chunk[line_end + 1:line_end + 2].isalpha():
            return self._known(chunk[:line_end]) + self._chunks["\n"] + self._chunks[chunk[line_end + 1:]]
        body = chunk.rstrip(_MARKS)
        if body and body != chunk and body[-1].isalpha() and body[-1] < _FIRST_SPECIAL_LETTER:  # marks are encoded apart from it
            return self._known(body) + self._chunks[chunk[len(body):]]
        return b"".join([self._pieces[piece] for piece in self._split(chunk)])

    def _known(self, chunk: str) -> bytes:
        return self._after_space[chunk[1:]] if chunk[0] == " " else self._chunks[chunk]

    def _split(self, chunk: str) -> list[str]:
        plain = self._normalizer.normalize_str(chunk) if self._normalizer else chunk
        return [piece for piece, _ in self._splitter.pre_tokenize_str(plain)] if plain else []

    def _encode_piece(self, piece: str) -> bytes:
        id_bytes = self._id_bytes
        return b"".join([id_bytes[token.id] for token in self._model.tokenize(piece)])


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> WordCachedTokenizer:
    """The tokenizer of a vocabulary file, loaded once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachedTokenizer(path)
