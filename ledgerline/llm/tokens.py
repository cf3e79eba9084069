"""Encode many texts with a public tokenizer, each distinct word once.

Tokens never reach across the start of white space, so a text's ids are its
words' ids in a row. A worker keeps the words it has seen and encodes only new
ones, which is several times faster on ordinary text and gives the same ids.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np

#: Words that a worker remembers, and characters that it encodes at a time, about.
REMEMBERED_WORDS = 600_000
SLICE_CHARS = 2_000_000

#: A word with the white space before it; white space at the end of a text stands alone.
#: Letters before a comma or the like are a word of their own.
SPACED_WORD = re.compile(r"\s*+(?:[^\W\d_]++(?=[.,;:!?\s]|\Z)|\S+)|\s+")
#: A word with the spaces before it.
BLANKED_WORD = re.compile(r" +[^ ]*")
#: Control characters that Python takes for white space and tokenizers do not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts by ``split`` (text to words) and ``encode`` (words to lists of ids).

    ``spelling`` lists the bytes of each id. After more than ``remembered`` words
    the encoder starts afresh.
    """

    def __init__(self, split: Callable, encode: Callable, spelling: list[bytes], remembered: int):
        self.split, self.encode, self.spelling, self.remembered = split, encode, spelling, remembered
        self.byte_lengths = np.array([len(token) for token in spelling], dtype=np.int64)
        self._forget()

    def _forget(self):
        self.codes: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.ids = np.empty(0, np.uint32)
        self.lengths = np.empty(0, np.int64)
        self.exact = np.empty(0, bool)

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in a row, and how many each text has."""
        if len(self.codes) > self.remembered:
            self._forget()
        split = [self.split(text) for text in texts]
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.codes) > known:
            new = list(islice(self.codes, known, None))
            found = self.encode(new)
            self.lengths = np.append(self.lengths, np.fromiter(map(len, found), np.int64, len(found)))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        return codes, np.fromiter(map(len, split), np.int64, len(split))

    def _ids(self, codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths = np.cumsum(self.lengths) - self.lengths, self.lengths[codes]
        return self.ids[runs(starts[codes], lengths)], sums(lengths, words)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        return self._ids(*self._words(texts))

    def spelled(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, how many each text has, and whether they spell it exactly."""
        codes, words = self._words(texts)
        checked = len(self.exact)
        first = int(self.lengths[:checked].sum())
        ids, ends = self.ids[first:].tolist(), np.cumsum(self.lengths[checked:]).tolist()
        starts = [0, *ends]
        exact = [
            word.encode() == b"".join(map(self.spelling.__getitem__, ids[start:end]))
            for word, start, end in zip(islice(self.codes, checked, None), starts, ends)
        ]
        self.exact = np.append(self.exact, np.array(exact, dtype=bool))
        return *self._ids(codes, words), sums((~self.exact[codes]).astype(np.int64), words) == 0


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; the runs follow one another."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_bpe(path: str, plain_specials: bool, remembered: int = REMEMBERED_WORDS) -> WordEncoder:
    """Encoder of a byte-level tokenizer file, without special tokens around texts.

    With ``plain_specials`` the names of special tokens inside texts are ordinary text.
    A worker keeps the encoder, and the words it knows, from one task to the next.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    byte_of = byte_characters()
    characters = {byte: character for character, byte in byte_of.items()}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    spelling = [bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode() for token in tokens]

    def encode(words: list[str]) -> list[list[int]]:
        # A word of letters is one piece of text to the tokenizer, so its model can be asked directly.
        whole = [(word[1:] if word[0] == " " else word).isalpha() for word in words]
        others = iter(tokenizer.encode_batch([w for w, one in zip(words, whole) if not one], add_special_tokens=False))
        model = tokenizer.model
        return [
            [token.id for token in model.tokenize(word.encode().decode("latin-1").translate(characters))] if one else next(others).ids
            for word, one in zip(words, whole)
        ]

    def split(text: str) -> list[str]:
        return [text] if SEPARATORS.search(text) else SPACED_WORD.findall(text)

    return WordEncoder(split, encode, spelling, remembered)


@lru_cache(maxsize=1)
def piece_bpe(path: str, remembered: int = REMEMBERED_WORDS) -> WordEncoder:
    """Encoder of a sentence-piece model that puts a space before every text.

    The texts it takes begin with that space. Its pieces hold no space after another character.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    spelling = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))
    ]

    def encode(words: list[str]) -> list[list[int]]:
        return model.encode([word[1:] for word in words], num_threads=1)

    def split(text: str) -> list[str]:
        words = BLANKED_WORD.findall(text)
        if len(words) > 1 and text.endswith(" "):  # the model drops a lone space, so it stays with its word
            words[-2:] = [words[-2] + words[-1]]
        return words

    return WordEncoder(split, encode, spelling, remembered)


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Cut a list of texts into slices of about ``chars`` characters."""
    start, size = 0, 0
    for place, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield slice(start, place + 1)
            start, size = place + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
