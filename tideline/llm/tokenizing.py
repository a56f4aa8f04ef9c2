"""Tokenizer calls inside tasks: each distinct word is encoded once, results equal the library's."""

from __future__ import annotations

import json
import math
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import compress, repeat
from operator import not_

import regex
from tokenizers import Tokenizer

#: Texts for which splitting at white space could differ from the library:
#: characters that only Python calls white space, and special tokens.
WHOLE_TEXT = re.compile("[\x1c-\x1f]|<\\|")
#: Words of printable ASCII and Latin-1 letters. No normalization other than lower case changes them.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: Such words, joined by spaces.
PLAIN_WORDS = re.compile("[ -~À-ÖØ-öø-ÿ]*")
#: Words, and parts of words, kept between texts; later ones are encoded for each block of texts.
KEPT = 150_000
KEPT_PARTS = 50_000
#: Parts whose number of tokens is kept. A number takes less memory than a list of ids.
COUNTED_PARTS = 150_000
#: Characters of text handled at a time, which bounds the word lists in memory.
BLOCK_CHARS = 1_000_000


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def word_pattern(tokenizer: Tokenizer) -> str | None:
    """The pattern of the parts that are merged apart, if the tokenizer lower-cases and drops white space.

    For any other kind of tokenizer, None: its texts are then encoded whole.
    """
    config = json.loads(tokenizer.to_str())
    normal = [n["type"] for n in (config["normalizer"] or {}).get("normalizers", [])]
    split = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in split] == ["Split", "ByteLevel"]
            and split[0]["behavior"] == "Removed" and split[0]["invert"]
            and not split[1]["add_prefix_space"] and not split[1]["use_regex"]):
        return split[0]["pattern"].get("Regex")
    return None


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def byte_level(part: str, letters: dict[int, str]) -> str:
    """A part in the letters of a byte-level vocabulary."""
    return part.encode().decode("latin-1").translate(letters)


def one_token_words(path: str) -> list[str]:
    """Vocabulary strings that encode, alone, as exactly one token.

    Each candidate is checked by encoding it, so an entry that no order of merges
    reaches is left out.  The list is bounded by the vocabulary.
    """
    tokenizer = load_tokenizer(path)
    if not word_pattern(tokenizer):
        return []
    ends = sorted(t.removesuffix("</w>") for t in tokenizer.get_vocab() if t.endswith("</w>"))
    words = [w for w in ends if w.isascii() and PLAIN_WORD.fullmatch(w) and not WHOLE_TEXT.search(w)]
    found = tokenizer.encode_batch(words, add_special_tokens=False)
    return [w for w, e in zip(words, found) if len(e.ids) == 1]


class WordValues(dict):
    """Values of words; a word that is not there yet gets the value that ``make`` gives.

    Beyond ``most`` words, values are made but not kept.
    """

    def __init__(self, known: dict, make: Callable[[str], object], most: float = math.inf):
        super().__init__(known)
        self.make = make
        self.most = most

    def __missing__(self, word: str) -> object:
        value = self.make(word)
        if len(self) < self.most:
            self[word] = value
        return value


class WordEncoder:
    """Maps texts to sequences of values, each made from the token ids of one word.

    ``known`` gives the values of some words in advance.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object], known: dict | None = None):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        pattern = word_pattern(self.tokenizer)
        self.parts = regex.compile(pattern) if pattern else None
        self.value = value
        self.values = WordValues(known or {}, lambda word: self.value(self.word_ids(word)))
        self.part_ids: dict[str, list[int]] = {}

    def __call__(self, texts: Iterable[str]) -> Iterator[list]:
        """For each text, the values of its words (or one value for the whole text)."""
        for block in blocks(texts):
            before = len(self.values)
            for text in block:
                if self.parts and not WHOLE_TEXT.search(text):
                    yield list(map(self.values.__getitem__, text.split()))
                else:
                    yield [self.value(encode(self.tokenizer, text))]
            if len(self.values) > KEPT:
                while len(self.values) > before:
                    self.values.popitem()

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word: those of its parts, each merged once."""
        if not PLAIN_WORD.fullmatch(word):
            return encode(self.tokenizer, word)
        ids: list[int] = []
        for part in self.parts.findall(word.lower()):
            found = self.part_ids.get(part)
            if found is None:
                found = [t.id for t in self.model.tokenize(part if part.isascii() else byte_level(part, self.letters))]
                if len(self.part_ids) < KEPT_PARTS:
                    self.part_ids[part] = found
            ids += found
        return ids


class TokenCounter:
    """Counts the tokens of texts.

    The first ``most`` words have their counts kept.  All other words of a text are split
    into parts together, so a rare word costs little more than the lookup of its parts.
    """

    def __init__(self, path: str, known: Iterable[str] = (), most: int = KEPT, most_parts: int = COUNTED_PARTS):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        pattern = word_pattern(self.tokenizer)
        self.parts = regex.compile(pattern) if pattern else None
        self.words = WordValues(dict.fromkeys(known, 1), self.count_words, most)
        self.part_counts = WordValues({}, self.count_part, most_parts)

    def __call__(self, text: str) -> int:
        if not self.parts or WHOLE_TEXT.search(text):
            return len(encode(self.tokenizer, text))
        words, kept = text.split(), self.words
        if len(kept) < kept.most:
            return sum(map(kept.__getitem__, words))
        counts = list(map(kept.get, words, repeat(0)))
        return sum(counts) + self.count_words(" ".join(compress(words, map(not_, counts))))

    def count_words(self, words: str) -> int:
        """The number of tokens of words that are joined by spaces."""
        count = 0
        if not PLAIN_WORDS.fullmatch(words):
            apart = words.split(" ")
            count = len(encode(self.tokenizer, " ".join([w for w in apart if not PLAIN_WORD.fullmatch(w)])))
            words = " ".join([w for w in apart if PLAIN_WORD.fullmatch(w)])
        return count + sum(map(self.part_counts.__getitem__, self.parts.findall(words.lower())))

    def count_part(self, part: str) -> int:
        return len(self.model.tokenize(part if part.isascii() else byte_level(part, self.letters)))


@lru_cache(maxsize=2)
def token_counter(path: str, known: tuple[str, ...] = ()) -> TokenCounter:
    """A counter that a Python worker keeps, with its words, between tasks."""
    return TokenCounter(path, known)


@lru_cache(maxsize=2)
def packing_encoder(path: str, width: int) -> WordEncoder:
    """An encoder to little-endian ids of ``width`` bytes (2 or 4), kept between tasks."""
    code = {2: "H", 4: "I"}[width]
    return WordEncoder(path, lambda ids: struct.pack(f"<{len(ids)}{code}", *ids))


def blocks(texts: Iterable[str], chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block
