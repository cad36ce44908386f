"""Token ids of texts under a byte-level BPE tokenizer, with each distinct word encoded once.

Such a tokenizer first cuts a text into words, by letters, digits, other
characters and white space, and then encodes every word for itself. Where that
holds, the ids of a text are those of its words, and a worker keeps the ids of
words it has met. Texts with the tokenizer's special strings or characters past
the Latin ones go to the tokenizer whole, as do all texts if the tokenizer file
describes anything but plain byte-level words.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

MOST_KEPT = 1_000_000
LONGEST_KEPT = 40
LETTERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
DIGITS = "0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = "\t-\r \x85\xa0"
WORD = re.compile(rf" ?[{LETTERS}]+| ?[{DIGITS}]+|'(?:[stmd]|re|ve|ll)| ?[^{SPACES}{LETTERS}{DIGITS}]+"
                  rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
LAST_LATIN = "ɏ"
BEYOND_LATIN = re.compile(f"[^\x00-{LAST_LATIN}]")
PLAIN_WORDS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


@dataclass
class Encoded:
    """Ids of a text, the character at which each word begins and the number of ids before it."""

    ids: np.ndarray
    starts: np.ndarray
    before: np.ndarray


class _Memo(dict):
    """Ids of words as little-endian 32-bit integers."""

    def __init__(self, tokenizer) -> None:
        self.split = tokenizer.model.tokenize
        # The model reads each byte as a letter of its own; the tokenizer itself tells which.
        self.letters = {}
        for char in map(chr, range(ord(LAST_LATIN) + 1)):
            shown = "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(char))
            self.letters.update(zip(char.encode(), shown))

    def __missing__(self, word: str) -> bytes:
        shown = word.encode().decode("latin-1").translate(self.letters)
        ids = b"".join(token.id.to_bytes(4, "little") for token in self.split(shown))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """A tokenizer that remembers words; ``tokenizer_json`` is the content of its file."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        parts = json.loads(tokenizer_json)
        cut = parts.get("pre_tokenizer") or {}
        self.by_word = (not parts.get("normalizer") and not parts["model"].get("dropout")
                        and parts["model"].get("type") == "BPE"
                        and {k: cut.get(k, True) for k in PLAIN_WORDS} == PLAIN_WORDS)
        self.memo = _Memo(self.tokenizer) if self.by_word else {}

    def words(self, text: str) -> list[str] | None:
        """The words of a text, or None if only the tokenizer itself can tell them."""
        if not self.by_word or any(s in text for s in self.special) or (
                not text.isascii() and BEYOND_LATIN.search(text)):
            return None
        return WORD.findall(text)

    def ids(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        words = self.words(text)
        if words is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.memo.__getitem__, words))

    def encode(self, text: str) -> Encoded:
        """Ids of a whole text with its word boundaries."""
        words = self.words(text)
        if words is None:
            found = self.tokenizer.encode(text, add_special_tokens=False)
            word = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
            before = np.flatnonzero(np.diff(word, prepend=-2))
            starts = np.array(found.offsets, np.int64).reshape(-1, 2)[before, 0]
            return Encoded(np.array(found.ids, "<u4"), starts, before)
        ids = [self.memo[w] for w in words]
        sizes = np.array([[len(w), len(i) // 4] for w, i in zip(words, ids)], np.int64).reshape(-1, 2)
        starts, before = (np.cumsum(sizes, axis=0) - sizes).T
        return Encoded(np.frombuffer(b"".join(ids), "<u4"), starts, before)

    def spliced(self, text: str, chunk: int, overlap: int) -> Iterator[np.ndarray]:
        """Ids of one text piece by piece, encoded in overlapping chunks of about ``chunk`` characters.

        Two chunks are joined at the last character at which both see a word
        begin; if there is none, the overlap is widened. A boundary near a
        chunk's end is not trusted: the cut may hide a longer match or part of a
        special string.
        """
        margin = 8 + 2 * max([0, *map(len, self.special)])
        begin, end = 0, min(len(text), chunk)
        now, skipped = self.encode(text[:end]), 0
        while end < len(text):
            at = now.starts + begin
            usable = (now.before >= skipped) & (at <= end - margin)
            back = max(overlap, 2 * margin)
            while True:
                next_begin = max(begin, end - back)
                next_end = min(len(text), next_begin + max(chunk, 2 * back))
                following = self.encode(text[next_begin:next_end])
                next_at = following.starts + next_begin
                if next_begin == begin:  # widened over the whole chunk: start again from the last splice
                    next_skipped = skipped
                    break
                common = np.intersect1d(at[usable], next_at[1:])
                if len(common):
                    yield now.ids[skipped:now.before[np.searchsorted(at, common[-1])]]
                    next_skipped = int(following.before[np.searchsorted(next_at, common[-1])])
                    break
                back *= 2
            now, skipped, begin, end = following, next_skipped, next_begin, next_end
        yield now.ids[skipped:]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    return WordEncoder(tokenizer_json)
