"""Fast encoding of texts whose tokens never cross a word boundary.

Byte-level BPE first splits a text with ``SPLIT_PATTERN`` and encodes each
match on its own. A match never reaches past a space that has a non-space
character on either side, so texts are cut there. Arrow splits the texts,
numbers the distinct words and puts their ids in order; Python only sees each
distinct word, and only words not seen before are encoded, in bulk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PUNCTUATION = ".,;:!?"

# A space between two white-space characters may belong to a longer match.
JOINED_SPACES = re.compile(r" (?<=\s )(?=\s|\Z)")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids through a bounded word table.

    ``encode_pieces`` takes a list of distinct pattern matches in UTF-8 and
    returns the ids of each as bytes. ``remembered`` bounds the words kept from
    one call to the next, ``longest`` their length, and ``at_once`` the new words
    that are encoded together.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], list[bytes]],
        remembered: int = 200_000,
        longest: int = 64,
        at_once: int = 200_000,
    ):
        self.encode_pieces = encode_pieces
        self.split = regex.compile(SPLIT_PATTERN)
        self.remembered = remembered
        self.longest = longest
        self.at_once = at_once
        self.known: dict[str, bytes] = {}  # words that follow a space, without it

    def encode(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        uncut = [JOINED_SPACES.search(text) is not None for text in texts]
        cut = pc.split_pattern(pa.array(["" if u else t for t, u in zip(texts, uncut)], pa.large_string()), " ")
        starts = cut.offsets.to_numpy()
        numbered = cut.values.dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        first = [t if u else t.split(" ", 1)[0] for t, u in zip(texts, uncut)]

        known = self.known
        new = [word for word in words if word not in known]
        for start in range(0, len(new), self.at_once):
            part = new[start : start + self.at_once]
            known.update(zip(part, self._encode_each([" " + word for word in part])))
        ids = pa.array([known[word] for word in words] + self._encode_each(first), pa.large_binary())
        full = len(known) > self.remembered  # frequent words tend to come first, so later ones go
        for word in new:
            if full or len(word) > self.longest:
                del known[word]

        order = numbered.indices.to_numpy().copy()
        order[starts[:-1]] = np.arange(len(words), len(ids))
        _, ends, data = ids.take(pa.array(order)).buffers()
        bounds = np.frombuffer(ends, dtype=np.int64)[starts].tolist()
        data = memoryview(data) if data else b""
        return [bytes(data[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _encode_each(self, words: list[str]) -> list[bytes]:
        """Ids of words with their space, or of whole texts, each distinct pattern match encoded once."""
        split = [self._pieces_of(word) for word in words]
        pieces = list({piece for found in split for piece in found})
        ids = dict(zip(pieces, self.encode_pieces([piece.encode() for piece in pieces])))
        return [ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found]) for found in split]

    def _pieces_of(self, word: str) -> list[str]:
        letters = word.rstrip(PUNCTUATION)
        if letters[:1] == " " and letters[1:].isalpha() and letters.isascii():
            return [letters, word[len(letters) :]] if len(letters) < len(word) else [letters]
        return self.split.findall(word)


def text_slices(column: pa.Array, most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive slices of a text column, null as empty, of about ``most_chars`` or one text."""
    part: list[str] = []
    size = 0
    for text in column:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= most_chars:
            yield part
            part, size = [], 0
    if part:
        yield part
