"""Byte-level BPE by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce. It
starts as one state that accepts any sequence of bytes. Each merge, in order,
adds a gadget: whatever leads over the left token to the right one is redirected
to a copy of the state between them that has no arc for the right token, and
gets an arc for the merged token instead. So a text has one accepted sequence of
tokens, which is found by following the tables. The labels of its arcs give the text
back.

A copied state differs from its original by one arc, and the arcs of a merged
token start where those of its left part do. The tables keep only these
differences, so they have one row a merge.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.bpe import id_lists
from gridtally.llm.token_files import byte_alphabet
from gridtally.llm.words import WordEncoder, text_slices

MOST_STEPS = 1 << 18  # remembered answers on whether a state has an arc


def read_tokenizer(path: str) -> dict:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file.

    Tokens are given as bytes. A file with settings that change the ids, such as a
    normalizer or a prefix space, is refused.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"]
    plain = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    if model["type"] != "BPE" or not plain or spec["normalizer"] or model.get("ignore_merges") or model.get("dropout"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_of = {char: byte for byte, char in byte_alphabet().items()}

    def token(text: str) -> bytes:
        return bytes(map(byte_of.__getitem__, text))

    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {
        "ids": {token(t): id_ for t, id_ in model["vocab"].items() if t not in special},
        "merges": [(token(a), token(b)) for a, b in merges],
        "special": special,
    }


class TokenAutomaton:
    """The automaton of ``merges`` over the tokens of ``ids``.

    Arcs are numbered by token id. ``after`` is the state that an arc leads to.
    State 0 has all arcs; any other state has those of ``base`` but ``without``.
    """

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        size = max(ids.values()) + 1
        self.after = [0] * size
        self.made = [0] * size  # the merge that made a token; 0 for bytes
        self.left = [-1] * size
        self.base, self.without = [0], [-1]
        self.known: dict[int, bool] = {}
        tokens = {bytes([b]): ids[bytes([b])] for b in range(256)}
        for left, right in merges:
            if left not in tokens or right not in tokens or left + right in tokens:
                raise ValueError("a merge must join two earlier tokens to a new one")
            self._add_gadget(tokens[left], tokens[right], ids[left + right])
            tokens[left + right] = ids[left + right]
        self.known.clear()
        self.longest = max(map(len, tokens))
        self.steps, self.ends, self.shorter = self._spell(tokens)

    def _add_gadget(self, left: int, right: int, merged: int) -> None:
        between = self.after[left]
        self.base.append(between)
        self.without.append(right)
        self.after[merged] = self.after[right]
        self.after[left] = self.made[merged] = len(self.base) - 1
        self.left[merged] = left

    @staticmethod
    def _spell(tokens: dict[bytes, int]) -> tuple[dict[int, int], list[int], dict[int, int]]:
        """Byte transitions that spell the tokens, the token that ends at each node, and the next shorter one of each."""
        steps: dict[int, int] = {}
        ends, shorter = [-1], {}
        for token in sorted(tokens):  # a token comes after those that it starts with
            node, last = 0, -1
            for byte in token:
                step = node << 8 | byte
                node = steps.get(step, 0)
                if not node:
                    node = steps[step] = len(ends)
                    ends.append(-1)
                elif ends[node] >= 0:
                    last = ends[node]
            ends[node] = tokens[token]
            shorter[tokens[token]] = last
        return steps, ends, shorter

    def has_arc(self, state: int, token: int) -> bool:
        made, left, base, without = self.made, self.left, self.base, self.without
        while state:
            if made[token] >= state:
                token = left[token]
            elif without[state] == token:
                return False
            else:
                state = base[state]
        return True

    def longest_token(self, piece: bytes, at: int) -> int:
        steps, ends = self.steps, self.ends
        node, found = 0, -1
        for byte in piece[at : at + self.longest]:
            node = steps.get(node << 8 | byte)
            if node is None:
                break
            if ends[node] >= 0:
                found = ends[node]
        return found

    def encode(self, piece: bytes, lengths: list[int]) -> list[int]:
        """The one accepted sequence of tokens that spells ``piece``.

        Long tokens are tried first. A position from which the end cannot be
        reached is never tried again, so the time grows with the length only.
        """
        token = self.longest_token(piece, 0)
        if token >= 0 and lengths[token] == len(piece):
            return [token]
        path: list[int] = []
        state = at = 0
        dead: set[int] = set()
        known, after, end = self.known, self.after, len(piece)
        while at < end:
            while token >= 0:
                step = state << 32 | token
                arc = known.get(step)
                if arc is None:
                    if len(known) >= MOST_STEPS:
                        known.clear()
                    arc = known[step] = self.has_arc(state, token)
                if arc and at + lengths[token] not in dead:
                    break
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at += lengths[token]
                state = after[token]
                if at < end:
                    token = self.longest_token(piece, at)
            else:
                dead.add(at)
                token = path.pop()
                at -= lengths[token]
                token = self.shorter[token]
                state = after[path[-1]] if path else 0
        return path


def piece_encoder(ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
    """Encodes pattern matches to little-endian unsigned 32-bit ids."""
    automaton = TokenAutomaton(ids, merges)
    lengths = [0] * len(automaton.after)
    for token, id_ in ids.items():
        lengths[id_] = len(token)

    def encode(pieces: list[bytes]) -> list[bytes]:
        found = (automaton.encode(piece, lengths) for piece in pieces)
        return [pack(f"<{len(path)}I", *path) for path in found]

    return encode


def _encode_with_special(encoder: WordEncoder, texts: list[str], special: dict[str, int]) -> list[bytes]:
    """Ids of texts in which the strings of special tokens stand for these tokens."""
    if not special:
        return encoder.encode(texts)
    names = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
    parts = [names.split(text) for text in texts]  # plain text and special tokens in turn
    plain = iter(encoder.encode([part for split in parts for part in split[::2]]))
    return [
        b"".join(pack("<I", special[part]) if k % 2 else next(plain) for k, part in enumerate(split)) for split in parts
    ]


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in place of the text.

    Whole texts are encoded, however long. No special tokens are added, but the
    string of a special token in a text becomes that token. A null or empty text
    gives an empty list. Rows are independent, so repeated rows and null ids are kept
    as they are. An existing ``ids_col`` is replaced.
    """
    tables = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    docs = docs.drop(ids_col)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    docs = docs.select(*kept, F.col(text_col).cast("string").alias(ids_col))
    schema = docs.select(*kept, F.array(F.lit(0)).alias(ids_col)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(piece_encoder(tables.value["ids"], tables.value["merges"]))
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(ids_col)):
                part = batch.slice(at, len(texts))
                at += len(texts)
                encoded = _encode_with_special(encoder, texts, tables.value["special"])
                yield part.set_column(part.num_columns - 1, ids_col, id_lists(encoded))

    return docs.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with ``text_col``, the text that the labels of the ids in ``ids_col`` spell.

    Null or empty lists give an empty text. Bytes that are not UTF-8, as in lists that
    were cut inside a character, become U+FFFD. An existing ``text_col`` is replaced.
    """
    tables = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    docs = docs.drop(text_col)
    schema = docs.withColumn(text_col, F.lit("")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = {id_: token for token, id_ in tables.value["ids"].items()}
        labels |= {id_: name.encode() for name, id_ in tables.value["special"].items()}
        for batch in batches:
            decoded = []
            for ids in batch.column(ids_col):
                ids = ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []
                decoded.append(b"".join(map(labels.__getitem__, ids)).decode(errors="replace"))
            yield batch.append_column(text_col, pa.array(decoded, pa.string()))

    return docs.mapInArrow(run, schema)
