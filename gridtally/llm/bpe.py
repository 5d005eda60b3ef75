"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

The distinct pieces of many texts are laid out as one sequence of byte
tokens. An inverted index maps each merge to the positions where it applies.
Merges are replayed in rank order: each takes its positions from the index,
joins the two tokens there, and updates only the pairs with the left and right
neighbour. The ids equal those of encoding every piece on its own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.words import WordEncoder, text_slices


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and ranks, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes many byte strings at once with the merges that ``ranks`` implies.

    ``ranks`` must be a trained BPE vocabulary: a merge never makes one of a
    lower rank possible.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # Every split of a token into two tokens is a pair that merges into it.
        pairs = {
            ranks[token[:k]] * self.size + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or -1. Tokens of -1 never merge."""
        pairs = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.merged[at], np.int32(-1))

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        whole = b"".join(pieces)
        if not whole:
            return [b""] * len(pieces)
        # Tokens by position, with -1 before the first piece and after each one.
        ends = np.cumsum([len(p) + 1 for p in pieces])
        token = np.full(ends[-1] + 1, -1, dtype=np.int32)
        inside = np.ones(len(token), dtype=bool)
        inside[0] = inside[ends] = False
        token[inside] = self.bytes[np.frombuffer(whole, dtype=np.uint8)]
        alive = self._replay(token)
        ids = token[alive].astype("<u4").tobytes()
        kept = np.cumsum(alive & inside)[ends] * 4
        return [ids[a:b] for a, b in zip([0, *kept.tolist()], kept.tolist())]

    def _replay(self, token: np.ndarray) -> np.ndarray:
        """Apply all merges to ``token`` in place; returns which positions still hold a token."""
        n = len(token)
        after = np.arange(1, n + 1)
        before = np.arange(-1, n - 1)
        merge = np.full(n, -1, dtype=np.int32)  # rank of the merge of the pair that starts here
        merge[:-1] = self.merge_ranks(token[:-1], token[1:])
        alive = token >= 0

        starts = np.flatnonzero(merge >= 0)
        starts = starts[np.argsort(merge[starts], kind="stable")]
        found, first = np.unique(merge[starts], return_index=True)
        where = {rank: part.tolist() for rank, part in zip(found.tolist(), np.split(starts, first[1:]))}
        heap = found.tolist()
        while heap:
            rank = heappop(heap)
            at = np.array(where.pop(rank))
            at = np.sort(at[merge[at] == rank])  # without pairs that a neighbouring merge has changed
            at = at[np.diff(at, prepend=-1) > 0]
            gone = after[at]
            if len(at) > 1 and (merge[gone] == rank).any():
                at = _leftmost(at, gone)
                gone = after[at]
            if not len(at):
                continue
            right = after[gone]
            token[at] = rank
            alive[gone] = False
            merge[gone] = -1
            after[at] = right
            before[right] = at
            touched = np.concatenate([before[at], at])
            new = self.merge_ranks(token[touched], token[after[touched]])
            merge[touched] = new
            some = new >= 0
            for r, start in zip(new[some].tolist(), touched[some].tolist()):
                if r in where:
                    where[r].append(start)
                else:
                    where[r] = [start]
                    heappush(heap, r)
        return alive


def _leftmost(at: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Pairs to merge when neighbouring pairs overlap, as in ``aaa``: each from the left, if still whole."""
    out = []
    taken = -1
    for start, second in zip(at.tolist(), gone.tolist()):
        if start != taken:
            out.append(start)
            taken = second
    return np.array(out)


def encode_texts(
    docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in place of the text.

    Whole texts are encoded, without special tokens; a null or empty text gives
    an empty list. Other columns are kept, and an existing ``ids_col`` is
    replaced. The rank file is a vocabulary of fixed size and is sent to every
    task.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop(ids_col)
    kept = [c for c in docs.columns if c != text_col]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).cast("string").alias(ids_col))
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.array(F.lit(0)).alias(ids_col)).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(MergeReplay(ranks.value).encode)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(ids_col)):
                part = batch.slice(at, len(texts))
                at += len(texts)
                yield part.set_column(part.num_columns - 1, ids_col, id_lists(encoder.encode(texts)))

    return docs.mapInArrow(run, schema)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Lists of 32-bit ids from their bytes."""
    offsets = np.zeros(len(encoded) + 1, dtype=np.int32)
    np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with ``bytes_col``, the bytes that the ids in ``ids_col`` stand for.

    Null or empty lists give empty bytes. Bytes are returned, not text, since
    ids cut at any place may end inside a character. An existing ``bytes_col``
    is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop(bytes_col)
    schema = docs.withColumn(bytes_col, F.lit(b"")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.value.values()) + 1)
        for token, rank in ranks.value.items():
            tokens[rank] = token
        for batch in batches:
            decoded = []
            for ids in batch.column(ids_col):
                ids = ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []
                decoded.append(b"".join(map(tokens.__getitem__, ids)))
            yield batch.append_column(bytes_col, pa.array(decoded, pa.binary()))

    return docs.mapInArrow(run, schema)
