"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

The distinct words of a stretch of corpus lie end to end in one array of tokens.
An inverted index says at which positions each mergeable pair of tokens stands.
The merges are applied in rank order, each at all its positions at once; only the
neighbours of a merged pair are looked at again.  The ids equal those of an
encoder that merges every word by itself.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.edits import PATTERN
from tapline.llm.words import slices
from tapline.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SECTION_CHARS = 1 << 20
KNOWN_WORDS = 1 << 19
KNOWN_CHARS = 64
_WORDS = regex.compile(PATTERN)
_CUT = regex.compile(r"(?<=\S)(?=\s)")  # no word of the pattern reaches over such a place
_NONE = np.iinfo(np.int64).max


class Merges:
    """The tokens of a rank file, the pairs that form them, and the words encoded so far."""

    def __init__(self, ranks: bytes):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes_of = [b""] * (max(self.rank.values()) + 1)
        for token, rank in self.rank.items():
            self.bytes_of[rank] = token
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)])
        self.unused = len(self.bytes_of)
        found = [
            (self.rank[token[:i]] * (self.unused + 1) + self.rank[token[i:]], rank)
            for token, rank in self.rank.items()
            for i in range(1, len(token))
            if token[:i] in self.rank and token[i:] in self.rank
        ]
        self.pairs, self.merged = np.array(sorted(found), dtype=np.int64).reshape(-1, 2).T
        self.known: dict[str, bytes] = {}

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, which is also the merge's rank."""
        pair = left * (self.unused + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NONE)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word (none empty), as little-endian 32-bit integers."""
        ends = np.cumsum([len(w) for w in words])
        n = int(ends[-1])
        token = np.append(self.of_byte[np.frombuffer(b"".join(words), np.uint8)], self.unused)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n  # the last place stands for no neighbour
        before[np.append(0, ends[:-1])] = n
        forms = np.append(self._merged(token[:-1], token[after[:-1]]), _NONE)
        alive = np.ones(n, dtype=bool)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            at = at[forms[at] != _NONE]
            at = at[np.argsort(forms[at], kind="stable")]
            for part in np.split(at, np.flatnonzero(np.diff(forms[at])) + 1) if len(at) else ():
                rank = int(forms[part[0]])
                if rank not in index:
                    heappush(waiting, rank)
                index.setdefault(rank, []).append(part)

        enter(np.arange(n))
        early = []
        while waiting:
            rank = heappop(waiting)
            at = np.concatenate(index.pop(rank))
            at = np.sort(at[forms[at] == rank])
            at = at[np.append(True, at[1:] != at[:-1])] if len(at) else at
            if len(at) > 1 and (shared := after[at[:-1]] == at[1:]).any():  # as in aaa: every other pair of a run
                run = np.maximum.accumulate(np.where(np.append(False, shared), 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            gone = after[at]
            token[at], after[at], alive[gone], forms[gone] = rank, after[gone], False, _NONE
            before[after[at]] = at
            touched = np.append(at, before[at])
            touched = touched[touched < n]
            forms[touched] = self._merged(token[touched], token[after[touched]])
            early.append(touched[forms[touched] < rank])
            enter(touched)
        ids = token[:-1][alive].astype("<u4").tobytes()
        cuts = 4 * np.append(0, np.cumsum(alive)[ends - 1])
        out = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        # A merge that makes an earlier one possible must be followed by it at once, so these words are merged alone.
        for w in np.unique(np.searchsorted(ends, np.concatenate(early), side="right")).tolist() if early else ():
            out[w] = self.merge_alone(words[w])
        return out

    def merge_alone(self, word: bytes) -> bytes:
        """The ids of one word, merged one pair at a time."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.rank.get(a + b, _NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == _NONE:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return np.array([self.rank[p] for p in parts], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        words = [_WORDS.findall(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = {w: w.encode() for w in set(chain.from_iterable(words)).difference(self.known)}
        whole = {w: np.array([self.rank[b]], "<u4").tobytes() for w, b in new.items() if b in self.rank}
        rest = {w: b for w, b in new.items() if w not in whole}
        self.known |= whole
        if rest:
            self.known.update(zip(rest, self.replay(list(rest.values())), strict=True))
        out = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for w in new:
            if len(w) > KNOWN_CHARS:
                del self.known[w]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def merges(ranks: bytes) -> Merges:
    return Merges(ranks)


def sections(text: str) -> Iterator[str]:
    """Cut a long text between words about every ``SECTION_CHARS`` characters, so that few words are held at once."""
    at = 0
    while len(text) - at > SECTION_CHARS and (cut := _CUT.search(text, at + SECTION_CHARS)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every row of ``docs`` (``doc_id, text``).

    Null and empty texts have no ids.  Repeated rows are encoded each, rows
    without doc_id too.  A very long text is encoded in sections by one task.
    ``rank_path`` is read once, on Spark's driver; other columns are not read.
    """
    ranks = _read(rank_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merges(ranks)
        for b in slices(batches, "text"):
            texts = b["text"].to_pylist()
            if len(texts) == 1:
                ids = [b"".join(table.encode([part])[0] for part in sections(texts[0]))]
            else:
                ids = table.encode(texts)
            ends = np.append(0, np.cumsum([len(i) // 4 for i in ids])).astype(np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def _per_row(encoded: DataFrame, rank_path: str, schema: str, make) -> DataFrame:
    """Rows of ``doc_id`` and what ``make(merges, ids)`` returns for each row's ids."""
    ranks = _read(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merges(ranks)
        for b in batches:
            flat, ends = np.asarray(b["ids"].flatten()), np.append(0, np.cumsum(np.asarray(b["ids"].value_lengths())))
            made = [make(table, flat[i:j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            names = [c.split()[0] for c in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([b["doc_id"], *(pa.array([m[k] for m in made], kind) for k, kind in enumerate(kinds))], ["doc_id", *names])

    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id long, {schema}")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, data``: the UTF-8 bytes that the ids of each row of ``encode_documents`` stand for."""
    return _per_row(encoded, rank_path, "data binary", lambda table, ids: (table.decode(ids),))


def _digests(table: Merges, ids: np.ndarray) -> tuple[int, str, str]:
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(table.decode(ids)).hexdigest()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and decoded: the number of tokens, and digests of the ids and of the decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), ranks)
    return _per_row(encoded, ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)
