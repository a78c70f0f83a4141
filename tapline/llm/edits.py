"""Token counts that follow edits without encoding a document again.

A document is cut into segments where a blank follows a non-blank; no pre-token
of the tokenizer reaches over such a place, so segments are encoded one by one.
A segment tree holds the characters and tokens of every segment and their sums.
An edit goes down the tree to the segments it touches; only these, and a
neighbour where the edit takes away the cut between them, are encoded again, and
the sums on the way up are renewed.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.words import slices

SEGMENT_CHARS = 256
RANK_FILE = "byte_bpe_50k.tiktoken"

#: How the rank files' tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n])")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-pair tokenizer of a rank file's content."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def cut(text: str) -> list[str]:
    """Segments of about ``SEGMENT_CHARS`` characters; longer where the text has no place to cut."""
    out, start = [], 0
    while len(text) - start > SEGMENT_CHARS and (place := _CUT.search(text, start + SEGMENT_CHARS)):
        out.append(text[start : place.start()])
        start = place.start()
    return [*out, text[start:]]


class CountTree:
    """A text as segments, with a tree of their characters and tokens."""

    def __init__(self, text: str, tokenizer: tiktoken.Encoding):
        self.tokenizer = tokenizer
        self.encoded_chars = 0
        self._build([(s, self._count(s)) for s in cut(text)])

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.tokenizer.encode_ordinary(text))

    def _build(self, segments: list[tuple[str, int]]) -> None:
        self.segments = [s for s, _ in segments]
        self.size = 1 << (len(segments) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), dtype=np.int64)
        self.sums[self.size : self.size + len(segments)] = [(len(s), n) for s, n in segments]
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.segments)

    def _find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on by ``inserted``; places beyond the end count as the end."""
        at = min(max(at, 0), self.chars)
        end = min(at + max(removed, 0), self.chars)
        first, start = self._find(max(at - 1, 0))
        last, _ = self._find(end)
        old = "".join(self.segments[first : last + 1])
        parts = cut(old[: at - start] + inserted + old[end - start :])
        counted = [(p, self._count(p)) for p in parts]
        if len(parts) == last - first + 1:
            for i, (part, tokens) in enumerate(counted, first):
                self._renew(i, part, tokens)
        else:
            known = [(s, int(n)) for s, n in zip(self.segments, self.sums[self.size :, 1], strict=False)]
            known[first : last + 1] = counted
            self._build([k for k in known if k[0]] or [("", 0)])

    def _renew(self, segment: int, text: str, tokens: int) -> None:
        self.segments[segment] = text
        node = self.size + segment
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def recounted(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token counts of every row of ``docs`` before and after its edits.

    ``docs`` has ``doc_id, text`` and ``edits``, an array of ``at, removed,
    inserted`` applied in order; each place refers to the text as the edits before
    it left it.  Null texts are empty; null edits, and null numbers or texts in
    them, count as none, 0 and empty.  Returns ``doc_id, tokens_before, tokens,
    chars, encoded_chars``, the last being the characters encoded again.
    """
    with open(rank_path, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks)
        for rows in slices(batches, "text"):
            out = []
            for text, edits in zip(rows["text"], rows["edits"], strict=True):
                tree = CountTree(text.as_py() or "", tokenizer)
                before, tree.encoded_chars = tree.tokens, 0
                for e in edits.as_py() or []:
                    if e:
                        tree.edit(e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                out.append((before, tree.tokens, tree.chars, tree.encoded_chars))
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns], ["doc_id", "tokens_before", "tokens", "chars", "encoded_chars"])

    edits = F.col("edits").cast("array<struct<at:int,removed:int,inserted:string>>").alias("edits")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), edits)
    return rows.mapInArrow(run, "doc_id long, tokens_before long, tokens long, chars long, encoded_chars long")


def rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
