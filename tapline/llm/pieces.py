"""SentencePiece encoding and decoding, with the ids of the model's own encoder.

No piece of the vocabulary reaches from one word over the blank before the next,
so the ids of a text are those of its words, one after the other.  Each task
encodes a common word once, by the sentencepiece library, and looks it up from
then on.  Giant texts are cut before a word and encoded by many tasks at once,
with the same ids.

Characters that no piece covers are written as bytes, so decoding gives back the
text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tapline.llm.words import slices
from tapline.sources.tables import read_table

GIANT_CHARS = 65_536
KNOWN_WORDS = 262_144
KNOWN_CHARS = 64
MODEL_FILE = "piece_bpe_32k.model"
_NORMAL, _BYTE = 1, 6
_SPACE, _MARK = " ", "▁"
_WORD = re.compile(" +[^ ]*|[^ ]+")
_WORD_END = re.compile("[^ ](?= )")


class Vocabulary:
    """The pieces of a serialised SentencePiece model with byte pieces, and its encoder."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == _BYTE]
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary has no piece for each byte, so texts would not decode exactly")
        self.bytes_of = [b""] * len(proto.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == _NORMAL:
                if _MARK in p.piece.lstrip(_MARK):
                    raise ValueError(f"the piece {p.piece!r} reaches over a word's start, so texts cannot be encoded by word")
                self.bytes_of[i] = p.piece.replace(_MARK, _SPACE).encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        self.known: dict[str, list[int]] = {}

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        found = self.encoder.encode(words, num_threads=1)
        for i, w in enumerate(words):
            if _MARK in w:  # the library would read this character as a space
                first, *rest = w.split(_MARK)
                found[i] = self.encoder.encode(first)
                for part in rest:
                    found[i] += [self.byte_ids[b] for b in _MARK.encode()] + self.encoder.encode(part)
        return found

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        """Piece ids of stretches of text that start and end between words."""
        words = [_WORD.findall(p) for p in parts]
        distinct = set(chain.from_iterable(words))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(distinct.difference(self.known))
        self.known.update(zip(new, self._encode_words(new), strict=True))
        found = [list(chain.from_iterable(map(self.known.__getitem__, w))) for w in words]
        for w in new:
            if len(w) > KNOWN_CHARS:
                del self.known[w]
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text; one that is not empty gets a leading space, as the first word's mark."""
        return self.encode_parts([t and _SPACE + t for t in texts])

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids made by ``encode``."""
        return self.decode_part(ids)[1:].decode()

    def decode_part(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def sections(text: str, length: int) -> Iterator[str]:
    """Cut a text before the first word that starts ``length`` characters or more after the last cut."""
    at = 0
    while at < len(text):
        end = _WORD_END.search(text, at + length - 1)
        to = end.end() if end else len(text)
        yield text[at:to]
        at = to


def encode_documents(docs: DataFrame, model_path: str, giant_chars: int = GIANT_CHARS) -> DataFrame:
    """``doc_id, section, ids, exact``: the piece ids of every row of ``docs`` (``doc_id, text``).

    Texts of up to ``giant_chars`` characters have one section, 0; longer ones
    have one for each ``giant_chars`` characters and the rest of the word there,
    to be put together in order.  ``exact`` says that decoding gave back the text.
    Null and empty texts have no pieces.  Repeated rows are encoded each.
    ``model_path`` is read once, on Spark's driver; other columns are not read.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.when(text == "", "").otherwise(F.concat(F.lit(_SPACE), text))
    rows = docs.select(F.col("doc_id").cast("long"), F.lit(0).alias("section"), marked.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc, giant in zip(b["doc_id"], b["text"], strict=True):
                for i, part in enumerate(sections(giant.as_py(), giant_chars)):
                    columns = [pa.array([doc.as_py()], pa.int64()), pa.array([i], pa.int32()), pa.array([part])]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for b in slices(batches, "text", 1 << 20):
            texts = b["text"].to_pylist()
            ids = v.encode_parts(texts)
            exact = [v.decode_part(i) == t.encode() for i, t in zip(ids, texts, strict=True)]
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]))
            columns = [b["doc_id"], b["section"], pa.ListArray.from_arrays(ends, flat), pa.array(exact)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "ids", "exact"])

    schema = "doc_id long, section int, ids array<int>, exact boolean"
    is_giant = F.length("text") > giant_chars + 1
    parts = rows.where(is_giant).mapInArrow(cut, "doc_id long, section int, text string").repartition("doc_id", "section")
    return rows.where(~is_giant).mapInArrow(encode, schema).union(parts.mapInArrow(encode, schema))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, section, text`` for rows of ``encode_documents``; a document's sections join to its text.

    A section's bytes may end inside a character only if the text was not encoded here.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for b in batches:
            parts = zip(b["ids"].to_pylist(), b["section"].to_pylist(), strict=True)
            texts = [v.decode_part(ids)[section == 0 :].decode("utf-8", "replace") for ids, section in parts]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["section"], pa.array(texts, pa.string())], ["doc_id", "section", "text"])

    return encoded.select("doc_id", "section", "ids").mapInArrow(decode, "doc_id long, section int, text string")


def model_file() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of all documents, checked by decoding them."""
    return encode_documents(read_table(spark, tables_dir, "documents"), model_file())
