"""Token sequences for training: documents cut into pieces of power-of-two length."""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Words in each of the two generations that a task remembers.
REMEMBERED = 600_000
LONG_WORD = 64


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level models use for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def is_wordwise(settings: dict) -> bool:
    """Whether a tokenizer lower-cases, drops white space and splits letters from punctuation.

    Then the words between spaces never influence each other's ids.
    """
    normal, split = settings.get("normalizer") or {}, settings.get("pre_tokenizer") or {}
    steps = split.get("pretokenizers", [])
    return ([n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and not steps[1]["add_prefix_space"]
            and steps[0]["pattern"].get("Regex", "").endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))


class WordIds(dict):
    """Ids of texts as little-endian 32-bit words.

    With a tokenizer that :func:`is_wordwise`, each space-separated chunk is
    encoded once.  Latin words go straight to the model; everything else takes
    the whole tokenizer.  Other tokenizers get every text as a whole.
    A full generation of words is kept aside while the next one fills; words
    that come up again move over, the others are forgotten.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._model = self._tokenizer.model
        self._wordwise = is_wordwise(json.loads(tokenizer))
        self._letters = _byte_letters()
        self._aside: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self._aside.get(chunk)
        if ids is not None:
            pass
        elif len(chunk) > 1 and chunk[-1] in ",." and chunk[-2].isalpha() and chunk[-2] < "ɐ":
            ids = self[chunk[:-1]] + self[chunk[-1]]
        elif chunk.isalpha() and max(chunk) < "ɐ" and unicodedata.is_normalized("NFC", chunk):
            lower = chunk.lower()
            if lower != chunk and lower.isalpha():
                ids = self[lower]
            elif lower == chunk:
                ids = self._pack([t.id for t in self._model.tokenize(
                    chunk.encode().decode("latin-1").translate(self._letters))])
            else:
                ids = self._encode(chunk)
        else:
            ids = self._encode(chunk)
        if len(chunk) <= LONG_WORD:
            if len(self) >= REMEMBERED:
                self._aside = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def _encode(self, chunk: str) -> bytes:
        return self._pack(self._tokenizer.encode(chunk, add_special_tokens=False).ids)

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        if not self._wordwise:
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split(" ")))

    def forget(self) -> None:
        """Drop all words, but not the tokenizer."""
        self.clear()
        self._aside = {}


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The worker's own table; its tokenizer lives on from task to task, its words don't."""
    return WordIds(tokenizer)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as full pieces of ``longest`` and then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1,
                   batch_tokens: int = 65_536) -> DataFrame:
    """Cut every document's tokens into sequences whose lengths are powers of two.

    ``docs`` has ``doc_id, text``; ``tokenizer`` is the JSON text of a tokenizer
    file; ``longest`` and ``batch_tokens`` are powers of two.  ``end_id`` closes
    each document, so a null or empty text gives one sequence of one id.
    Repeated rows are packed each.

    Returns a row per sequence: ``doc_id, start`` (ids of the document before
    it), ``length, ids`` (little-endian 32-bit), ``doc_tokens, sequence_id,
    offset`` and ``batch_id``.  A sequence holds one piece, so ``offset`` is
    always 0, no sequence crosses documents and none needs padding.  Sequences
    of equal length share a bucket, which is cut into batches of
    ``batch_tokens`` ids; only a task's last batch of each length is smaller.
    Each document is packed where it is read, without a shuffle.
    """
    if longest & (longest - 1) or longest < 1 or batch_tokens % longest:
        raise ValueError("longest must be a power of two, and batch_tokens a multiple of it")
    ids_type = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def sequences(batches: Iterator[pa.RecordBatch], words: WordIds) -> Iterator[pa.RecordBatch]:
        sequence = batch_id = TaskContext.get().partitionId() << 40
        buckets: dict[int, tuple[int, int]] = {}  # the open batch of each length and the ids it has room for
        for batch in batches:
            docs_at, starts, lengths, totals, pieces, batch_ids = [], [], [], [], [], []
            for doc, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for length in piece_lengths(total, longest):
                    docs_at.append(doc)
                    starts.append(start)
                    lengths.append(length)
                    totals.append(total)
                    pieces.append(ids[4 * start:4 * (start + length)])
                    start += length
                    number, room = buckets.get(length, (0, 0))
                    if not room:
                        number, room = batch_id, batch_tokens
                        batch_id += 1
                    buckets[length] = number, room - length
                    batch_ids.append(number)
            count = len(pieces)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs_at, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64()),
                 pa.array(np.arange(sequence, sequence + count)), pa.array(np.zeros(count, dtype=np.int64)),
                 pa.array(batch_ids, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "batch_id"])
            sequence += count

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        try:
            yield from sequences(batches, words)
        finally:  # the worker may go on with other work, which needs the memory
            words.forget()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {ids_type}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long, batch_id long")
