"""Benchmark passages inside documents, found by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.sources.workspace import Workspace
from shoplens.llm.words import WordHasher, gram_hashes, mixed

#: Sets the hashes of whole short items apart from those of ordinary runs.
_WHOLE = np.uint64(0xA5A5A5A5A5A5A5A5)


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each run of ``window`` hashes; the last one wins ties."""
    count = len(grams) - window + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64)
    best, place = grams[:count], np.arange(count)
    for i in range(1, window):
        other = grams[i:i + count]
        place = np.where(other <= best, np.arange(count) + i, place)
        best = np.minimum(best, other)
    return np.unique(place)


def benchmark_overlap(docs: DataFrame, items: DataFrame, work: Workspace, span: int = 10,
                      gram: int = 8, filter_bits: int = 23) -> DataFrame:
    """Which words of each document lie in a passage of ``span`` words that an item has too.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    An item of fewer than ``span`` words counts as one passage; one without
    words is ignored.  ``docs`` has ``doc_id, text``, ``items`` has ``item_id,
    text``; null texts have no words.

    Returns a row per document: ``doc_id, text_key, n_words, n_hit, item_ids``
    (distinct non-null ids, sorted as strings; null if nothing is hit).

    Both sides keep the smallest hash of every ``span - gram + 1`` runs of
    ``gram`` words, so each shared passage of ``span`` words has a common
    fingerprint.  Fingerprints are joined, and each hit is extended by comparing
    the neighbouring words.  A bitmap of ``2 ** filter_bits`` bits over the
    items' fingerprints spares documents without hits the shuffle; a larger
    benchmark only lets more candidates through to the join.
    """
    margin = span - gram
    known = work.store(items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        lambda batches: _item_fingerprints(batches, span, gram),
        "item_id string, size int, print long, before array<long>, after array<long>"))
    short = sorted(r["size"] for r in known.where(F.col("size") < 0).select("size").distinct().collect())
    bitmap = _bitmap(known, filter_bits)
    ids = docs.schema["doc_id"].dataType.simpleString()
    found = work.store(docs.select("doc_id", "text").mapInArrow(
        lambda batches: _document_fingerprints(batches, span, gram, [-s for s in short], bitmap),
        f"row long, doc_id {ids}, text_key long, n_words long, "
        "place int, print long, before array<long>, after array<long>"))

    # a passage that an item repeats, or that many items share, is one row
    other = known.groupBy("print", "size", "before", "after").agg(F.collect_set("item_id").alias("items")).select(
        "print", "items", F.abs("size").alias("size"), F.when(F.col("size") < 0, 0).otherwise(margin).alias("needed"),
        F.col("before").alias("before2"), F.col("after").alias("after2"))
    hits = (found.where(F.col("print").isNotNull()).join(other, "print")
            .withColumn("left", _common("before", "before2")).withColumn("right", _common("after", "after2"))
            .where(F.col("left") + F.col("right") >= F.col("needed")))
    places = F.sequence(F.col("place") - F.col("left"), F.col("place") + F.col("size") + F.col("right") - 1)
    merged = hits.groupBy("row").agg(F.collect_set(places).alias("places"),
                                     F.collect_set("items").alias("item_sets"))
    counted = merged.select("row", F.sort_array(F.array_distinct(F.flatten("item_sets"))).alias("item_ids"),
                            F.size(F.array_distinct(F.flatten("places"))).cast("long").alias("n_hit"))
    return (found.where(F.col("print").isNull()).select("row", "doc_id", "text_key", "n_words")
            .join(counted, "row", "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    "item_ids"))


def drop_contaminated(docs: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """Documents that share no passage with an item, with all their columns."""
    hit = (benchmark_overlap(docs, items, work).where(F.col("n_hit") > 0)
           .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct())
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    same = rows["row.doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(rows["row.text"]) == hit["hit_key"])
    return rows.join(hit, same, "left_anti").select("row.*")


def _common(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def _bitmap(known: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with the bit of each fingerprint's lowest ``bits`` bits set."""
    low = F.col("print").bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    words = (known.groupBy(F.shiftright(low, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(print & 63 AS INT))")).alias("set")).collect())
    bitmap = np.zeros(1 << (bits - 6), dtype=np.int64)
    for row in words:
        bitmap[row["word"]] = row["set"]
    return bitmap


def _is_set(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    low = prints & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap.view(np.uint64)[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)


def _sides(words: np.ndarray, places: np.ndarray, size: int, margin: int) -> tuple[pa.Array, pa.Array]:
    """The words before (nearest first) and after each run, up to ``margin`` of them."""
    signed = words.view(np.int64)
    before = [signed[max(0, p - margin):p][::-1] for p in places]
    after = [signed[p + size:p + size + margin] for p in places]
    kind = pa.list_(pa.int64())
    return pa.array(before, kind), pa.array(after, kind)


def _item_fingerprints(batches: Iterator[pa.RecordBatch], span: int, gram: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for item, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            words = hasher(text.as_py() or b"")
            if not len(words):
                continue
            if len(words) < span:  # a negative size marks a whole short item
                size, places = -len(words), np.zeros(1, dtype=np.int64)
                prints = mixed(gram_hashes(words, len(words)) ^ _WHOLE)
                before, after = _sides(words, places, len(words), 0)
            else:
                grams = gram_hashes(words, gram)
                places = winnow(grams, span - gram + 1)
                size, prints = gram, grams[places]
                before, after = _sides(words, places, gram, span - gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array([item.as_py()] * len(prints), pa.string()), pa.array([size] * len(prints), pa.int32()),
                 pa.array(prints.view(np.int64)), before, after], ["item_id", "size", "print", "before", "after"])


def _document_fingerprints(batches: Iterator[pa.RecordBatch], span: int, gram: int, short: list[int],
                           bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row without fingerprint for each document, and one for each fingerprint that an item may have."""
    hasher = WordHasher()
    row = TaskContext.get().partitionId() << 40
    names = ["row", "doc_id", "text_key", "n_words", "place", "print", "before", "after"]
    kind = pa.list_(pa.int64())
    for batch in batches:
        heads = []
        for doc, text in enumerate(batch.column(1).cast(pa.binary())):
            raw = text.as_py()
            words = hasher(raw or b"")
            key = 42 if raw is None else xxhash.xxh64_intdigest(raw, 42)
            heads.append((row, np.uint64(key).astype(np.int64), len(words)))
            grams = gram_hashes(words, gram)
            places = winnow(grams, span - gram + 1)
            runs = [(gram, places, grams[places], span - gram)]
            for size in short:
                prints = mixed(gram_hashes(words, size) ^ _WHOLE)
                runs.append((size, np.arange(len(prints)), prints, 0))
            for size, places, prints, margin in runs:
                maybe = _is_set(bitmap, prints)
                if maybe.any():
                    places, prints = places[maybe], prints[maybe]
                    before, after = _sides(words, places, size, margin)
                    count = len(places)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row] * count, pa.int64()), pa.nulls(count, batch.column(0).type),
                         pa.nulls(count, pa.int64()), pa.nulls(count, pa.int64()),
                         pa.array(places.astype(np.int32)), pa.array(prints.view(np.int64)), before, after], names)
            row += 1
        if heads:
            rows, keys, counts = (np.array(x, dtype=np.int64) for x in zip(*heads))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column(0), pa.array(keys), pa.array(counts), pa.nulls(len(rows), pa.int32()),
                 pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), kind), pa.nulls(len(rows), kind)], names)
