"""Order MinHash: text fingerprints whose likeness follows the edit distance.

Built from DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

#: Bits of the packed sort keys: place in the text, and hash above it.
PLACE_BITS = 26
PLACE_MASK = (1 << PLACE_BITS) - 1

#: Letters of scripts written without spaces, each of which counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"

#: A run of letters and digits, a letter of those scripts, or a run of other signs.
WORD = (rf"[A-Za-z0-9]++(?![\p{{L}}\p{{M}}\p{{N}}])|[{UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]++"
        r"|[^\s\p{L}\p{M}\p{N}]++")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def order_minhash(text: Column, gram: int = 2) -> Column:
    """Fingerprint of a whole text: an array of 64 numbers below 2**32.

    Words are runs of letters and digits and runs of other signs; in scripts
    without spaces each letter is a word, so that such texts are compared at any
    offset.  ``gram`` neighbours form a k-mer; a text of fewer is one k-mer.  The n-th occurrence of a k-mer gets a hash of its own.

    Each number is a selection of its own: the two k-mers whose hashes follow
    next on one of 64 starting points, which are spread evenly over the circle
    of all hashes.  Both are hashed together in text order, so a number only
    survives if both k-mers stay, in the same order.  As the two can be far
    apart, moving a large part of the text changes many numbers.  A null or
    blank text has an empty fingerprint.
    """
    def hashed(words: Column) -> Column:
        """For every k-mer, its hash above its place."""
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(gram)))
                           .bitwiseAND(_long(~PLACE_MASK)).bitwiseOR(i))

    def numbered(keys: Column) -> Column:
        """The same with a new hash for each occurrence, from keys that are sorted."""
        def same(i: Column, key: Column) -> Column:
            return F.shiftright(F.get(keys, i), PLACE_BITS) == F.shiftright(key, PLACE_BITS)

        def occurrence(key: Column, i: Column) -> Column:
            """How many equal k-mers stand before this one: steps back by halves to the first of them."""
            return i - F.aggregate(halves, i, lambda at, step: F.when(same(at - step, key), at - step).otherwise(at))

        return F.transform(keys, lambda key, i: F.xxhash64(
            F.shiftright(key, PLACE_BITS), F.when(same(i - 1, key), F.when(same(i - 2, key), occurrence(key, i)).otherwise(1))
            .otherwise(0))
            .bitwiseAND(_long(~PLACE_MASK)).bitwiseOR(key.bitwiseAND(_long(PLACE_MASK))))

    def section(key: Column) -> Column:
        """Which of the 64 sections of the circle a key lies in, from -32."""
        return F.shiftright(key, 58).cast("int")

    def together(a: Column, b: Column) -> Column:
        """A hash of two k-mers in text order."""
        place, other = (key.bitwiseAND(_long(PLACE_MASK)) for key in (a, b))
        first, second = (F.shiftright(key, PLACE_BITS) for key in (a, b))
        return F.when(place <= other, F.xxhash64(first, second)).otherwise(F.xxhash64(second, first))

    def selections(keys: Column) -> Column:
        """A number for each section's start, from keys that are sorted."""
        # the first two of each section hold every start's next two
        least = F.filter(keys, lambda key, i: (i < 2) | (section(F.get(keys, i - 2)) != section(key)))

        def starts(ring: Column, key: Column, i: Column) -> Column:
            """The numbers of the starts between the key before this one and this one."""
            low = F.coalesce(section(F.get(ring, i - 1)) + 1, F.lit(-32))
            high = F.when(i < F.size(ring) - 2, section(key)).otherwise(31)
            return F.when(low <= high, _let(together(key, F.get(ring, i + 1)), lambda pair: F.transform(
                F.sequence(low, high), lambda start: F.xxhash64(start, pair).bitwiseAND(_long(0xFFFFFFFF)))))

        # after the last key the circle goes on with the first two; a single k-mer is its own neighbour
        around = _let(least, lambda kept: F.concat(kept, F.array(F.get(kept, F.lit(0)), F.coalesce(
            F.get(kept, F.lit(1)), F.get(kept, F.lit(0))))))
        return _let(around, lambda ring: F.flatten(F.filter(F.transform(
            F.slice(ring, 1, F.size(ring) - 1), lambda key, i: starts(ring, key, i)), lambda n: n.isNotNull())))

    halves = F.array(*(F.lit(1 << b) for b in reversed(range(PLACE_BITS))))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    none = F.array().cast("array<long>")
    return F.coalesce(_let(words, lambda found: F.when(F.size(found) > 0, _let(
        F.sort_array(hashed(found)), lambda keys: _let(F.sort_array(numbered(keys)), selections)))), none)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string, 8 hex digits for each number."""
    return F.lower(F.concat_ws("", F.transform(fingerprint, lambda n: F.lpad(F.hex(n), 8, "0"))))


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared numbers over all numbers of two fingerprints; 1 if both are empty."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, F.lit(1.0)).otherwise(2 * F.size(F.array_intersect(a, b)) / total)


def with_following(docs: DataFrame, add: Callable[[DataFrame, Window], DataFrame], ranges: int) -> DataFrame:
    """Apply ``add(rows, window)`` so that ``lead`` over the window finds the next document by ``doc_id``.

    Rows have ``doc_id, text, place`` and are dealt into up to ``ranges`` ranges
    of ids.  The first document of each range also joins the range before it as
    a guest that ``add`` sees and that is left out afterwards, and the very
    first one joins the last range, so no window spans the corpus.  Null ids
    sort first; documents of one id are ordered by their texts' hash.  Text ids
    are dealt by the number that their first seven bytes form.
    """
    number = F.col("doc_id").cast("long")
    if isinstance(docs.schema["doc_id"].dataType, StringType):
        begin = F.substring(F.col("doc_id").cast("binary"), 1, 7)
        number = F.conv(F.rpad(F.hex(begin), 14, "0"), 16, 10).cast("long")
    order = F.coalesce(number, F.lit(-(1 << 63)).cast("long"))
    rows = docs.select("doc_id", "text", order.alias("place"))
    shares = [i / ranges for i in range(1, ranges)] or [0.0]
    cuts = docs.select(order.alias("place")).agg(
        F.min("place").alias("low"), F.percentile_approx("place", shares, 20 * ranges).alias("cuts")).first()
    if cuts["low"] is None:
        bounds = [0]
    else:
        bounds = sorted({cuts["low"], *cuts["cuts"]})
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    lows = F.array(*(_long(b) for b in bounds))
    found = F.aggregate(F.array(*map(F.lit, steps)), F.lit(-1), lambda at, step: F.when(
        F.get(lows, at + step) <= F.col("place"), at + step).otherwise(at))
    guests = F.when(F.get(lows, F.col("range")) == F.col("place"),
                    F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")),
                            F.struct(F.pmod(F.col("range") - 1, F.lit(len(bounds))).alias("range"),
                                     F.lit(True).alias("guest"))))
    own = F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")))
    dealt = (rows.withColumn("range", found).withColumn("tie", F.xxhash64("text"))
             .select("doc_id", "text", "place", "tie", F.inline(F.coalesce(guests, own))))
    window = Window.partitionBy("range").orderBy("guest", "place", "doc_id", "tie")
    return add(dealt, window).where(~F.col("guest")).drop("place", "tie", "range", "guest")


def edit_likeness(docs: DataFrame, ranges: int) -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare it with its edit and its successor.

    The edit replaces the last quarter of the text's characters by as many from
    the start of the next document (by ``doc_id``; the first follows the last).
    Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Null texts count as empty.
    """
    def compare(rows: DataFrame, window: Window) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        cut = F.floor(F.length("text") / 4).cast("int")
        edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - cut),
                          F.substring(F.col("next"), F.lit(1), cut))
        return (rows.withColumn("text", text).withColumn("next", F.lead("text").over(window))
                .withColumn("edited", edited).drop("next")
                .withColumn("n_chars", F.length("text").cast("long"))
                .withColumn("fingerprint", order_minhash(F.col("text"))).drop("text")
                .withColumn("edited_fingerprint", order_minhash(F.col("edited")))
                .withColumn("next_fingerprint", F.lead("fingerprint").over(window)))

    rows = with_following(docs, compare, ranges)
    return (rows.withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint")))
            .drop("next_fingerprint"))
