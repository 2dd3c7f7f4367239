"""Language of a text, found by compression."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
#: Texts are compressed in pieces of this many bytes, so that their length doesn't change what a sample saves.
PIECE = 1024
LEVEL = 12
#: Clean held-out documents save a larger share than this, gibberish and unknown languages mostly a smaller one.
LEAST_SCORE = 0.03


def language_samples(labelled: DataFrame, texts_per_language: int = 96, excerpt: int = 1024) -> list[tuple[str, str]]:
    """``(language, sample text)`` for each language, the most frequent first.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are left
    out.  A language's sample joins excerpts of ``excerpt`` characters from the
    middle of ``texts_per_language`` texts that a hash picks, which bounds what
    the driver receives whatever the corpus' size.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    pick = F.xxhash64("text", F.lit("sample"))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - excerpt) / 2).cast("int") + 1)
    drawn = (rows.select("lang", F.substring("text", middle, F.lit(excerpt)).alias("part"), pick.alias("pick"))
             .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "part")))
             .where(F.col("place") <= texts_per_language))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    samples = (drawn.groupBy("lang").agg(F.concat_ws("\n", F.sort_array(F.collect_list("part"))).alias("sample"))
               .join(sizes, "lang").orderBy(F.desc("texts"), "lang").collect())
    return [(r["lang"], r["sample"]) for r in samples]


def classifier(samples: list[tuple[str, str]]):
    """A function from a text to ``(language, score, size)``.

    Each language's sample becomes a raw-content dictionary.  The language whose
    dictionary compresses the text's pieces best wins; ties go to the more
    frequent one.  The score is the share of bytes saved against the runner-up,
    whose ``size`` comes with it: 0 for a tie and 1 if there is only one language.
    """
    compressors = []
    for lang, sample in samples:
        content = sample.lower().encode()
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, dict_size=len(content), write_content_size=False, write_dict_id=False)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        compressors.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)))

    def classify(text: str) -> tuple[str, float, int]:
        raw = text.lower().encode()
        pieces = [raw[i:i + PIECE] for i in range(0, len(raw), PIECE)]
        sized = sorted((sum(len(c.compress(piece)) for piece in pieces), place, lang)
                       for place, (lang, c) in enumerate(compressors))
        if len(sized) == 1:
            return sized[0][2], 1.0, sized[0][0]
        return sized[0][2], 1 - sized[0][0] / sized[1][0], sized[1][0]

    return classify


def detect_language(text: Column, samples: list[tuple[str, str]]) -> Column:
    """Column ``struct<lang, score, size>`` for a text column (see :func:`classifier`).

    ``und`` with score 0 stands for a null text, one without any letter, or no
    known language at all.
    """
    @F.pandas_udf("lang string, score double, size long")
    def detect(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = classifier(samples) if samples else None
        for texts in parts:
            found = [(UNKNOWN, 0.0, 0) if t is None or classify is None else classify(t) for t in texts]
            yield pd.DataFrame(found, columns=["lang", "score", "size"])

    return detect(F.when(text.rlike(r"\p{L}"), text))


def keep_known_languages(docs: DataFrame, samples: list[tuple[str, str]],
                         least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents whose language is found with a score above ``least_score``.

    Texts without letters go, and so do gibberish, languages without a sample
    and evenly mixed texts, which several samples compress about equally well.
    Compressed sizes are whole bytes, so a difference of one more byte is
    granted; it decides only for texts of a few words.  All columns stay as
    they are, and repeated rows are judged alike.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    found = rows.withColumn("found", detect_language(F.col("row.text"), samples))
    saved = F.col("found.score") * F.col("found.size") + 1
    return found.where((F.col("found.lang") != UNKNOWN) & (saved > least_score * F.col("found.size"))).select("row.*")
