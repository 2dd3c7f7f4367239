"""Fill-in-the-middle texts: training texts whose middle part is moved to the end.

A model that continues such a text learns to fill a gap between a given prefix
and suffix.  All cutting is done by regular expressions over whole characters
(code points), inside Spark: one count gives a text's length ``n``, and one
match of a pattern made for the row, ``(.{a}+)(.{b-a}+)(.*+)``, captures prefix,
middle and suffix.  The possessive quantifiers never step back, so a match takes
one pass however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Marks in front of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

#: Characters that one match of the count takes at a time, so that counting needs no string per character.
COUNTED = 4096


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange every text of ``docs`` (``doc_id, text``).

    Returns ``doc_id, text, n, form, prefix_chars, middle_chars, output``, one
    row per row of ``docs``.  Both cuts fall anywhere in the text with equal
    chance; they and the form follow from ``seed`` and ``doc_id`` alone, so a
    repeated run gives the same texts.  Forms: ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first, for ``suffix_first_percent`` of the texts) and
    ``plain`` (unchanged, for ``plain_percent``, for empty texts and for texts
    that hold a mark already).  A null text counts as empty, a null id as the
    empty text; repeated rows give repeated results; other columns are dropped.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    sized = docs.select("doc_id", text.alias("text"), digest.alias("digest")).withColumn("n", count_characters("text"))

    def draw(number: int) -> Column:
        return F.conv(F.substring("digest", 8 * number + 1, 8), 16, 10).cast("long")

    cuts = [draw(i) % (F.col("n") + 1) for i in (0, 1)]
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains("text", F.lit(mark))
    form = (F.when((F.col("n") == 0) | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = sized.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"),
                       F.greatest(*cuts).alias("b"))
    moved = F.col("form") != "plain"
    parts = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)", F.col("a"), F.col("b") - F.col("a"))
    prefix, suffix, middle = (_literal_replacement(mark) for mark in marks)
    arranged = F.when(F.col("form") == "spm", f"{suffix}$3{prefix}$1{middle}$2").otherwise(
        f"{prefix}$1{suffix}$3{middle}$2")
    return cut.select("doc_id", "text", "n", "form", F.when(moved, F.col("a")).alias("prefix_chars"),
                      F.when(moved, F.col("b") - F.col("a")).alias("middle_chars"),
                      F.when(moved, F.regexp_replace("text", parts, arranged)).otherwise(F.col("text")).alias("output"))


def restore_text(output: str, form: str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text from the columns ``output`` and ``form``.

    It is exact: a rearranged text holds no mark but the three that were put in.
    """
    prefix, suffix, middle = (rf"\Q{mark}\E" for mark in marks)
    return (F.when(F.col(form) == "psm", F.regexp_replace(
                output, F.lit(rf"(?s)\A{prefix}(.*?){suffix}(.*?){middle}(.*+)"), F.lit("$1$3$2")))
            .when(F.col(form) == "spm", F.regexp_replace(
                output, F.lit(rf"(?s)\A{suffix}(.*?){prefix}(.*?){middle}(.*+)"), F.lit("$2$3$1")))
            .otherwise(F.col(output)))


def count_characters(text: str) -> Column:
    """Number of code points of a non-null text column: whole blocks first, then what is left."""
    blocks = F.regexp_count(text, F.lit(f"(?s).{{{COUNTED}}}"))
    rest = F.regexp_extract(text, rf"(?s)\A(?:.{{{COUNTED}}})*+(.*+)", 1)
    return blocks.cast("long") * COUNTED + F.regexp_count(rest, F.lit("(?s)."))


def _literal_replacement(mark: str) -> str:
    """A mark as replacement text, in which ``\\`` and ``$`` have a meaning of their own."""
    return mark.replace("\\", "\\\\").replace("$", "\\$")
