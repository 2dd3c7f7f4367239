"""How the likeness of fingerprints follows edits and moves."""

import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm.order_minhash import likeness, order_minhash


@pytest.fixture(scope="module")
def alike(spark):
    def compare(a, b):
        row = spark.createDataFrame([(a, b)], "a string, b string")
        prints = row.select(order_minhash(F.col("a")).alias("a"), order_minhash(F.col("b")).alias("b"))
        found = prints.select(likeness(F.col("a"), F.col("b")).alias("near"), F.size("a").alias("size")).first()
        assert found["size"] == 64
        return found["near"]
    return compare


@pytest.mark.parametrize("count", [40, 2000])
def test_moved_parts_lower_the_likeness(alike, count):
    words = [f"w{random.Random(i).randrange(10**6)}" for i in range(count)]
    half, part = count // 2, count // 8
    parts = [words[i:i + part] for i in range(0, count, part)]
    assert alike(" ".join(words), " ".join(words)) == 1
    assert alike(" ".join(words), " ".join(words[half:] + words[:half])) < 0.75
    assert alike(" ".join(words), " ".join(w for p in reversed(parts) for w in p)) < 0.45
    assert alike(" ".join(words), " ".join(words[:half] + ["new"] + words[half:])) > 0.8


def test_one_more_character_hardly_changes_text_without_spaces(alike):
    pick = random.Random(4)
    text = "".join(chr(pick.randrange(0x4E00, 0x5E00)) for _ in range(5000))
    assert alike(text, "新" + text) > 0.9
    assert alike(text, text[2500:] + text[:2500]) < 0.75


def test_tiny_texts_have_whole_fingerprints(alike):
    assert alike("one", "one") == 1 and alike("one", "two") == 0
    assert alike("a b", "b a") == 0
