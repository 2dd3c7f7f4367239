"""Inputs around sizes at which results must not change their rule."""

import json
import os
import time

import pytest
from tokenizers import Tokenizer

from shoplens.llm.decontamination import benchmark_overlap
from shoplens.llm.language import PIECE, classifier
from shoplens.llm.order_minhash import edit_likeness, likeness, order_minhash
from shoplens.llm.packing import is_wordwise, pack_documents
from shoplens.llm.personal_data import word_before
from shoplens.llm.queries import tokenizer_json
from shoplens.sources.workspace import Workspace
from tests.llm.corpus import ENGLISH, GERMAN, ITEM


def test_repeated_words_do_not_multiply(spark):
    """One document and one item of the same word over and over, and a prompt that thousands of items share."""
    docs = spark.createDataFrame([(1, "again " * 20_000), (2, f"so {ITEM} it was")], "doc_id long, text string")
    items = [("many", "again " * 2000)] + [(f"{i:04}", f"{ITEM} number {i}") for i in range(3000)]
    start = time.monotonic()
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string"), Workspace(spark, "test"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert time.monotonic() - start < 60
    assert (rows[1]["n_hit"], rows[1]["item_ids"]) == (20_000, ["many"])
    assert rows[2]["n_hit"] == len(ITEM.split()) and rows[2]["item_ids"] == [f"{i:04}" for i in range(3000)]


def test_score_does_not_jump_with_length():
    classify = classifier([("en", " ".join(ENGLISH * 40)), ("de", " ".join(GERMAN * 40))])
    text = " ".join(ENGLISH[i * i % 19] for i in range(3000))
    for size in (PIECE, 2 * PIECE, 8 * PIECE):
        below, above = (classify(text[:size + step]) for step in (-1, 1))
        assert below[0] == above[0] == "en" and abs(below[1] - above[1]) < 0.05


def test_whole_word_before_a_place():
    text = "see " + "x" * 5000 + " \n 123"
    assert word_before(text, text.index("123")) == "x" * 5000
    assert word_before("  12", 2) == "" == word_before("12", 0)


@pytest.mark.parametrize("size", [11, 12, 13, 400])
def test_long_word_counts_as_one_word(spark, size):
    """One changed word among a hundred has the same small effect, however long it is."""
    words = [f"word{i}" for i in range(100)]
    texts = [" ".join([*words[:50], middle, *words[50:]]) for middle in ("a" * size, "b" * size)]
    rows = spark.createDataFrame([tuple(texts)], "a string, b string")
    assert rows.select(likeness(order_minhash(rows["a"]), order_minhash(rows["b"]))).first()[0] > 0.85


def test_text_ids_follow_each_other(spark):
    docs = spark.createDataFrame([("a10", "one two three four"), ("a1", "five six seven"), ("b", "eight nine")],
                                 "doc_id string, text string")
    found = {r["doc_id"]: r["edited"] for r in edit_likeness(docs, 4).collect()}
    assert found == {"a1": "five six se" + "one", "a10": "one two three f"[:14] + "eigh", "b": "eight ni" + "fi"}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_tokenizer_gives_its_own_ids(spark, name):
    settings = tokenizer_json(os.environ["TOKENIZER_DIR"], name)
    assert is_wordwise(json.loads(settings)) == name.startswith("word")
    text = "Two words,  and\n\ttwo more: naïve 12.5 <b>"
    ids = b"".join(r["ids"] for r in pack_documents(
        spark.createDataFrame([(1, text)], "doc_id long, text string"), settings).orderBy("start").collect())
    own = [*Tokenizer.from_str(settings).encode(text, add_special_tokens=False).ids, 1]
    assert ids == b"".join(i.to_bytes(4, "little") for i in own)


def test_batches_hold_sequences_of_one_length(spark):
    docs = spark.createDataFrame([(i, "word " * (i * 7 % 90)) for i in range(400)], "doc_id long, text string").coalesce(2)
    found = pack_documents(docs, tokenizer_json(), longest=64, batch_tokens=256).toPandas()
    assert (found.groupby("batch_id")["length"].nunique() == 1).all()
    batches = found.groupby("batch_id")["length"].agg(["first", "sum"])
    assert (batches["sum"] <= 256).all() and ((batches["sum"] < 256).groupby(batches["first"]).sum() <= 2).all()
