"""Rearranged texts against plain slicing, with odd texts."""

import hashlib

from shoplens.llm.fill_in_middle import COUNTED, fill_in_middle, restore_text

TEXTS = [None, "", "a", "𝒳é\n$1 \\2", "line\r\nline\n", "keeps <P> as it is", "x" * COUNTED, "ß𝒳" * COUNTED + "!",
         "<<<", "S>M>", "word " * 50_000]


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, swap = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return len(text), "plain", None, None, text
    if swap % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_slicing_and_restores(spark):
    rows = [(i if i % 13 else None, TEXTS[i % len(TEXTS)], "clash") for i in range(8 * len(TEXTS))]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs).withColumn("restored", restore_text("output", "form")).collect()
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) for r in found]
    assert sorted(got, key=repr) == sorted(((i, *plainly(i, text)) for i, text, _ in rows), key=repr)
    assert all(r["restored"] == r["text"] for r in found)


def test_other_marks_and_empty_table(spark):
    marks = ("$pre\\", "(suf", "mid*")
    docs = spark.createDataFrame([(str(i), "some text of its own") for i in range(40)], "doc_id string, text string")
    found = fill_in_middle(docs, plain_percent=0, suffix_first_percent=50, marks=marks)
    for row in found.withColumn("restored", restore_text("output", "form", marks)).collect():
        assert row["form"] != "plain" and row["restored"] == row["text"]
        assert all(mark in row["output"] for mark in marks)
    assert fill_in_middle(docs.limit(0)).count() == 0
