"""Licence signatures: none is lost before its pattern is tried."""

import re

import pytest

from shoplens.llm.licenses import FAR, find_licenses, license_signatures
from shoplens.sources.workspace import Workspace


def example(pattern: str, choice: int) -> str:
    """A text that fits a signature, without optional parts; ``choice`` takes the first or last alternative."""
    text = pattern.replace(FAR, " word").replace("[a-z]*", "")
    text = re.sub(r"\[(.)[^]]*\]\??", r"\1", text)
    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\??)", lambda m: "" if m[2] else m[1].split("|")[choice], text, count=1)
    return text.replace("?", "")


@pytest.fixture(scope="module")
def labels(spark):
    def find(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: {d.label for d in r.detections or []} for r in find_licenses(
            docs, Workspace(spark, "licenses")).collect()}
        return [found[i] for i in range(len(texts))]
    return find


def test_every_signature_finds_its_own_example(labels):
    rules = [r for r in license_signatures() if not r.phrase]
    texts = [example(r.pattern, choice) for r in rules for choice in (0, -1)]
    for rule, text in zip([r for r in rules for _ in range(2)], texts):
        assert re.fullmatch(rule.pattern, text), (rule, text)
        assert all(k in f" {text} " for k in rule.keywords), (rule, text)
    assert [t for t, found in zip(texts, labels(texts)) if not found] == []


def test_statements_without_the_word_license(labels):
    assert labels(["Released under GPL 3.0", "Distributed under BSD 3-Clause", "MIT No Attribution",
                   "Creative\nCommons Attribution", "Creative-Commons Attribution"]) == [
        {"gpl-3"}, {"bsd-3"}, {"mit-0"}, {"cc-by"}, {"cc-by"}]


MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files, to deal in the Software without restriction, and to permit persons to whom the Software is "
       "furnished to do so")
BSD = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that "
       "the following conditions are met: ")
NEITHER = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
           "products derived from this software without specific prior written permission.")
ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
       "granted")
EXCERPTS = [
    (MIT + ", subject to the following conditions:", "mit"),
    ("Permission is hereby granted, free of charge", "mit"),
    (MIT + '. THE SOFTWARE IS PROVIDED "AS IS"', "mit-0"),
    (BSD, "bsd"),
    (BSD + NEITHER, "bsd-3"),
    (BSD + "All advertising materials mentioning features or use of this software must display this: " + NEITHER, "bsd-4"),
    (BSD + "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE AUTHOR", "bsd-2"),
    (ISC + ", provided that the above copyright notice appears", "isc"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
     "of the License, or (at your option) any later version", "gpl-3"),
    ("GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
     "lgpl-2.1"),
    ('Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
     'on an "AS IS" BASIS', "apache-2"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
]


def test_licence_texts_that_do_not_name_the_licence(labels):
    found = labels([text for text, _ in EXCERPTS])
    assert [(text, f) for (text, label), f in zip(EXCERPTS, found) if label not in f] == []
    assert all(f == {label} for (_, label), f in zip(EXCERPTS, found) if not label.startswith(("gpl", "lgpl")))


def test_look_alikes_are_no_licences(labels):
    texts = ["int cc = 0;", "CC: By the way", "the ruby licence of 1890", "CC-Zero is a band"]
    assert labels(texts) == [set()] * len(texts)
    assert labels(["released under CC0", "CC BY 4.0", "distributed under the Ruby License"]) == [{"cc0"}, {"cc-by"}, {"ruby"}]


def test_parts_of_a_licence_text_at_any_distance(labels):
    gap = " clause" * 60_000
    assert labels([BSD + gap + " " + NEITHER, BSD + gap[:1700] + " " + NEITHER]) == [{"bsd-3"}] * 2
    assert labels([BSD + gap[:70] + ". " + BSD + NEITHER]) == [{"bsd", "bsd-3"}]
