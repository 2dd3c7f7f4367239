"""A small made-up corpus: all names, numbers and keys in it are invented for the tests."""

from __future__ import annotations

import random

ENGLISH = "the of and to in that is was for with this have from they which their would there what about".split()
GERMAN = "der die und das ist nicht mit sich auf eine werden durch zwischen können über schließlich größe".split()
ITEM = "seven brown foxes quietly carried nine small lanterns across the frozen river before dawn broke"
# invented key, as a careless commit would show it
TOKEN = 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'

BENCHMARK = [(1, ITEM), (2, "Short item, five words only"), (3, None), (4, "?!"), (5, "grüße und küsse " * 5)]

PAGES = [
    (1, "http://a.example.org/es/7?x=1"), (2, "https://EXAMPLE.org/en/12#top"), (3, "http://example.org/en/2"),
    (4, "http://shop.example.com/fr/1"), (5, "http://com/de/"), (6, "http://badexample.org"), (7, None), (8, "no url"),
    (9, "x://y.net/://z.org/es/"), (1, "http://a.example.org/es/7?x=1"), (10, ""), (11, "http://notexample.org/es/3"),
]


def documents() -> list[tuple]:
    pick = random.Random(5)

    def text(words, count):
        return " ".join(pick.choices(words, k=count)).capitalize() + "."

    base = text(ENGLISH, 400)
    texts = [text(ENGLISH if i % 3 else GERMAN, pick.randint(30, 300)) for i in range(30)]
    texts += [base, base, base.replace("about", "ABOUT", 1), base + " end", base.replace(" what ", " when ", 1)]
    texts += [None, "", " \t\n", "12 34", "É", "the the the the the the", "x" * 30_000, text(GERMAN, 20_000)]
    texts += [f"{text(ENGLISH, 40)} {ITEM.upper()}!", f"In short: {ITEM[20:75]}", "short item five words only, twice: "
              "Short item - five words only", "grüße und küsse grüße und küsse grüße und küsse grüße"]
    texts += [f"{text(ENGLISH, 20)} {TOKEN} {text(ENGLISH, 20)}",
              "commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b fixes it"]
    texts += ["Mail a.b@example.com.c_d@example.net, @x, a@b or +1 (212) 555-0147 4111 1111 1111 1111 and 10.0.0.256 "
              "1.2.3.4.5.6.7.8", "953013749 4111111111111111 next", "+" + "1" * 5000, "a" * 5000 + "@"]
    texts += ["Licensed under CC BY-NC 4.0. cc by nc cc-by-nc", "Released under the MIT License.\nApache License, "
              "Version 2.0; SPDX-License-Identifier: GPL-3.0-only", "mit der Lizenz"]
    texts += ["<|endoftext|>The naïve Cafe\u0301's ΣΑΣ ǅ 𝒳 it's 3.5 x\u2003y\u001cz <|startoftext|>a,"]
    rows = [(i * 3, t, "de" if t and " und " in t else "en", f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[0], (1000, texts[1], None, None, None)]


def write_corpus(spark, folder: str, rows: bool = True) -> str:
    docs = documents() if rows else []
    # columns whose names the operators use themselves must do no harm
    docs = [(*r, "other", 7) for r in docs]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, "
                                "fingerprint string, row int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK if rows else [], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    spark.createDataFrame(PAGES if rows else [], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder
