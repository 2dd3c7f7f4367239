"""E-mail addresses, IP addresses, card and phone numbers in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.personal_data_examples import EXAMPLES
from shoplens.llm.tagger import Tagger, train_tagger

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a tagged span of each kind must look like as a whole.
_FORMS = {"email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), "ip": _IP, "card": _CARD,
          "phone": re.compile(r"\+?\(?[0-9][ ().0-9-]+[0-9]")}
_HINT = re.compile(r"[0-9@]")
#: A word with a digit or an at sign; only such words can be personal data.
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_valid(kind: str, text: str) -> bool:
    """The checks that every span of a kind passes besides its form."""
    if kind == "ip":
        parts = text.split(".")
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        digits = _digits(text)
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    return True


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from each at sign outwards so that long words cost no more than their length."""
    free = 0
    at = text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """Spans found by fixed patterns, leftmost first and without overlap within a kind."""
    if not _HINT.search(text):
        return []
    spans = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return spans


def word_shape(word: str) -> str:
    """Letters as ``a``, digit runs by their length; long runs also tell whether they pass the card check."""
    def run(match: re.Match) -> str:
        length = len(match[0])
        if 13 <= length <= 19:
            return "<card>" if passes_luhn(match[0]) else "<long>"
        return f"<{length}>" if length <= 4 else "<5-8>" if length <= 8 else "<9-12>" if length <= 12 else "<20+>"

    return re.sub(r"[0-9]+", run, re.sub(r"[^\W\d_]+", "a", word))


def word_before(text: str, place: int) -> str:
    """The whole word that ends at ``place`` or before the white space ahead of it; empty if there is none."""
    end = place
    while end and text[end - 1].isspace():
        end -= 1
    start = end
    while start and not text[start - 1].isspace():
        start -= 1
    return text[start:end]


def _chains(text: str) -> list[tuple[list[list[str]], list[tuple[int, int]]]]:
    """Runs of neighbouring words that can be personal data: features and places of their words.

    Words without digit or at sign are never tagged, so the runs between them are independent.
    """
    chains, last = [], None
    for match in _WORD.finditer(text):
        core = match[0].strip(".,;:!?\"'<>[]{}*#$%&|")
        if not core:
            continue
        start = match.start() + match[0].index(core)
        spot = (start, start + len(core))
        if last is None or text[last:start].strip(" .,;:!?\"'<>[]{}*#$%&|"):
            before = word_before(text, start).lower()
            chains.append(([], []))
            previous = f"after {before.strip('.,:;')}" if before else "start"
        shape = word_shape(core)
        chains[-1][0].append(["any", shape, f"{previous} {shape}" if previous.startswith("<") else previous])
        chains[-1][1].append(spot)
        previous, last = f"<{shape}>", spot[1]
    for features, _ in chains:
        for token, following in zip(features, features[1:]):
            token.append(f"before {following[1]}")
    return chains


def parse_example(marked: str) -> tuple[str, list[Span]]:
    """Text and spans of an example such as ``call {phone:+1 (212) 555-0100} now``."""
    text, spans = "", []
    for part in re.split(r"(\{\w+:[^}]*\})", marked):
        if part.startswith("{"):
            kind, inner = part[1:-1].split(":", 1)
            spans.append((kind, len(text), len(text) + len(inner)))
            text += inner
        else:
            text += part
    return text, spans


def train_personal_data_tagger(examples: list[str] = EXAMPLES) -> Tagger:
    """Train the tagger on a small table of marked texts (see :func:`parse_example`)."""
    chains, tags = [], []
    for text, spans in map(parse_example, examples):
        for features, places in _chains(text):
            chains.append(features)
            row = []
            for start, end in places:
                owner = next((s for s in spans if s[1] <= start and end <= s[2] or start <= s[1] < end), None)
                row.append("O" if owner is None else ("B-" if start <= owner[1] else "I-") + owner[0])
            tags.append(row)
    return train_tagger(chains, tags)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text and that have their kind's form and pass its checks."""
    owners, chains, places = [], [], []
    for i, text in enumerate(texts):
        if _HINT.search(text):
            for features, spots in _chains(text):
                owners.append(i)
                chains.append(features)
                places.append(spots)
    found: list[list[Span]] = [[] for _ in texts]
    for owner, tags, spots in zip(owners, tagger.decode(chains), places):
        start = None
        for n, tag in enumerate(tags):
            if tag.startswith("B-"):
                start = n
            if tag != "O" and (n + 1 == len(tags) or not tags[n + 1].startswith("I-")):
                span = (tag[2:], spots[start][0], spots[n][1])
                inside = texts[owner][span[1]:span[2]]
                if _FORMS[span[0]].fullmatch(inside) and is_valid(span[0], inside):
                    found[owner].append(span)
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Personal data in every whole text: ``doc_id, spans``.

    ``spans`` holds ``kind, start, end, by_rule`` in code points, end exclusive,
    sorted by kind (in the order of :data:`KINDS`) and start.  Spans of the
    fixed patterns always stay; the tagger adds those that overlap none of them,
    such as a card number that a neighbouring number hides from the patterns.
    Null and empty texts have no spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("by_rule", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for base, more in zip(map(rule_spans, texts), tagged_spans(texts, tagger)):
                added = [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
                spans = [(*s, True) for s in base] + [(*s, False) for s in added]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "by_rule"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {ids}, spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>")
