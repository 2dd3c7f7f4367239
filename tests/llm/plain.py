"""Plain, quadratic versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
import zlib

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return WORD.findall(ascii_lower(text or ""))


def fingerprint(text: str | None) -> int:
    parts = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    shingles = [" ".join(parts[i:i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[tuple[int, int]], radius: int = 4) -> dict[int, int]:
    """Smallest reachable id for each ``(id, fingerprint)``, over all pairs."""
    ids: dict[int, int] = {}
    for doc, value in prints:
        ids[value] = min(doc, ids.get(value, doc))
    values = list(ids)
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= radius:
                low, high = sorted((top(a), top(b)), key=ids.get)
                root[high] = low
    return {doc: ids[top(value)] for doc, value in prints}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def passes_luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    text, spans = text or "", []
    digits = lambda s: len(re.findall("[0-9]", s))
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= digits(s) <= 19 and passes_luhn(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= digits(s) <= 15)}
    for kind, (pattern, check) in checks.items():
        spans += [(kind, *m.span()) for m in re.finditer(pattern, text) if check(m[0])]
    return spans


def url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple[str, str, str | None, str | None]:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def overlap(text: str | None, items: list[tuple[str, str | None]], span: int = 10) -> tuple[int, int, list[str]]:
    """Word count, hit words and ids of the items that share a passage."""
    own, hit, found = words(text), set(), set()
    for item, content in items:
        theirs = words(content)
        size = min(span, len(theirs))
        grams = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    own = words(text)
    return sorted((i, label) for phrase, label in phrases.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split())


def crc32(data: bytes) -> int:
    return zlib.crc32(data)
