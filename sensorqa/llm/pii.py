"""Personal data in texts: exact patterns, and a sequence model for what they miss.

E-mail addresses, IP addresses, payment cards and phone numbers in standard
form are found by patterns and checks.  Other written forms, such as a phone
number without its country code, are found by a conditional random field over
word shapes, trained on a small labelled table.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import packed, unpacked
from sensorqa.llm.crf import Crf, train_crf

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

#: Made-up lines with their personal data marked as {kind:text}.
EXAMPLES = (
    "call {phone:555-0134} after six", "phone {phone:(212) 555-0187} or write", "tel {phone:020 7946 0123} office", "tel. {phone:555-0199}",
    "my number is {phone:415-555-0172} thanks", "fax {phone:212.555.0143} please", "ring {phone:555 0111} today", "reach us {phone:1-800-555-0166} free",
    "mobile {phone:07700 900123} only", "{phone:(303) 555-0120}", "{phone:415-555-0108} ask for Ann", "cell {phone:303.555.0177}",
    "card {card:4111.1111.1111.1111} expires", "pay with {card:4111-1111--1111-1111} now", "visa {card:5500/0000/0000/0004} please", "card {card:4111_1111_1111_1111} ok",
    "mail {email:ann @ example.com} soon", "write to {email:bob @ example.org} please", "contact {email:eve@localhost} there", "send {email:info @ example.net}",
    "host {ip:10 . 0 . 0 . 1} down", "server {ip:192,168,0,12} up", "ping {ip:172-16-0-9} again",
    "version 4.0. of the licence", "Version 2.0. applies", "in 1999 there were 25 people", "page 12 of 300", "the year 2021 was long", "chapter 7 verse 12",
    "from 10 to 20 percent", "it costs 19.99 today", "at 12:30 on 2024-05-01 we met", "on 01/02/2023 he left", "room 101 is free", "about 3,000,000 people",
    "token = \"9af3b27c41de\" here", "id 48392017 was closed", "order 9807915762804490 shipped", "number 5927243074273351 stands", "since 1950-1960 nothing",
    "score 3-2 after 90 minutes", "model A4-200 is new", "1 2 3 4 5 6 7 8", "sections 4.1.2 and 4.1.3", "ISBN 978-3-16-148410-0 in print", "@ home", "follow @ann today",
    "7 7 7 7", "100 200 300", "12 eggs and 6 apples", "a1b2 c3d4 e5f6", "0.25 0.5 0.75",
)

#: Phone numbers without a country code as people write them, # for a digit.
PHONE_FORMS = (
    "### ### ####", "###-###-####", "###.###.####", "(###) ###-####", "(###) ### ####", "### ####", "###-####", "#######", "##########", "###########",
    "### ########", "### #### ####", "#### #######", "#### ######", "##### ######", "#### ### ####", "###/#######", "####/######", "## ## ## ## ##",
)
#: Words before a phone number, and words before other numbers written alike.
PHONE_LEADS = ("call", "phone", "tel", "telefon", "mobile", "cell", "ring", "fax", "dial", "text", "contact", "whatsapp", "number is", "call me at", "reach us on", "or")
OTHER_LEADS = ("order", "id", "invoice", "code", "ref", "size", "about", "from", "with", "of", "the", "item", "paid", "account", "key", "number", "population", "was", "and", "to", "in")
ENDS = ("", "now", "please", "today", "for details", "and ask", "people", "was found")


def phone_lines() -> list[str]:
    """Each written form after words that announce a phone number, marked, and after other words, not marked."""
    lines = []
    for i, form in enumerate(f.replace("#", "5") for f in PHONE_FORMS):
        lines += [f"{lead} {{phone:{form}}} {ENDS[(i + j) % len(ENDS)]}" for j, lead in enumerate(PHONE_LEADS)]
        lines += [f"{lead} {form} {ENDS[(i + j) % len(ENDS)]}" for j, lead in enumerate(OTHER_LEADS)]
    return lines


_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_MARKS = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"\S+")
#: Characters read around a digit or @ sign, as context for the sequence model.
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ sign so that time stays in proportion to the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL)) + free
        found = _DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield "email", start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Personal data in standard form, by kind, then by place."""
    out = list(_emails(text))
    if _MARKS.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                out.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = _DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
                out.append(("phone", *m.span()))
    return out


def _shape(word: str) -> str:
    """The word with letters as a and digits as their count."""
    return re.sub("[0-9]+", lambda m: str(min(len(m[0]), 9)), re.sub(r"[^\W\d_]+", "a", word))


def token_features(words: Sequence[str]) -> list[list[str]]:
    """Shape features of each word and its neighbours, and for numbers the last word before them."""
    bare = [w.strip(".,;:!?\"'%&*$#") for w in words]
    shapes = ["^", *map(_shape, bare), "$"]
    lower = ["^", *(b.lower() if b.isalpha() and len(b) < 9 else "" for b in bare), "$"]
    digits = [sum(c.isdecimal() for c in b) for b in bare]
    leads = list(accumulate(zip(lower[1:-1], digits), lambda lead, own: lead if own[1] else own, initial=("", 0)))
    return [["any", f"s={shapes[i]}", f"d={min(digits[i - 1], 17)}", f"s-={shapes[i - 1]}", f"s+={shapes[i + 1]}", f"s-s={shapes[i - 1]} {shapes[i]}",
             f"ss+={shapes[i]} {shapes[i + 1]}", f"w-={lower[i - 1]}", f"w={lower[i]}",
             *([f"l={leads[i - 1][0]}"] if digits[i - 1] else [])] for i in range(1, len(words) + 1)]


def train_tagger(examples: Sequence[str] = (*EXAMPLES, *phone_lines())) -> Crf:
    """Trains on lines with marked personal data; state 0 is other text, then each kind's first and later words."""
    sequences, states = [], []
    for line in examples:
        words, own = [], []
        for kind, marked, plain in re.findall(r"\{(\w+):([^}]*)\}|([^{]+)", line):
            part = (marked or plain).split()
            first = 1 + 2 * KINDS.index(kind) if kind else 0
            words += part
            own += [first + (1 if kind and i else 0) for i in range(len(part))]
        sequences.append(token_features(words))
        states.append(np.array(own))
    return train_crf(sequences, states, 1 + 2 * len(KINDS))


def _plausible(kind: str, text: str) -> bool:
    digits = _DIGITS.sub("", text)
    if kind != "email" and any(c.isalpha() for c in text):
        return False
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    if kind == "ip":
        parts = [p for p in _DIGITS.split(text) if p]
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return "@" in text.strip("@")


def _windows(text: str) -> Iterator[list[tuple[int, int]]]:
    """The whole words around digits and @ signs, near ones together."""
    low, high = 0, -1
    for m in _MARKS.finditer(text):
        if high >= 0 and m.start() - CONTEXT_CHARS > high:
            yield [t.span() for t in _TOKEN.finditer(text, low, high)]
            high = -1
        if high < 0:
            low = max(m.start() - CONTEXT_CHARS, 0)
            while low and not text[low - 1].isspace():
                low -= 1
        if m.end() + CONTEXT_CHARS > high:
            cut = _TOKEN.match(text, m.end() + CONTEXT_CHARS - 1)
            high = cut.end() if cut else m.end() + CONTEXT_CHARS
    if high >= 0:
        yield [t.span() for t in _TOKEN.finditer(text, low, high)]


def find_spans(texts: Sequence[str | None], tagger: Crf) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans and the further spans of the tagger, which overlap none of them."""
    texts = [t or "" for t in texts]
    base, windows = [pattern_spans(t) for t in texts], []
    for i, text in enumerate(texts):
        windows += [(i, w) for w in _windows(text) if w]
    more: list[list[Span]] = [[] for _ in texts]
    starts = [sorted(a for _, a, _ in b) for b in base]
    reach = [list(accumulate((e for _, _, e in sorted(b, key=lambda s: s[1])), max, initial=0)) for b in base]
    tags = tagger.decode([token_features([texts[i][a:b] for a, b in w]) for i, w in windows])
    for (i, words), states in zip(windows, tags):
        at = 0
        while at < len(words):
            end = at + 1
            if states[at]:
                kind = (states[at] - 1) // 2
                while end < len(words) and states[end] == 2 + 2 * kind:
                    end += 1
                start, stop = words[at][0], words[end - 1][1]
                raw = texts[i][start:stop]
                start += len(raw) - len(raw.lstrip(".,;:!?\"'%&*$#"))
                stop -= len(raw) - len(raw.rstrip(".,;:!?\"'%&*$#"))
                free = reach[i][bisect_left(starts[i], stop)] <= start
                if start < stop and free and _plausible(KINDS[kind], texts[i][start:stop]):
                    more[i].append((KINDS[kind], start, stop))
            at = end
    return list(zip(base, more))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


ADDED = (*(f"n_{k}" for k in KINDS), "base_spans", "spans")


def mark_personal_data(docs: DataFrame, text_col: str = "text", examples: Sequence[str] = (*EXAMPLES, *phone_lines())) -> DataFrame:
    """All rows of ``docs`` with the personal data in their texts.

    Adds the number of pattern matches per kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), their places as ``base_spans`` and all places,
    those of the sequence model included, as ``spans``: ``kind:start:end`` in
    characters, end exclusive, comma-joined, by kind and start.  Null texts
    count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train_tagger(examples))

    @F.pandas_udf(", ".join([*(f"n_{k} long" for k in KINDS), "base_spans string", "spans string"]))
    def find(texts: pd.Series) -> pd.DataFrame:
        found = find_spans(texts, shared.value)
        counts = {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in found] for k in KINDS}
        return pd.DataFrame(counts | {"base_spans": [_listed(b) for b, _ in found], "spans": [_listed(b + m) for b, m in found]})

    return unpacked(packed(docs).withColumn("p", find(F.col("doc")[text_col])).select("doc", "p.*"), *ADDED)
