"""Personal data against the plain patterns; all data here is made up."""

from __future__ import annotations

import random
import re

from corpus import SCHEMA, empty_docs, odd_rows

from sensorqa.llm import pii
from sensorqa.llm.pii import EXAMPLES, find_spans, luhn, mark_personal_data, pattern_spans, train_tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_patterns_equal_the_plain_expressions_on_random_texts():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", "+", "+1", " ", "12", "255", "256", "1.2.3.4", "4111 1111 1111 1111", "(212) 555-0134", "é", "x@y.zz", "%", "00000007", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_time_in_proportion():
    for text in ("a" * 300_000, "@" * 300_000, "1" * 300_000, "a." * 200_000, "+1" + " " * 300_000, "1." * 200_000):
        pattern_spans(text)


def test_the_tagger_adds_other_written_forms_only():
    tagger = train_tagger()
    held = [
        "please call 555-7479 now", "Tel: (303) 555-0161.", "in 2020 we had 300 of 4000", "released in version 3.1 today", "ring +1 (212) 555-0134 now", ""]
    found = [[t[a:b] for _, a, b in more] for t, (_, more) in zip(held, find_spans(held, tagger))]
    assert found == [["555-7479"], ["(303) 555-0161"], [], [], [], []]
    plain = [re.sub(r"\{\w+:([^}]*)\}", r"\1", e) for e in EXAMPLES]
    marked = [re.findall(r"\{\w+:([^}]*)\}", e) for e in EXAMPLES]
    right = sum(bool(m) == bool(b or more) for m, (b, more) in zip(marked, find_spans(plain, tagger)))
    assert right >= 0.9 * len(plain)


def test_held_out_phone_lines():
    """Lines with other wording than the training lines: at least 0.9 of the numbers are found whole, and 0.9 of the finds are right."""
    numbers = ["415 555 0199", "0171 5550123", "030 55501234", "07911 123456", "(303) 555-0142", "212-555-0147", "040/5550177", "089 5550 1234"]
    lines = [(before.format(n), n) for n in numbers for before in ("you can call {} tonight", "Phone: {}.", "her mobile {} rings", "office tel {} or visit")]
    lines += [(text, None) for text in (
        "key AKIA1234567890ABCD is set", "order 2023 1100 4500 shipped", "a population of 120 000 people", "ref AB12 345 6789", "paid 1 200 000 euro", "in 1999 and 2004 it rained",
        "invoice 48213377 is closed", "hash 1f3a5550199 matches", "between 100 200 and 3000", "the code 415 555 019 failed", "lines 1200-1450 were cut", "size 100 200 3000")]
    found = [(want, [t[a:b] for _, a, b in more]) for (t, want), (_, more) in zip(lines, find_spans([t for t, _ in lines], train_tagger()))]
    right = sum(want in spans for want, spans in found)
    assert right >= 0.9 * len(numbers) * 4, [f for f in found if f[0] and f[0] not in f[1]]
    assert right >= 0.9 * sum(len(spans) for _, spans in found), [f for f in found if set(f[1]) - {f[0]}]


def test_added_spans_keep_clear_of_patterns():
    text = "call +1 (212) 555-0134 or 415 555 0199, mail a@b.cc " * 50
    (base, more), = find_spans([text], train_tagger())
    assert len(base) == 100 and len(more) == 50
    assert all(b <= c or d <= a for _, a, b in more for _, c, d in base)


def test_table_with_odd_rows(spark):
    rows = [*odd_rows(), (900, "é a@b.cc 10.0.0.1, 4111-1111-1111-1111 +44 20 7946 0123", "s", None, None, None)]
    out = {r.doc_id: r for r in mark_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    last = out[900]
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 1, 1, 1)
    assert last.base_spans == "email:2:8,ip:9:17,card:19:38,phone:39:55" and last.base_spans == last.spans
    assert out[22].spans == out[23].spans == ""
    assert mark_personal_data(empty_docs(spark)).count() == 0


def test_long_words_at_the_edge_of_the_context_stay_whole():
    text = f"to {'x' * 60} @ {'y' * 60}.example now"
    assert [[text[a:b] for a, b in w] for w in pii._windows(text)] == [["x" * 60, "@", "y" * 60 + ".example"]]
