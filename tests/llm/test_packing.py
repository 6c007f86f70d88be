"""Packed sequences: every token exactly once, no overlap, little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus import empty_docs, odd_docs, odd_rows
from sensorqa.llm import packing, tokens
from sensorqa.tables import read_table


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def check_sequences(pieces, capacity: int) -> float:
    """The share of padding, after checking that pieces fill each sequence from 0 without gaps."""
    by = defaultdict(list)
    for p in pieces:
        by[p.sequence_id].append((p.offset, p.length))
    for own in by.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return 1 - sum(p.length for p in pieces) / (capacity * len(by))


def test_packed_tokens_are_those_of_the_documents(spark, definition, tokenizer):
    packed = packing.pack_documents(odd_docs(spark).repartition(3), definition, 2, capacity=256, keep_ids=True)
    pieces = packed.collect()
    check_sequences(pieces, 256)
    whole = Counter()
    by = defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by[p.doc_id, p.doc_tokens, p.start].append(bytes(p.ids))
    for (doc, total, start), parts in list(by.items()):
        if start == 0:
            whole[doc, total] += len(parts)
    wanted = Counter()
    for row in odd_rows():
        ids = np.array([*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        wanted[row[0], len(ids)] += 1
        at = 0
        while at < len(ids):
            part = next(b for b in by[row[0], len(ids), at] if b == ids[at:at + len(b) // 4].tobytes())
            by[row[0], len(ids), at].remove(part)
            at += len(part) // 4
    assert whole == wanted and not any(by.values())
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert all(joined[p.sequence_id][4 * p.offset:4 * (p.offset + p.length)] == p.ids for p in pieces)


def test_padding_stays_below_two_percent(spark, sf_mid, definition):
    pieces = packing.pack_documents(read_table(spark, sf_mid, "documents"), definition, 2).collect()
    assert check_sequences(pieces, packing.CAPACITY) < 0.02


def test_cuts_fill_sequences_of_one_length():
    for capacity in (64, 100, 4096):
        for tokens_left in range(1, 2 * capacity):
            length = packing.next_cut(tokens_left, capacity)
            assert 0 < length <= min(tokens_left, capacity) and capacity % length < capacity ** 0.5


def test_words_one_by_one_equal_whole_texts(definition, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "PORTION", 40)
    monkeypatch.setattr(tokens, "WORDS_KEPT", 25)
    words = ["Don't", "STOP.", "stop", "İstanbul,", "ΟΔΟΣ.", "été", "́x", "it's!", "12,5%", "日本語。", "<|endoftext|>", "a<|endoftext|>b",
             " ", "x y", "\x1c", "naïve?", "...", "🙂", "a.", "'", "'S", "we'll.", "\x00", "z" * 60]
    ids, rng = tokens.WordIds(definition), random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", "\r\n"]) for _ in range(rng.randrange(30)))
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_an_empty_table_packs_into_nothing(spark, definition):
    assert packing.pack_documents(empty_docs(spark), definition, 2).count() == 0
