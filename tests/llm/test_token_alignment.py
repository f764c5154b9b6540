"""Alignment of tokenizers against a token-by-token version on texts that the test makes up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from erpwise.llm.token_alignment import align_tokenizers

SCHEMA = "doc_id long, text string, pairs string, copies string, digest string"
BITS = ["the", " align", " ", "  ", "\n", "\t", "\r\n", ";", "}", "é", "日本", "\xa0", "　", "1234", "'s", "<|endoftext|>", "</s>", "😀", "\x00", "\x1c", "=" * 40]


def byte_of_character() -> dict[str, int]:
    """How the byte-level vocabulary writes bytes: visible ones as themselves, others from character 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def groups_of(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    byte = byte_of_character()
    if not text:
        return []
    sides = []
    a = first.encode(" " + text, add_special_tokens=False).ids
    sides.append([(i, bytes(byte[c] for c in first.id_to_token(i))) for i in a])
    b = second.encode(text)
    sides.append([(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in b])
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return []
    spans = []
    for side in sides:
        end, ends = 0, []
        for i, x in side:
            end += len(x)
            ends.append((end, i))
        spans.append(ends)
    common = sorted({e for e, _ in spans[0]} & {e for e, _ in spans[1]})
    return [tuple([i for e, i in ends if before < e <= end] for ends in spans) for before, end in zip([0, *common], common)]


def test_alignment_is_that_of_single_tokens(spark, files):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "\n", "▁x", "naïve café", "=" * 3000, "x" + "=" * 5000 + " y", "the same text", "the same text", "the same text"]
    texts += ["".join(rng.choice(BITS) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    first = Tokenizer.from_file(files[0].replace(".tiktoken", ".json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    groups = [groups_of(text, first, second) for text in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held = Counter(pair for x in links for pair in x)
    highest: dict[int, int] = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    expected = []
    for doc, (g, linked) in enumerate(zip(groups, links, strict=True)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        expected.append((
            doc, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), linked.total(), sum(n for p, n in linked.items() if held[p] == highest[p[0]]),
            sum(n * held[p] for p, n in linked.items()), hashlib.sha256(written.encode()).hexdigest() if g else "",
        ))
    documents = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = align_tokenizers(documents, *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(r[3] > 0 for r in expected) > 140


def test_alignment_of_an_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *files).count() == 0
