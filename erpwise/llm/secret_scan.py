"""Search for secrets in whole texts: fixed patterns and character Markov models.

The patterns find assignments to names like password, cloud access keys and long hexadecimal strings.  Other
secrets have no fixed shape but look random.  Two first-order Markov models over characters, one of
random strings and one of ordinary identifiers, are trained on labelled samples.  In each run of key characters, the
stretch that the first model explains best against the second is a secret if its log-likelihood ratio is high
enough.  A key is thus found inside a longer path too, and a short or plain string needs no rule of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.storage import read_table

#: Kinds in the order in which spans with the same start are listed, with pattern, group and least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
_COMPILED = {kind: (re.compile(p, re.ASCII), group, least) for kind, (p, group, least) in PATTERNS.items()}
_KEY = np.zeros(128, dtype=bool)
_KEY[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = True


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """Matches as (start, place of the kind, kind, end), leftmost and non-overlapping within a kind.

    Assignments need a ":" or "=", which few texts have, so others are not searched for them.
    """
    found = []
    for k, (kind, (pattern, group, least)) in enumerate(_COMPILED.items()):
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        found += [(m.start(), k, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each pair of characters, random against ordinary."""

    ratios: np.ndarray
    threshold: float

    def random_spans(self, text: str) -> list[tuple[int, int]]:
        """Stretches of key characters whose summed ratio reaches the threshold, each the best of what surrounds it."""
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32), 127)
        key = _KEY[codes]
        before = np.concatenate([[0], np.where(key[:-1], codes[:-1], 0)])[: len(codes)]
        ratios = np.where(key, self.ratios[before, codes], 0.0)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], key, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return []
        # Most runs have too little in their favour, even without what speaks against them.
        most = np.add.reduceat(np.maximum(ratios, 0.0), starts)
        found, parts = [], [(a, b) for a, b in zip(starts[most >= self.threshold].tolist(), ends[most >= self.threshold].tolist(), strict=True)]
        while parts:
            first, end = parts.pop()
            sums = np.concatenate([[0.0], np.cumsum(ratios[first:end])])
            gains = sums - np.minimum.accumulate(sums)
            b = int(gains.argmax())
            if gains[b] >= self.threshold:
                a = int(sums[: b + 1].argmin())
                found.append((first + a, first + b))
                parts += [(first, first + a), (first + b, end)]
        return sorted(found)


def train_randomness_model(samples: DataFrame, threshold: float = 25.0, smooth: float = 0.5) -> RandomnessModel:
    """Count pairs of characters in ``samples`` (text, random: whether it is a random string).

    The start of a text counts as character 0.  ``threshold`` is the log-likelihood ratio that a stretch needs.  At most 2 x 128 x 128 counts reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 128, 128), dtype=np.int64)
        for batch in batches:
            for text, random in zip(batch.column("text").to_pylist(), batch.column("random").to_pylist(), strict=True):
                codes = np.frombuffer(b"\0" + text.encode("ascii", "ignore"), dtype=np.uint8)
                np.add.at(counts[int(random)], (codes[:-1], codes[1:]), 1)
        at = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(dict(zip(("random", "a", "b", "n"), (*at, counts[at]), strict=True)))

    pairs = samples.filter("text is not null and random is not null").select("text", "random")
    counted = pairs.mapInArrow(count, "random long, a long, b long, n long").groupBy("random", "a", "b").agg(F.sum("n").alias("n"))
    counts = np.full((2, 128, 128), smooth)
    for r in counted.collect():
        counts[r["random"], r["a"], r["b"]] += r["n"]
    shares = np.log(counts / counts.sum(axis=2, keepdims=True))
    return RandomnessModel(shares[1] - shares[0], threshold)


def labelled_samples(documents: DataFrame, most_documents: int = 5_000, strings: int = 5_000) -> DataFrame:
    """Samples for the models: words of up to about ``most_documents`` documents, and random strings.

    Ordinary identifiers are all words of these texts, alone and some of them joined as in names of variables and files.  Random
    strings are digests of numbers in the alphabets that keys are written in.  Long runs with
    digits are left out of the ordinary words, as they may be secrets themselves.
    """
    share = min(1.0, most_documents / max(documents.count(), 1))
    words = F.filter(F.split("text", "[^A-Za-z0-9]+"), lambda x: F.length(x).between(2, 30))
    mixed = F.shuffle(words, seed=1)
    joined = [F.array_join(F.slice(mixed, start, 4), mark) for start, mark in ((1, "_"), (5, "-"), (9, ""), (13, "/"))]
    ordinary = (
        documents.sample(fraction=share, seed=1)
        .select(F.explode(F.concat(words, F.array(*joined))).alias("text"), F.lit(False).alias("random"))
        .filter(r"text != '' and not text rlike '[0-9].*[0-9].*[0-9]'")
    )
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.base64(F.unhex(digest))
    kinds = F.array(F.substring(digest, 1, 40), F.substring(plain, 1, 40), F.regexp_replace(plain, "[+/=]", ""), F.upper(F.regexp_replace(plain, "[+/=]", "")))
    random = documents.sparkSession.range(strings).select(F.explode(kinds).alias("text"), F.lit(True).alias("random"))
    return ordinary.unionByName(random)


def _spans(found: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)


def scan_for_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Rows of ``documents`` as the struct ``row``, with the secrets in their whole ``text`` as ``found``.

    ``found`` has a count for each pattern (n_assign, n_access, n_hex), base_sha256, a digest of the patterns'
    spans, and spans, all spans with those of the Markov models.  A span is kind:start:end in
    code points, end exclusive; spans are sorted by start and kind.  Stretches that a pattern touches are not
    reported again.  Null and empty texts have no spans.
    """
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    @F.arrow_udf(f"struct<{schema.replace(' long', ': long').replace(' string', ': string')}>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            base = pattern_spans(text)
            more = [(a, len(PATTERNS), RANDOM, b) for a, b in model.random_spans(text) if not any(x < b and a < y for x, _, _, y in base)]
            kinds = [x[2] for x in base]
            digest = hashlib.sha256(_spans(base).encode()).hexdigest()
            rows.append((*(kinds.count(kind) for kind in PATTERNS), digest, _spans(sorted(base + more))))
        columns = zip(*rows, strict=True)
        types = [pa.int64()] * 3 + [pa.string()] * 2
        names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return documents.select(F.struct("*").alias("row"), scan("text").alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every row of the ``documents`` table."""
    documents = read_table(spark, folder, "documents")
    model = train_randomness_model(labelled_samples(documents.select("text")))
    return scan_for_secrets(documents.select("doc_id", "text"), model).select("row.doc_id", "found.*")
