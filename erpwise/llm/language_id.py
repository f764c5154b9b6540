"""Language identification by Bayesian fusion of several kinds of evidence.

For each candidate language, the log-likelihood of the text is added to those of the language that the
markup declares and of the address's country suffix, and to the log of a prior for the host.  The prior comes from a
grouped count of what the texts of each host look like, smoothed towards its address suffix, which is
smoothed towards all hosts.  The text model counts byte trigrams and is trained on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.shingles import chunks, text_bytes
from erpwise.llm.storage import read_table, stored

#: Languages that the country part of an address speaks for.
SUFFIX_LANGUAGES = {
    "at": "de", "de": "de",
    "au": "en", "ie": "en", "nz": "en", "uk": "en", "us": "en",
    "ar": "es", "cl": "es", "co": "es", "es": "es", "mx": "es", "pe": "es",
    "fr": "fr", "mc": "fr",
    "br": "pt", "pt": "pt",
    "it": "it", "nl": "nl", "pl": "pl", "ru": "ru", "jp": "ja", "kr": "ko", "cn": "zh",
}
UNKNOWN = "und"
_BITS = 15
_LETTERS = np.zeros(256, dtype=np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(1, 27)


def trigram_codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts, a code for each byte trigram and where each text begins.

    Letters count in lower case, everything else as one kind of gap.  Code 0 is no evidence: a
    trigram without a letter in its middle, or one that would reach into the next text.
    """
    data, bounds = text_bytes(texts)
    for start, end in chunks(bounds):
        own = bounds[start : end + 1] - bounds[start]
        x = np.zeros(own[-1] + 2, dtype=np.uint32)
        x[1:-1] = _LETTERS[data[bounds[start] : bounds[end]]]
        codes = ((x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
        codes[x[1:-1] == 0] = 0
        edges = own[1:-1]
        codes[edges[edges < len(codes)]] = 0
        codes[edges[edges > 0] - 1] = 0
        yield codes, own


@dataclass
class LanguageModel:
    """Log-likelihoods of trigram codes in each language; the last row is for text in no known language."""

    languages: list[str]
    weights: np.ndarray

    def likelihoods(self, texts: pa.Array, most: float) -> np.ndarray:
        """Log-likelihood of each text in each language: the mean per trigram, times their number up to ``most``.

        Neighbouring trigrams depend on each other, so a long text must not outweigh all other evidence
        without limit.
        """
        found = []
        for codes, own in trigram_codes(texts):
            codes, own = np.append(codes, 0), np.minimum(own, len(codes))
            evidence = np.add.reduceat((codes > 0).astype(np.float64), own[:-1])
            sums = np.stack([np.add.reduceat(w[codes], own[:-1], dtype=np.float64) for w in self.weights], axis=1)
            sums[np.diff(own) == 0], evidence[np.diff(own) == 0] = 0, 0
            found.append(sums / np.maximum(evidence, 1)[:, None] * np.minimum(evidence, most)[:, None])
        return np.concatenate(found) if found else np.zeros((0, len(self.weights)))


def train_language_model(labelled: DataFrame, most_rows: int = 20_000) -> LanguageModel:
    """Count trigrams of ``text`` per ``language`` in a random sample of at most about ``most_rows`` labelled rows.

    Every label that occurs is learnt, and each has the same share of the sample.  The counts that reach the driver have
    at most as many rows as labels times trigram codes.
    """
    labelled = labelled.select("text", "language").filter("text is not null and language is not null")
    rows = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    languages = sorted(rows)
    share = {x: min(1.0, most_rows / len(rows) / rows[x]) for x in languages}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _BITS), dtype=np.int64)
        for batch in batches:
            label = np.searchsorted(languages, batch.column("language").to_pylist()) if len(batch) else []
            for k, text in zip(label, batch.column("text"), strict=True):
                for codes, _ in trigram_codes(pa.array([text.as_py()])):
                    counts[k] += np.bincount(codes, minlength=1 << _BITS)
        label, code = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"label": label, "code": code, "n": counts[label, code]})

    sample = labelled.sampleBy("language", share, seed=1)
    counts = np.zeros((len(languages) + 1, 1 << _BITS))
    for r in sample.mapInArrow(count, "label long, code long, n long").groupBy("label", "code").agg(F.sum("n").alias("n")).collect():
        counts[r["label"], r["code"]] = r["n"]
    counts[:, 0] = 0
    smooth = counts + 0.1
    smooth[-1] = 1
    weights = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    weights[:, 0] = 0
    return LanguageModel([*languages, UNKNOWN], weights.astype(np.float32))


def _declared(languages: list[str], said: Column, trust: float) -> Column:
    """Log-likelihood in each language of a source that names the right one with probability ``trust``."""
    known = said.isin(languages[:-1])
    wrong = float(np.log((1 - trust) / max(len(languages) - 1, 1)))
    return F.array(*(F.when(known, F.when(said == x, F.lit(float(np.log(trust)))).otherwise(wrong)).otherwise(0.0) for x in languages))


def host_priors(looks: DataFrame, languages: list[str], strength: float) -> DataFrame:
    """``host``, ``suffix`` and ``prior``, the share of each language, from rows of host, suffix and language.

    The shares of a host are counted with ``strength`` more documents spread like its suffix, those of a
    suffix with as many spread like all hosts, and those with one more document of each language.
    """
    counts = [F.count_if(F.col("language") == x).alias(f"n{k}") for k, x in enumerate(languages)]
    sums = [F.sum(f"n{k}").alias(f"n{k}") for k in range(len(languages))]
    names = [f"n{k}" for k in range(len(languages))]
    hosts = stored(looks.groupBy("host", "suffix").agg(*counts))
    total = np.array([x or 0 for x in hosts.agg(*sums).first()]) + 1.0
    overall = F.array(*map(F.lit, (total / total.sum()).tolist()))

    def smoothed(parent: Column) -> Column:
        seen = F.array(*names)
        every = F.aggregate(seen, F.lit(0).cast("long"), lambda a, b: a + b) + F.lit(strength)
        return F.zip_with(seen, parent, lambda n, p: (n + p * F.lit(strength)) / every)

    suffixes = hosts.groupBy("suffix").agg(*sums).select(F.col("suffix").alias("_of"), smoothed(overall).alias("parent"))
    joined = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_of")))
    return joined.select("host", "suffix", smoothed(F.col("parent")).alias("prior"))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    declared: Column | None = None,
    host: Column | None = None,
    text: str = "text",
    trust: float = 0.9,
    strength: float = 20.0,
    most_evidence: float = 60.0,
    keep: str | list[str] = "*",
) -> DataFrame:
    """Rows of ``documents`` as the struct ``row``, with ``language`` and its probability ``confidence``.

    Texts are scored once, and the scores are stored with the columns in ``keep`` until the priors are known.  ``declared`` is the language that the markup or metadata names, ``host`` the site's name, whose last part is
    the address suffix.  Either may be null or left out and then says nothing.  Texts without any letter, null
    and empty ones among them, and texts that fit no known language get the language "und".
    """
    nothing = F.lit(None).cast("string")
    said = F.lower(F.substring(nothing if declared is None else declared, 1, 2))
    name = F.lower(nothing if host is None else host)

    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        found = model.likelihoods(texts, most_evidence)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    languages = F.array(*map(F.lit, model.languages))

    def best(scores: str) -> Column:
        return languages[F.array_position(scores, F.array_max(scores)) - 1]

    suffix = F.when(F.contains(name, F.lit(".")), F.substring_index(name, ".", -1))
    kept = F.struct(keep) if isinstance(keep, str) else F.struct(*keep)
    scored = stored(documents.select(kept.alias("row"), said.alias("said"), name.alias("host"), suffix.alias("suffix"), likelihoods(text).alias("scores")))
    looks = scored.filter(F.exists("scores", lambda x: x != 0)).select("host", "suffix", best("scores").alias("language"))
    priors = stored(host_priors(looks, model.languages, strength)).select(F.col("host").alias("_host"), "prior")
    country = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))[F.col("suffix")]
    fused = F.col("scores")
    for evidence in (_declared(model.languages, F.col("said"), trust), _declared(model.languages, country, trust)):
        fused = F.zip_with(fused, evidence, lambda a, b: a + b)
    flat = F.array(*[F.lit(1.0 / len(model.languages))] * len(model.languages))
    fused = F.zip_with(fused, F.coalesce("prior", flat), lambda a, p: a + F.ln(p))
    joined = scored.join(priors, F.col("host").eqNullSafe(F.col("_host")), "left").withColumn("fused", fused)
    total = F.aggregate("fused", F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max("fused")))
    letters = F.exists("scores", lambda x: x != 0)
    return joined.select(
        "row",
        F.when(letters, best("fused")).otherwise(UNKNOWN).alias("language"),
        F.when(letters, 1 / total).otherwise(0.0).alias("confidence"),
    )


def identify_document_languages(documents: DataFrame, least_confidence: float = 0.5, keep: str | list[str] = "*") -> DataFrame:
    """``row``, ``language``, ``confidence`` and ``kept`` for documents (text, lang, source).

    The column lang serves as the declared language and as the labels of the text model; source is the
    host.  ``row`` has the columns in ``keep``.  A document is kept if its language is known with at least ``least_confidence``.
    """
    model = train_language_model(documents.select("text", F.col("lang").alias("language")))
    found = identify_languages(documents, model, declared=F.col("lang"), host=F.col("source"), keep=keep)
    return found.withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("confidence") >= least_confidence))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of the ``documents`` table, and whether language filtering keeps it."""
    found = identify_document_languages(read_table(spark, folder, "documents"), keep=["doc_id", "source", "lang"])
    return found.select("row.doc_id", "row.source", "row.lang", "language", "confidence", "kept")
