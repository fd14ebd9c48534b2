"""Language identification by prediction by partial matching.

For each language a context tree holds how often each symbol followed each context of up to two
symbols. A symbol that a context has not seen costs an escape to the next shorter context. The
counts are frozen after training, so the code length of every (context, symbol) is worked out
once, and a text's code length under a language is a sum over its bytes. The language that gives
the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import table

SYMBOLS = 64
#: Longest context, in symbols; a language's tree has at most SYMBOLS ** (ORDER + 1) leaves.
ORDER = 2
UNDETERMINED = "und"


def _symbol(byte: int) -> int:
    """A letter of the Latin alphabet in either case has a symbol, all other ASCII shares one;
    continuation bytes of UTF-8 share 32 and lead bytes five."""
    if byte < 0x80:
        return (byte | 0x20) - 96 if chr(byte).isalpha() else 0
    return 27 + (byte & 0x1F) if byte < 0xC0 else 59 + (byte - 0xC0) // 13


_SYMBOL_OF = np.array([_symbol(b) for b in range(256)], np.int32)


def windows(text: bytes) -> np.ndarray:
    """The code of each symbol of a text together with the ``ORDER`` symbols before it."""
    s = _SYMBOL_OF[np.frombuffer(b" " * ORDER + text, np.uint8)]
    code = s[: len(text)]
    for i in range(1, ORDER + 1):
        code = code * SYMBOLS + s[i : i + len(text)]
    return code


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each window, from how often each occurred in training."""
    bits = np.full((1, SYMBOLS), np.log2(SYMBOLS))
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, SYMBOLS**order, SYMBOLS).sum(0, dtype=float)
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        shorter = np.tile(bits, (len(seen) // len(bits), 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            found = np.log2((total + kinds) / seen)
            escape = np.log2((total + kinds) / kinds)
        bits = np.where(seen > 0, found, np.where(total > 0, escape, 0) + shorter)
    return bits.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Known languages in alphabetical order, and the bits of each window under each of them."""

    languages: list[str]
    bits: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, all languages being equally likely before."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        codes = windows(text.encode("utf-8", "replace"))
        total = sum(self.bits[codes[i : i + (1 << 16)]].sum(0, dtype=float) for i in range(0, len(codes), 1 << 16))
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(total[best] - total).sum())


def fit_languages(docs: DataFrame) -> LanguageModel:
    """A model of every language in ``docs(text, lang)``; rows with a null in either are skipped.

    Tasks count windows, and only the summed counts reach the driver: at most
    ``SYMBOLS ** (ORDER + 1)`` numbers for a language, whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if lang not in counts:
                    counts[lang] = np.zeros(SYMBOLS ** (ORDER + 1), np.int64)
                codes = windows(text.as_py())
                if len(codes) > SYMBOLS**ORDER:
                    counts[lang] += np.bincount(codes, minlength=len(counts[lang]))
                else:
                    np.add.at(counts[lang], codes, 1)
        for lang, n in counts.items():
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n[found])], ["lang", "code", "n"])

    labelled = docs.where("text is not null and lang is not null").select(F.col("text").cast("binary"), F.col("lang").cast("string"))
    found = labelled.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    bits = np.empty((SYMBOLS ** (ORDER + 1), len(languages)), np.float32)
    for i, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        counts = np.zeros(len(bits), np.int64)
        counts[own["code"]] = own["n"]
        bits[:, i] = code_lengths(counts)
    return LanguageModel(languages, bits)


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct ``lang_pred, score`` for the text column. A null text, and one without letters,
    is ``und`` with score zero."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    # Not to be run again for each use of its fields.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col(text).cast("string"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents, chosen by a checksum
    of their id, is held out of training, so that accuracy can be measured on it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model).alias("found")).select("doc_id", "held_out", "found.*")
