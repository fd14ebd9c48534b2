"""Benchmark passages inside documents.

An item's text is cut into windows of consecutive words. A document that holds a window holds
the window's rarest word, at a known distance from the window's start. So documents are searched
for rarest words only, and the few places found are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import stored, table

WINDOW = 10
#: Windows that tasks hold in memory at a time. A larger benchmark takes several passes.
WINDOWS_IN_MEMORY = 200_000

#: A-Z in lower case; ASCII other than letters and digits separates words.
_FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

FOUND = "struct<n_words:bigint,spans:array<bigint>,items:array<string>>"
_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``window, items``: each distinct window of ``benchmark(item_id, text)`` and the items that
    have it. An item of fewer words than a window is one window; one without words has none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = words_of(text)
                found = list({b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} - {b""})
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.string()), pa.array(found, pa.binary())], ["item", "window"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return items.mapInArrow(cut, "item string, window binary").groupBy("window").agg(F.collect_set("item").alias("items"))


def word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(shared.value.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counted.collect()}


class WindowIndex:
    """Windows by their rarest word, its place in the window and the window's length."""

    def __init__(self, windows: dict[bytes, list[str]], counts: dict[bytes, int]) -> None:
        self.by_word: dict[bytes, dict[tuple[int, int], dict[bytes, list[str]]]] = defaultdict(lambda: defaultdict(dict))
        for window, items in windows.items():
            words = window.split()
            at = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i], i))
            self.by_word[words[at]][at, len(words)][window] = items
        self.by_word = {word: dict(places) for word, places in self.by_word.items()}

    def search(self, text: bytes | None, before: dict | None) -> dict:
        """Number of words, places of hit words as (start, end) after (start, end), and items
        found, together with what was found ``before``."""
        words = words_of(text)
        spans = list(zip(before["spans"][::2], before["spans"][1::2], strict=True)) if before else []
        items = set(before["items"]) if before else set()
        by_word = self.by_word
        for i in [i for i, word in enumerate(words) if word in by_word]:
            for (at, length), windows in by_word[words[i]].items():
                start = i - at
                if start >= 0 and start + length <= len(words) and (found := windows.get(b" ".join(words[start : start + length]))) is not None:
                    spans.append((start, start + length))
                    items.update(found)
        merged: list[int] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1]:
                merged[-1] = max(merged[-1], end)
            else:
                merged += start, end
        return {"n_words": len(words), "spans": merged, "items": sorted(items)}


def _search(spark: SparkSession, index: WindowIndex, column: str) -> Column:
    shared = spark.sparkContext.broadcast(index)

    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array([shared.value.search(t.as_py(), b.as_py()) for t, b in zip(texts, before, strict=True)], _FOUND_TYPE)

    return F.arrow_udf(search, FOUND).asNondeterministic()(F.col("text").cast("binary"), F.col(column))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, in_memory: int = WINDOWS_IN_MEMORY, column: str = "found") -> DataFrame:
    """``docs`` with a struct column, ``found`` unless named otherwise: ``n_words``; ``spans``, the places of all words
    inside an occurrence of a benchmark window, as start, end, start, end and so on; and
    ``items``, the ids of the items that these windows come from.

    Words are runs of letters and digits, A-Z in lower case. Null and empty texts have no words.
    Items without an id mark words but are not listed. Every other column stays as it is; a
    column of the new one's name is replaced."""
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark, size), "benchmark-windows")
    passes = max(1, -(-windows.count() // in_memory))
    docs = docs.withColumn(column, F.lit(None).cast(FOUND))
    for part in range(passes):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part).collect()
        held = {bytes(window): items for window, items in own}
        counts = word_counts(docs, {word for window in held for word in window.split()})
        docs = docs.withColumn(column, _search(spark, WindowIndex(held, counts), column))
        if part + 1 < passes:
            docs = stored(docs, "searched")
    return docs


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words, those inside benchmark passages, and the items they come from."""
    docs = find_benchmark_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    lengths = F.expr("aggregate(found.spans, 0L, (a, x) -> x - a)")  # e2 - (s2 - (e1 - s1)) and so on
    return docs.select(
        "doc_id",
        "found.n_words",
        lengths.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
