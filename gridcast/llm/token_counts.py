"""Token counts of every prefix of a text.

A prefix's tokens are the tokens of a shorter prefix and one more, so the count for each prefix
follows from a shorter one's (the last token must be one that the tokenizer would not have joined
to the token before it). The table of these counts tells how many tokens any cut of a text has,
and where to cut for a budget, without encoding again. Texts fall apart into chunks that no token
crosses, and the table of a chunk seen before is reused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import table

LIMIT = 4096
CACHED_CHUNKS = 500_000
CACHED_PAIRS = 400_000
#: How the tokenizer writes a space.
SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*")


class PrefixCounter:
    """Prefix tables for a sentencepiece BPE model that leaves texts as they are."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        self.ids = {p.id_to_piece(i): i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}
        self.longest = max(map(len, self.ids))
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids) or p.encode("  ½ a ", out_type=str)[-1] != SPACE:
            raise ValueError("this model joins words or changes white space")
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # chunks not used since the cache was last full
        self.pairs: dict[tuple[str, str], bool] = {}

    def steps(self, text: str) -> bytes:
        """One signed byte for the space put before the text and one for each character: by how
        much the count of tokens changes when the prefix takes it in."""
        if not text:
            return b""
        chunks = _CHUNK.findall(SPACE + text.replace(" ", SPACE))
        known = self.chunks
        for chunk in chunks:
            if chunk not in known:
                known[chunk] = self.older.get(chunk) or self._chunk_steps(chunk)
        if len(known) > CACHED_CHUNKS:
            self.chunks, self.older = {}, known
        return b"".join(map(known.__getitem__, chunks))

    def _chunk_steps(self, chunk: str) -> bytes:
        counts, last = [0], [""]  # of each prefix; no token before means that any may follow
        ids, pairs, longest = self.ids, self.pairs, self.longest
        for end in range(1, len(chunk) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = chunk[start:end]
                if piece in ids:
                    before = last[start]
                    if before:
                        apart = pairs.get((before, piece))
                        if not (self._stay_apart(before, piece) if apart is None else apart):
                            continue
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary is spelled in bytes
                counts.append(counts[-1] + len(chunk[end - 1].encode("utf-8", "replace")))
                last.append("")
        return bytes([b - a & 0xFF for a, b in pairwise(counts)])

    def _stay_apart(self, a: str, b: str) -> bool:
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        both = self.processor.encode((a + b)[1:]) if a[0] == SPACE else self.processor.encode("\n" + a + b)[2:]
        found = self.pairs[a, b] = both == [self.ids[a], self.ids[b]]
        return found


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PrefixCounter:
    """One for all tasks of a Python process, so that chunks need not be worked out again."""
    return PrefixCounter(model)


def prefix_counts(steps: bytes) -> np.ndarray:
    """The number of tokens of each prefix, the empty one first."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    counts[:1] = 0
    return counts if len(counts) else np.zeros(1, np.int64)


def characters_within(steps: bytes, budget: int) -> int:
    """The length of the longest prefix of at most ``budget`` tokens."""
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


def count_tokens(docs: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """``docs(doc_id, text)`` to ``doc_id, n_bytes, n_tokens, fitting_chars, steps``: the text's
    bytes in UTF-8 and tokens, the length in characters of its longest prefix of at most
    ``limit`` tokens, and its table of steps for :func:`prefix_counts`.

    No special tokens are added, and their strings in a text are ordinary text. A null text
    counts as empty. Repeated rows stay, and other columns are ignored."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "n_bytes", "n_tokens", "fitting_chars", "steps"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                steps = [counter.steps(t) for t in texts]
                tokens = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                # A count is never above the number of bytes and the space before the text.
                fitting = [len(t) if n <= limit else characters_within(s, limit) for t, s, n in zip(texts, steps, tokens, strict=True)]
                columns = [part.column(0), pa.array([len(t.encode()) for t in texts]), pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64()), pa.array(steps, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, fitting_chars long, steps binary")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, whether they exceed the limit, and where to cut if so. The model
    is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    counted = count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "fitting_chars")
