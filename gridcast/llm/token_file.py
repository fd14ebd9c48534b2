"""Token ids of a corpus in compressed binary shards that can be read at any position.

A shard holds the ids of consecutive documents. Frequent pairs of neighbouring ids are replaced
by new symbols, again and again (Re-Pair), so the shard is a short symbol sequence and a list of
rules. The length of each symbol's expansion tells where a token lies without expanding the rest.
Shards are rows of a Parquet dataset:

- ``part``, ``shard``: order of the shards; ``first_token``: tokens of the part before the shard;
- ``n_tokens``, ``doc_ids``, ``doc_tokens``: its tokens, documents and tokens of each document;
- ``rules``: the two symbols of each new symbol, as little-endian unsigned 32-bit integers; new
  symbols are numbered from ``alphabet`` on; ``lengths``: the tokens that each new symbol stands for;
- ``symbols``: the sequence, as little-endian unsigned integers of ``width`` bytes.
"""

from __future__ import annotations

import os
import string
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.storage import shared_folder, table

END_ID = 1
SHARD_TOKENS = 1 << 19
#: A pair is replaced where it occurs so often in a shard; new symbols of a round; rounds.
LEAST_COUNT, ROUND_RULES, ROUNDS = 32, 4096, 3
#: Pairs are counted in a table of 2 ** SLOT_BITS places.
SLOT_BITS = 17
#: Words are forgotten in two halves of this size. A Python worker needs some 160 MB for them.
CACHED_WORDS = 450_000
_PUNCTUATION = string.punctuation.encode()

SCHEMA = "part int, shard int, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, alphabet int, rules binary, lengths binary, width int, symbols binary"
_SHARD = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
    + [("alphabet", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()), ("width", pa.int32()), ("symbols", pa.binary())]
)


def _only_letters(word: str) -> bool:
    """Whether the word is made of letters alone also once the tokenizer has normalised it. A mark that this
    splits off a letter would join the punctuation after it."""
    return word.isalpha() and unicodedata.normalize("NFC", word).lower().isalpha()


class WordEncoder:
    """Encodes texts with a tokenizer that never joins text across white space, remembering the
    ids of words."""

    def __init__(self, definition: str, end_of_word: str = "</w>") -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.alphabet = self.tokenizer.get_vocab_size()
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith(end_of_word) for i in range(self.alphabet)])
        self.marks = {b"": b""}
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # words not used since the cache was last full

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        words = text.split()
        if missing := set(words).difference(self.words):
            if len(self.words) > CACHED_WORDS:
                self.words, self.older, self.marks = {}, self.words, {b"": b""}
                missing = set(words)
            for word in missing & self.older.keys():
                self.words[word] = self.older[word]
                missing.remove(word)
            self._learn(missing)
        return b"".join(map(self.words.__getitem__, words))

    def _learn(self, missing: set[bytes]) -> None:
        """A word of letters ends with the only end-of-word token in it, so all such words go
        through the tokenizer as one text. Other words are encoded one by one."""
        letters: dict[str, list[tuple[bytes, bytes]]] = {}
        for word in missing:
            plain = word if b"<" in word else word.lower()  # a special token is one in lower case only
            base = plain.rstrip(_PUNCTUATION)
            mark = plain[len(base) :]
            if mark not in self.marks:
                self.marks[mark] = self._ids(mark.decode()).tobytes()
            if base.isalpha() or _only_letters(base.decode("utf-8", "replace")):
                if base in self.words:
                    self.words[word] = self.words[base] + self.marks[mark]
                else:
                    letters.setdefault(base.decode(), []).append((word, mark))
            else:
                self.words[word] = self._ids(word.decode("utf-8", "replace")).tobytes()
        if letters:
            ids = self._ids(" ".join(letters))
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) != len(letters):  # some word is not one token run after all
                stops, ids = self._each(letters)
            data, start = ids.tobytes(), 0
            for stop, uses in zip((4 * stops).tolist(), letters.values(), strict=True):
                for word, mark in uses:
                    self.words[word] = data[start:stop] + self.marks[mark]
                start = stop

    def _each(self, texts: dict) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text) for text in texts]
        return np.cumsum([len(i) for i in ids]), np.concatenate(ids)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One for all tasks of a Python process, so that words need not be learnt again."""
    return WordEncoder(definition)


def compress(ids: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol sequence and the rules (two symbols a row) that give ``ids``."""
    symbols, rules = ids.astype(np.int64), [np.empty((0, 2), np.int64)]
    top = alphabet
    for _ in range(ROUNDS):
        if len(symbols) < 2 * LEAST_COUNT:
            break
        pairs = symbols[:-1] << 32 | symbols[1:]
        slots = pairs * 0x1E3779B97F4A7C15 >> 64 - SLOT_BITS & (1 << SLOT_BITS) - 1
        usual = np.full(1 << SLOT_BITS, -1)
        usual[slots] = pairs  # one pair stands for each slot; a pair it hides has its turn later
        same = np.flatnonzero(usual[slots] == pairs)
        own = slots[same]
        counts = np.bincount(own, minlength=len(usual))
        chosen = np.flatnonzero(counts >= LEAST_COUNT)
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:ROUND_RULES]]
        if not len(chosen):
            break
        number = np.full(len(usual), -1)
        number[chosen] = np.arange(top, top + len(chosen))
        new = number[own]
        at, new = same[new >= 0], new[new >= 0]
        starts = np.concatenate(([True], np.diff(at) > 1))
        order = np.arange(len(at))
        free = (order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0  # of overlapping pairs every other
        symbols[at[free]] = new[free]
        kept = np.ones(len(symbols), bool)
        kept[at[free] + 1] = False
        symbols = symbols[kept]
        rules.append(np.stack((usual[chosen] >> 32, usual[chosen] & 0xFFFFFFFF), 1))
        top += len(chosen)
    return symbols, np.concatenate(rules)


def _lengths(rules: np.ndarray, alphabet: int) -> np.ndarray:
    """How many tokens each rule's symbol stands for."""
    lengths: list[int] = []
    for a, b in (rules - alphabet).tolist():
        lengths.append((lengths[a] if a >= 0 else 1) + (lengths[b] if b >= 0 else 1))
    return np.array(lengths, "<u4")


class Shard:
    """A stored shard. The stored lengths tell which symbols cover a token, so only those are expanded."""

    def __init__(self, row: dict) -> None:
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.int64)
        self.alphabet = row["alphabet"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        rule = self.symbols - self.alphabet
        sizes = np.ones(len(rule), np.int64)
        sizes[rule >= 0] = np.frombuffer(row["lengths"], "<u4")[rule[rule >= 0]]
        self.ends = np.cumsum(sizes)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop``."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = int(np.searchsorted(self.ends, start, "right")), int(np.searchsorted(self.ends, stop, "left")) + 1
        before = int(self.ends[first - 1]) if first else 0
        ids = self.symbols[first:last]
        while (new := ids >= self.alphabet).any():
            pairs = self.rules[ids[new] - self.alphabet]
            ids = np.repeat(ids, 1 + new)
            at = np.flatnonzero(new) + np.arange(len(pairs))  # every pair before moves the next by one
            ids[at], ids[at + 1] = pairs[:, 0], pairs[:, 1]
        return ids[start - before : stop - before].astype("<u4")


def _shard_row(part: int, shard: int, first: int, ids: list[bytes], docs: list[int | None], alphabet: int) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(ids), "<u4")
    symbols, rules = compress(data, alphabet)
    width = 2 if alphabet + len(rules) <= 1 << 16 else 4
    row = [part, shard, first, len(data), docs, [len(i) // 4 for i in ids], alphabet, rules.astype("<u4").tobytes(), _lengths(rules, alphabet).tobytes(), width, symbols.astype(f"<u{width}").tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _SHARD.types, strict=True)], schema=_SHARD)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, shard_tokens: int = SHARD_TOKENS, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode ``docs(doc_id, text)`` in ascending order of the columns ``order`` (null first) and
    write the shards to ``path``. Every document ends with :data:`END_ID`; a null text has only that.
    Rows that are equal in ``order`` stay, in no set order among themselves. Other columns are ignored."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition.value), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        ids: list[bytes] = []
        names: list[int | None] = []
        shard = first = held = 0
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(encoder.encode(text.as_py() or b"") + end)
                names.append(name.as_py())
                held += len(ids[-1]) // 4
                if held >= shard_tokens:
                    yield _shard_row(part, shard, first, ids, names, encoder.alphabet)
                    shard, first, held, ids, names = shard + 1, first + held, 0, [], []
        if ids:
            yield _shard_row(part, shard, first, ids, names, encoder.alphabet)

    # The row number lets many rows of one place go to several tasks.
    number = F.monotonically_increasing_id().alias("_row")
    ids = F.col("doc_id").cast("long")
    keys = [(ids if c == "doc_id" else F.col(c)).alias(f"_{i}") for i, c in enumerate(order)]
    rows = docs.select(ids.alias("doc_id"), F.col("text").cast("binary").alias("text"), *keys, number)
    by = [f"_{i}" for i in range(len(order))] + ["_row"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *by).sortWithinPartitions(*by).select("doc_id", "text")
    dealt.mapInArrow(encode, SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id``; ``start``, the tokens of all documents before it;
    ``n_tokens``; and ``ids_crc32``, a checksum of its ids as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = Shard(row).tokens(0, row["n_tokens"]), np.cumsum(row["doc_tokens"])
                sizes = np.array(row["doc_tokens"], np.int64)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                columns = [pa.array([row["part"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(row["first_token"] + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "within", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each task that wrote
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    found = shards.mapInArrow(decode, "part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(before, "part").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_index(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write ``docs`` in the given order to a new token file in the shared folder and list its
    documents as read back. The tokenizer is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR unless given."""
    path = f"{shared_folder(spark)}/gridcast-llm/tokens-{uuid.uuid4().hex}"
    write_tokens(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, order=order)
    return read_documents(spark, path)


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token file of the whole corpus."""
    return token_index(spark, table(spark, folder, "documents"))
