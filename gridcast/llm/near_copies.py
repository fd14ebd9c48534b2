"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

Two fingerprints of 64 bits that differ in at most four bits differ little in some of three
segments: either one segment is equal and another differs in at most two bits, or two segments
differ in exactly one bit each. Words of 23 bits within two bits of each other lie within four
bits of a common codeword of the binary Golay code. So a segment's key is the index of a codeword
near it: one codeword for lightly disturbed words, six for the others. Fingerprints that share a
pair of keys are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.storage import stored, table

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
#: Lowest bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 4
#: Fingerprints under one key that a task compares at once; longer runs are dealt out in blocks.
BLOCK = 500_000
HASH_SEED = 42


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 values.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer words than a
    shingle is one shingle; one without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    count = max(1, len(words) - shingle + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:count]
    ends = ends[-count:]
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        spans = zip(starts[i : i + (1 << 16)].tolist(), ends[i : i + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of every 12-bit upper part, and for each syndrome the error patterns of up to
    four bits that lead to a codeword (the lightest first, padded with -1)."""

    def syndrome(word: int) -> int:
        for i in range(22, 10, -1):
            if word >> i & 1:
                word ^= GOLAY_GENERATOR << (i - 11)
        return word

    upper = np.array([syndrome(i << 11) for i in range(1 << 12)], np.int64)
    patterns = np.full((1 << 11, 6), -1, np.int64)
    used = np.zeros(1 << 11, np.int64)
    single = [syndrome(1 << i) for i in range(23)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for i in bits:
                s ^= single[i]
            patterns[s, used[s]] = sum(1 << i for i in bits)
            used[s] += 1
    return upper, patterns


def _codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of each 23-bit word, nearest first, -1 for none."""
    upper, patterns = _golay()
    errors = patterns[upper[words >> 11] ^ (words & 0x7FF)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, with the position of each key's fingerprint. Fingerprints
    that differ in at most four bits share a key."""
    parts = [(prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width in SEGMENTS]
    near = [_codewords(p) for p in parts]
    keys, rows = [], []

    def add(kind: int, *values: np.ndarray) -> None:
        key = np.full(len(prints), kind, np.int64)
        good = np.ones(len(prints), bool)
        for value in values:
            key, good = key << 23 | value, good & (value >= 0)
        keys.append(key[good])
        rows.append(np.flatnonzero(good))

    for kind, (i, j) in enumerate(permutations(range(3), 2)):  # equal in i, at most two bits in j
        for c in range(6):
            add(kind, parts[i], near[j][:, c])
    # One bit in both segments: of two words one bit apart, the even one takes all its codewords
    # and the odd one its nearest.
    single = [np.where((np.bitwise_count(p)[:, None] & 1 == 0) | (np.arange(6) == 0), n, -1) for p, n in zip(parts, near, strict=True)]
    for kind, (i, j) in enumerate(combinations(range(3), 2), 6):
        for c in range(6):
            for d in range(6):
                add(kind, single[i][:, c], single[j][:, d])
    return np.concatenate(keys), np.concatenate(rows)


def _near(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= bits  # signed values would count their magnitude's bits


def _forest(prints: np.ndarray, bits: int) -> tuple[list, list]:
    """Edges that join exactly the fingerprints reachable from each other in steps of ``bits``."""
    roots, others = [], []
    rest = prints
    while len(rest):
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            close = _near(rest, front.pop(), bits)
            found, rest = rest[close], rest[~close]
            front.extend(found)
            roots.append(np.full(len(found), root))
            others.append(found)
    return roots, others


def _link_runs(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges inside each run of equal keys: all close pairs of short runs, a forest for long ones."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(first, len(keys)))
    size_of = np.repeat(sizes, sizes)
    left, right = [], []
    for step in range(1, 8):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & (size_of[step:] <= 8))
        i = i[_near(prints[i], prints[i + step], bits)]
        left.append(prints[i])
        right.append(prints[i + step])
    for at, size in zip(first[sizes > 8].tolist(), sizes[sizes > 8].tolist(), strict=True):
        roots, others = _forest(prints[at : at + size], bits)
        left += roots
        right += others
    return np.concatenate(left), np.concatenate(right)


def _linker(bits: int, block: int):
    """Reads (key, fingerprint) in key order. Gives edges (a, b), or, where a run is longer than
    ``block``, its rows with the number of their block for :func:`_block_pairs`."""

    def batch(a, b, key=None, part=None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a), none if b is None else pa.array(b), none if key is None else pa.array(key), none if part is None else pa.array(part)], ["a", "b", "key", "part"])

    def closed(keys: np.ndarray, prints: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
        """The edges of whole runs, after the last rows of a run whose first blocks are out."""
        if part:
            end = int(np.searchsorted(keys, keys[0], "right"))
            yield batch(prints[:end], None, keys[:end], np.full(end, part))
            keys, prints = keys[end:], prints[end:]
        if len(keys):
            yield batch(*_link_runs(keys, prints, bits))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        part = 0
        for more in batches:
            if not more.num_rows:
                continue
            keys = np.concatenate((keys, more.column(0).to_numpy()))
            prints = np.concatenate((prints, more.column(1).to_numpy()))
            open_from = int(np.searchsorted(keys, keys[-1], "left"))  # the last run may go on
            if open_from:
                yield from closed(keys[:open_from], prints[:open_from], part)
                keys, prints, part = keys[open_from:], prints[open_from:], 0
            while len(keys) > block:
                yield batch(prints[:block], None, keys[:block], np.full(block, part))
                keys, prints, part = keys[block:], prints[block:], part + 1
        if len(keys):
            yield from closed(keys, prints, part)

    return link


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for more in batches:
        whole = more.column(0).to_numpy()
        for i in range(0, len(whole), 1 << 14):
            prints = whole[i : i + (1 << 14)]
            keys, rows = bucket_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "fingerprint"])


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Rows of runs too long for one task, under one key for each pair of their blocks."""
    blocks = rows.groupBy("key").agg(F.max("part").alias("last"))
    pairs = rows.join(blocks, "key").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    return pairs.select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("key"), F.col("a").alias("fingerprint"))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Edges ``(a, b)`` that connect distinct ``fingerprint`` values at most ``max_bits`` apart.
    Two fingerprints are connected through the edges exactly if steps of ``max_bits`` lead from
    one to the other; not every close pair is an edge of its own."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the segment keys find fingerprints up to {MAX_BITS} bits apart")
    keyed = prints.select("fingerprint").mapInArrow(_keyed, "key long, fingerprint long")
    schema = "a long, b long, key long, part long"
    found = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_linker(max_bits, block), schema), "near-prints")
    dealt = _block_pairs(found.where("part is not null")).repartition("key").sortWithinPartitions("key")
    return found.where("part is null").select("a", "b").union(dealt.mapInArrow(_linker(max_bits, 1 << 62), schema).select("a", "b"))


def near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, fingerprint, component_id``.

    Fingerprints at most ``max_bits`` apart are linked, and ``component_id`` is the smallest
    ``doc_id`` that links lead to, its own included. A null or empty text has fingerprint zero
    and is linked like any other. A null ``doc_id`` takes its component's smallest known one, or
    null. Repeated rows stay. Other columns are ignored."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(hashed, "doc_id long, fingerprint long"), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(fingerprint_links(prints, max_bits, block))
    member = prints.join(groups, prints.fingerprint == groups.node, "left").select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = member.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = member.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint over four-word shingles and its group of near copies."""
    return near_copies(table(spark, folder, "documents"))
