"""Document fingerprints from the phrases that a Lempel-Ziv coder would learn.

A text is cut into phrases, each the shortest piece not met before as a phrase. Texts that compress
well together share many phrases. The fingerprint keeps the least hashes of a text's phrases, so the
share of common hashes among the least of two texts estimates how alike their phrase sets are. Texts with fewer phrases than a fingerprint has places are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Hashes that a fingerprint keeps. The standard error of a likeness is at most 0.045.
PLACES = 128
BASE = 0x9E3779B97F4A7C15
#: Rows worked on between two outputs.
ROWS = 64


def _common_start(a: str, b: str) -> int:
    """The length of the longest text that both begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Phrases:
    """The phrases of a text in order, the empty one first, where each ends, and their hashes."""

    def __init__(self, text: str, other: Phrases | None = None) -> None:
        """The phrases up to the place where the text parts from ``other``'s are taken over."""
        self.text = text
        if other:
            kept = int(np.searchsorted(other.ends, _common_start(text, other.text), "right"))
            self.known, start = dict.fromkeys(islice(other.known, kept)), int(other.ends[kept - 1])
        else:
            kept, self.known, start = 1, {"": None}, 0
        self._cut(start)
        sizes = np.fromiter(map(len, islice(self.known, kept, None)), np.int64, len(self.known) - kept)
        ends = np.cumsum(sizes)
        hashes = _hashes(text[start:], ends - sizes, ends)
        self.ends = np.concatenate((other.ends[:kept] if other else [0], start + ends)).astype(np.int64)
        self.hashes = np.concatenate((other.hashes[: kept - 1], hashes)) if other else hashes

    def _cut(self, start: int) -> None:
        """Add the phrases from ``start`` on. A last piece that is a phrase already adds none."""
        text, size, known = self.text, len(self.text), self.known
        while start < size:
            end = start + 3  # most phrases are about as long; all that begin a phrase are phrases
            phrase = text[start:end]
            if phrase in known:
                while end < size:
                    end += 1
                    phrase = text[start:end]
                    if phrase not in known:
                        break
                else:
                    return
            else:
                while (shorter := phrase[:-1]) not in known:
                    phrase = shorter
            known[phrase] = None
            start += len(phrase)

    def fingerprint(self) -> np.ndarray:
        hashes = np.sort(self.hashes)
        return hashes[np.diff(hashes, prepend=hashes[:1] + np.uint32(1)) != 0][:PLACES]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, p % 2**64, np.uint64)]) for p in (BASE, pow(BASE, -1, 2**64)))


def _hashes(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each piece of the text: its characters as digits of a number, well mixed."""
    up, down = _powers(1 << max(16, len(text).bit_length()))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)])))
    found = (sums[ends] - sums[starts]) * down[starts]
    found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (found >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common hashes among the least of two fingerprints; 1 for two empty ones."""
    least = np.union1d(a, b)
    if len(a) == PLACES or len(b) == PLACES:
        least = least[:PLACES]
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.searchsorted(common, least[-1], "right") / len(least)) if len(least) else 1.0


def written(fingerprint: np.ndarray) -> str:
    """The hashes in ascending order, eight hexadecimal digits each."""
    return fingerprint.astype(">u4").tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def compare_texts(rows: DataFrame, text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with every text column replaced by its fingerprint, and for each of ``others`` a column
    ``near_<name>``: the likeness, from 0 to 1, of its fingerprint to that of ``text``.

    A null text counts as empty. An empty text has an empty fingerprint, which is like another empty
    one (1) and unlike all others (0). Equal texts have equal fingerprints. Repeated rows and the other
    columns stay as they are. A revision costs little more than its changed part, and a text
    that the row before has as well costs nothing, so rows are best laid out with that in mind."""
    columns = [text, *others]
    near = [f"near_{name}" for name in others]
    if clash := set(near) & set(rows.columns):
        raise ValueError(f"rename the columns {sorted(clash)} first")
    fields = [T.StructField(f.name, T.StringType()) if f.name in columns else f for f in rows.schema]
    schema = T.StructType(fields + [T.StructField(name, T.DoubleType()) for name in near])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[tuple[Phrases, np.ndarray]] = []
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                prints: list[list[str]] = [[] for _ in columns]
                shares: list[list[float]] = [[] for _ in others]
                for texts in zip(*(part.column(name).to_pylist() for name in columns), strict=True):
                    row: list[tuple[Phrases, np.ndarray]] = []
                    for value in texts:
                        value = value or ""
                        found = next((known for known in (*row, *before) if known[0].text == value), None)
                        if not found:
                            phrases = Phrases(value, row[0][0] if row else None)
                            found = phrases, phrases.fingerprint()
                        row.append(found)
                    before = row
                    for column, (_, fingerprint) in zip(prints, row, strict=True):
                        column.append(written(fingerprint))
                    for column, (_, fingerprint) in zip(shares, row[1:], strict=True):
                        column.append(likeness(row[0][1], fingerprint))
                new = dict(zip([*columns, *near], [pa.array(p, pa.string()) for p in prints] + [pa.array(s, pa.float64()) for s in shares], strict=True))
                yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else part.column(f.name) for f in schema], names=schema.names)

    return rows.mapInArrow(compare, schema)
