"""How the tokens of two tokenizers line up on the same text.

Both token rows cover the same bytes. For the start of every token, an ordered merge finds the other
side's token that covers it; both directions together give all pairs of tokens that overlap. Where
tokens of both sides end at the same byte, the text falls into groups that translate into each other.
How many documents link two ids tells which id of one vocabulary stands best for an id of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gridcast.llm.storage import stored, table

#: Texts are aligned together until they hold so many characters.
CHUNK = 1 << 20
#: Pairs of ids up to which their counts are sent to every executor, some 40 bytes each. Above
#: that the links are shuffled to the counts.
MOST_SENT = 2_000_000
SPACE = "▁"
#: Words are forgotten in two halves of this size. A text kept whole is remembered up to this length.
CACHED_WORDS, LONGEST_KEPT = 250_000, 64
#: A word takes the white space before it along, and a carriage return joins it to the next word. White
#: space outside ASCII can join the space after it, so a text that has some is kept whole.
_WORD = re.compile(r"\s*\S+(?:\r\s*\S*)*|\s+", re.ASCII)
_ODD_SPACE = re.compile("[\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_JOINED = re.compile(rb"\S[ \n\t\f\v]")
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a sentencepiece model (B) and aligns the ids."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = sorted(pre_tokenizers.ByteLevel.alphabet())  # bytes without a letter of their own follow in order
        own = {ord(c) for c in letters if ord(c) < 256}
        values = dict(zip(letters, [*sorted(own), *(b for b in range(256) if b not in own)], strict=True))
        pieces = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(values[c] for c in p) if values.keys() >= set(p) else p.encode() for p in pieces]
        size = self.b.get_piece_size()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(size)))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        if any(_JOINED.search(t) for t in self.b_bytes):
            raise ValueError("this model joins words")
        self.words: dict[str, tuple[bytes, bytes] | None] = {}
        self.older: dict[str, tuple[bytes, bytes] | None] = {}  # words not used since the cache was last full
        # How an id is written inside a group and at its end.
        self.a_words = np.array([f"{i}{mark}" for mark in ",|" for i in range(len(pieces))], object)
        self.b_words = np.array([f"{i}{mark}" for mark in ",;" for i in range(size)], object)

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The ids of both sides as 32-bit integers, or none where they don't spell the text with a
        space before it. Ids of words seen before are remembered."""
        if not text:
            return b"", b""
        text = " " + text
        words = [text] if _ODD_SPACE.search(text) else _WORD.findall(text)
        known = self.words
        if missing := [word for word in dict.fromkeys(words) if word not in known]:
            if len(known) > CACHED_WORDS:
                self.words, self.older = {}, known
                known = self.words
                missing = list(dict.fromkeys(words))
            for word in missing:
                if word in self.older:
                    known[word] = self.older[word]
            self._learn([word for word in missing if word not in known])
        ids = [known[word] for word in words]
        if len(words) == 1 and len(text) > LONGEST_KEPT:
            del known[text]
        return (b"", b"") if None in ids else (b"".join([i[0] for i in ids]), b"".join([i[1] for i in ids]))

    def _learn(self, words: list[str]) -> None:
        """No token crosses into the white space before a word, so words can be encoded in one text.
        One that ends with white space would join the next word's and is encoded alone."""
        joined = [word for word in words if not word[-1].isspace()]
        if not self._learn_together(joined):
            for word in joined:
                self._learn_together([word])
        for word in words:
            if word[-1].isspace():
                self._learn_together([word])

    def _learn_together(self, words: list[str]) -> bool:
        text = "".join(["x", *words])  # every word begins with white space, as after another word
        spelt = b" " + text.encode()
        ends = np.cumsum([2, *(len(word.encode()) for word in words)])
        sides = []
        for ids, names, sizes in (
            (self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.a_bytes, self.a_sizes),
            (self.b.encode(text), self.b_bytes, self.b_sizes),
        ):
            if b"".join(map(names.__getitem__, ids)) != spelt:
                if len(words) == 1:
                    self.words[words[0]] = None
                return False
            tokens = np.array(ids, "<i4")
            stops = np.searchsorted(np.cumsum(sizes[tokens]), ends, "right").tolist()
            sides.append([tokens[i:j].tobytes() for i, j in pairwise(stops)])
        self.words.update(zip(words, zip(*sides, strict=True), strict=True))
        return True

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of :data:`ALIGNED` but ``doc_id``."""
        ids = [self.encode(text) for text in texts]
        sides = []
        for side, sizes in enumerate((self.a_sizes, self.b_sizes)):
            counts = np.array([len(pair[side]) // 4 for pair in ids], np.int64)
            tokens = np.frombuffer(b"".join([pair[side] for pair in ids]), "<i4").astype(np.int64)
            ends = np.cumsum(sizes[tokens])
            # Offsets run on through all texts, so they are in order for the merge.
            sides.append(pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), counts), "at": ends - sizes[tokens], "end": ends, "id": tokens}))
        a, b = sides
        a_covered = pd.merge_asof(a, b[["doc", "at", "id"]], on="at", by="doc", suffixes=("", "_b"))
        b_covered = pd.merge_asof(b, a[["doc", "at", "id"]].assign(start=a["at"]), on="at", by="doc", suffixes=("", "_a"))
        b_covered = b_covered[b_covered["start"] < b_covered["at"]]  # equal starts are found from both sides
        doc = np.concatenate((a_covered["doc"], b_covered["doc"]))
        pair = np.concatenate((a_covered["id"] * len(self.b_bytes) + a_covered["id_b"], b_covered["id_a"] * len(self.b_bytes) + b_covered["id"]))

        a_last, b_last = np.isin(a["end"], b["end"]), np.isin(b["end"], a["end"])
        per_doc = [np.bincount(d, minlength=len(ids)) for d in (a["doc"], b["doc"], a["doc"][a_last], doc)]
        every = len(self.a_bytes) * len(self.b_bytes)
        linked, times = np.unique(doc * every + pair, return_counts=True)
        starts = pa.array(np.searchsorted(linked, np.arange(len(ids) + 1) * every), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(v)) for v in (linked % every, times.astype(np.int32))]
        return [*map(pa.array, per_doc), pa.array(self._digests(a, b, a_last, b_last, per_doc[0] + per_doc[1])), *lists]

    def _digests(self, a: pd.DataFrame, b: pd.DataFrame, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The checksum of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        words = np.empty(len(a) + len(b), object)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        # A token of A follows all tokens of earlier groups, one of B its own group's tokens of A too.
        words[np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")] = self.a_words[a["id"] + len(self.a_bytes) * a_last]
        words[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = self.b_words[b["id"] + len(self.b_bytes) * b_last]
        rows, ends = words.tolist(), list(accumulate(sizes.tolist()))
        texts = ["".join(rows[end - n : end])[:-1] for end, n in zip(ends, sizes.tolist(), strict=True)]
        return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    """One for all tasks of a Python process."""
    return Aligner(definition, model)


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``docs(doc_id, text)`` to the columns of :data:`ALIGNED`: tokens of each side, groups, links
    (overlapping tokens), the checksum of the groups, and the distinct pairs of linked ids (A's id times
    B's vocabulary size plus B's id) with how often each occurs.

    The arguments name a byte-level ``tokenizers`` file (A) and a sentencepiece model that puts a space
    before the text (B). Null and empty texts have no tokens, nor has a text that either side changes,
    for instance one that holds the character B writes for a space. Repeated rows stay, and other columns
    are ignored."""
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    with open(piece_model, "rb") as file:
        model = context.broadcast(file.read())
    names = [column.split()[0] for column in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts: list[str] = []
                held = 0
                while held < CHUNK and start + len(texts) < batch.num_rows:
                    texts.append(batch.column(1)[start + len(texts)].as_py() or "")
                    held += len(texts[-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *aligner.align(texts)], names)
                start += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def best_links(aligned: DataFrame, b_size: int, most_sent: int = MOST_SENT) -> DataFrame:
    """``aligned`` (as :func:`aligned_tokens` returns it) without its pairs, but with ``n_best`` and
    ``count_sum``. A pair's count is the number of rows that link it. ``count_sum`` adds these counts
    over a row's links, and ``n_best`` is how many of its links have the highest count that their id of
    A has anywhere. ``b_size`` is B's vocabulary size."""
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.expr(f"pair div {b_size}")))  # no id of A has more pairs than B has ids
    counts = stored(counts.withColumn("best", F.col("count") == highest), "pair-counts")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    if counts.count() <= most_sent:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum"))
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return rows.drop("pairs", "times").join(sums, "row", "left").select(*(c for c in aligned.columns if c not in ("pairs", "times")), *found)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up on every document. The tokenizers are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    byte_tokenizer, piece_model = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_tokens(table(spark, folder, "documents"), byte_tokenizer, piece_model)
    found = best_links(aligned, sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
