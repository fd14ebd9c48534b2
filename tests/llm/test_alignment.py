"""Token alignment against a search over all token pairs of each text."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from gridcast.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_values():
    """The byte that each letter of the byte-level alphabet stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return [(e - len(t), e) for t, e in zip(tokens, ends, strict=True)]


def all_pairs(texts):
    """Per text: tokens of each side, groups, linked pairs of ids, checksum."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    values, rows = byte_values(), []
    for text in texts:
        x = a.encode(" " + (text or ""), add_special_tokens=False).ids
        y = b.encode(text or "")
        x_bytes = [bytes(values[c] for c in a.id_to_token(i)) for i in x]
        y_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not text or not b"".join(x_bytes) == b"".join(y_bytes) == b" " + text.encode():
            rows.append((0, 0, 0, [], ""))
            continue
        xs, ys = spans(x_bytes), spans(y_bytes)
        links = [(i, j) for i, (s, e) in zip(x, xs, strict=True) for j, (t, f) in zip(y, ys, strict=True) if s < f and t < e]
        cuts = sorted({e for _, e in xs} & {e for _, e in ys})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, at, strict=True) if low < e <= high) for ids, at in ((x, xs), (y, ys))) for low, high in zip([0, *cuts], cuts, strict=False)]
        rows.append((len(x), len(y), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows


def test_alignment_equals_all_pairs(spark, monkeypatch):
    # Made-up texts: special strings, the piece model's own space mark, bytes outside both vocabularies.
    texts = ["The cat sat on the mat.", "the cat, the CAT", "Grüße aus Łódź — 漢字 🙂🙂", "<|endoftext|> and </s> <0x41>", "a▁b", "  two  spaces\n\n\ttab ", "", None, " ", "\x00nul", "the cat sat", "internationalisation " * 40, "The cat sat on the mat."]
    wanted = all_pairs(texts)
    counts = Counter(pair for row in wanted for pair in set(row[3]))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    plain = [(k, *r[:3], len(r[3]), sum(counts[p] == highest[p[0]] for p in r[3]), sum(counts[p] for p in r[3]), r[4]) for k, r in enumerate(wanted)]
    assert plain[4][1] == 0 and plain[2][1] > 0
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, pairs string, row int").repartition(2)
    monkeypatch.setattr(alignment, "CHUNK", 60)
    aligned = alignment.aligned_tokens(docs, *FILES)
    b_size = sentencepiece.SentencePieceProcessor(model_file=FILES[1]).get_piece_size()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for most_sent in (0, 10**6):  # counts shuffled and broadcast
        got = alignment.best_links(aligned, b_size, most_sent).select(names).orderBy("doc_id")
        assert [tuple(r) for r in got.collect()] == plain
    assert alignment.best_links(alignment.aligned_tokens(docs.limit(0), *FILES), b_size).count() == 0


def test_remembered_words_encode_as_whole_texts():
    with open(FILES[0], encoding="utf-8") as definition, open(FILES[1], "rb") as model:
        aligner = alignment.Aligner(definition.read(), model.read())
    aligner.a.encode_special_tokens = True
    rng = np.random.default_rng(8)
    letters = [*"aeinstE.,'?-07 \n\t\r", "  ", " ", " ", "\x1c", "\x85", "\xa0", "\u2003", "é", "İ", "漢", "🙂", "'s", "\u0301", "<s>"]
    for _ in range(4000):
        text = "".join(rng.choice(letters, rng.integers(1, 25)))
        whole = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
        got = [np.frombuffer(side, "<i4").tolist() for side in aligner.encode(text)]
        assert got == list(whole) or (got == [[], []] and b"".join(aligner.b_bytes[i] for i in whole[1]) != b" " + text.encode())


def test_very_long_text(spark):
    text = "one very long text of many words " * 20_000
    row = alignment.aligned_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), *FILES).first()
    assert row.n_groups > 100_000 and sum(row.times) == row.n_links
