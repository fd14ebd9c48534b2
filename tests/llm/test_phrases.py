"""Phrase fingerprints against a plain parser and exact likeness of phrase sets."""

import numpy as np
import pytest

from gridcast.llm import phrases


def plain_phrases(text):
    known, start = [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.append(text[start:end])
            start = end
    return known


def made_up(rng, words):
    return " ".join("".join(rng.choice(list("abcdeéß漢"), rng.integers(1, 7))) for _ in range(words))


def test_phrases_equal_a_plain_parser_also_when_continued():
    rng = np.random.default_rng(4)
    for words in (0, 1, 2, 40, 300):
        text, tail = made_up(rng, words), made_up(rng, 20)
        first = phrases.Phrases(text)
        assert list(first.known) == ["", *plain_phrases(text)]
        for revised in (text[: len(text) * 3 // 4] + tail, text + tail, text[:-1], tail, ""):
            new, again = phrases.Phrases(revised, first), phrases.Phrases(revised)
            assert list(new.known) == list(again.known) == ["", *plain_phrases(revised)]
            assert (new.ends == again.ends).all() and (new.hashes == again.hashes).all() and len(set(new.hashes)) == len(new.known) - 1
        assert first.text == text


def test_likeness_estimates_common_phrases():
    rng = np.random.default_rng(5)
    for words in (3, 30, 2000):
        a, b = made_up(rng, words), made_up(rng, words)
        b = a[: len(a) // 2] + b
        sets = [set(phrases.Phrases(t).hashes.tolist()) for t in (a, b)]
        exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        prints = [phrases.Phrases(t).fingerprint() for t in (a, b)]
        few = len(sets[0] | sets[1]) <= phrases.PLACES
        assert phrases.likeness(*prints) == pytest.approx(exact, abs=1e-9 if few else 0.15)
        assert phrases.likeness(prints[0], prints[0]) == 1
        assert (phrases.read(phrases.written(prints[0])) == prints[0]).all()


def test_compare_texts(spark):
    rng = np.random.default_rng(6)
    long = made_up(rng, 30_000)
    texts = [(long, long[:-5000]), ("same", "same"), (None, ""), ("", "x"), ("x", None), (long, "other"), ("same", "same")]
    rows = spark.createDataFrame([(i, a, b, "kept") for i, (a, b) in enumerate(texts)], "doc_id long, text string, draft string, hashes string")
    got = phrases.compare_texts(rows.repartition(3), "text", ("draft",)).orderBy("doc_id").collect()
    assert [r.hashes for r in got] == ["kept"] * len(texts)
    near = [r.near_draft for r in got]
    assert near[0] > 0.7 and near[1:5] == [1, 1, 0, 0] and near[5] < 0.1 and got[0].text == got[5].text
    assert got[1].text == got[1].draft == got[6].text and got[2].text == ""
    assert phrases.compare_texts(rows.limit(0), "text", ("draft",)).count() == 0
