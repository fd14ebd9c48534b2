"""Each corpus operator on small made-up rows, odd ones included, against a plain computation."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm import boilerplate, contamination, language, licences, mixing, near_copies, nearest, surrogates, token_counts, token_file
from gridcast.llm.storage import shared_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SYLLABLES = {"aa": ["tha", "ing", "ert", "ond"], "bb": ["öst", "üng", "kei", "sch"]}
#: Extra columns with names that the operators use themselves.
CLASHING = "size long, found string, fingerprint long, target string, licence string"


def made_up(rng, lang="aa", words=60) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    base = [made_up(rng, words=int(n)) for n in rng.integers(1, 200, 40)]
    copies = [t + " one more" for t in base[:10]] + base[:8] + [base[0].upper()]
    return [*base, *copies, None, "", " \n\t ", "!!!", made_up(rng, words=30_000), "two words"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", 1, "x", 2, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all", "s1", 1, "x", 2, "y", "z")], "doc_id long, text string, source string, " + CLASHING).repartition(5)


def test_near_copies_equal_all_pairs(docs):
    rows = near_copies.near_copies(docs).toPandas()
    assert len(rows) == docs.count()
    prints = np.array([int(x, 16) for x in rows.fingerprint], np.uint64)
    ids = rows.doc_id.fillna(np.inf).to_numpy()
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    while True:
        least = np.array([ids[n].min() for n in near])
        if (least == ids).all():
            break
        ids = least
    assert (rows.component_id.fillna(np.inf).to_numpy() == ids).all()
    assert set(rows[rows.doc_id.isin([59, 60, 61])].fingerprint) == {"0" * 16}


def test_close_fingerprints_share_a_key_and_long_runs_split(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 2000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, 4, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set() for _ in range(2 * len(a))]
    for key, row in zip(*near_copies.bucket_keys(np.concatenate((a, b))), strict=True):
        keys[row].add(key)
    assert all(keys[i] & keys[i + len(a)] for i in range(len(a)))
    # A chain of fingerprints that differ in the lowest bits only: their runs exceed a block.
    chain = spark.createDataFrame([(i,) for i in range(300)], "fingerprint long")
    for block in (20, 10_000):
        groups = near_copies.connected_components(near_copies.fingerprint_links(chain, 1, block)).toPandas()
        assert len(groups) == 300 and set(groups.root) == {0}


def test_benchmark_hits_equal_window_search(spark, docs, texts):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def cut(text):
        return words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, " ".join(texts[0].split()[:25])), (2, "TWO, words."), (3, None), (4, "..."), (None, "no id"), (2, "two words")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for in_memory in (1000, 5):
        rows = contamination.find_benchmark_passages(docs, bench, in_memory=in_memory).select("text", "size", "found.*").collect()
        assert len(rows) == docs.count()
        for row in rows:
            have, hit, found = cut(row.text), set(), set()
            for item, text in items:
                own = cut(text)
                for i in range(max(1, len(own) - 9)):
                    window = own[i : i + 10]
                    for at in range(len(have) - len(window) + 1) if window else ():
                        if have[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            found |= {str(item)} - {"None"}
            marked = {i for a, b in zip(row.spans[::2], row.spans[1::2], strict=True) for i in range(a, b)}
            assert (row.n_words, marked, row["items"], row["size"]) == (len(have), hit, sorted(found), 1)


def test_mix_meets_targets_and_repeats(spark, docs):
    sized = mixing.with_sizes(docs)
    mix = mixing.mix_sources(sized)
    rows = mix.toPandas()
    assert sorted(rows.draws.map(repr)) == sorted(mixing.mix_sources(sized.repartition(3)).toPandas().draws.map(repr))
    rows["taken"] = [sum(d["words"] for d in draws) for draws in rows.draws]
    assert len(rows) == docs.count() and (rows.taken <= 2 * rows["size"]).all()
    sources = rows.groupby(rows.source.fillna("~")).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (sources["size"] == sources.source_size).all() and ((sources.taken - sources.target).abs() <= rows.groupby(rows.source.fillna("~"))["size"].max() / 2 + 0.5).all()
    assert all(d["words"] == size for draws, size in zip(rows.draws, rows["size"], strict=True) for d in draws)
    assert sources.target.sum() == pytest.approx(1.5 * sources["size"].sum()) and (sources.target <= 2 * sources["size"]).all()
    free = sources[sources.target < 2 * sources["size"]]
    weights = [dict(zip(sources.index, (5, 2, 1, 5, 2), strict=False))[s] for s in free.index]
    assert np.ptp(free.target / weights) < 1e-6 * free.target.max()
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "shard", "rank"] and mixed.agg(F.sum("size")).first()[0] == mixed.count()
    assert mixing.with_sizes(mixed).agg(F.sum("size")).first()[0] == rows.taken.sum()


def test_split_follows_the_hypergeometric_distribution(spark):
    drawn = mixing.hypergeometric("100L", "30L", "50L", "(id + 0.5D) / 5000")
    found = spark.range(5000).select(F.expr(drawn).alias("n")).agg(F.avg("n"), F.var_pop("n"), F.min("n")).first()
    assert found[0] == pytest.approx(15, abs=0.02) and found[1] == pytest.approx(50 * 0.3 * 0.7 * 50 / 99, rel=0.02) and found[2] >= 0


def test_token_file_round_trip(spark, docs):
    file = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    path = f"{shared_folder(spark)}/test-tokens-{os.urandom(6).hex()}"
    token_file.write_tokens(docs, file, path, shard_tokens=3000)
    rows = sorted(token_file.read_documents(spark, path).collect(), key=lambda r: r.start)
    expected = sorted(((d.doc_id, d.text or "") for d in docs.collect()), key=lambda d: (d[0] is not None, d[0]))
    start = 0
    for row, (doc, text) in zip(rows, expected, strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_compressed_ids_at_any_position():
    ids = np.random.default_rng(2).zipf(1.3, 20_000).clip(0, 999).astype("<u4")
    ids[500:900] = 7
    symbols, rules = token_file.compress(ids, 1000)
    assert len(symbols) < 0.8 * len(ids)
    shard = token_file.Shard({"symbols": symbols.astype("<u4").tobytes(), "width": 4, "alphabet": 1000, "rules": rules.astype("<u4").tobytes(), "lengths": token_file._lengths(rules, 1000).tobytes()})
    assert all(np.array_equal(shard.tokens(i, i + n), ids[i : i + n]) for i in range(0, 19_000, 173) for n in (0, 1, 9, 700))


ODD = ["It's <|endoftext|> x<|ENDOFTEXT|>y, don't.. (ok)!", " a  b ", "▁x ▁▁ \n\n\t<s>日本 é</s>", "½ﬁ\x00 ́x İ ΑΣ. \x85 　.", "\n", " ", "TARİHİ. GEZİ REHBERİ, क़. é! 'İ'"]


def test_words_encode_as_whole_texts():
    file = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        encoder = token_file.WordEncoder(f.read())
    rng = np.random.default_rng(9)
    letters = [*"abeistTSİıßΣςéॐक़漢.,'!?-\"<|> 0½ \n", "\u0301", "\u0307", "\u093c", "🙂"]
    made_up_texts = ["".join(rng.choice(letters, rng.integers(1, 20))) for _ in range(4000)]
    for text in ODD + made_up_texts:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_prefix_counts_equal_the_library(docs):
    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    with open(file, "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    for text in ODD:
        assert token_counts.prefix_counts(counter.steps(text)).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
    for row in token_counts.count_tokens(docs, file, limit=50).join(docs.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"]).select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert len(library.encode(text[: row.fitting_chars])) <= 50


def test_languages_of_unseen_texts(spark):
    rng = np.random.default_rng(4)
    train = [(made_up(rng, lang), lang) for lang in SYLLABLES for _ in range(30)] + [(None, "aa"), ("text", None), ("", "bb")]
    model = language.fit_languages(spark.createDataFrame(train, "text string, lang string"))
    new = [(made_up(rng, lang, 5), lang) for lang in SYLLABLES for _ in range(30)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    rows = spark.createDataFrame(new, "text string, lang string").select("lang", language.language_of(spark, model).alias("f")).select("lang", "f.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in rows)
    assert language.fit_languages(spark.createDataFrame([], "text string, lang string")).predict("text") == ("und", 0.0)


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    x = (centres[rng.integers(0, 20, 1500)] + 0.2 * rng.normal(size=(1500, 16))).astype(np.float32).astype(float)
    x[5] = x[6] = x[0]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, x[1].tolist()), (9100, [1.0, 2.0]), (3, x[3].tolist())]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, "vec_id % 50 = 0", block=400, query_block=9).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distances = np.sqrt(((x - x[query]) ** 2).sum(1))
        distances[query] = np.inf
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and np.array_equal(own.score, distances[own.vec_id])
        hits += len({*np.lexsort((np.arange(len(x)), distances))[:10]} & {*own.vec_id})
    assert set(found.query_id) == set(range(0, 1500, 50)) and hits >= 0.95 * 300
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist()[:2] == [5, 6]


def test_site_lines_go_and_others_stay(spark):
    page = "<title>T{0}</title><script>x<p></script><p>Cookie&nbsp;notice</p><!-- no --><div>own  line {0}<b>!</b></div>"
    rows = [(i, f"https://A.example:80/{i}", page.format(i)) for i in range(30)] + [(90, "https://b.example/1", page.format(0)), (91, None, None), (92, "odd", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    lines = pages.select("page_id", boilerplate.host_of(F.col("url")).alias("host"), boilerplate.page_lines(F.col("html")).alias("lines"))
    kept = {r.page_id: r.kept for r in boilerplate.drop_site_lines(lines).collect()}
    assert kept[4] == ["T4", "own line 4!"] and kept[90] == ["T0", "Cookie notice", "own line 0!"] and kept[91] == kept[92] == []


def test_rotated_footers_of_a_large_site_go(spark):
    rows = [("a.example", [f"own {i}", f"footer {i % 60}"]) for i in range(3000)] + [("b.example", ["footer 1", "own"])]
    kept = boilerplate.drop_site_lines(spark.createDataFrame(rows, "host string, lines array<string>")).select("lines", "kept").collect()
    assert len(kept) == 3001 and all(r.kept == (r.lines[:1] if r.lines[1] != "own" else r.lines) for r in kept)


def test_site_lines_match_plain_counts(spark):
    """A sentence on 3 of 2,900 pages stays, and every page keeps what a plain count says it should."""
    rng = random.Random(5)
    rows = [("big.example", [f"own {i}", f"advert {rng.randrange(400)}", f"footer {i % 60}", "same" if i in (7, 70, 700) else "x"], i, "a") for i in range(2900)]
    rows += [(rng.choice(["s.example", None, ""]), rng.choice([None, [], ["a", "a", None], ["a", f"b{i % 5}", ""]]), i, "b") for i in range(60)]
    found = boilerplate.drop_site_lines(spark.createDataFrame(rows, "host string, lines array<string>, site long, repeated string")).collect()
    pages, counts = Counter(r[0] or "" for r in rows), Counter((r[0] or "", x) for r in rows for x in set(r[1] or []))
    gone = {k for k, n in counts.items() if n >= 3 and n > 0.005 * pages[k[0]]}
    expected = Counter((r[2], r[3], tuple(x for x in r[1] or [] if (r[0] or "", x) not in gone)) for r in rows)
    assert Counter((r.site, r.repeated, tuple(r.kept)) for r in found) == expected
    assert ("big.example", "same") not in gone and ("big.example", "footer 1") in gone


def test_surrogates_keep_form_and_identity(spark):
    """The personal data below are made up."""
    found = ["ann.lee7@mail.example.com", "+1 (988) 555-2485", "4041894974608795", "42.144.35.254", "1eb9c654e721b4f812088970e66a6345cee33dd6", "Frau Maria Öz"]
    texts = [f"see {e} and, again, {e}." for e in found] + ["4041894974608796 or 1.2.3", None, ""] + [f"u{i}@x.example" for i in range(400)]
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    for entity, row in zip(found, rows, strict=False):
        new = re.fullmatch(r"see (.*) and, again, \1\.", row.text)[1]
        assert new != entity and row.n_replaced == 2
        if "." not in entity:
            assert re.sub("[a-z]", "a", re.sub(r"\d", "9", new))[:2] == re.sub("[a-z]", "a", re.sub(r"\d", "9", entity))[:2] or entity[0] in "1F"
    assert [r.text for r in rows[6:9]] == texts[6:9] and not any(r.n_replaced for r in rows[6:9])
    assert len({r.text for r in rows[9:]}) == 400
    card = re.search(r"\d{16}", rows[2].text)[0]
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0


def test_secrets_in_either_case(spark):
    """The tokens below are made up."""
    tokens = ["9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"]
    rows = surrogates.with_surrogates(spark.createDataFrame([(f'TOKEN = "{t}"',) for t in tokens], "text string"), "key").collect()
    for token, digits, row in zip(tokens, ("0-9A-F", "0-9a-f"), rows, strict=True):
        assert row.n_replaced == 1 and token not in row.text and re.fullmatch(f'TOKEN = "[{digits}]{{40}}"', row.text)


def test_later_mentions_and_national_phones(spark):
    """The names and numbers below are made up."""
    texts = [
        "Smith left. Mr John Smith came; John Smith said so, and Smith's son, John, too. Smithers stayed.",
        "Prof. Dr. Ada Quill-O'Dare met Mary K. McAdam. McAdam and Quill-O'Dare agreed.",
        *(f"call {n}, now" for n in ("(212) 555-0134", "212-555-0134", "1-212-555-0134", "030 1234567", "01 23 45 67 89", "0171/1234567")),
        "on 2024-01-02 10 000 of 123-45 in 1.2.3, John went; Smith stayed",
    ]
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    first = re.fullmatch(r"(\w+) left\. Mr (\w+) \1 came; \2 \1 said so, and \1's son, \2, too\. Smithers stayed\.", rows[0].text)
    assert first and first[1] != "Smith" and first[2] != "John" and rows[0].n_replaced == 5
    second = re.fullmatch(r"Prof\. Dr\. \w+ (\S+) met \w+ \w\. (\w+)\. \2 and \1 agreed\.", rows[1].text)
    assert second and second[1] != "Quill-O'Dare" and second[2] != "McAdam"
    for old, row in zip(texts[2:8], rows[2:8], strict=True):
        assert row.n_replaced == 1 and row.text != old and re.sub(r"\d", "9", row.text) == re.sub(r"\d", "9", old)
    assert rows[8].text == texts[8] and rows[8].n_replaced == 0


def test_names_by_context_and_more_numbers(spark):
    """The names, numbers and keys below are made up."""
    texts = [
        "Priya Patel met JOHN SMITH; later John Smith left, SMITH.",
        "My name is Quill Adair. Adair lives here.",
        "ask Quill Adair <q@x.example>",
        "Mr Paul Will came. Will you come? Will said no.",
        "Maria May is here. In May it rains.",
        "john@example.com John@Example.com",
        *(f"see {e}, now" for e in ("219-09-9999", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "2001:db8::ff00:42:8329", "sk_live_" + "4eC39HqLyjWDarjt")),
        "std::abs a::b 12:30:45 DE88 3704 0044 0532 0130 00 and The Company said (so)",
    ]
    docs = spark.createDataFrame([(i, t, "old", 1.5) for i, t in enumerate(texts)], "found long, text string, names string, entity double")
    result = surrogates.with_surrogates(docs, "key").orderBy("found").collect()
    assert all((r.names, r.entity) == ("old", 1.5) for r in result)
    new = [r.text for r in result]
    first = re.fullmatch(r"(\w+) (\w+) met (\w+) (\w+); later (\w+) (\w+) left, \4\.", new[0])
    assert first and first[1] != "Priya" and first[2] != "Patel" and first[3] == first[5].upper() != "JOHN" and first[4] == first[6].upper() != "SMITH"
    assert re.fullmatch(r"My name is (?!Quill)\w+ (?!Adair)(\w+)\. \1 lives here\.", new[1]) and "Quill" not in new[2] and "Adair" not in new[2]
    will = re.fullmatch(r"Mr \w+ (\w+) came\. Will you come\? \1 said no\.", new[3])
    assert will and will[1] != "Will" and new[4].endswith("In May it rains.") and "Maria" not in new[4]
    assert len(set(new[5].split())) == 1 and "john" not in new[5]
    for old, text in zip(texts[6:11], new[6:11], strict=True):
        assert text != old and re.sub(r"\w", "x", text) == re.sub(r"\w", "x", old)
    assert new[7].startswith("see DE") and new[10].startswith("see sk_live_")
    for text in new[7:9]:
        account = text[4:-5].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert new[11] == texts[11]


def test_endless_constructs_in_long_texts(spark):
    """Long runs of labels, and elements that never end, are read in one go."""
    texts = ["see x@" + "a." * 50_000 + "com", "x@" + "a." * 126 + "com", "a." * 50_000]
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [0, 1, 0] and [len(r.text) for r in rows] == [len(t) for t in texts]
    names = ["Dr " * 50_000, "Dr " + "Ab" * 50_000, "Anna " * 50_000]
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string"), "key").collect()
    assert all(r.n_replaced for r in rows)
    pages = [("a<br>b<!--" + "<!--" * 20_000,), ("a<p>b" + "<script>" * 20_000,), ("a<script>x</script>\nb<!-- c -->",)]
    lines = spark.createDataFrame(pages, "html string").select(boilerplate.page_lines(F.col("html")).alias("x")).collect()
    assert [r.x for r in lines] == [["a", "b"]] * 3


def test_licences_from_headers_and_directories(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING.txt", "x\nThis work is licensed under the GNU General Public License, version 3.\ny"),
        ("a/b/c/one.py", "code"),
        ("a/two.py", None),
        ("a/b/three.py", "# Licensed under the Apache License, Version 2.0. More text"),
        ("d/four.py", "we drive with a licence to town"),
        ("LICENSE2", "MIT"),
        (None, "text"),
    ]
    files = spark.createDataFrame([(*r, "old", i) for i, r in enumerate(rows)], "path string, text string, licence string, notice int")
    found = {r.notice: (r.licence, r.stated_in) for r in licences.file_licences(files).collect()}
    assert found == {
        0: ("MIT", "a/LICENSE"), 1: ("GPL-3.0", "a/b/COPYING.txt"), 2: ("GPL-3.0", "a/b/COPYING.txt"), 3: ("MIT", "a/LICENSE"),
        4: ("Apache-2.0", "a/b/three.py"), 5: (None, None), 6: (None, None), 7: (None, None),
    }


def test_licences_from_whole_headers_and_texts(spark):
    """The holders' names are made up."""
    gpl = """# Copyright (C) 2020 Ann Lee
#
# Foo is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
#
# Foo is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

""" + "x = 1\n" * 500
    full = licences.standard_texts()
    rows = [("GPL-2.0", gpl.format(2)), ("GPL-3.0", gpl.format(3))]
    rows += [(name, full[name][0].replace("<year> <owner>", "2020, Ann Lee")) for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MIT")]
    found = spark.createDataFrame(rows, "expected string, text string").select("expected", licences.licence_notice(F.col("text")).alias("f")).collect()
    assert len(found) == 6 and all(r.f and r.f.licence == r.expected for r in found)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_copies.near_copies(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert contamination.find_benchmark_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert token_file.token_index(spark, none).count() == 0
    assert nearest.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0
    assert surrogates.with_surrogates(none, "key").count() == 0
    assert licences.file_licences(none.withColumn("path", F.lit("a"))).count() == 0
    assert boilerplate.drop_site_lines(spark.createDataFrame([], "host string, lines array<string>")).count() == 0
