"""Each text operator against a plain version of itself, on small made-up rows
with nulls, empty texts, repeated rows and columns whose names clash."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm.components import connected_components
from vitrine.llm.decontamination import BenchmarkIndex, benchmark_leaks
from vitrine.llm.license_texts import NOTICES
from vitrine.llm.licenses import license_passages, patience
from vitrine.llm.main_text import Page, extract_main_text, train_extractor
from vitrine.llm.layouts import training_page
from vitrine.llm.mixing import mix_quotas, mix_sources, split_quotas, target_sizes
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.quality_grades import grade_documents, ratings_of, train_grades
from vitrine.llm.quality_rules import ablations, accepted_documents, passes, rule_ledger
from vitrine.llm.repeated_passages import remove_repeated_passages
from vitrine.llm.storage import run_folder
from vitrine.llm.token_counts import count_tokens, read_cache
from vitrine.llm.token_files import read_token_files, write_token_files
from vitrine.llm.words import Words

SCHEMA = "doc_id long, text string, source string, n_words string, bucket int, hub int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _prose(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 5000, n)]


def _texts() -> list[tuple[int | None, str | None]]:
    base, other = _prose(1, 200), _prose(2, 120)
    edited = [*base[:100], "changed", *base[101:]]
    return [
        (1, " ".join(base)),
        (2, "\n ".join(base).upper()),
        (3, " ".join(edited)),
        (4, " ".join(other)),
        (5, " ".join([*other[:60], *_prose(3, 80), *base[20:90]])),
        (6, None),
        (7, ""),
        (8, " \t\n "),
        (9, "one two"),
        (10, "One  two"),
        (11, "again and again\n" * 40),
        (12, " ".join(_prose(4, 30_000))),
        (13, " ".join(other)),
        (13, " ".join(other)),
        (None, "no id but some words here"),
        (14, "é 　x <|endoftext|> y  \x85 z's. End,"),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if (i or 0) % 5 == 0 else f"s{(i or 0) % 2}", "x", 1, 2) for i, t in _texts()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_near_duplicates_match_all_pairs(docs, empty):
    def shingles(text):
        words = [w.lower() for w in _words(text)]
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in _texts() if i is not None}
    low = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    low[a] = min(low[a], low[b])
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(_texts())
    for row in rows:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), low[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates(empty).count() == 0


def test_chains_in_any_order_are_one_component(spark):
    rng = np.random.default_rng(6)
    many = [(100 * i + rng.permutation(rng.integers(5, 13))).tolist() for i in range(1, 200)]
    for chains in ([[1, 4, 3, 5, 2]], many):
        edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
        found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
        assert sorted(map(tuple, found)) == sorted((node, min(chain)) for chain in chains for node in chain)


def test_links_that_a_hub_misses_are_found(spark):
    # Copies of copies: neighbours resemble each other, distant ones do not.
    words, rows = _prose(5, 150), []
    for i in range(12):
        rows.append((i, " ".join(words)))
        for k in range(2):
            words[(i * 12 + k * 5) % 150] = f"new{i}-{k}"
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.component_id for row in found} == {0}


def test_links_between_variants_of_a_form_are_found(spark):
    # One text with nine places of four variants each: most pairs share buckets, few are linked.
    rng, form = np.random.default_rng(7), _prose(7, 100)
    texts = {i: list(form) for i in range(600)}
    for words in texts.values():
        for place in range(9, 99, 10):
            words[place] = f"v{rng.integers(4)}"
    sets = {i: {tuple(words[k : k + 5]) for k in range(96)} for i, words in texts.items()}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low, before = {i: i for i in sets}, None
    while low != before:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == low


def test_repeated_passages_match_every_window(docs, empty):
    held: dict[tuple, int] = {}
    for i, text in _texts():
        words = _words(text)
        for k in range(len(words) - 49) if i is not None else ():
            key = tuple(words[k : k + 50])
            held[key] = min(held.get(key, i), i)
    expected = []
    for i, text in _texts():
        words, gone = _words(text), set()
        for k in range(len(words) - 49):
            if i is not None and held[tuple(words[k : k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((str(i), len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    rows = remove_repeated_passages(docs).collect()
    got = [
        (str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.removed), hashlib.sha256(r.text.encode()).hexdigest())
        for r in rows
    ]
    assert sorted(got) == sorted(expected)
    assert remove_repeated_passages(empty).count() == 0


def test_token_counts_and_files_match_the_library(spark, docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in _texts()]
    cache = run_folder(spark, "cache")
    for _ in range(2):  # the second run finds every count
        rows = count_tokens(docs, TOKENIZER, cache).collect()
        assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == sorted((str(i), len(x)) for i, x in ids)
    assert read_cache(spark, cache).count() == len({t or "" for _, t in _texts()})

    folder = run_folder(spark, "tokens")
    rows = read_token_files(write_token_files(docs, folder, TOKENIZER, end_id=2), folder).orderBy("start").collect()
    start = 0
    for row, (i, own) in zip(rows, sorted(ids, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        content = np.array([*own, 2], "<u4").tobytes()
        assert tuple(row) == (i, start, len(own) + 1, zlib.crc32(content))
        start += len(own) + 1
    folder = run_folder(spark, "tokens")
    assert read_token_files(write_token_files(empty, folder, TOKENIZER, end_id=2), folder).count() == 0


def test_quality_rules_measure_and_ablate(spark, docs, empty):
    ledger = rule_ledger(docs)
    row = ledger.where("doc_id = 11").first()
    assert (row.n_words, row.n_lines, row.n_dup_lines, row.n_repeat_words) == (120, 40, 39, 120)
    kept = accepted_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in ledger.where(passes()).collect()} >= {1, 3, 4, 12}
    effect = {r.rule: r for r in ablations(ledger).collect()}
    assert effect["few_words"].n_failed == ledger.where("n_words < 20").count()
    assert effect["few_words"].n_kept == kept.count()
    assert rule_ledger(empty).count() == accepted_documents(empty).count() == 0


def test_mix_meets_targets_and_shards_are_disjoint(spark, docs, empty):
    assert target_sizes([10, 10, 100], [1, 2, 3]) == [22.5, 30.0, 67.5]
    quotas = np.array([100, 7, 0, 3000])
    assert (split_quotas(quotas, 5, np.random.default_rng(0)).sum(axis=0) == quotas).all()
    rows = [(i, " ".join(_prose(i, 20 + i % 50)), f"s{i % 4}") for i in range(800)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_quotas(made, shards=4).toPandas()
    by_source = found.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (abs(by_source.taken - by_source.target) <= 70).all()
    assert (found.taken <= 3 * found["size"]).all()
    assert mix_sources(made, shards=4).count() == found.shards.map(len).sum()
    assert mix_quotas(docs).count() == docs.count()
    assert mix_sources(docs).columns == docs.columns
    clashing = made.selectExpr("*", "1 AS shard", "2 AS shards", "3 AS plan_source", "4 AS row")
    assert mix_sources(clashing, shards=4).where("shard + shards + plan_source + row = 10").count() == found.shards.map(len).sum()
    assert mix_quotas(empty).count() == mix_sources(empty).count() == 0


def test_leaks_are_found_with_an_edit(spark, docs, empty):
    item, quiet = _prose(9, 44), _prose(10, 40)
    edited = [*item[:22], "other", *item[23:]]
    rows = [(1, " ".join([*_prose(11, 300), *item])), (2, " ".join([*_prose(12, 31), *edited, *_prose(13, 50)]).upper())]
    made = spark.createDataFrame([*rows, (3, " ".join(_prose(14, 400))), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(quiet)), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(made, items).collect()}
    assert found == {(1, 7): 1.0, (2, 7): pytest.approx(35 / 45)}
    assert benchmark_leaks(docs, items.limit(0)).count() == benchmark_leaks(empty, items).count() == 0


def _leaks_of_every_place(texts: dict[int, str], items: dict[int, str]) -> dict[tuple[int, int], float]:
    """Best similarity of each item to any passage of about its length, by trying all of them."""

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text.lower().split()) for i, text in items.items()}
    held = Counter(x for some in sets.values() for x in some)
    best = {}
    for doc, text in texts.items():
        words = text.lower().split()
        for item, own in sets.items():
            n = len(items[item].split())
            for start in range(len(words)):
                for length in (n - 1, n, n + 1):
                    other = shingles(words[start : start + length])
                    shared, union = (sum(1 / held.get(x, 1) for x in some) for some in (own & other, own | other))
                    if union and shared / union >= 0.75:
                        best[doc, item] = max(best.get((doc, item), 0), shared / union)
    return best


def test_leaks_match_a_search_of_every_place(spark):
    """Made-up items: a third share a long opening, a few are short, some repeat each other."""
    opening = _prose(20, 14)
    items = {i: " ".join((opening if i % 3 == 0 else []) + _prose(100 + i, 5 + 3 * i)) for i in range(36)}
    items |= {40: "three short words", 41: items[5], 42: " ".join(opening)}
    texts = {}
    for i, text in items.items():
        words = text.split()
        if i % 2:
            words[len(words) // 2] = "edited"
        texts[i] = " ".join([*_prose(200 + i, 7 * (i % 5)), *words, *_prose(300 + i, 9)])
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(made, bench).collect()}
    assert found == pytest.approx(_leaks_of_every_place(texts, items))


def test_items_with_a_shared_opening_are_told_apart():
    """A document is compared with the items whose own words it holds, however many share its opening."""
    opening = _prose(30, 10)
    index = BenchmarkIndex([(i, " ".join(opening + _prose(400 + i, 20))) for i in range(300)])
    compared = []
    similarity = index.similarity
    index.similarity = lambda number, passage: compared.append(number) or similarity(number, passage)
    text = " ".join(opening + _prose(407, 20))
    found = index.search(Words.of(pa.array([text, " ".join(opening + _prose(1, 20))])))
    assert [(doc, item) for doc, item, score, _, _ in found if score >= 0.75] == [(0, 7)]
    assert len(set(compared)) < 10  # a few fingerprints of 300 are close by chance


def test_licenses_are_aligned(spark, docs, empty):
    assert patience([1, 2, 3, 9, 4], [1, 2, 7, 3, 4]) == [(0, 0), (1, 1), (2, 3), (4, 4)]
    text = "Intro here. Released under the MIT License. More. (licensed under the apache license, version 2.0)"
    made = spark.createDataFrame([(1, text), (2, None), (3, "licensed plumber")], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_passages(made).collect()} == {(1, "MIT"), (1, "Apache-2.0")}
    assert license_passages(docs).count() == license_passages(empty).count() == 0


def test_everyday_license_sentences_are_found(spark):
    sentences = {
        "This project is licensed under the MIT License.": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "The code is licensed under the GNU General Public License v3.0.": "GPL-3.0",
        "It is licensed under the GNU General Public License v2.0, like its parent.": "GPL-2.0",
        "This tool is licensed under the Apache License 2.0.": "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/": "Apache-2.0",
        "available under the terms of the Eclipse Public License 2.0 which is available at": "EPL-2.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": "BSL-1.0",
        "This is free and unencumbered software released into the public domain. Anyone is free to": "Unlicense",
        "He is licensed under the state's medical board.": None,
        "The driver was licensed under the old rules of the road.": None,
    }
    rows = spark.createDataFrame([(i, f"Some words. {x} More words.") for i, x in enumerate(sentences)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_passages(rows).collect()}
    assert found == {(i, name) for i, name in enumerate(sentences.values()) if name}


def test_licenses_of_near_wording_are_told_apart(spark):
    made = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "Licensed under the Apache License, Version 1.1.": None,
        "Released under the Zebra License.": None,
        "Licensed under CC BY-NC 2.0.": None,
    }
    made |= {text: name for name, texts in NOTICES.items() for text in texts}
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_passages(rows).collect())
    assert found == [(i, name) for i, name in enumerate(made.values()) if name]


def test_grades_hold_on_unseen_texts(spark, docs, empty):
    def text(i):  # made up: one invented word marks abuse, another poor writing
        return " ".join([*_prose(i, 60), *(["vile", "blah!!", "fine"][i % 3 : i % 3 + 1] * 2)])

    made = spark.createDataFrame([(i, text(i)) for i in range(2400)], "doc_id long, text string")
    labels = [(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(2000)]
    labels = spark.createDataFrame([*labels, (None, 1, None)], "doc_id long, quality int, toxic int")
    model = train_grades(made, ratings_of(labels))
    unseen = grade_documents(made.where("doc_id >= 2000"), model).collect()
    assert np.mean([r.kept == (r.doc_id % 3 == 2) for r in unseen]) > 0.95
    assert all(r.p_acceptable >= r.p_good for r in unseen)
    assert grade_documents(docs, model).count() == docs.count()
    assert grade_documents(empty, train_grades(empty, ratings_of(labels))).count() == 0


def test_main_text_of_unseen_layouts(spark):
    sentences = [" ".join(_prose(i, 12)).capitalize() + "." for i in range(300)]
    model, rng, right = train_extractor(sentences, pages=300), np.random.default_rng(77), 0
    pages = [training_page(rng, sentences) for _ in range(100)]
    odd = [(900, None), (901, ""), (902, "<p>un &amp closed <b>x"), (903, "<!-- never ends"), (None, "<script>1")]
    made = spark.createDataFrame([*enumerate(pages), *odd], "page_id long, html string").selectExpr("*", "'u' as url", "1 as text")
    found = {r.page_id: r.text for r in extract_main_text(made, model).collect()}
    for i, html in enumerate(pages):
        page = Page(html)
        right += found[i] == "\n".join(t for v, t, _ in page.blocks if page.marked[v])
    assert right >= 95
    assert found[900] == found[901] == found[903] == found[None] == ""
    assert extract_main_text(made.limit(0), model).count() == 0
