"""Exact and near duplicates, repeated lines and passages, against plain comparisons of all texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jsonweave.llm.components import components
from jsonweave.llm.exact_duplicates import exact_duplicates
from jsonweave.llm.near_duplicates import links_within, near_duplicates
from jsonweave.llm.repeated_lines import selected_lines, without_repeated_lines
from jsonweave.llm.repeated_passages import without_repeated_passages
from jsonweave.llm.texts import window_codes, word_codes, word_spans
from tests.llm.tables import COLUMNS, documents, varied_texts

SPACE = r"[\x20\x09-\x0D]"


@pytest.fixture(scope="module")
def corpus(spark):
    texts = varied_texts()
    return texts, documents(spark, texts).repartition(5).cache()


def groups_by_links(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_exact_duplicates(corpus):
    texts, table = corpus
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(SPACE, "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(table).collect()}
    assert found == expected
    assert found[2][1] == 3 and found[2][2]  # null, empty and blank texts are equal; the longest stays


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates(corpus):
    texts, table = corpus
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = groups_by_links(sets, links)
    assert len(links) > 20
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_of_all_small_sizes(spark):
    """Pairs that differ by one word at the end, from four words on."""
    texts = {}
    for size in range(4, 60):
        base = [f"w{size}x{k}" for k in range(size)]
        texts[2 * size], texts[2 * size + 1] = " ".join(base), " ".join([*base, "more"])
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = {i: i - 1 if i % 2 and 100 * len(sets[i] & sets[i - 1]) >= 80 * len(sets[i] | sets[i - 1]) else i for i in sets}
    assert {r[0]: r[2] for r in near_duplicates(documents(spark, texts)).collect()} == expected


def test_links_within_connect_what_all_pairs_connect():
    draw = np.random.default_rng(0)
    for trial in range(30):
        base = draw.integers(0, 1 << 60, 80).astype(np.uint64)
        sets = []
        for _ in range(25):
            kept = base[draw.random(80) > draw.choice([0.02, 0.1, 0.6])]
            sets.append(np.unique(np.concatenate((kept, draw.integers(0, 40, draw.integers(0, 12)).astype(np.uint64)))))
        all_links = [(a, b) for a in range(25) for b in range(a)
                     if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
        found = links_within(list(range(25)), sets, 80)
        assert groups_by_links(range(25), found) == groups_by_links(range(25), all_links), trial
        assert len(found) < 25


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    links = [*chain, (7, 7), (100, 90), (90, 100), *((200, i) for i in range(201, 260))]
    ids = {i for link in links for i in link}
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_by_links(ids, links)


def test_repeated_passages(corpus):
    texts, table = corpus
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        own = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        covered = set()
        for s in range(len(own) - 19):
            window = tuple(own[s:s + 20])
            if window in seen:
                covered |= set(range(s, s + 20))
            seen.add(window)
        expected[i] = (len(own), len(covered), " ".join(w for k, w in enumerate(own) if k not in covered))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in without_repeated_passages(table).collect()}
    assert found == expected
    assert sum(v[1] for v in expected.values()) > 1000


def test_passages_with_similar_hashes_are_no_repeats(spark):
    """The last words are chosen so that the hashes of both windows begin with the same 40 bits."""
    start = " ".join(f"word{k}" for k in range(19))
    one, other = f"{start} x2750874", f"{start} x4273877"
    codes = [window_codes(word_codes(d, *word_spans(d, np.array([0, len(d)]))[:2]), 20)[0]
             for d in (np.frombuffer(t.encode(), np.uint8) for t in (one, other))]
    assert codes[0] != codes[1] and codes[0] >> np.uint64(24) == codes[1] >> np.uint64(24)
    found = without_repeated_passages(documents(spark, {1: one, 2: other, 3: other, 4: one}).repartition(4, "doc_id"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: one, 2: other, 3: "", 4: ""}


@pytest.mark.parametrize("run", [2, 3])
def test_repeated_lines(corpus, run):
    texts, table = corpus
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        lines = (t or "").split("\n")
        full = [k for k, line in enumerate(lines) if line.encode().strip()]
        gone = set()
        for start in range(len(full) - run + 1):
            own = full[start:start + run]
            match = tuple(lines[k].encode().strip() for k in own)
            if match in seen:
                gone |= set(own)
            seen.add(match)
        for k in full:
            line = lines[k].encode().strip()
            if len(line.split()) >= 20:
                if line in seen:
                    gone.add(k)
                seen.add(line)
        expected[i] = (None if t is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    found = without_repeated_lines(table, run)
    assert found.columns == [*table.columns, "lines_removed"]
    assert {r["doc_id"]: (r["text"], r["lines_removed"]) for r in found.collect()} == expected
    assert expected[63][1] == 3  # the first line stays


def test_one_line_of_every_run_is_selected(spark):
    text = "\n".join(f"line {k}" for k in range(200))
    found = selected_lines(documents(spark, {1: text, 2: text}), 4).collect()
    places = {r["position"] for r in found if r["doc_id"] == 1}
    assert places == {r["position"] for r in found if r["doc_id"] == 2}
    assert all(places & set(range(start, start + 4)) for start in range(197)) and len(places) < 120


def test_a_long_line_is_a_repeat_without_its_neighbours(spark):
    passage, phrase = " ".join(f"word{k}" for k in range(20)), " ".join(f"word{k}" for k in range(19))
    texts = {1: f"a\n{passage}\nb\n{phrase}\nc", 2: f"d\n\n {passage} \ne\n{phrase}\nf", 3: passage, 4: f"{passage}\n{passage} more"}
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert found == {1: (texts[1], 0), 2: (f"d\n\ne\n{phrase}\nf", 1), 3: ("", 1), 4: (f"{passage} more", 1)}


OPERATORS = [exact_duplicates, near_duplicates, without_repeated_lines, without_repeated_passages]


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("operator", OPERATORS)
def test_repeated_rows_missing_ids_and_clashing_columns(spark, operator):
    text = "\n".join(f"line {k} of a text with enough words" for k in range(8))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None)], "doc_id long, text string")
    plain = {tuple(r) for r in operator(rows).collect()}
    for name in ("size", "start", "count", "hash", "spans", "component", "keep_id", "lines_removed", "bucket"):
        rows = rows.withColumn(name, F.lit("other"))
    result = operator(rows)
    assert {tuple(r) for r in result.select(operator(rows.select("doc_id", "text")).columns).collect()} == plain
    by_id = {r["doc_id"]: r.asDict() for r in result.collect()}
    if operator is exact_duplicates:
        assert by_id[2]["keep_id"] == 1 and by_id[2]["group_size"] == 2
    elif operator is near_duplicates:
        assert by_id[2]["component_id"] == 1 and by_id[3]["component_id"] == 3
    else:
        assert by_id[1]["text"].split() == text.split() and by_id[2]["text"] == "" and by_id[None]["text"].split() == text.split()
