"""The main questions over a small crawl whose answers were worked out by hand."""

import pytest

from jsonweave.plans import documents as docs
from jsonweave.plans import questions as q
from jsonweave.plans import snapshot as snap
from jsonweave.plans import types as ty
from tests import fixtures


@pytest.fixture(scope="module")
def decoded(spark):
    ents = docs.decode_entities(snap.current_bodies(fixtures.entity_fetches(spark))).cache()
    chains = docs.decode_chains(snap.current_bodies(fixtures.chain_fetches(spark))).cache()
    pages = docs.decode_type_pages(snap.current_bodies(fixtures.type_fetches(spark))).cache()
    return ents, chains, pages


def test_tallest_keeps_non_default_ties(decoded):
    ents, _, _ = decoded
    got = sorted(tuple(r) for r in q.tallest_entities(ents).collect())
    assert got == [("cinder", 30), ("lichen", 30)]


def test_branching_chain_count(decoded):
    _, chains, _ = decoded
    assert q.branching_chain_count(chains).first()["answer"] == 2


def test_best_in_type_filters_before_maximum(decoded):
    ents, _, pages = decoded
    got = sorted(tuple(r) for r in q.best_experience_in_type(ty.type_members(pages), ents, "ice").collect())
    assert got == [("frost", 200), ("hail", 200)]


def test_level_up_moves(decoded):
    ents, _, _ = decoded
    lists = q.level_up_move_lists(ents)
    by_name = {r["name"]: r["lvl_method_moves"] for r in lists.collect()}
    assert by_name["ash"] == ["tackle", "ember", "ember", "ember"]
    assert by_name["blaze"] == ["tackle"]
    assert by_name["ivy"] == []
    assert "lichen" not in by_name
    assert tuple(q.most_learned_level_up_move(lists).first()) == ("ember", 3)
    freq = {r["move"]: (r["learned"], r["learners"]) for r in q.level_up_move_frequency(lists).collect()}
    assert freq == {"ember": (3, 1), "tackle": (2, 2), "splash": (1, 1)}


EXPECTED_GAINS = [
    ("geyser", "frost", "special_attack", 55, True),
    ("eddy", "frost", "special_attack", 50, False),
    ("geyser", "hail", "special_defense", 45, False),
    ("blaze", "cinder", "attack", 40, False),
    ("eddy", "hail", "special_defense", 40, True),
    ("drip", "eddy", "defense", 35, False),
    ("drip", "geyser", "speed", 30, False),
    ("juniper", "kelp", "hp", 25, False),
    ("ash", "blaze", "hp", 20, False),
    ("quartz", "rock", "defense", 12, False),
    ("ivy", "juniper", "attack", -2, False),
]


@pytest.mark.parametrize("pairing", ["chain", "parent"])
def test_largest_stat_gain(decoded, pairing):
    ents, chains, _ = decoded
    scored = q.largest_stat_gain_all(q.edge_stat_deltas(chains, ents, pairing))
    want = [e[:4] for e in EXPECTED_GAINS if pairing == "chain" or not e[4]]
    assert sorted(tuple(r) for r in scored.collect()) == sorted(want)
    top = [tuple(r) for r in q.largest_stat_gain_top(scored, 7).collect()]
    assert top == want[:7]


def test_type_advantage_top(decoded):
    ents, _, pages = decoded
    types = ty.type_documents(pages)
    top = [tuple(r) for r in ty.type_advantage_top(ty.type_advantage_scores(ents, types), 7).collect()]
    assert top == [("cinder", 12), ("frost", 10), ("kelp", 8), ("ash", 7), ("blaze", 7),
                   ("hail", 7), ("moss", 7)]


def test_type_documents_count_members_and_empty_types(decoded):
    _, _, pages = decoded
    got = {r["type_name"]: (r["members"], r["double_damage_to"]) for r in ty.type_documents(pages).collect()}
    assert got["steel"] == (0, [])
    assert got["fire"] == (3, ["grass", "ice", "steel"])
    assert got["grass"][0] == 5
