"""Reversal proposals and leg matches against trying out every choice."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

from stockrecon.operators.corrections import (
    closest_pairs,
    fewest_postings,
    posting_reversal_proposals,
    slaughter_leg_matches,
)
from tests.builders import item_case, tables


def test_fewest_postings_equal_trying_all_sets():
    rng = random.Random(1)
    for _ in range(600):
        numbers = rng.sample(range(50), rng.randint(0, 8))
        low = rng.choice([1, 0, -4])
        postings = [(n, rng.randint(low, 6)) for n in numbers]
        excess = rng.choice([-3, -1, 1, 2, 5, 9, 14])
        sets = [
            sorted((n for n, _ in chosen), reverse=True)
            for size in range(1, len(postings) + 1)
            for chosen in itertools.combinations(postings, size)
            if sum(q for _, q in chosen) == excess
        ]
        least = min(map(len, sets), default=0)
        expected = max((s for s in sets if len(s) == least), default=None)
        assert fewest_postings(excess, postings) == (sorted(expected) if expected else None)


def test_closest_pairs_equal_trying_all_pairings():
    rng = random.Random(2)
    for _ in range(600):
        legs = sorted(rng.randint(0, 9) for _ in range(rng.randint(0, 5)))
        postings = sorted(rng.randint(0, 9) for _ in range(rng.randint(0, 5)))
        short, long = sorted([legs, postings], key=len)
        choices = [
            (sum((a - b) ** 2 for a, b in zip(short, chosen, strict=True)), sorted(chosen))
            for chosen in itertools.permutations(long, len(short))
        ]
        pairs = closest_pairs(legs, postings)
        cost = sum((legs[a] - postings[b]) ** 2 for a, b in pairs)
        used = sorted(long[p[len(legs) <= len(postings)]] for p in pairs)
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(short)
        assert (cost, used) == min(choices)


def test_doubled_quantities_name_the_posting_to_reverse(spark):
    ledger = [
        {"record_no": 1}, {"record_no": 2}, {"record_no": 3, "qty": 0.0}, {"record_no": 4, "reversed": "S"},
        {"record_no": 5, "item_text": "02"}, {"record_no": 6, "doc_key": "000000101", "item_text": " 3", "qty": 4.0},
    ]
    items = [{}, {}, {"item_no": 2}, {"item_no": 3}, {"item_no": 4}]
    found = posting_reversal_proposals(item_case(spark, item=items, ledger=ledger)).collect()
    ten = Decimal("10.000")
    assert sorted(map(tuple, found)) == [
        ("000000101", 1, ten, Decimal("20.000"), 3, [2]), ("000000101", 3, ten, Decimal("4.000"), 1, None),
    ]


def test_outputs_of_one_slaughter_item_find_their_own_postings(spark):
    line = {"doc_key": "D1", "item_no": 1, "product": "C1"}
    lines = [line | {"subitem_no": s, "qty": Decimal(q)} for s, q in [(0, 5), (1, 100), (2, 40), (3, 7)]]
    posting = {"branch": "0103 ", "link_key": "d1-1  ", "leg": "PR0"}
    ledger = [posting | {"record_no": n, "qty": q, "order_no": f"O{n}"} for n, q in [(1, 41.0), (2, 100.0)]]
    ledger += [posting | {"record_no": 3, "leg": "RE1", "qty": 5.0}, posting | {"record_no": 4, "leg": "RE0", "qty": 9.0}]
    given = tables(
        spark, inbound_header=[{"doc_key": "D1", "move_type": "T817"}], inbound_item=lines, ledger=ledger,
        product=[{"product": "C1"}, {"product": "C1", "description": "ANOTHER"}],
    )
    found = {(r.subitem_no, r.source_qty and int(r.source_qty), r.ledger_qty) for r in slaughter_leg_matches(given).collect()}
    assert found == {(0, 5, 5.0), (None, None, 9.0), (1, 100, 100.0), (2, 40, 41.0), (3, 7, None)}
