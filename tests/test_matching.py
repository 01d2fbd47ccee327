import random
from datetime import date, timedelta
from decimal import Decimal
from functools import lru_cache

from feewise.plans.matching import best_pairs, match_payments, matched_payments

PAYMENTS = "payment string, adm_no string, amount decimal(12,2), day date"
RECEIPTS = "receipt bigint, receipt_no string, adm_no string, amount decimal(12,2), day date"


def highest_total(edges):
    """By trying every way to pair."""
    options = {}
    for p, r, score in edges:
        options.setdefault(p, []).append((r, score))
    order = list(options.values())

    @lru_cache(None)
    def best(i, used):
        if i == len(order):
            return 0
        return max([best(i + 1, used), *[s + best(i + 1, used | {r}) for r, s in order[i] if r not in used]])

    return best(0, frozenset())


def test_groups_are_solved_exactly():
    rnd = random.Random(1)
    for _ in range(300):
        edges = [(f"p{p}", r, rnd.randint(1, 14)) for p in range(rnd.randint(1, 6)) for r in range(rnd.randint(1, 6)) if rnd.random() < 0.6]
        pairs = best_pairs(edges)
        assert len({p for p, *_ in pairs}) == len({r for _, r, _ in pairs}) == len(pairs) and set(pairs) <= set(edges)
        assert sum(s for *_, s in pairs) == highest_total(edges)


def test_the_total_is_the_highest_that_any_choice_reaches(spark):
    rnd = random.Random(2)
    first = date(2025, 1, 1)
    payments, receipts = [], []
    for amount in range(1, 25):  # each amount is a problem of its own
        for _ in range(rnd.randint(1, 7)):
            payments.append((f"t{len(payments)}", rnd.choice([None, "a", "a", "b"]), Decimal(amount), first + timedelta(rnd.randint(0, 9))))
        for _ in range(rnd.randint(0, 8)):
            receipts.append((len(receipts), "n", rnd.choice("abc"), Decimal(amount), first + timedelta(rnd.randint(0, 9))))
    # A student with four payments three days apart, whose last receipt is worth more to a payment without a student.
    for i in range(4):
        payments.append((f"chain{i}", "z", Decimal(99), first + timedelta(3 * i)))
        receipts.append((1000 + i, "n", "z", Decimal(99), first + timedelta(3 * i + 3)))
    payments += [("late", None, Decimal(99), first + timedelta(12)), ("undated", "z", Decimal(99), None), ("dear", None, None, first)]
    edges = [
        (p, r, 4 - apart + 10 * (student == own))
        for p, student, amount, day in payments
        for r, _, own, due, on in receipts
        if amount == due and day and student in (None, own) and (apart := abs((day - on).days)) <= 3
    ]
    table, due = spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(receipts, RECEIPTS)
    pairs = match_payments(table, due)
    got = [tuple(r) for r in pairs.collect()]
    assert len({p for p, *_ in got}) == len({r for _, r, _ in got}) == len(got) and set(got) <= set(edges)
    amounts = {p: amount for p, _, amount, _ in payments}
    for amount in {a for a in amounts.values() if a}:
        own = [e for e in edges if amounts[e[0]] == amount]
        assert sum(s for p, _, s in got if amounts[p] == amount) == highest_total(own)
    shown = matched_payments(pairs, table, due).collect()
    assert len(shown) == len(got) and all(r["score"] % 10 == 4 - r["days_apart"] for r in shown)
    assert match_payments(table.limit(0), due).count() == 0
