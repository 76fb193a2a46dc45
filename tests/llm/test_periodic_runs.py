"""Periodic runs against a search of every start and period."""

import hashlib
import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from spendcast.llm.periodic_runs import Limits, collapse, run_report, scan


def all_runs(words: list, limits: Limits) -> list[tuple[int, int, int]]:
    """Every run, by trying all periods at all places."""
    found = {}
    for q in range(1, len(words) // limits.periods + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(limits.words, limits.periods * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), min_size=1, max_size=6),
                                   st.integers(1, 9)), max_size=6), max_size=4), st.sampled_from([(3, 3), (6, 3), (9, 4), (24, 3)]))
def test_runs_equal_those_of_every_start_and_period(plans, numbers):
    texts = [[w for unit, times in plan for w in unit * times] for plan in plans]
    limits = Limits(*numbers)
    assert scan(texts, limits) == [all_runs(t, limits) for t in texts]


def test_long_periods():
    rng = random.Random(1)
    unit = [b"%d" % rng.randrange(50) for _ in range(700)]
    text = [b"x%d" % k for k in range(90)] + unit * 3 + unit[:123] + [b"y"] * 40
    assert scan([text, [], text[:100]], Limits()) == [[(90, 2223, 700), (2313, 40, 1)], [], []]


def test_very_long_text():
    assert scan([[b"w"] * 300_000 + [b"%d" % k for k in range(300_000)]], Limits()) == [[(0, 300_000, 1)]]


def test_report(spark):
    loop = "so it goes on " * 12
    texts = {1: None, 2: "", 3: " \n ", 4: f"Once {loop} and é é {'é ' * 30}", 5: "a b c " * 7, 6: "a b c " * 8, 7: "w " * 900,
             8: "a b " * 24}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()] + [(None, "x " * 24, "")],
                                 "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(found) == 9 and found[None].n_runs == 1
    for k, text in texts.items():
        words = (text or "").encode().split()
        runs = all_runs(words, Limits())
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        milli = best and 1000 * best[1] // best[2]
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(found[k]) == (k, len(runs), *(best or (None,) * 3), milli, hashlib.sha256(lines.encode()).hexdigest(),
                                   hashlib.sha256(collapse(words, runs)).hexdigest())
    assert run_report(docs.limit(0)).count() == 0


def test_only_the_first_period_stays():
    words = ("one two " * 20 + "end").encode().split()
    assert collapse(words, scan([words], Limits())[0]) == b"one two end"
