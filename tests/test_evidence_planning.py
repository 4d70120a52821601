"""Certainty of trust, worth of signals, exposed customers, plan churn and call forecasts, against plain counts.

All calls and accounts are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict
from math import isclose, sqrt

import pytest

from callguard.operators import evidence, planning

START = dt.datetime(2026, 1, 1)
SCORED = ("row_seq long, customer_phone string, rep_id string, ivr_reason string, ts timestamp_ntz, callback_flag int, "
          "cleanup_flag int, port_out_flag int, flag_30DACC int, is_repeat_contact int, crt_risk double, drift_score double")


@pytest.fixture(scope="module")
def calls(spark):
    """600 calls of 40 customers, one of them with a quarter of all calls, on whole hours so that times tie."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        customer = "busy" if rng.random() < 0.25 else f"c{rng.randrange(40)}"
        flags = [int(rng.random() < p) for p in (0.4, 0.3, 0.06, 0.2, 0.3)]
        at = START + dt.timedelta(hours=rng.randrange(80 * 24))
        rows.append((i, customer, f"R{rng.randrange(6)}", rng.choice("ab"), at, *flags, rng.randrange(5) / 4, rng.random()))
    rows.append((600, "alone", "R9", "a", START, 0, 0, 0, 0, 0, 0.5, 0.1))
    return rows, spark.createDataFrame(rows, SCORED)


def test_trust_bounds_and_ranks(calls):
    rows, scored = calls
    values = defaultdict(lambda: defaultdict(list))
    for _, customer, rep, _, _, _, cleanup, port, dacc, repeat, risk, _ in rows:
        values[rep][customer].append(1 - (0.25 * dacc + 0.2 * cleanup + 0.25 * port + 0.15 * repeat + 0.15 * risk))
    agents = {}
    for rep, people in values.items():
        every = [v for own in people.values() for v in own]
        mean, g = sum(every) / len(every), len(people)
        squares = sum(sum(v - mean for v in own) ** 2 for own in people.values())
        agents[rep] = (len(every), mean, round(sqrt(squares * g / (g - 1)) / len(every), 9) if g > 1 else None)
    ranked = {r: (m - 1.96 * e, m + 1.96 * e) for r, (n, m, e) in agents.items() if e is not None and n >= 90}
    got = {r.rep_id: r for r in evidence.trust_certainty(scored, min_calls=90).collect()}
    assert got.keys() == agents.keys() and 2 < len(ranked) < len(agents)
    for rep, (n, mean, error) in agents.items():
        row = got[rep]
        assert row.calls == n and isclose(row.trust_score, mean)
        assert row.std_error is None and row.low is None if error is None else isclose(row.std_error, error, abs_tol=2e-9)
        best = 1 + sum(low > ranked[rep][1] for low, _ in ranked.values()) if rep in ranked else None
        worst = sum(high >= ranked[rep][0] for _, high in ranked.values()) if rep in ranked else None
        assert (row.rank_best, row.rank_worst) == (best, worst)


def test_signals_against_all_pairs(calls):
    rows, scored = calls
    end = max(r[4] for r in rows)
    month = dt.timedelta(days=30)
    kinds = ([], [])
    for r in rows:
        if r[7] == 0 and r[4] <= end - month:
            left = any(o[1] == r[1] and o[7] == 1 and (o[4], o[0]) > (r[4], r[0]) and o[4] <= r[4] + month for o in rows)
            kinds[left].append(r)
    stayed, left = kinds
    got = {r.signal: r for r in evidence.signal_validity(scored).collect()}
    for signal, at in zip(evidence.SIGNALS, (5, 6, 8, 9, 10, 11)):
        pairs = [(round(a[at], 6) > round(b[at], 6)) + 0.5 * (round(a[at], 6) == round(b[at], 6)) for a in left for b in stayed]
        row = got[signal]
        assert (row.calls_left, row.calls_stayed) == (len(left), len(stayed))
        assert isclose(row.separation, sum(pairs) / len(pairs)) and isclose(row.mean_left, sum(a[at] for a in left) / len(left))
    empty = evidence.signal_validity(scored.limit(0)).collect()
    assert len(empty) == 6 and {(r.calls_left, r.separation) for r in empty} == {(0, None)}


def test_exposed_customers(calls):
    rows, scored = calls
    details = {
        "day": lambda r: r[4].date(), "day,ivr_reason": lambda r: (r[4].date(), r[3]),
        "hour,ivr_reason": lambda r: (r[4], r[3]), "hour,ivr_reason,rep_id": lambda r: (r[4], r[3], r[2]),
    }
    got = {r.known: r for r in evidence.reidentification_risk(scored).collect()}
    people = len({r[1] for r in rows})
    for known, of in details.items():
        owners = defaultdict(set)
        for r in rows:
            owners[of(r)].add(r[1])
        exposed = [r[1] for r in rows if len(owners[of(r)]) == 1]
        row = got[known]
        assert (row.calls_exposed, row.customers_exposed, row.customers) == (len(exposed), len(set(exposed)), people)
    assert {(r.customers, r.share) for r in evidence.reidentification_risk(scored.limit(0)).collect()} == {(0, None)}


def test_plan_churn_follows_each_customer(spark):
    rng = random.Random(4)
    day = lambda: dt.datetime(2025, 11, 20) + dt.timedelta(days=rng.randrange(140))
    versions = [(i, f" c{rng.randrange(30)}", day(), rng.choice(["A", "B ", None, ""]), float(rng.randrange(9))) for i in range(90)]
    versions += [(100 + v[0], v[1], v[2], "C", 7.0) for v in versions[:10]]
    calls = [(f"c{rng.randrange(34)} ", day(), int(rng.random() < 0.5)) for _ in range(40)]
    got = planning.plan_churn(
        spark.createDataFrame(calls, "customer_phone string, ts timestamp_ntz, port_out_flag int"),
        spark.createDataFrame(versions, "version_id long, customer_phone string, valid_from timestamp_ntz, plan string, monthly_fee double"),
        ["2026-01-01", "2026-02-01", "2026-03-01"]).collect()

    def held(customer, before):
        """The plan and fee of a customer just before a moment."""
        if any(c.strip() == customer and flag and ts < before for c, ts, flag in calls):
            return None
        own = [(at, i, (plan or "").strip() or "UNKNOWN", fee) for i, c, at, plan, fee in versions if c.strip() == customer and at < before]
        return max(own)[2:] if own else None

    expected = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0.0])
    for month in (1, 2, 3):
        first, after = dt.datetime(2026, month, 1), dt.datetime(2026, month + 1, 1)
        for customer in {v[1].strip() for v in versions}:
            at, now = first, held(customer, first)
            if now:
                expected[first.date(), now[0]][0] += 1
            while at < after:
                at += dt.timedelta(days=1)
                then = held(customer, at)
                if then and not now:
                    expected[first.date(), then[0]][1] += 1
                elif now and not then:
                    expected[first.date(), now[0]][4] += 1
                    expected[first.date(), now[0]][6] += now[1]
                elif now and then and now[0] != then[0]:
                    expected[first.date(), then[0]][2] += 1
                    expected[first.date(), now[0]][3] += 1
                now = then
            if now:
                expected[first.date(), now[0]][5] += 1
    assert {(r.month, r.plan): list(r)[2:] for r in got} == dict(expected)


def test_forecast_beats_last_week(spark):
    """Calls drawn around a daily rhythm, in the ten weeks before the cut-off and the two after it."""
    rng = random.Random(5)
    cutoff = dt.datetime(2026, 3, 18)
    counts = defaultdict(int)
    for hour in range(-70 * 24, 14 * 24):
        for rep, size in (("A", 3), ("B", 1), ("X", 1)):
            at = cutoff + dt.timedelta(hours=hour)
            counts[rep, at] = sum(rng.random() < 0.1 + 0.3 * (8 <= at.hour < 18) for _ in range(size * 3))
    known = [(rep, at + dt.timedelta(minutes=5)) for (rep, at), n in counts.items() if at < cutoff for _ in range(n)]
    scored = spark.createDataFrame(known, "rep_id string, ts timestamp_ntz")
    reps = spark.createDataFrame([("A", "north"), ("B", "south"), ("C", "idle")], "rep_id string, site string")
    got = {(r.site, r.hour_start): r.calls_expected for r in planning.call_volume_forecast(scored, reps, "2026-03-18").collect()}
    assert len(got) == 4 * 14 * 24 and min(got.values()) == 0 == got["idle", cutoff]
    own = {"north": "A", "south": "B", "UNROSTERED": "X"}
    error = naive = 0
    for (site, at), expected in got.items():
        if site in own:
            back = at - dt.timedelta(days=7 if at < cutoff + dt.timedelta(days=7) else 14)
            error += (expected - counts[own[site], at]) ** 2
            naive += (counts[own[site], back] - counts[own[site], at]) ** 2
    assert sqrt(error / naive) < 0.8
    assert {r.calls_expected for r in planning.call_volume_forecast(scored.limit(0), reps, "2026-03-18").collect()} == {0.0}
