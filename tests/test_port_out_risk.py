"""The chance of a port-out per customer, on made-up calls and accounts."""

import datetime as dt

from callguard.operators.port_out_risk import customer_port_out_risk

CUTOFF = "2026-03-01"
CALLS = "customer_phone string, ts timestamp_ntz, port_out_flag int, callback_flag int, cleanup_flag int"
ACCOUNTS = ("version_id long, customer_phone string, valid_from timestamp_ntz, customer_since date, plan string, "
            "device_age_months int, monthly_fee double")


def made_up(spark, later_plan="Business"):
    start, since = dt.datetime(2026, 1, 1), dt.date(2024, 1, 1)
    accounts = [(i, f"{i}", start, since, "Prepaid" if i % 4 == 0 else "Family", 10, 50.0) for i in range(200)]
    # A resent version, a version after the cut-off, one without a customer, and unknown values.
    accounts += [(900, "1", start, since, "Basic", 10, 50.0), (901, "2", dt.datetime(2026, 3, 2), since, later_plan, 0, 9.0),
                 (902, None, start, since, "Basic", 1, 1.0), (903, "new", start, None, None, None, None)]
    calls = [(f" {i}", dt.datetime(2026, 2, 10), int(i % 8 == 0), 0, 0) for i in range(0, 200, 2)]
    return calls, accounts


def risks(spark, calls, accounts):
    got = customer_port_out_risk(spark.createDataFrame(calls, CALLS), spark.createDataFrame(accounts, ACCOUNTS), CUTOFF, "s")
    return sorted(tuple(r) for r in got.collect())


def test_customers_like_those_who_left_are_at_risk(spark):
    calls, accounts = made_up(spark)
    got = risks(spark, calls, accounts)
    assert len({phone for phone, *_ in got}) == len(got) == 201
    assert all(0 <= p <= 1 for *_, p in got)
    plans = {}
    for _, plan, p in got:
        plans.setdefault(plan, []).append(p)
    assert {plan: len(p) for plan, p in plans.items()} == {"Prepaid": 50, "Family": 149, "Basic": 1, None: 1}
    assert min(plans["Prepaid"]) > max(plans["Family"])


def test_nothing_after_the_cutoff_counts(spark):
    calls, accounts = made_up(spark)
    later = [(f"{i}", dt.datetime(2026, 3, 1), 1, 1, 1) for i in range(100)]
    assert risks(spark, calls + later, made_up(spark, "Prepaid")[1]) == risks(spark, calls, accounts)


def test_without_calls_or_accounts(spark):
    _, accounts = made_up(spark)
    assert len(risks(spark, [], accounts)) == 201
    assert risks(spark, [], []) == []
