"""Price periods against replaying the events one by one."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from hedonic.operators.price_history import price_at, price_periods

DAY = datetime(2025, 1, 1)
LISTINGS = "dwelling_id long, listed_at timestamp, ingested_at timestamp, price long"
CHANGES = "update_id long, dwelling_id long, changed_at timestamp, received_at timestamp, op string, price long"


def made_up(seed):
    rng = random.Random(seed)

    def day():
        return DAY + timedelta(days=rng.randrange(12))

    def price():
        return rng.choice([None, 0, -1, 100, 100, 200, 300])

    listings = [(rng.randrange(25), day(), DAY, price()) for _ in range(60)]
    changes = [(i, rng.randrange(30), day(), DAY, "delete" if rng.random() < 0.08 else "update", price()) for i in range(120)]
    return listings, [(*c[:5], None if c[4] == "delete" else c[5]) for c in changes]


def replay(listings, changes):
    out = []
    for dwelling in {row[0] for row in listings}:
        ends = [c[2] for c in changes if c[1] == dwelling and c[4] == "delete"]
        events = [(at, 0, -1, p) for d, at, _, p in listings if d == dwelling and p and p > 0]
        events += [(at, 1, i, p) for i, d, at, _, op, p in changes if d == dwelling and op == "update" and p and p > 0]
        prices = {at: p for at, _, _, p in sorted(events) if not ends or at < min(ends)}  # the last of a moment wins
        steps = [(at, p) for i, (at, p) in enumerate(prices.items()) if not i or list(prices.values())[i - 1] != p]
        stops = [at for at, _ in steps[1:]] + [min(ends) if ends else None]
        out += [(dwelling, p, at, stop) for (at, p), stop in zip(steps, stops)]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_periods_match_replay_whatever_the_order_repeats_and_delays(spark, seed):
    listings, changes = made_up(seed)
    want = replay(listings, changes)
    rng = random.Random(seed)
    late = [(*row[:2], row[2] + timedelta(days=rng.randrange(90)), row[3]) for row in rng.sample(listings, len(listings)) + listings[:9]]
    again = [(*row[:3], row[3] + timedelta(days=rng.randrange(90)), *row[4:]) for row in rng.sample(changes, len(changes)) + changes[:20]]
    for rows, feed in ((listings, changes), (late, again)):
        found = price_periods(spark.createDataFrame(rows, LISTINGS).repartition(3), spark.createDataFrame(feed, CHANGES).repartition(3))
        assert sorted(map(tuple, found.collect()), key=str) == want


def test_price_at_a_moment(spark):
    listings, changes = made_up(3)
    periods = replay(listings, changes)
    moments = [(i, i % 27, DAY + timedelta(hours=12 * (i // 27))) for i in range(27 * 26)]
    found = price_at(spark.createDataFrame(moments, "request_id long, dwelling_id long, at timestamp"),
                     spark.createDataFrame(periods, "dwelling_id long, price long, valid_from timestamp, valid_to timestamp"))
    want = {i: next((p for d, p, start, stop in periods if d == dwelling and start <= at and (stop is None or at < stop)), None)
            for i, dwelling, at in moments}
    assert {r.request_id: r.asking_price for r in found.collect()} == want
    assert len(set(want.values())) == 4


def test_no_events(spark):
    none = price_periods(spark.createDataFrame([], LISTINGS), spark.createDataFrame([(1, 1, DAY, DAY, "update", 5)], CHANGES))
    assert none.count() == 0
