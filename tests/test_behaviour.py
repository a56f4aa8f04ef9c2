"""Sessions, payments and funnels against event-by-event versions, on random made-up events."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tideline.operators.behaviour import PURCHASE_STEPS, attribute_payments, step_funnel, user_sessions

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
HALF_HOUR, DAY = 1_800_000, 86_400_000
SCHEMA = "partition int, offset long, timestamp timestamp, uid string, eventTime long, eventid string, campaign string"


@pytest.fixture(scope="module")
def events():
    draw, rows = random.Random(11), []
    base = int(START.timestamp()) * 1000
    for i in range(1500):
        # Times on a coarse grid, so that ties and pauses of exactly 30 minutes are common.
        at = base + draw.choice([draw.randrange(150) * HALF_HOUR, draw.randrange(3 * DAY)]) - DAY // 2
        rows.append((i % 3, i, START + timedelta(seconds=draw.randrange(900)), draw.choice(["a", "A", "b", "hot", "hot", "hot"]),
                     at, draw.choice([*PURCHASE_STEPS, "viewitem", "Login"]), draw.choice([None, None, "spring", "", "fall"])))
    return rows + [(0, 9000, START, "early", -HALF_HOUR, "ViewItem", None), (0, 9001, START, "early", 1, "AddToCart", None)]


@pytest.fixture(scope="module")
def table(spark, events):
    return spark.createDataFrame(events, SCHEMA)


def by_user(events):
    users = {}
    for e in events:
        users.setdefault(e[3], []).append(e)
    return users


def test_sessions(table, events):
    want = Counter()
    for uid, own in by_user(events).items():
        sessions = []
        for e in sorted(own, key=lambda e: e[4]):
            if not sessions or e[4] - sessions[-1][-1][4] > HALF_HOUR:
                sessions.append([])
            sessions[-1].append(e)
        want.update((uid, s[0][4], s[-1][4], len(s), len({e[5] for e in s})) for s in sessions)
    assert Counter(map(tuple, user_sessions(table).collect())) == want and len(want) > 20


def test_payments_go_to_the_latest_campaign(table, events):
    want = {}
    for own in by_user(events).values():
        for e in own:
            if e[5] == "PayOrder":
                touches = [t for t in own if t[6] is not None and t[4] <= e[4]]
                last = max(touches, key=lambda t: (t[4], t[2], t[0], t[1]), default=[None] * 7)
                want[e[:2]] = (e[3], e[4], last[6], last[4])
    got = {tuple(r[:2]): tuple(r[2:]) for r in attribute_payments(table).collect()}
    assert got == want and len({w[2] for w in want.values()}) == 4


def test_funnel(table, events):
    reached = {}
    for uid, own in by_user(events).items():
        for view in own:
            if view[5] != PURCHASE_STEPS[0]:
                continue
            at = view[4]
            for k, name in enumerate(PURCHASE_STEPS, 1):
                at = min((e[4] for e in own if e[5] == name and e[4] >= at), default=None)
                if at is None or at > view[4] + DAY:
                    break
                reached.setdefault((view[4] // DAY, k), set()).add(uid)
    days = {day for day, _ in reached}
    want = {(str((datetime(1970, 1, 1) + timedelta(days=day)).date()), k, name): len(reached.get((day, k), ()))
            for day in days for k, name in enumerate(PURCHASE_STEPS, 1)}
    assert {(r.dt, r.step, r.eventid): r.users for r in step_funnel(table, PURCHASE_STEPS).collect()} == want


def test_no_events(table):
    none = table.where("false")
    assert not user_sessions(none).collect() + attribute_payments(none).collect() + step_funnel(none, PURCHASE_STEPS).collect()
