"""Activities against their past, and requests to send again, against plain Python.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pacepark.operators import highlights, refetch

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ACTIVITIES = "id bigint, athlete_id int, type string, start_date timestamp, average_speed double, average_heart_rate double"
RESPONSES = ("response_id bigint, athlete_id int, after_epoch bigint, before_epoch bigint, per_page int, status_code int, body string, "
             "fetched_at timestamp")


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def test_highlights_equal_a_plain_search(spark):
    chance = random.Random(5)
    rows = [(i, chance.choice((1, 1, 1, 2)), chance.choice(("Run", "run")), day(chance.randrange(900) / 2), chance.randrange(40) / 8,
             chance.choice((None, 120.0, 141.5))) for i in range(600)]
    # Speeds that fall for years, a record far back, and activities exactly 30 days apart.
    rows += [(1000 + i, 3, "Run", day(12 * i), 90.0 - i, None) for i in range(80)]
    rows += [(2000 + i, 4, "Run", day(30 * i), 3.0 + (i == 2), 100.0 + i) for i in range(9)]
    rows += [(3000, 1, None, day(1), 1.0, None), (3001, 1, "Run", None, 1.0, None), (3002, 1, "Run", day(1), None, 99.0)]
    found = {r.id: r for r in highlights.activity_highlights(spark.createDataFrame(rows, ACTIVITIES)).collect()}
    used = [r for r in rows if None not in r[2:5]]
    assert len(found) == len(used)
    for id_, athlete, type_, start, speed, _ in used:
        past = [r for r in used if r[1:3] == (athlete, type_) and r[3] < start]
        as_fast = [r[3] for r in past if r[4] >= speed]
        month = [r for r in past if r[3] >= start - dt.timedelta(30)]
        beats = [r[5] for r in month if r[5] is not None]
        got = found[id_]
        last = got.last_as_fast and got.last_as_fast.astimezone(dt.timezone.utc)
        assert last == max(as_fast, default=None) and got.new_record == (bool(past) and not as_fast)
        for value, of in ((got.month_speed, [r[4] for r in month]), (got.month_heart_rate, beats)):
            assert value is None if not of else abs(value - sum(of) / len(of)) < 1e-12
    assert highlights.activity_highlights(spark.createDataFrame([], ACTIVITIES)).count() == 0


def test_refetch_plan_equals_seconds_that_are_left(spark):
    """Small windows around a period border, so that a plain set can hold all their seconds."""
    chance = random.Random(11)
    border = 1710 * refetch.PERIOD_SECONDS
    bodies = {"full": "[1, 2]", "short": " [1]", "object": "{}", "broken": "[1,", "null": None}
    rows = []
    for i in range(400):
        after = border + chance.randrange(-30, 30)
        fetched = dt.datetime.fromtimestamp(border + chance.randrange(-20, 60), dt.timezone.utc) + dt.timedelta(milliseconds=500)
        rows.append((i * 40_000, chance.randrange(40), after, after + chance.randrange(-1, 25), chance.choice((2, 2, None)),
                     chance.choice((200, 200, 200, 429)), bodies[chance.choice([*bodies, "short"])], fetched))

    def array(row) -> list | None:
        return json.loads(row[6]) if row[5] == 200 and row[6] in (bodies["full"], bodies["short"]) else None

    def complete(row) -> bool:
        return array(row) is not None and (row[4] is None or len(array(row)) < row[4])

    want = []
    for row in rows:
        end = min(row[3], int(row[7].timestamp()))
        left = set(range(row[2], end))
        for other in rows:
            if complete(other) and other[1] == row[1] and other[7] > row[7]:
                left -= set(range(other[2], other[3]))
        if left and not complete(row):
            cuts = [row[2], row[2] + (end - row[2]) // 2, end] if array(row) is not None else [row[2], end]
            want += [(row[0], row[1], a, b) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
    want = [(*r, n // 20, n % 20 // 6) for n, r in enumerate(sorted(want))]
    responses = spark.createDataFrame(rows, RESPONSES)
    assert len(want) > 60
    assert sorted(map(tuple, refetch.refetch_plan(responses, per_quarter=6, per_day=20).collect())) == want
    assert refetch.refetch_plan(responses.limit(0)).count() == 0
    # A window without limits has a bounded number of periods.
    endless = spark.createDataFrame([(1, 1, -(2**60), 2**60, 2, 500, None, day(0))], RESPONSES)
    assert [r.request_before for r in refetch.refetch_plan(endless).collect()] == [int(START.timestamp())]
