"""Reports about landed meter-days, against plain Python over the same bodies."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from meterline import entrypoints
from tests import reference_items as reference


@pytest.fixture(scope="module")
def landed(spark, sf001):
    columns = ["response_id", "meter_id", "request_day", "fetched_at", "http_status", "body"]
    return [r.asDict() for r in spark.read.parquet(f"{sf001}/api_responses.parquet").select(columns).collect()]


@pytest.fixture(scope="module")
def items_of_day(landed):
    """How many items each response holds, by meter-day."""
    counts = defaultdict(Counter)
    for response, _, meter, day, _, _ in reference.items(landed):
        counts[meter, day][response] += 1
    return counts


def test_days_with_items_and_days_without_split_the_plan(spark, sf001, landed, items_of_day):
    plan = set(map(tuple, entrypoints.resume_plan(spark, sf001).collect()))
    kept = list(map(tuple, entrypoints.skip_empty_days(spark, sf001).collect()))
    assert sorted(kept) == sorted(plan & items_of_day.keys()) and kept

    responses = defaultdict(dict)
    for r in landed:
        responses[r["meter_id"], r["request_day"]][r["response_id"]] = r
    whole = {r["response_id"] for r in landed if r["http_status"] == 200 and _holds_a_list(r)}
    expected = [(*pair, len(responses[pair]), len(responses[pair].keys() - whole)) for pair in plan - items_of_day.keys()]
    assert sorted(map(tuple, entrypoints.empty_or_failed_days(spark, sf001).collect())) == sorted(expected) != []


def _holds_a_list(response):
    """Whether the body has a list of items, an empty one included: an item is put in front to tell."""
    body = response["body"]
    return body is not None and any(reference.items([{**response, "body": body.replace('"items":[]', '"items":[{}]')}]))


def test_load_counts_of_the_whole_landing(spark, sf001, landed, items_of_day):
    stored = set(map(tuple, spark.read.parquet(f"{sf001}/raw_readings.parquet").select("meter_id", "timestamp").collect()))
    offered, new = Counter(), defaultdict(set)
    day_of = {r["response_id"]: (r["meter_id"], r["request_day"]) for r in landed}
    for (response, _), row in reference.normalized(landed).items():
        offered[day_of[response]] += 1
        if (row["meter_id"], row["timestamp"]) not in stored:
            new[day_of[response]].add((row["meter_id"], row["timestamp"]))
    expected = [(*pair, sum(items_of_day[pair].values()), offered[pair], len(new[pair])) for pair in set(day_of.values())]
    assert sorted(map(tuple, entrypoints.load_counts(spark, sf001).collect())) == sorted(expected)


def test_time_range_includes_its_start_only(spark, sf001, landed):
    start, end = dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 1)
    expected = [(*key, r["meter_id"], r["timestamp"]) for key, r in reference.normalized(landed).items() if start <= r["timestamp"] < end]
    assert sorted(map(tuple, entrypoints.time_range_filter(spark, sf001).collect()), key=str) == sorted(expected, key=str) != []
