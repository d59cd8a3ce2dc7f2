"""Alerts by broker time against a recount, for records delivered in any order and grouping."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from revstream.streaming import edit_ingest
from revstream.streaming.arrival_alerts import arrival_alert_writer, read_alerts
from revstream.streaming.sources import BROKER_RECORD

EVENING = datetime(2025, 3, 9, 23, 40)


def made_up_records():
    """Rushes on a few articles over an hour past midnight, with late records and an article without a wiki."""
    rng, records = random.Random(11), []
    for title, wiki in (("Rush", "enwiki"), ("Rush", None), ("", "enwiki"), ("Calm", "enwiki")):
        times = [rng.uniform(0, 3600) for _ in range(40)]
        if title != "Calm":
            times += [start + rng.uniform(0, 12) for start in (900, 1500, 3300) for _ in range(25)]
        for second in times:
            event = EVENING + timedelta(seconds=int(second))
            arrival = event + timedelta(seconds=rng.choice([0.5, 1, 2, 2, 3, 1200]))
            value = {"event_time": f"{event:%Y-%m-%dT%H:%M:%SZ}", "title": title, "wiki": wiki}
            records.append((rng.randrange(3), len(records), arrival, json.dumps(value).encode()))
    return records


def recount(records):
    batches = defaultdict(list)
    for _, _, arrival, value in records:
        value = json.loads(value)
        bucket = datetime.fromtimestamp(arrival.timestamp() // 10 * 10)
        batches[bucket, value["title"], value["wiki"]].append(datetime.strptime(value["event_time"], "%Y-%m-%dT%H:%M:%SZ"))
    found = {}
    for (bucket, *article), events in batches.items():
        if len(events) > 10:
            first = min(events)
            before = sum(first - timedelta(minutes=30) <= event < first for (other, *name), others in batches.items()
                         if name == article and other < bucket for event in others)
            found[bucket + timedelta(seconds=10), *article] = (len(events), before / 30, len(events) / (before / 30) if before else None, True)
    return found


@pytest.mark.parametrize("triggers", [1, 4])
def test_alerts_equal_a_recount_whatever_arrives_together(spark, tmp_path, triggers):
    records = made_up_records()
    expected = recount(records)
    assert len(expected) > 5 and any(value[1] for value in expected.values()) and any(key[2] is None for key in expected)
    random.Random(2).shuffle(records)
    target = str(tmp_path / "job")
    write = arrival_alert_writer(target)
    for i in range(triggers):
        batch = edit_ingest.valid_message_edits(spark.createDataFrame(records[i::triggers], BROKER_RECORD))
        write(batch, i)
        if i == 1:
            write(batch, i)  # replayed after a failure
    found = {tuple(row)[:3]: tuple(row)[3:] for row in read_alerts(spark, target).collect()}
    assert found == {key: pytest.approx(value) for key, value in expected.items()}
