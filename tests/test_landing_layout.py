"""Laws of the landing layout jobs: partition rewrites and compaction."""

from datetime import datetime, timedelta, timezone

from relayline.plans.landing import write_partitioned
from relayline.schemas import LANDING_SCHEMA

T0 = datetime(2026, 3, 4, 12, tzinfo=timezone.utc)


def _rows(tag, days):
    # made-up deliveries, one per day and subscription
    out = []
    for d in days:
        for sub in ("projects/p/subscriptions/a", "projects/p/subscriptions/b"):
            t = T0 + timedelta(days=d)
            out.append((f"{tag}-{d}", f"ack-{tag}-{d}-{sub[-1]}", sub, t, t, None, "", {"k": tag}, tag.encode()))
    return out


def test_rewriting_a_date_replaces_only_that_date(spark, work):
    folder = f"{work}/landing"
    write_partitioned(spark.createDataFrame(_rows("old", [0, 1, 2]), LANDING_SCHEMA), folder)
    write_partitioned(spark.createDataFrame(_rows("new", [1]), LANDING_SCHEMA), folder)
    back = spark.read.parquet(folder)
    by_date = {
        (str(r.publish_date), r.sub_id): r.message_id
        for r in back.select("publish_date", "sub_id", "message_id").collect()
    }
    assert by_date == {
        ("2026-03-04", "a"): "old-0",
        ("2026-03-04", "b"): "old-0",
        ("2026-03-05", "a"): "new-1",
        ("2026-03-05", "b"): "new-1",
        ("2026-03-06", "a"): "old-2",
        ("2026-03-06", "b"): "old-2",
    }
