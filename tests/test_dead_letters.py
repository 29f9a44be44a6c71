"""Dead letters are acknowledged on the subscription that they came from, and sent back once."""

from relayline.plans.dead_letters import replay_dead_letters, route_dead_letters
from relayline.sinks.publisher import read_published


def test_a_second_replay_sends_nothing(spark, data_dir, work):
    folder = f"{data_dir}/odd"
    first = replay_dead_letters(spark, folder, work).count()
    assert first > 0
    assert replay_dead_letters(spark, folder, work).count() == 0
    assert read_published(spark, f"{work}/topic").count() == first
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() > 0 and quarantined.where("source_topic is not null and data is not null").isEmpty()
