"""Restarts of the relay, and identifiers that look like numbers."""

from relayline.plans import landing, relay
from relayline.sources.tables import read_table


def test_a_restarted_relay_returns_and_sends_nothing_again(spark, data_dir, work):
    tables = f"{data_dir}/sf0.001"
    counts = []
    for _ in range(2):
        _, topics = relay.relay_stream(spark, tables, root=work, trigger_seconds=1.0)
        counts.append(relay._received(spark, topics).count())
    assert counts[0] == counts[1] > 0


def test_subscription_ids_keep_their_zeros(spark, data_dir, work):
    landed = read_table(spark, f"{data_dir}/sf0.001", "pulled_messages").limit(20)
    landed = landed.selectExpr("* except (subscription)", "'projects/p/subscriptions/007' as subscription")
    landed.write.parquet(f"{work}/in/pulled_messages.parquet")
    back = landing.partitioned_landing(spark, f"{work}/in", f"{work}/out")
    assert {r.sub_id for r in back.select("sub_id").collect()} == {"007"}
