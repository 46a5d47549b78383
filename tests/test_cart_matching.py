"""Test the output and state of the stream-stream join between carts and checkouts."""

import pytest

from footfall.functions.time import MINUTE
from footfall.sources.topic import FolderTopic
from footfall.streaming import matching
from footfall.streaming.runner import StreamRun
from tests.builders import at, messages, payload, collect_sorted_rows


class CartMatchingHarness:
    """Manage an input topic and a match table, restarting the streaming query for each batch."""

    def __init__(self, spark, base_dir):
        self.topic = FolderTopic(spark, str(base_dir / "topic"))
        self.matches = matching.match_table(spark, str(base_dir / "matches"))
        self.run = StreamRun(str(base_dir / "checkpoint"))

    def stream_with(self, *values):
        self.topic.deliver(messages(*values).coalesce(1))
        return self.topic.subscribe(self.run.checkpoint, "earliest")

    def send(self, *values):
        """Process the payloads and return the join's state operator metrics."""
        query = matching.start_cart_matching(
            self.stream_with(*values), self.matches, self.run
        )
        query.awaitTermination()
        state_operators = query.lastProgress.stateOperators
        return next(
            op for op in state_operators if op.operatorName == "symmetricHashJoin"
        )

    def pairs(self):
        return collect_sorted_rows(self.matches.read(), "cart_id", "checkout_id")


@pytest.fixture
def matcher(spark, tmp_path):
    return CartMatchingHarness(spark, tmp_path)


def make_cart_payload(event_id, event_time, **values):
    return payload(event_id, event_type="add_to_cart", timestamp=event_time, **values)


def make_checkout_payload(event_id, event_time, **values):
    return payload(event_id, event_type="checkout", timestamp=event_time, **values)


def test_join_uses_one_state_store_per_partition(matcher):
    state_metrics = matcher.send(
        make_cart_payload("c", at()), make_checkout_payload("k", at(1))
    )
    assert state_metrics.numStateStoreInstances == state_metrics.numShufflePartitions


def test_session_can_override_state_store_provider(matcher, settings):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    settings({"spark.sql.streaming.stateStore.providerClass": hdfs_provider})
    matcher.send(make_cart_payload("c", at()), make_checkout_payload("k", at(1)))
    assert matcher.pairs() == [("c", "k")]


def test_invalid_events_are_ignored_and_duplicates_match_once(matcher):
    # The malformed payloads are synthetic.
    invalid = [
        None,
        b"",
        b'\xff{"event_type": "checkout"}',
        make_checkout_payload("trailing", at(5)) + b"]",
    ]
    invalid += [
        make_cart_payload(None, at()),
        make_checkout_payload(None, at(5)),
        make_cart_payload("timeless", None),
        make_checkout_payload("k", "soon"),
    ]
    for missing_key in ({"user_id": None}, {"session_id": None}, {"session_id": ""}):
        invalid += [
            make_cart_payload("lost", at(), **missing_key),
            make_checkout_payload("lost", at(5), **missing_key),
        ]
    valid = [make_cart_payload("c", at()), make_checkout_payload("k", at(5))]
    valid += [
        make_cart_payload("", at(), user_id=""),
        make_checkout_payload("", at(5), user_id=""),
    ]
    matcher.send(*invalid, *valid, *valid)
    assert matcher.pairs() == [("", ""), ("c", "k")]
    matcher.send(*invalid, *valid, make_cart_payload("c", at(1)))
    assert matcher.pairs() == [("", ""), ("c", "k"), ("c", "k")]


def test_each_cart_is_stored_once_in_join_state(matcher):
    state_metrics = matcher.send(
        *(make_cart_payload(f"c{n}", at(n)) for n in range(5)),
        make_checkout_payload("k", at(9)),
    )
    assert state_metrics.numRowsUpdated == 5 + 2
    assert len(matcher.pairs()) == 5


@pytest.mark.parametrize("carts_first", [True, False])
def test_matches_across_time_buckets_in_either_arrival_order(matcher, carts_first):
    carts = [
        make_cart_payload("early", at()),
        make_cart_payload("late", at(-0.000001, minutes=30)),
    ]
    checkouts = [
        make_checkout_payload("at once", at()),
        make_checkout_payload("in time", at(minutes=30)),
        make_checkout_payload("just over", at(0.000001, minutes=30)),
        make_checkout_payload("too late", at(minutes=60)),
    ]
    for batch in (carts, checkouts) if carts_first else (checkouts, carts):
        matcher.send(*batch)
    assert matcher.pairs() == [
        ("early", "in time"),
        ("late", "in time"),
        ("late", "just over"),
    ]


def test_resumes_from_checkpoint_with_replicated_carts_and_four_state_stores(matcher):
    stream_df = matcher.stream_with(
        make_cart_payload("c1", at(minutes=20)),
        make_checkout_payload("k2", at(minutes=130)),
    )
    matches_df = matching.join_carts_to_checkouts(
        stream_df, 30 * MINUTE, doubled="add_to_cart"
    )
    matcher.run.start(matches_df, matcher.matches.append).awaitTermination()
    state_metrics = matcher.send(
        make_checkout_payload("k1", at(minutes=40)),
        make_cart_payload("c2", at(minutes=110)),
    )
    assert (
        state_metrics.numStateStoreInstances == 4 * state_metrics.numShufflePartitions
    )
    assert matcher.pairs() == [("c1", "k1"), ("c2", "k2")]
