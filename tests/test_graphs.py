"""Test graph and Markov chain results against reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.analytics.attribution import removal_effects
from footfall.analytics.navigation import page_importance
from footfall.operators.graph import find_connected_components, page_rank
from footfall.operators.markov import solve_chain
from footfall.plans.sql import load_statement
from footfall.sources.dataset import read_table
from tests.builders import at, collect_sorted_rows, create_serving_df
from tests.comparison import run_sql


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(200), 200)
    star, self_loop = list(range(1000, 1100)), [5000]
    edges = [*zip(path, path[1:]), *((star[-1], leaf) for leaf in star), (5000, 5000)]
    components = defaultdict(list)
    labels_df = find_connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    )
    for node, label in collect_sorted_rows(labels_df):
        components[label].append(node)
    assert sorted(components.values()) == [sorted(path), star, self_loop]


def reference_page_rank(nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0]))


@pytest.mark.parametrize(
    "edges", [[], [("a", "b", 1), ("b", "c", 3), ("b", "a", 1), ("", "c", 2)]]
)
def test_page_rank_with_dangling_and_isolated_nodes(spark, edges):
    nodes = ["", "a", "b", "c", "alone"]
    scores_df = page_rank(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        spark.createDataFrame(edges, "source string, target string, weight long"),
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        reference_page_rank(nodes, edges), abs=1e-9
    )


@pytest.mark.parametrize("dataset", ["odd_dir", "tiny_dir"])
def test_page_importance_matches_page_rank_of_observed_transitions(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    transition_rows = run_sql(data_dir, load_statement("page_transitions")).to_pylist()
    transitions = [
        (row["from_page"], row["to_page"], row["moves"]) for row in transition_rows
    ]
    edges = [
        transition
        for transition in transitions
        if transition[1] not in (None, transition[0])
    ]
    expected = reference_page_rank(
        sorted({transition[0] for transition in transitions}), edges
    )
    scores_df = page_importance(read_table(spark, data_dir, "serving_events"))
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(expected, abs=1e-9)


def reference_conversion_probability(journeys, removed_channel=None):
    transition_counts = Counter(
        transition for journey in journeys for transition in zip(journey, journey[1:])
    )
    states = sorted({state for journey in journeys for state in journey})
    transition_matrix = np.zeros((len(states), len(states)))
    for (source, target), count in transition_counts.items():
        transition_matrix[states.index(source), states.index(target)] = count * (
            source != removed_channel
        )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    return np.linalg.inv(np.eye(len(states)) - transition_matrix)[
        states.index("start"), states.index("won")
    ]


@pytest.mark.parametrize("block_channels", [1, 4, 100])
def test_removal_effects_match_leave_one_out_reference(spark, block_channels):
    rng = random.Random(6)
    hosts = ["(direct)"] * 5 + [f"site{i}.example" for i in range(9)]
    journeys = [["start", "dead.example", "dead.example", "lost"]]
    for _ in range(30):
        journeys.append(
            [
                "start",
                *rng.choices(hosts, k=rng.randint(1, 6)),
                rng.choice(["won", "lost"]),
            ]
        )
    events = []
    for i, (_, *channels, outcome) in enumerate(journeys):
        for position, host in enumerate(channels):
            visit = {
                "user_id": f"u{i}",
                "session_id": f"s{position}",
                "event_time": at(hours=position // 2),
            }
            events.append(
                visit
                | {
                    "referrer": (
                        None if host == "(direct)" else f"https://{host.upper()}/"
                    )
                }
            )
        if outcome == "won":
            post_conversion = {
                "session_id": "after",
                "event_time": at(days=1),
                "referrer": "x://late",
            }
            events += [visit | {"event_type": "checkout"}, visit | post_conversion]

    visit_counts = Counter(channel for journey in journeys for channel in journey[1:-1])
    baseline = reference_conversion_probability(journeys)
    expected = [
        (
            channel,
            count,
            pytest.approx(
                1 - reference_conversion_probability(journeys, channel) / baseline,
                abs=1e-12,
            ),
        )
        for channel, count in sorted(visit_counts.items())
    ]
    assert (
        collect_sorted_rows(removal_effects(create_serving_df(*events), block_channels))
        == expected
    )


def test_removal_effect_is_null_without_conversions(spark):
    assert collect_sorted_rows(removal_effects(create_serving_df({}))) == [
        ("(direct)", 1, None)
    ]


def solve_chain_by_state(spark, transition_counts):
    rows = [
        (source, target, converted, count)
        for (source, target, converted), count in transition_counts.items()
    ]
    transitions_df = spark.createDataFrame(
        rows, "source string, target string, won boolean, moves long"
    )
    return {
        state: values
        for state, _, *values in collect_sorted_rows(solve_chain(transitions_df))
    }


def test_large_sparse_chain_matches_iterative_reference(spark):
    rng, num_states = np.random.default_rng(7), 5000
    successors = np.array([rng.permutation(num_states) for _ in range(4)])
    conversions = rng.random(num_states) < 0.3
    transition_counts = Counter(
        (str(state), str(target), False)
        for row in successors
        for state, target in enumerate(row)
    )
    transition_counts.update(
        (str(state), None, bool(converted))
        for state, converted in enumerate(conversions)
    )
    actual = solve_chain_by_state(spark, transition_counts)
    sampled_states = np.arange(0, num_states, 250)

    step_rewards = expected = np.column_stack(
        [conversions / 5, np.arange(num_states)[:, None] == sampled_states]
    )
    for _ in range(160):
        expected = step_rewards + expected[successors].sum(axis=0) / 5
    assert len(actual) == num_states
    for column, state in enumerate(sampled_states, start=1):
        assert actual[str(state)] == pytest.approx(
            expected[state, [0, column]], abs=1e-11
        )


def test_solves_cycle_with_low_absorption_probability(spark):
    num_cycles = 1_000_000
    transition_counts = {
        ("a", "b", False): num_cycles,
        ("b", "a", False): num_cycles - 1,
        ("b", None, True): 1,
    }
    assert solve_chain_by_state(spark, transition_counts) == dict.fromkeys(
        "ab", pytest.approx([1, num_cycles])
    )
