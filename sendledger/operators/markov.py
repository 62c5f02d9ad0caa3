"""Attribute web orders to marketing media using a Markov chain of order journeys.

A medium's removal effect is the probability that a random walk visits it before conversion. This equals
the expected number of visits to it from the start state, divided by the expected number from the medium
itself. The numerator is its touches per journey. The denominator is its diagonal entry in the chain's
fundamental matrix, which ``expected_return_visits`` computes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.tracking import extract_medium
from sendledger.operators.cleaning import normalize_tracking_codes
from sendledger.operators.joins import null_safe_join, union_by_name
from sendledger.operators.matrices import fundamental_matrix
from sendledger.operators.ordering import partitioned_prefix_scan
from sendledger.sources.scratch import materialize

# Minimum number of states eliminated per pass. A square matrix tile of this dimension takes 2 MB.
STATES_PER_PASS = 500

_TRANSITION_KEY = ["source", "target"]


def markov_medium_attribution(
    web_traffic: DataFrame, states_per_pass: int = STATES_PER_PASS
) -> DataFrame:
    """Compute each medium's touches and removal effect, and allocate all journeys in proportion to that effect."""
    transition_counts = materialize(_count_transitions(web_traffic))
    touch_counts = transition_counts.groupBy(F.col("target").alias("source")).agg(
        F.sum("count").alias("touches")
    )
    # Every touch has exactly one outgoing transition, so the remaining probability mass is the conversion probability.
    probabilities = null_safe_join(
        transition_counts, touch_counts, ["source"]
    ).withColumn("chance", F.col("count") / F.col("touches"))
    self_loops = touch_counts.select(
        "source", F.col("source").alias("target"), F.lit(0.0).alias("chance")
    )
    transitions = materialize(_sum_per_transition("chance", probabilities, self_loops))
    return_visits = expected_return_visits(transitions, states_per_pass).filter(
        _is_self_loop()
    )

    effects = materialize(
        touch_counts.join(return_visits, "source").select(
            F.col("source").alias("medium"),
            "touches",
            (F.col("touches") / F.col("visits")).alias("met_by"),
        )
    )
    journey_count = (
        transition_counts.filter(F.col("source").isNull()).agg(F.sum("count")).scalar()
    )
    return effects.select(
        "medium",
        "touches",
        (F.col("met_by") / journey_count).alias("removal_effect"),
        (F.col("met_by") * journey_count / effects.agg(F.sum("met_by")).scalar()).alias(
            "credited_orders"
        ),
    )


def expected_return_visits(
    transitions: DataFrame, states_per_pass: int = STATES_PER_PASS
) -> DataFrame:
    """For each transition of an absorbing chain, compute the expected ``visits`` to its source from its target.

    ``transitions`` has the columns ``source``, ``target`` and ``chance`` (the transition probability), and must
    include a self-loop for every state. Each pass eliminates a block of states. Low-degree states, such as
    mistyped media, are eliminated first and in bulk, since joins can remove any number of non-adjacent states
    at once. The remaining states are solved tile by tile, and the low-degree states' values are then recovered
    exactly from their neighbours' by back substitution.
    """
    state_count = transitions.filter(_is_self_loop()).count()
    elimination_passes = []
    while state_count > states_per_pass:
        eliminated_states = materialize(_independent_low_degree_states(transitions))
        if (eliminated_count := eliminated_states.count()) < states_per_pass:
            break
        two_hop_paths = materialize(
            _paths_through_states(transitions, eliminated_states)
        )
        transitions = materialize(
            _eliminate_states(transitions, eliminated_states, two_hop_paths)
        )
        state_count = state_count - eliminated_count
        elimination_passes.append((eliminated_states, two_hop_paths))

    solved_visits = _solve_by_block_inversion(transitions, state_count, states_per_pass)
    for eliminated_states, two_hop_paths in reversed(elimination_passes):
        solved_visits = _back_substitute(
            materialize(solved_visits), eliminated_states, two_hop_paths
        )
    return solved_visits


def _count_transitions(web_traffic: DataFrame) -> DataFrame:
    """Count transitions between consecutive media in order journeys. A null source is the start state."""
    touches = (
        normalize_tracking_codes(
            web_traffic.filter(
                (F.col("order_id") != "") & F.col("visit_date").isNotNull()
            )
        )
        .select(
            "order_id",
            "visit_date",
            "tracking_code",
            extract_medium(F.col("tracking_code")).alias("medium"),
        )
        .filter(F.col("medium") != "")
        .distinct()
    )
    journeys = partitioned_prefix_scan(
        touches, ["order_id"], ["visit_date", "tracking_code"], neighbours=["medium"]
    )
    return journeys.groupBy(
        F.col("previous_medium").alias("source"), F.col("medium").alias("target")
    ).count()


def _solve_by_block_inversion(
    transitions: DataFrame, state_count: int, tile_size: int
) -> DataFrame:
    state_indices = partitioned_prefix_scan(
        transitions.filter(_is_self_loop()).select(F.col("source").alias("state")),
        [],
        ["state"],
    )
    for endpoint, axis in zip(_TRANSITION_KEY, ("row", "column")):
        transitions = transitions.join(
            state_indices.select(
                F.col("state").alias(endpoint), (F.col("position") - 1).alias(axis)
            ),
            endpoint,
        )
    indexed_transitions = materialize(transitions)
    transition_matrix = indexed_transitions.select(
        "row", "column", F.col("chance").alias("value")
    )
    transposed_indices = indexed_transitions.select(
        *_TRANSITION_KEY, F.col("column").alias("row"), F.col("row").alias("column")
    )
    return fundamental_matrix(
        transition_matrix, transposed_indices, state_count, tile_size
    ).select(*_TRANSITION_KEY, F.col("value").alias("visits"))


def _paths_through_states(
    transitions: DataFrame, eliminated_states: DataFrame
) -> DataFrame:
    """Return the two-hop paths through each eliminated ``state``, with their ``enter`` and ``leave`` probabilities."""
    edges = transitions.filter(~_is_self_loop())
    incoming_edges = edges.select(
        "source", F.col("target").alias("state"), F.col("chance").alias("enter")
    )
    outgoing_edges = edges.select(
        F.col("source").alias("state"), "target", F.col("chance").alias("leave")
    )
    return eliminated_states.join(incoming_edges, "state").join(outgoing_edges, "state")


def _eliminate_states(
    transitions: DataFrame, eliminated_states: DataFrame, two_hop_paths: DataFrame
) -> DataFrame:
    for endpoint in _TRANSITION_KEY:
        transitions = transitions.join(
            eliminated_states.select(F.col("state").alias(endpoint)),
            endpoint,
            "left_anti",
        )
    return _sum_per_transition(
        "chance",
        transitions,
        two_hop_paths.withColumn(
            "chance", F.col("enter") * F.col("stay") * F.col("leave")
        ),
    )


def _back_substitute(
    solved_visits: DataFrame, eliminated_states: DataFrame, two_hop_paths: DataFrame
) -> DataFrame:
    def build_term(
        df: DataFrame, source_col: str, target_col: str, visits: Column
    ) -> DataFrame:
        return df.select(
            F.col(source_col).alias("source"),
            F.col(target_col).alias("target"),
            visits.alias("visits"),
        )

    entry_prob = F.col("enter")
    holding_time = F.col("stay")
    exit_prob = F.col("leave")
    solved_paths = two_hop_paths.join(solved_visits, _TRANSITION_KEY)
    return_visits = F.col("visits")
    return _sum_per_transition(
        "visits",
        solved_visits,
        build_term(
            solved_paths, "source", "state", holding_time * exit_prob * return_visits
        ),
        build_term(
            solved_paths, "state", "target", return_visits * entry_prob * holding_time
        ),
        build_term(
            solved_paths,
            "state",
            "state",
            holding_time * exit_prob * return_visits * entry_prob * holding_time,
        ),
        build_term(eliminated_states, "state", "state", holding_time),
    )


def _independent_low_degree_states(transitions: DataFrame) -> DataFrame:
    """Select an independent set of states of locally minimal degree, with each one's expected holding time as ``stay``."""
    endpoints = transitions.filter(~_is_self_loop()).select(
        *_TRANSITION_KEY, F.explode(F.array(*_TRANSITION_KEY)).alias("state")
    )
    degrees = endpoints.groupBy("state").agg(F.count("*").alias("degree"))
    higher_degree_endpoints = (
        null_safe_join(endpoints, degrees, ["state"])
        .groupBy(*_TRANSITION_KEY)
        .agg(
            F.max_by("state", F.struct("degree", F.xxhash64("state"), "state")).alias(
                "state"
            )
        )
    )
    holding_times = transitions.filter(_is_self_loop()).select(
        F.col("source").alias("state"), (1 / (1 - F.col("chance"))).alias("stay")
    )
    return holding_times.join(higher_degree_endpoints, "state", "left_anti")


def _sum_per_transition(value_col: str, *terms: DataFrame) -> DataFrame:
    return (
        union_by_name(*(term.select(*_TRANSITION_KEY, value_col) for term in terms))
        .groupBy(*_TRANSITION_KEY)
        .agg(F.sum(value_col).alias(value_col))
    )


def _is_self_loop() -> Column:
    return F.col("source") == F.col("target")
