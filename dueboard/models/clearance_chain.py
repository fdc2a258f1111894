"""Estimate days to clearance by modelling each desk's daily transitions as an absorbing Markov chain."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    nanvl,
    pandas_udf,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from dueboard.operators.filters import is_overdue, with_parsed_deadline
from dueboard.operators.snapshots import daily_calendar, ticket_transitions
from dueboard.rules import REPORT_RULES, ReportRules

# States are encoded as 2 * team index, plus 1 if overdue. The absorbing 'cleared' state follows them.
_NUM_STATES = 6
_CLEARED_STATE = _NUM_STATES


def expected_days_to_clear(
    snapshots: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Compute the expected days until a ticket is cleared, per desk, team and overdue flag.

    A transition into a state with no observed outgoing transitions counts as cleared.
    ``expected_days`` is null if a ticket can reach a state from which it never clears.
    """
    queue = col("queue")
    team_names = lit([rules.level3_queue, rules.breakdown_queue, "other"])
    team_index = when(queue == rules.level3_queue, 0).when(
        queue == rules.breakdown_queue, 1
    )
    state = team_index.otherwise(2) * 2 + when(is_overdue(), 1).otherwise(0)

    transition_id = col("before") * (_NUM_STATES + 1) + coalesce(
        "after", lit(_CLEARED_STATE)
    )
    all_transition_ids = sequence(lit(0), lit(_NUM_STATES * (_NUM_STATES + 1) - 1))
    count_matrix = transform(
        all_transition_ids, lambda i: coalesce(col("counts")[i], lit(0))
    )
    return (
        ticket_transitions(
            with_parsed_deadline(snapshots), daily_calendar(snapshots), state
        )
        .where(col("before").isNotNull())
        .groupBy("mailbox_id", transition_id.alias("move"))
        .count()
        .groupBy("mailbox_id")
        .agg(map_from_entries(collect_list(struct("move", "count"))).alias("counts"))
        .select("mailbox_id", _solve_chains(count_matrix).alias("chain"))
        .select("mailbox_id", posexplode(arrays_zip("chain.moves", "chain.days")))
        .where(col("col.moves") > 0)
        .select(
            "mailbox_id",
            get(team_names, shiftright("pos", 1)).alias("team"),
            (col("pos") % 2 == 1).alias("overdue"),
            "col.moves",
            nanvl("col.days", lit(None)).alias("expected_days"),
        )
    )


def _solve_chains(count_matrix: Column) -> Column:
    """Compute each state's transition count (``moves``) and expected ``days``, vectorised over desks."""

    @pandas_udf("moves array<bigint>, days array<double>")
    def solve(matrices: pd.Series) -> pd.DataFrame:
        counts = np.array(matrices.tolist(), dtype=np.int64).reshape(
            -1, _NUM_STATES, _NUM_STATES + 1
        )
        row_totals = counts.sum(axis=2)
        transient_counts = counts[:, :, :_NUM_STATES] * (row_totals > 0)[:, None, :]
        clears_directly = transient_counts.sum(axis=2) < row_totals

        identity = np.eye(_NUM_STATES, dtype=bool)
        reachable = np.linalg.matrix_power(
            (transient_counts > 0) | identity, _NUM_STATES
        )
        can_clear = (reachable & clears_directly[:, None, :]).any(axis=2)
        may_never_clear = (reachable & ~can_clear[:, None, :]).any(axis=2)

        probabilities = np.where(
            may_never_clear[:, :, None],
            0,
            transient_counts / np.maximum(row_totals, 1)[:, :, None],
        )
        days = np.linalg.solve(
            identity - probabilities, np.ones((*row_totals.shape, 1))
        )[:, :, 0]
        return pd.DataFrame(
            {
                "moves": list(row_totals),
                "days": list(np.where(may_never_clear, np.nan, days)),
            }
        )

    return solve(count_matrix)
