"""Value estimates from logged rewards: the mean reward of each action, the
greedy action, and the constant-step (recency-weighted) estimate.

The constant-step update q <- q + alpha (r - q) from q = 0 has the closed
form q_n = sum_i alpha (1 - alpha)^(n - i) r_i over the rewards in order. It
is an associative scan: two consecutive pieces (q_a, len_a) and (q_b, len_b)
combine to q_a (1 - alpha)^len_b + q_b. So each (group, time range) piece is
folded with an ordinary partitioned window and the pieces are combined per
group, and an action with a third of all rows is still spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.operators.ordering import value_buckets


def action_values(df: DataFrame, keys: Sequence[str], action: str, reward: str) -> DataFrame:
    """Per (keys, action): count and mean reward, with ``greedy`` true for the
    action of highest mean per keys (ties to the smallest action). Rows with
    a NULL action or reward are ignored."""
    valid = df.where(F.col(action).isNotNull() & F.col(reward).isNotNull())
    means = valid.groupBy(*keys, action).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(reward).alias("mean_reward"))
    best = Window.partitionBy(*keys).orderBy(F.desc("mean_reward"), action)
    return means.withColumn("greedy", F.row_number().over(best) == 1)


def recency_weighted_values(df: DataFrame, keys: Sequence[str], action: str, order: Sequence[str],
                            reward: str, alpha: float = 0.1, buckets: int | None = None) -> DataFrame:
    """Per (keys, action): the constant-step estimate after all its rewards
    in ``order`` (first column a timestamp or number, the rest tie breakers),
    starting from zero. Rows with a NULL action or reward are ignored."""
    group = [*keys, action]
    valid = df.where(F.col(action).isNotNull() & F.col(reward).isNotNull())
    first = order[0]
    is_time = dict(valid.dtypes)[first].startswith("timestamp")
    valid = valid.withColumn("__t", F.unix_micros(F.col(first).cast("timestamp")).cast("double") if is_time
                             else F.col(first).cast("double"))
    cut, b = value_buckets(valid, "__t", buckets)
    decay = 1.0 - alpha
    later_first = Window.partitionBy(*group, b).orderBy(*[F.desc(c) for c in ["__t", *order[1:]]])
    folded = cut.withColumn("__later", F.row_number().over(later_first) - 1)
    pieces = folded.groupBy(*group, b).agg(
        F.sum(F.lit(alpha) * F.pow(F.lit(decay), F.col("__later")) * F.col(reward)).alias("__q"),
        F.count(F.lit(1)).alias("__len"))
    after = Window.partitionBy(*group).orderBy(F.desc(b)).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__after", F.coalesce(F.sum("__len").over(after), F.lit(0)))
    return pieces.groupBy(*group).agg(
        F.sum(F.col("__q") * F.pow(F.lit(decay), F.col("__after"))).alias("recency_value"))


def transitions(steps: DataFrame, episode: Sequence[str], order: Sequence[str], state: str,
                reward: str) -> DataFrame:
    """Empirical transition table of episodes: (state, next_state, p, reward).

    Each step moves from its state to the state of the episode's next step
    (``order`` unique per episode) and earns that next step's reward; the
    last step of an episode ends it (next_state NULL, reward 0). ``p`` is the
    share of the state's steps taking that transition and ``reward`` their
    mean reward. The next step comes from the range-split ordering helper,
    so a long episode is not ordered in one task.
    """
    from fieldwork.operators.ordering import next_value

    nxt = next_value(steps.withColumn("__step", F.struct(F.col(state).alias("s"), F.col(reward).alias("r"))),
                     list(episode), list(order), "__step", out="__next")
    moves = nxt.select(F.col(state).alias("state"), F.col("__next.s").alias("next_state"),
                       F.when(F.col("__next").isNull(), F.lit(0.0))
                        .otherwise(F.coalesce(F.col("__next.r"), F.lit(0.0))).alias("__r"))
    counts = moves.groupBy("state", "next_state").agg(F.count(F.lit(1)).alias("__n"), F.avg("__r").alias("reward"))
    totals = counts.groupBy("state").agg(F.sum("__n").alias("__total"))
    return counts.join(totals, "state").select(
        "state", "next_state", (F.col("__n") / F.col("__total")).alias("p"), "reward")


def value_sweeps(table: DataFrame, gamma: float = 0.9, sweeps: int = 50,
                 checkpoint_every: int = 10) -> DataFrame:
    """Discounted state values of a transition table (state, next_state, p,
    reward), two ways at once, by ``sweeps`` synchronous sweeps from zero;
    an ending transition (next_state NULL) earns its reward alone.

    ``value`` follows the logged behaviour: V(s) = sum p (reward + gamma V(next)).
    ``best_value`` lets the next state be chosen among the observed moves:
    B(s) = max (reward + gamma B(next)); ``best_next`` is the greedy move
    against the final B (ties to the ending, then the smaller state; NULL
    means ending is best).

    Each sweep is one join and one aggregate over the transition table;
    lineage is cut with checkpoints in the session's checkpoint folder.
    """
    from fieldwork.session import checkpoint_dir

    checkpoint_dir(table.sparkSession)

    def with_next(values: DataFrame) -> DataFrame:
        nv = values.select(F.col("state").alias("next_state"), F.col("value").alias("__v"),
                           F.col("best_value").alias("__b"))
        return table.join(nv, "next_state", "left").withColumn(
            "__q", F.col("reward") + F.lit(gamma) * F.coalesce("__b", F.lit(0.0)))

    values = table.select("state").distinct().select("state", F.lit(0.0).alias("value"),
                                                    F.lit(0.0).alias("best_value"))
    for i in range(1, sweeps + 1):
        values = with_next(values).groupBy("state").agg(
            F.sum(F.col("p") * (F.col("reward") + F.lit(gamma) * F.coalesce("__v", F.lit(0.0)))).alias("value"),
            F.max("__q").alias("best_value"))
        if i % checkpoint_every == 0:
            values = values.checkpoint(eager=True)
    pick = F.min(F.struct((-F.col("__q")).alias("k"), F.col("next_state").isNotNull().alias("cont"),
                          F.col("next_state").alias("next")))
    greedy = with_next(values).groupBy("state").agg(pick.alias("m"))
    return values.join(greedy, "state").select("state", "value", "best_value", F.col("m.next").alias("best_next"))


def state_values(table: DataFrame, gamma: float = 0.9, sweeps: int = 50) -> DataFrame:
    """(state, value): discounted values under the logged behaviour."""
    return value_sweeps(table, gamma, sweeps).select("state", "value")


def best_actions(table: DataFrame, gamma: float = 0.9, sweeps: int = 50) -> DataFrame:
    """(state, best_value, best_next): optimal values over the observed moves
    and the greedy move."""
    return value_sweeps(table, gamma, sweeps).select("state", "best_value", "best_next")
