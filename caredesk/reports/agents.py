"""Agent performance reports: resolution speed, repeat contacts, handoffs and QA samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, sha2

from caredesk.defaults import AS_OF, RESOLUTION_TARGET_HOURS
from caredesk.feeds import TEXT_COMPLAINT_FEEDS
from caredesk.models.current import read_agents, read_complaints
from caredesk.operators import linear
from caredesk.operators.timeline import FirstAfter, LastBefore, Timeline
from caredesk.operators.versions import top_n_per_key
from caredesk.storage.scratch import checkpoint

SAMPLE_SEED = f"{AS_OF:%Y-%m}"


def build_leaderboard(
    complaints: DataFrame, agents: DataFrame, top_n: int = 3, min_complaints: int = 5
) -> DataFrame:
    """Rank each state's top agents by the share of complaints resolved within the target time."""
    scores = (
        complaints.groupBy("agent_id")
        .agg(
            expr("count(1) AS complaints"),
            expr(
                f"count_if(resolution_hours <= {RESOLUTION_TARGET_HOURS}) AS within_24h"
            ),
        )
        .where(col("complaints") >= min_complaints)
        .withColumn("share_within_24h", expr("within_24h / complaints"))
    )
    order = [desc("share_within_24h"), desc("complaints"), "agent_id"]
    ranked = top_n_per_key(
        scores.join(agents, "agent_id"), ["state"], order, top_n, "place"
    )
    return ranked.selectExpr(
        "state", "place", "agent_id", "agent_name", *scores.columns[1:]
    )


def count_repeat_contacts(complaints: DataFrame, within_hours: int = 168) -> DataFrame:
    """Count each agent's resolutions that are followed by a repeat contact within `within_hours`.

    A repeat contact has the same customer and category, so each resolution only needs to be
    checked against the next request on that timeline. If a complaint's own request falls in the
    period after its resolution, the requests just before and after that request are checked
    instead, so that no complaint counts as its own repeat.
    """
    eligible = complaints.where(
        "customer_id IS NOT NULL AND trim(complaint_category) <> ''"
    )

    def in_period(time_col: str) -> str:
        period_end = f"resolution_date + INTERVAL {within_hours:d} HOURS"
        return f"({time_col} > resolution_date AND {time_col} <= {period_end}) IS TRUE"

    events = (
        eligible.withColumn("own_in_period", expr(in_period("request_date")))
        .selectExpr(
            "customer_id",
            "category",
            "agent_id",
            "resolution_date",
            "hash(complaint_id) AS lot",
            """stack(2,
                request_date, false, own_in_period,
                IF(own_in_period, NULL, resolution_date), true, true
            ) AS (at, is_resolution, decides)""",
        )
        .where("at IS NOT NULL")
    )
    request_time = "IF(is_resolution, NULL, at)"
    with_adjacent = Timeline(
        ["customer_id", "category"], "at", ["is_resolution", "lot"]
    ).scan(events, previous=LastBefore(request_time), next=FirstAfter(request_time))
    return (
        with_adjacent.where("decides")
        .groupBy("agent_id")
        .agg(
            expr("count(1) AS resolved"),
            expr(
                f"count_if({in_period('previous')} OR {in_period('next')}) AS came_back"
            ),
        )
        .withColumn("repeat_rate", expr("came_back / resolved"))
    )


def sample_for_review(
    complaints: DataFrame, draw_label: str, size: int = 5
) -> DataFrame:
    """Return a sample of resolved complaints, stratified by agent, with sampling weights.

    Complaints are ranked by the SHA-256 digest of `<draw_label>:<channel>:<complaint_id>`, so the
    sample is reproducible.
    """
    eligible = complaints.where("resolved AND agent_id IS NOT NULL")
    sort_key = sha2(concat_ws(":", lit(draw_label), "channel", "complaint_id"), 256)
    candidates = eligible.select(
        "channel", "complaint_id", "agent_id", sort_key.alias("lot")
    )
    sampled = top_n_per_key(candidates, ["agent_id"], ["lot"], size, "draw_no").drop(
        "lot"
    )
    populations = eligible.groupBy("agent_id").agg(expr("count(1) AS population"))
    return sampled.join(populations, "agent_id").selectExpr(
        *sampled.columns,
        "population",
        f"population / least(population, {size:d}) AS weight",
    )


def count_handoffs(complaints: DataFrame) -> DataFrame:
    """Count agent-to-agent handoffs between a customer's consecutive complaints in a category."""
    contacts = complaints.select(
        "customer_id", "category", "request_date", "channel", "complaint_id", "agent_id"
    ).dropna()
    timeline = Timeline(
        ["customer_id", "category"], "request_date", ["channel", "complaint_id"]
    )
    return (
        timeline.scan(contacts, to_agent=FirstAfter("agent_id"))
        .where("to_agent <> agent_id")
        .groupBy(expr("agent_id AS from_agent"), "to_agent")
        .agg(expr("count(1) AS handoffs"))
    )


def compute_handoff_pagerank(complaints: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each agent's PageRank in the handoff graph.

    With uniform teleportation, ranks are proportional to the solution of `x = 1 + damping * P'x`,
    where the transition matrix P holds the shares of each agent's outgoing handoffs.
    """
    edges = checkpoint(count_handoffs(complaints))
    agents = checkpoint(
        edges.selectExpr(
            "stack(2, to_agent, handoffs, 0L, from_agent, 0L, handoffs) AS (unknown, taken, given)"
        )
        .groupBy("unknown")
        .agg(expr("sum(taken) AS handoffs_in"), expr("sum(given) AS handoffs_out"))
    )
    off_diagonal = edges.join(agents, expr("from_agent = unknown")).selectExpr(
        "to_agent AS unknown",
        "from_agent AS other",
        f"-{damping}D * handoffs / handoffs_out AS weight",
    )
    equations = agents.selectExpr("unknown", "1D AS diagonal", "1D AS target")
    raw_ranks = linear.solve_linear_system(equations, off_diagonal)
    score = col("x") / raw_ranks.agg(F.sum("x")).scalar()
    return agents.join(raw_ranks, "unknown").select(
        expr("unknown AS agent_id"), "handoffs_in", "handoffs_out", score.alias("score")
    )


def compute_adjusted_speed(
    complaints: DataFrame, l2_penalty: float = 10.0
) -> DataFrame:
    """Estimate each agent's category-adjusted resolution time relative to peers; below 1 is faster.

    Fits `ln(1 + hours) = mean + agent effect + category effect` by ridge regression. One pass
    aggregates the complaints to a count and a sum per agent and category, which are sufficient
    statistics for the normal equations.
    """
    group_stats = checkpoint(
        complaints.where("agent_id IS NOT NULL AND trim(complaint_category) <> ''")
        .where("resolution_hours >= 0")
        .groupBy("agent_id", "category")
        .agg(expr("count(1) AS n"), expr("sum(log1p(resolution_hours)) AS total"))
    )
    mean = group_stats.selectExpr("sum(total) / sum(n)").first()[0]
    # Each group contributes to two equations: one for the agent effect, one for the category effect.
    agent_key = "concat('agent ', agent_id)"
    category_key = "concat('category ', category)"
    terms = group_stats.selectExpr(
        f"""stack(2, {agent_key}, {category_key}, agent_id,
                     {category_key}, {agent_key}, BIGINT(NULL)) AS (unknown, other, agent_id)""",
        "n",
        "total",
    )
    equations = terms.groupBy("unknown", "agent_id").agg(
        expr("sum(n) AS complaints"),
        (F.sum("n") + l2_penalty).alias("diagonal"),
        (F.sum("total") - F.sum("n") * mean).alias("target"),
    )
    solution = linear.solve_linear_system(
        equations, terms.withColumnRenamed("n", "weight")
    )
    return (
        equations.where("agent_id IS NOT NULL")
        .join(solution, "unknown")
        .selectExpr("agent_id", "complaints", "exp(x) AS time_factor")
    )


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three agents per state by share of complaints resolved within 24 hours."""
    return build_leaderboard(
        read_complaints(spark, data_dir), read_agents(spark, data_dir)
    )


def agent_repeat_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's rate of repeat contacts within a week of resolution."""
    return count_repeat_contacts(read_complaints(spark, data_dir))


def agent_review_sample(
    spark: SparkSession, data_dir: str, draw_label: str = SAMPLE_SEED
) -> DataFrame:
    """Deterministically sample five resolved complaints per agent for quality review."""
    return sample_for_review(read_complaints(spark, data_dir), draw_label)


def agent_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents by handoff PageRank to show who ends up handling repeat complaints."""
    return compute_handoff_pagerank(
        read_complaints(spark, data_dir, through="request_date")
    )


def agent_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agents' resolution times on written complaints, adjusted for category mix."""
    return compute_adjusted_speed(
        read_complaints(spark, data_dir, TEXT_COMPLAINT_FEEDS)
    )
