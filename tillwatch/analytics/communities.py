"""Detect communities of flagged cards that repeatedly co-occur at terminals, as leads on organised fraud.

A *visit* is an hour in which a flagged card was used at a terminal. That terminal-hour is a community *co-visit*
(the ``gathering`` column) if at least two members and at least half of the community are present, and they make up at
least half of the cards present. This avoids false positives at busy terminals. Regular customers of a quiet terminal
also co-visit, but only as often as their visit frequencies predict, so a member must have far more co-visits than
expected by chance.

Communities are seeded from cards that co-occur that often with a terminal-hour's *host*, a representative card chosen
by hash. They then grow by label propagation between cards and terminal-hours until convergence. The full set of card
pairs within an hour is never enumerated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import bucket_start
from tillwatch.operators.graphs import connected_components
from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import materialize, materialize_counted

_COVISIT_KEYS = ["terminal", "hour"]

# Assumed number of coordinated co-visits per terminal under the alternative hypothesis.
_COVISIT_SMOOTHING = 0.25


def detect_fraud_communities(
    transactions: DataFrame,
    hits: DataFrame,
    min_covisits: int = 3,
    seed_threshold: float = 12.0,
    member_threshold: float = 9.0,
) -> DataFrame:
    """Return one row per card in a community of two or more ``cards``, identified by its lowest card number.

    Each member has at least ``min_covisits`` co-visits (``gatherings``), and ``terminals`` counts the terminals where
    they occurred. ``expected`` is the co-visit count expected if the card made the same number of visits to each
    terminal at random hours, and ``lift`` is the ratio of observed to expected. ``hits`` is its rule hit count.

    A pair seeds a community if the probability of its excess co-visits is below roughly ``exp(-seed_threshold)``.
    There are far fewer card-community tests than pairwise tests, so membership only requires ``exp(-member_threshold)``.
    """
    flagged_cards = materialize(
        hits.groupBy("card_num").agg(F.count("*").alias("hits"))
    )
    visits = _build_visits(transactions.join(flagged_cards, "card_num", "left_semi"))

    def filter_significant(terminal_counts: DataFrame, min_llr: float) -> DataFrame:
        scored = _with_log_likelihood_ratio(terminal_counts)
        return scored.filter(
            (F.col("gatherings") >= min_covisits) & (F.col("surprise") >= min_llr)
        )

    def propagate_labels(members: DataFrame) -> DataFrame:
        """Assign each card the lowest label it qualifies for, so that fragments of the same ring merge."""
        significant = filter_significant(
            _count_community_covisits(visits, members, min_covisits), member_threshold
        )
        min_label_stats = F.min(
            F.struct("label", "gatherings", "terminals", "expected", "lift")
        ).alias("best")
        return (
            significant.groupBy("card_num")
            .agg(min_label_stats)
            .select("card_num", "best.*")
        )

    seed_edges = filter_significant(
        _count_host_covisits(visits, min_covisits), seed_threshold
    ).selectExpr("card_num AS a", "label AS b")
    members = _iterate_until_converged(
        materialize(connected_components(seed_edges).toDF("card_num", "label")),
        propagate_labels,
    )
    communities = members.groupBy("label").agg(
        F.min("card_num").alias("community_id"), F.count("*").alias("cards")
    )
    return join_lookup(
        members.join(flagged_cards, "card_num"),
        communities.filter("cards > 1"),
        "label",
    ).select(
        "community_id",
        "cards",
        "card_num",
        "hits",
        "gatherings",
        "terminals",
        "expected",
        "lift",
    )


def _build_visits(transactions: DataFrame) -> DataFrame:
    """Return each visit with the number of cards ``present``, their ``host``, and its hour's ``share`` of all visits."""
    hour = bucket_start(F.col("trans_date"), 60).alias("hour")
    visits, visit_count = materialize_counted(
        transactions.select("card_num", "terminal", hour).dropna().distinct()
    )
    terminal_hours = visits.groupBy(*_COVISIT_KEYS).agg(
        F.count("*").alias("present"),
        F.max_by("card_num", F.xxhash64("card_num")).alias("host"),
    )
    # Decimal sums are order-independent, so the result does not depend on partitioning.
    hourly_shares = visits.groupBy("hour").agg(
        (F.count("*") / max(visit_count, 1)).cast("decimal(16,15)").alias("share")
    )
    return materialize(
        join_lookup(
            join_lookup(visits, terminal_hours, _COVISIT_KEYS), hourly_shares, "hour"
        )
    )


def _iterate_until_converged(
    members: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until a label assignment repeats, which handles both convergence and oscillation."""
    checksum = F.sum(F.xxhash64("card_num", "label").cast("decimal(28,0)"))
    seen = set()
    while (state := members.agg(checksum).first()[0]) not in seen:
        seen.add(state)
        members = materialize(step(members.select("card_num", "label")))
    return members


def _with_log_likelihood_ratio(terminal_counts: DataFrame) -> DataFrame:
    """Sum observed (``attended``) and ``expected`` co-visits across terminals and score each card and ``label``.

    ``surprise`` is the Poisson log-likelihood ratio for the better of two alternative hypotheses: the co-visit rate is
    higher by a common factor at all terminals, or by a small constant at each terminal. The additive model is not
    diluted by chance co-visits at a terminal that both sides use often.
    """
    observed = F.sum("attended")
    expected = F.sum("expected")
    multiplicative_llr = F.when(
        observed > expected, observed * (F.log(observed / expected) - 1) + expected
    )
    additive_llr = F.sum(
        F.col("attended") * F.log1p(_COVISIT_SMOOTHING / F.col("expected"))
        - _COVISIT_SMOOTHING
    )
    return (
        terminal_counts.filter("expected > 0")
        .groupBy("card_num", "label")
        .agg(
            observed.alias("gatherings"),
            F.count_if(F.col("attended") > 0).alias("terminals"),
            expected.cast("double").alias("expected"),
            (observed / expected.cast("double")).alias("lift"),
            F.greatest(multiplicative_llr, additive_llr).alias("surprise"),
        )
    )


def _count_host_covisits(visits: DataFrame, min_covisits: int) -> DataFrame:
    """Compute observed and expected co-visits per terminal for each card and host (``label``).

    Every terminal-hour selects its host with the same hash, so a recurring group always gets the same host.
    """
    pair_keys = ["card_num", "label"]
    covisit_counts = (
        visits.filter("card_num != host")
        .groupBy("card_num", F.col("host").alias("label"), "terminal")
        .count()
    )
    frequent_pairs = (
        covisit_counts.groupBy(*pair_keys)
        .agg(F.sum("count").alias("meetings"))
        .filter(F.col("meetings") >= min_covisits)
    )
    visit_stats = materialize(
        visits.groupBy("card_num", "terminal").agg(
            F.count("*").alias("visits"), F.sum("share").alias("open")
        )
    )
    return (
        frequent_pairs.join(visit_stats.drop("open"), "card_num")
        .join(
            visit_stats.select(F.col("card_num").alias("label"), "terminal", "open"),
            ["label", "terminal"],
        )
        .join(covisit_counts, [*pair_keys, "terminal"], "left")
        .selectExpr(
            *pair_keys,
            "coalesce(count, 0) AS attended",
            "int(visits) * open AS expected",
        )
    )


def _compute_attendance(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Return the terminal-hours per ``label`` that are a co-visit (``gathering``) or one member short of being one."""
    member_counts = (
        visits.join(members, "card_num")
        .groupBy(*_COVISIT_KEYS, "present", "share", "label")
        .count()
    )
    community_sizes = members.groupBy("label").agg(F.count("*").alias("size"))
    return (
        join_lookup(member_counts, community_sizes, "label")
        .filter("2 * (count + 1) >= greatest(size, present + 1)")
        .withColumn(
            "gathering", F.expr("count > 1 AND 2 * count >= greatest(size, present)")
        )
        .select(*_COVISIT_KEYS, "label", F.col("share").alias("chance"), "gathering")
    )


def _count_community_covisits(
    visits: DataFrame, members: DataFrame, min_covisits: int
) -> DataFrame:
    """Compute observed and expected co-visits per terminal for each card and community.

    A visit counts whenever the other members bring that terminal-hour within one card of a co-visit. For an existing
    member, hours that fall short even with that member present are excluded.
    """
    attendance = materialize(_compute_attendance(visits, members))
    pair_keys = ["card_num", "label"]
    overlap_counts = (
        join_lookup(visits.filter("present > 1"), attendance, _COVISIT_KEYS)
        .groupBy(*pair_keys)
        .count()
    )
    membership = members.withColumn("member", F.lit(True))
    candidates = overlap_counts.filter(F.col("count") >= min_covisits).join(
        membership, pair_keys, "left"
    )
    is_eligible = F.col("gathering") | F.isnull("member")
    terminal_counts = (
        join_lookup(visits, candidates, "card_num")
        .join(attendance, [*_COVISIT_KEYS, "label"], "left")
        .groupBy(*pair_keys, "terminal")
        .agg(
            F.count("*").alias("visits"),
            F.count(F.when(is_eligible, F.col("chance"))).alias("attended"),
            F.sum(F.when(~is_eligible, F.col("chance")).otherwise(0)).alias("own"),
        )
    )
    covisit_probabilities = attendance.groupBy("label", "terminal").agg(
        F.sum("chance").alias("open")
    )
    return join_lookup(
        terminal_counts, covisit_probabilities, ["label", "terminal"]
    ).selectExpr(
        "card_num", "label", "attended", "int(visits) * (open - own) AS expected"
    )
