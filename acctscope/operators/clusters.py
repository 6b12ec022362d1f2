"""Clusters of accounts that are likely one person.

The duplicate matches of :func:`possible_duplicates_all` (no limit) are closed
transitively. Listing those matches pair by pair would be quadratic inside a
hot block, so the graph is built from *hubs* instead: every block whose
members all match each other (an email-and-phone block, an email block, a
phone block, or a name-matched fine group) becomes one hub node linked to its
members. A hub joins its members exactly when at least one real match runs
through it, so the components are those of the match graph, with edges linear
in the number of accounts.

Each hub stands for its smallest account. An account in several hubs links their
smallest accounts, and the components of those links are the clusters: most
accounts are in one hub only and take no part in closing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.functions.args import DEFAULT_THRESHOLD, clamp_threshold
from acctscope.operators.common import materialize
from acctscope.operators.components import connected_components
from acctscope.operators.duplicates import able_to_match, duplicate_pairs_ranked, prepare


def _hub(prefix: str, *cols) -> F.Column:
    return F.concat_ws("\u0001", F.lit(prefix), *[F.coalesce(F.col(c), F.lit("\u0000")) for c in cols])


def match_hub_edges(accounts: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """(user_id, hub, side, low) links whose hubs carry at least one real match.

    ``side`` is ``t`` for an account that reaches the hub as a target and ``c``
    for one reached as a candidate. ``low`` is the hub's smallest account. A link may
    come more than once.
    """
    theta = clamp_threshold(threshold)
    accounts = able_to_match(accounts, theta)
    targets = accounts.select(
        F.col("user_id").alias("tkey"), F.col("user_id").alias("target_id"), F.lit(theta).alias("threshold"), F.lit(10).alias("lim")
    ).where(F.col("tkey").isNotNull())
    # between these thresholds names neither make nor break a match
    by_blocks = 0.6 < theta <= 0.8 or 0.2 < theta <= 0.4
    if by_blocks:
        prep = materialize(prepare(accounts))
    else:
        _, _, prep, g = duplicate_pairs_ranked(accounts, targets)
    cand = prep.where("active")
    parts = []
    if theta <= 0.8:
        tv = prep.where(F.col("email_key").isNotNull()).select(
            "user_id", "email_key", F.explode(F.array_compact(F.array("v_intl", "v_local"))).alias("v")
        )
        parts.append(tv.select("user_id", _hub("ep", "email_key", "v").alias("hub"), F.lit("t").alias("side")))
        parts.append(
            cand.where(F.col("email_key").isNotNull() & F.col("msisdn").isNotNull()).select(
                "user_id", _hub("ep", "email_key", "msisdn").alias("hub"), F.lit("c").alias("side")
            )
        )
    if theta <= 0.4:
        parts.append(prep.where(F.col("email_key").isNotNull()).select("user_id", _hub("e", "email_key").alias("hub"), F.lit("t").alias("side")))
        parts.append(cand.where(F.col("email_key").isNotNull()).select("user_id", _hub("e", "email_key").alias("hub"), F.lit("c").alias("side")))
        tvp = prep.select("user_id", F.explode(F.array_compact(F.array("v_intl", "v_local"))).alias("v"))
        parts.append(tvp.select("user_id", _hub("p", "v").alias("hub"), F.lit("t").alias("side")))
        parts.append(cand.where(F.col("msisdn").isNotNull()).select("user_id", _hub("p", "msisdn").alias("hub"), F.lit("c").alias("side")))
    # name-matched fine groups whose matches the blocks above do not cover
    th = F.col("threshold")
    kept = F.col("score") >= th
    edge = (
        F.when(th > 0.8, F.col("e") & F.col("p") & kept)
        .when((th > 0.4) & (th <= 0.6), ~(F.col("e") & F.col("p")) & (F.col("e") | F.col("p")) & kept)
        .when(th <= 0.2, ~F.col("e") & ~F.col("p") & kept)
        .otherwise(F.lit(False))
    )
    if not by_blocks:
        parts.extend(_group_links(prep, materialize(g.where(edge))))
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    # a hub with one account on each side, the same one, holds no match; copies of a link change nothing
    on = lambda side: F.when(F.col("side") == side, F.col("user_id"))
    stats = edges.groupBy("hub").agg(*[f(on(side)).alias(f"{side}_{n}") for side in "tc" for n, f in (("min", F.min), ("max", F.max))])
    alone = (F.col("t_min") == F.col("t_max")) & (F.col("c_min") == F.col("c_max")) & (F.col("t_min") == F.col("c_min"))
    valid = stats.where(F.col("t_min").isNotNull() & F.col("c_min").isNotNull() & ~alone)
    return edges.join(valid.select("hub", F.least("t_min", "c_min").alias("low")), "hub")


def _group_links(prep: DataFrame, matched: DataFrame) -> list[DataFrame]:
    """Hub links for name-matched fine groups: the matched targets and every member."""
    gkey = ["g_email", "g_msisdn", "name_lc"]
    t_side = matched.select(
        F.col("target_id").alias("user_id"), _hub("n", *gkey).alias("hub"), F.lit("t").alias("side")
    )
    cand = prep.where("active").select(
        "user_id", F.col("email_key").alias("g_email"), F.col("msisdn").alias("g_msisdn"), "name_lc"
    )
    keys = matched.select(*gkey).distinct()
    members = cand.alias("m").join(
        keys.alias("k"),
        [F.col(f"m.{c}").eqNullSafe(F.col(f"k.{c}")) for c in gkey],
        "left_semi",
    )
    c_side = members.select("user_id", _hub("n", *gkey).alias("hub"), F.lit("c").alias("side"))
    return [t_side, c_side]


def duplicate_account_clusters(accounts: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Every account on at least one duplicate match with its cluster.

    ``cluster_id`` is the smallest user id in the connected component and
    ``cluster_size`` the number of accounts in it.
    """
    edges = match_hub_edges(accounts, threshold)
    links = materialize(edges.groupBy("user_id").agg(F.min("low").alias("low"), F.collect_set("low").alias("lows")))
    # an account joins the smallest accounts of its hubs; only these need closing
    joined = links.where(F.size("lows") > 1).select("low", F.explode("lows").alias("other")).distinct()
    closed = connected_components(joined, "low", "other").withColumnRenamed("node", "low")
    labels = materialize(links.select("user_id", "low").join(closed, "low", "left").select("user_id", F.coalesce("component", "low").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
