"""Reports on peer friendships and reviewer recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    floor,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.operators import graphs
from tallyworks.operators.joins import lookup_join, union_all
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.school.records import SUCCESS, School
from tallyworks.sources.scratch import materialize, materialize_with_metrics

# Logarithm base for bucketing friends into tiers by the number of distinct peers they recommend.
# The value affects performance only, never results.
HUB_RECOMMENDATION_THRESHOLD = 64
# Approximate number of one friend's recommendations per salt bucket in the fan-out join.
_PART_SIZE = 256
_RECOMMENDED_PEER_COL = "recommended_peer"


def derive_recommendations(school: School) -> DataFrame:
    """Derive one recommendation per passed peer review, in which the reviewed peer recommends the reviewer."""
    passed_reviews = (
        school.source("p2p")
        .filter(col("status") == SUCCESS)
        .dropna(subset="checking_peer")
    )
    return lookup_join(passed_reviews, school.checks, ["check_id"]).select(
        "log_id", "peer", col("checking_peer").alias("recommended_peer")
    )


def friend_counts(school: School) -> DataFrame:
    """Count distinct friends for each nickname that has any, treating friendships as undirected."""
    friendships = graphs.symmetrize_edges(_get_edges(school, "friend")).distinct()
    return friendships.groupBy(col("source").alias("peer")).agg(
        count("*").alias("friends_count")
    )


def top_peers_by_friends(school: School, limit: int) -> DataFrame:
    """Return the top ``limit`` peers by friend count, with their position in ``place``."""
    top_peers = (
        school.peers.join(friend_counts(school), "peer", "left")
        .fillna({"friends_count": 0})
        .orderBy(desc("friends_count"), "peer")
        .limit(limit)
    )
    sorted_peers = sort_array(
        collect_list(struct(-col("friends_count"), "peer", "friends_count"))
    )
    return (
        top_peers.agg(sorted_peers.alias("standings"))
        .select(posexplode("standings").alias("index", "entry"))
        .select("entry.peer", "entry.friends_count", (col("index") + 1).alias("place"))
    )


def recommended_reviewer(
    school: School, hub_size: int = HUB_RECOMMENDATION_THRESHOLD
) -> DataFrame:
    """For each peer, return the reviewer their friends recommend most often, excluding the peer themselves.

    Joining each follower of a hub to all of the hub's recommendations would be quadratic. Instead, votes are
    aggregated tier by tier, starting with the friends of highest out-degree, and only once per group of peers
    with the same friends in the tiers processed so far. A candidate with no votes in a tier cannot overtake
    the top two from earlier tiers (two are kept because one may be the peer). Each tier therefore ranks only
    those two and its own candidates.
    """
    friendships = (
        school.source("friend")
        .groupBy("peer1", "peer2")
        .count()
        .toDF("friend", "peer", "links")
    )
    recs = (
        school.source("recommend")
        .groupBy("peer1", "peer2")
        .count()
        .toDF("friend", _RECOMMENDED_PEER_COL, "times")
    )
    friend_tiers = recs.groupBy("friend").agg(
        floor(log(float(max(hub_size, 2)), count("*"))).alias("tier"),
        ceil(count("*") / _PART_SIZE).alias("parts"),
    )
    friendships, metrics = materialize_with_metrics(
        lookup_join(friendships, friend_tiers, ["friend"]), tiers=collect_set("tier")
    )
    recs = lookup_join(recs, friend_tiers, ["friend"]).withColumn(
        "part", pmod(xxhash64(_RECOMMENDED_PEER_COL), "parts")
    )

    hub_tiers = sorted(set(metrics["tiers"] or ()) - {0}, reverse=True)
    # Fingerprint each peer's friends within a tier as a sum of 96-bit hashes.
    friend_hash = xxhash64("friend", "links").cast("decimal(20,0)") * (
        1 << 32
    ) + F.hash("friend", "links")
    digests = (
        F.sum(when(col("tier") == tier, friend_hash).otherwise(0)).alias(f"hubs_{tier}")
        for tier in hub_tiers
    )
    peers = friendships.groupBy("peer").agg(count("*").alias("friends"), *digests)
    peers = materialize(peers) if hub_tiers else peers

    keys, votes_by_tier, top_candidates = [], [], None
    for tier in [*hub_tiers, 0]:
        previous_keys = keys
        keys = [*keys, f"hubs_{tier}" if tier else "peer"]
        representatives = (
            peers.groupBy(*keys).agg(F.min("peer").alias("peer"))
            if tier
            else peers.select(*keys)
        )
        in_tier = col("tier") == tier
        votes = _count_votes(
            lookup_join(friendships.filter(in_tier), representatives, ["peer"]),
            recs.filter(in_tier),
            keys,
            spread=tier > 0,
        )
        candidates = votes
        if top_candidates is not None:
            previous_top = lookup_join(
                representatives, top_candidates, previous_keys
            ).select(*keys, _RECOMMENDED_PEER_COL, lit(0).alias("votes"))
            candidates = (
                union_all([votes, previous_top])
                .groupBy(*keys, _RECOMMENDED_PEER_COL)
                .agg(F.sum("votes").alias("votes"))
            )
        for tier_votes in votes_by_tier:
            joined = lookup_join(
                candidates,
                tier_votes.withColumnRenamed("votes", "more"),
                tier_votes.columns[:-1],
                "left",
            )
            candidates = joined.selectExpr(
                *keys, _RECOMMENDED_PEER_COL, "votes + coalesce(more, 0) AS votes"
            )
        votes_by_tier.append(votes)
        top_candidates = top_n_per_group(
            candidates, keys, [desc("votes"), _RECOMMENDED_PEER_COL], count=2
        )

    top_reviewers = top_n_per_group(
        candidates.filter(col(_RECOMMENDED_PEER_COL) != col("peer")),
        ["peer"],
        [desc("votes"), _RECOMMENDED_PEER_COL],
    )
    return (
        school.peers.join(top_reviewers, "peer", "left")
        .select("peer", _RECOMMENDED_PEER_COL, "votes")
        .fillna({"votes": 0})
    )


def friend_circles(school: School) -> DataFrame:
    """Return each peer's connected component in the friendship graph, labeled by its smallest nickname."""
    members = graphs.connected_components(
        _nodes(school), _get_peer_edges(school, "friend")
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("circle"), count("*").alias("circle_size")
    )
    return lookup_join(members, components, ["component"]).select(
        col("node").alias("peer"), "circle", "circle_size"
    )


def reviewer_reputation(school: School) -> DataFrame:
    """Compute each peer's PageRank over the recommendation graph, normalized to a mean of 1."""
    ranks = graphs.pagerank(_nodes(school), _get_peer_edges(school, "recommend"))
    return ranks.select(
        col("node").alias("peer"), col("in_degree").alias("recommenders"), "score"
    )


def _count_votes(
    friendships: DataFrame, recs: DataFrame, keys: list[str], spread: bool
) -> DataFrame:
    """Sum each candidate's ``votes`` per ``keys``. Hub rows fan out, so ``spread`` repartitions them across all tasks."""
    join_keys = ["friend", "part"]
    num_partitions = int(
        friendships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    friendships = friendships.select(
        *keys, "friend", "links", expr("explode(sequence(0, parts - 1)) AS part")
    )
    joined = (
        friendships.repartition(num_partitions, *join_keys).join(recs, join_keys)
        if spread
        else lookup_join(friendships, recs, join_keys)
    )
    votes = joined.groupBy(*keys, _RECOMMENDED_PEER_COL).agg(
        expr("sum(links * times) AS votes")
    )
    return materialize(votes) if spread else votes


def _nodes(school: School) -> DataFrame:
    return school.peers.select(col("peer").alias("node"))


def _get_edges(school: School, kind: str) -> DataFrame:
    edges = school.source(kind).select(
        col("peer1").alias("source"), col("peer2").alias("target")
    )
    return edges.filter(col("source") != col("target"))


def _get_peer_edges(school: School, kind: str) -> DataFrame:
    edges = _get_edges(school, kind)
    for endpoint in ("source", "target"):
        edges = lookup_join(edges, _nodes(school).toDF(endpoint), [endpoint], "semi")
    return edges
