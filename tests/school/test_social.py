from collections import Counter
from random import Random

import pytest

from tallyworks.definitions import get_definition_sql
from tallyworks.school import queries, social
from tallyworks.school.records import School
from tests import brute_force
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql, school


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_peers_and_links(folder, kind):
    peers = [name for (name,) in run_sql("SELECT nickname FROM peers", folder)[1]]
    _, links = run_sql(
        f"SELECT DISTINCT peer1, peer2 FROM peer_links WHERE kind = '{kind}'", folder
    )
    return peers, [
        (src, dst) for src, dst in links if src != dst and src in peers and dst in peers
    ]


@pytest.mark.parametrize("hub_size", [0, 2, 10**6])
def test_recommended_reviewer_is_independent_of_hub_threshold(spark, folder, hub_size):
    result_df = social.recommended_reviewer(School.open(spark, folder), hub_size)
    assert_matches_sql(result_df, get_definition_sql("recommended_reviewer"), folder)


def test_votes_across_hub_tiers_match_brute_force(spark):
    rng = Random(0)
    names = [f"p{i:02}" for i in range(60)]
    recommendations = [
        (name, rng.choice(names))
        for rank, name in enumerate(names)
        for _ in range(90 // (rank + 1))
    ]
    friendships = [
        (names[int(60 * rng.random() ** 3)], rng.choice(names)) for _ in range(200)
    ]
    links = [
        (0, kind, *link)
        for kind, pairs in (("friend", friendships), ("recommend", recommendations))
        for link in pairs
    ]
    expected = []
    for peer in names:
        friends = [friend for friend, follower in friendships if follower == peer]
        votes = Counter(
            name
            for friend in friends
            for recommender, name in recommendations
            if recommender == friend and name != peer
        )
        expected.append(
            (
                peer,
                *min(
                    votes.items(),
                    key=lambda vote: (-vote[1], vote[0]),
                    default=(None, 0),
                ),
            )
        )
    result_df = social.recommended_reviewer(
        school(spark, peers=[(name,) for name in names], peer_links=links), hub_size=3
    )
    assert collect_sorted_rows(result_df) == expected


def test_large_hubs_do_not_cause_join_explosion(spark):
    peers_df = spark.range(50_000).selectExpr("string(id) AS nickname")
    links_df = peers_df.selectExpr(
        "nickname", "explode(array('a', 'b', 'c')) AS hub"
    ).selectExpr(
        "0L AS link_id",
        "stack(2, 'friend', 'recommend') AS kind",
        "hub AS peer1",
        "nickname AS peer2",
    )
    result_df = social.recommended_reviewer(
        School({"peers": peers_df, "peer_links": links_df}.get)
    )
    assert collect_sorted_rows(
        result_df.groupBy("recommended_peer", "votes").count()
    ) == [("0", 3, 49_999), ("1", 3, 1)]


def test_friend_circles_match_brute_force(spark, folder):
    components = brute_force.connected_components(
        *read_peers_and_links(folder, "friend")
    )
    expected = sorted(
        (peer, min(members), len(members)) for peer, members in components.items()
    )
    assert collect_sorted_rows(queries.friend_circles(spark, folder)) == expected


def test_reputation_is_within_one_percent_of_exact_pagerank(spark, folder):
    peers, links = read_peers_and_links(folder, "recommend")
    rows = queries.reviewer_reputation(spark, folder).collect()
    recommender_counts = Counter(dst for _, dst in links)
    assert {row.peer: row.recommenders for row in rows} == {
        peer: recommender_counts[peer] for peer in peers
    }
    assert {row.peer: row.score for row in rows} == pytest.approx(
        brute_force.pagerank(peers, links), rel=0.01
    )
