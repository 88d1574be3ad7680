"""The whole-refresh manifest, dense ids and the factor scores."""

from __future__ import annotations

from collections import Counter

from recfeed.operators.indexing import dense_ids
from recfeed.plans.refresh import model_input_refresh
from recfeed.plans.scoring import implicit_factor_scores

from .conftest import duck_for


def test_dense_ids_are_dense_unique_and_stable(spark):
    keys = spark.createDataFrame([(k,) for k in ["b", "a", "10", "9", "a", None, "zz", "b"]], "k string")
    got = {r.k: r.i for r in dense_ids(keys, "k", "i", partitions=3).collect()}
    assert set(got) == {"a", "b", "10", "9", "zz"}
    assert sorted(got.values()) == list(range(5))
    again = {r.k: r.i for r in dense_ids(keys, "k", "i", partitions=3).collect()}
    assert again == got


def test_factor_scores_cover_every_listed_pair(spark, data_dir):
    folder = data_dir / "sf0.01"
    scores = implicit_factor_scores(spark, str(folder)).collect()
    con = duck_for(folder)
    listed = con.execute("SELECT DISTINCT user_id, unnest(items) AS item_id FROM candidate_lists").fetchall()
    assert Counter((r.user_id, r.item_id) for r in scores) == Counter(p for p in listed if p[1] is not None)
    by_user: dict[str, list] = {}
    for r in scores:
        by_user.setdefault(r.user_id, []).append(r)
    for rows in by_user.values():
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        ranked = sorted(rows, key=lambda r: r.rank)
        known = [r.score for r in ranked if r.score is not None]
        assert known == sorted(known, reverse=True)


def test_factor_scores_rank_held_out_products_above_chance(spark, data_dir):
    folder = data_dir / "sf0.01"
    scores = {(r.user_id, r.item_id): r for r in implicit_factor_scores(spark, str(folder)).collect()}
    sizes = Counter(u for u, _ in scores)
    test = duck_for(folder).execute("SELECT DISTINCT user_id, item_id FROM test_rows").fetchall()
    hits = [(scores[(u, i)].rank, sizes[u]) for u, i in test if (u, i) in scores and scores[(u, i)].score is not None]
    assert hits, "no held-out product among scored candidates"
    mean_rank_share = sum(rank / n for rank, n in hits) / len(hits)
    # A random ordering puts the held-out product at about half of the list on average.
    assert mean_rank_share < 0.5


def test_candidate_hit_rate_matches_scores(spark, data_dir):
    from recfeed.plans.scoring import candidate_hit_rate

    folder = data_dir / "sf0.01"
    scores = implicit_factor_scores(spark, str(folder)).collect()
    scores = [r for r in scores if r.score is not None]
    users = {r.user_id for r in scores}
    top = {(r.user_id, r.item_id) for r in scores if r.rank <= 10}
    test = duck_for(folder).execute("SELECT user_id, item_id FROM test_rows WHERE item_id IS NOT NULL").fetchall()
    evaluable = [t for t in test if t[0] in users]
    hits = sum(1 for t in evaluable if t in top)
    row = candidate_hit_rate(spark, str(folder)).first()
    assert (row.k, row.n_evaluable, row.n_hits) == (10, len(evaluable), hits)
    assert row.hit_rate == hits / len(evaluable)


def test_hit_rate_ignores_what_the_model_cannot_score(spark):
    from recfeed.plans.scoring import hit_rate

    scores = spark.createDataFrame(
        [("u", "a", 0.9, 1), ("u", "b", 0.1, 2), ("u", "new product", None, 3), ("new user", "a", None, 1)],
        "user_id string, item_id string, score double, rank int",
    )
    test = spark.createDataFrame([("u", "a"), ("u", "new product"), ("u", "b"), ("new user", "a"), ("u", None)], "user_id string, item_id string")
    assert tuple(hit_rate(scores, test, 3).first()) == (3, 3, 2, 2 / 3)
    assert tuple(hit_rate(scores, test, 1).first()) == (1, 3, 1, 1 / 3)
