"""Jobs without reference SQL, checked against brute force or their stated bounds."""

import random

from compare import duck
from panelwright.plans.reference_sql import QUERY_SQL
from panelwright.operators import identity as I
from panelwright.operators.components import connected_components
from panelwright.plans import jobs


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_components_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    pairs = [("a", "b"), ("b", "c"), ("e", "d"), ("f", "c")]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src string, dst string")
    got = {r.node: r.component for r in I.identity_components(nodes, edges).collect()}
    want = _union_find(list("abcdefg"), pairs)
    assert got == {n: c for n, (c, _) in want.items()}


def test_long_chain_in_adverse_order_is_one_component(spark):
    order = random.Random(1).sample(range(1000), 1000)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = connected_components(chain).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}


def test_identity_clusters_match_union_find(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        got = {r.node: (r.component, r.component_size)
               for r in jobs.resolve_player_identities(spark, root).collect()}
        # Brute force: every pfr node and gsis node sharing a season and a name key.
        con = duck(root)
        sql = QUERY_SQL["link_by_name"].replace(
            "SELECT p.season, p.pfr_id", "SELECT p.season AS season_, p.pfr_id", 1)
        pairs = con.sql(f"SELECT DISTINCT 'pfr:' || pfr_id AS a, 'gsis:' || passer_player_id AS b FROM ({sql}) "
                        "WHERE pfr_id IS NOT NULL AND passer_player_id IS NOT NULL").fetchall()
        nodes = {r[0] for r in con.sql("SELECT DISTINCT 'pfr:' || pfr_id FROM (" + QUERY_SQL["clean_passing"]
                                        + ") WHERE pfr_id IS NOT NULL").fetchall()}
        nodes |= {r[0] for r in con.sql("SELECT DISTINCT 'gsis:' || passer_player_id FROM ("
                                         + QUERY_SQL["passer_season_stats"] + ")").fetchall()}
        assert got == _union_find(sorted(nodes), pairs), folder


def test_air_yards_quantiles_within_rank_bounds(spark, sf001):
    out = jobs.approx_air_yards_quantiles(spark, sf001).collect()
    con = duck(sf001)
    vals = {}
    for season, pid, y in con.sql(
            "SELECT season, passer_player_id, air_yards FROM plays WHERE qb_dropback = 1 "
            "AND passer_player_id IS NOT NULL AND passer_player_name IS NOT NULL "
            "AND air_yards IS NOT NULL AND NOT isnan(air_yards)").fetchall():
        vals.setdefault((season, pid), []).append(y)
    assert out
    for r in out:
        ys = vals.get((r.season, r.passer_player_id), [])
        assert r.n_values == len(ys)
        for f, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not ys:
                assert v is None
                continue
            below = sum(y < v for y in ys)
            at_or_below = sum(y <= v for y in ys)
            assert below <= f * len(ys) + 0.01 * len(ys)
            assert at_or_below >= f * len(ys) - 0.01 * len(ys)


def test_distinct_passers_within_five_percent(spark, sf001):
    exact = dict(((s, t), n) for s, t, n in duck(sf001).sql(
        "SELECT season, posteam, count(DISTINCT passer_player_id) FROM plays WHERE qb_dropback = 1 "
        "AND passer_player_id IS NOT NULL AND passer_player_name IS NOT NULL AND posteam IS NOT NULL "
        "GROUP BY 1, 2").fetchall())
    out = jobs.approx_distinct_passers(spark, sf001).collect()
    assert len(out) == len(exact)
    for r in out:
        assert r.approx_passers >= 0
        assert abs(r.approx_passers - exact[(r.season, r.posteam)]) <= 0.05 * exact[(r.season, r.posteam)]


def test_projection_beats_carrying_yards_forward(spark, data_root):
    for folder in ("sf0.01", "sf0.1", "odd"):
        root = f"{data_root}/{folder}"
        feats = jobs.build_features(spark, root)
        pred = jobs.project_next_season(spark, root)
        latest = feats.agg({"season": "max"}).head()[0]
        rows = pred.join(feats.where(f"season = {latest}").select("pfr_id", "player", "season", "yds", "target_yds"),
                         ["season", "pfr_id", "player"]).collect()
        assert len(rows) == feats.where(f"season = {latest}").count()
        assert all(r.predicted_yds is not None for r in rows)
        scored = [r for r in rows if r.target_yds is not None and r.yds is not None]
        model = sum(abs(r.predicted_yds - r.target_yds) for r in scored)
        naive = sum(abs(r.yds - r.target_yds) for r in scored)
        assert model < naive  # equal if the predictions were the yards themselves


def test_shuffled_correlation_covers_every_pair(spark, sf001):
    out = jobs.audit_shuffled_correlation(spark, sf001).collect()
    assert len(out) == 59 * 6
    assert all(r.corr is None or abs(r.corr) <= 1 for r in out)
