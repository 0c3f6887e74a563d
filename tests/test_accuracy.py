import math
from collections import defaultdict

from tessera.plans import forms, lab
from tessera.sources.tables import read_source


def _rank_ok(values, q, p):
    """q is a data value whose rank is within 0.01 * n of ceil(p * n)."""
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == q]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_lab_value_quantiles_rank_error(spark, sf01):
    visits = forms.visit(spark, sf01).collect()
    groups = defaultdict(list)
    for r in visits:
        for m in ("prealbumin", "creatine", "total_chol", "transferrin"):
            if r[m] is not None:
                groups[(r.visit_type, m)].append(r[m])
    got = forms.lab_value_quantiles(spark, sf01).collect()
    assert {(r.visit_type, r.measure) for r in got if r.n} == set(groups)
    for r in got:
        vals = groups.get((r.visit_type, r.measure), [])
        assert r.n == len(vals)
        if vals:
            assert _rank_ok(vals, r.q50, 0.5) and _rank_ok(vals, r.q90, 0.9) and _rank_ok(vals, r.q99, 0.99)


def test_volume_quantiles_rank_error(spark, sf01):
    rows = lab.specimen_rows(lab.Sources(spark, sf01)).select("sample_type", "volume_remaining").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.volume_remaining is not None:
            groups[r.sample_type].append(r.volume_remaining)
    for r in lab.approx_volume_quantiles(spark, sf01).collect():
        vals = groups[r.sample_type]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.q50, 0.5) and _rank_ok(vals, r.q95, 0.95)


def test_lineage_closure_matches_breadth_first_search(spark, sf01):
    edges = {(r.child_aliquot_id, r.parent_aliquot_id)
             for r in read_source(spark, sf01, "lab_aliquot_formulation").collect()}
    parents = defaultdict(set)
    for c, p in edges:
        parents[c].add(p)
    want = set()
    for start in parents:
        depth, frontier, seen = 0, {start}, {}
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for p in parents.get(node, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        want |= {(start, a, d) for a, d in seen.items()}
    got = {tuple(r) for r in lab.specimen_lineage_closure(spark, sf01).collect()}
    assert got == want
