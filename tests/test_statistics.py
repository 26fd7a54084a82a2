import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsight.operators.neighbours import nearest_neighbours, synthetic_rows
from opsight.operators.statistics import correlation_matrix, cutoff_counts, principal_components
from opsight.plans import contact_centre, workforce
from helpers import assert_same, duck


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_neighbours_match_direct_search(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=(500, 3)), rng.normal(8, 0.1, size=(200, 3)), np.full((150, 3), 3.0)]).round(3)
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)], "id long, a double, b double, c double")
    got = {}
    for r in nearest_neighbours(rows, "id", ["a", "b", "c"], 5).collect():
        got.setdefault(r["row"], {})[r["rank"]] = (r.neighbour, r.distance)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    np.fill_diagonal(d, np.inf)
    for i, want in enumerate(np.sort(d, axis=1)[:, :5]):
        assert np.allclose([got[i][k][1] for k in range(1, 6)], want, atol=1e-6)
        assert len({got[i][k][0] for k in range(1, 6)} - {i}) == 5
        assert all(abs(d[i, n] - far) < 1e-6 for n, far in got[i].values())


@pytest.mark.parametrize("leavers,others,want", [(7, 30, 23), (2, 9, 7), (1, 9, 0), (5, 5, 0), (0, 4, 0)])
def test_synthetic_rows_lie_between_two_rows(spark, leavers, others, want):
    rows = [(i, int(i < leavers), float(i * i % 7), None if i % 5 == 4 else float(i)) for i in range(leavers + others)]
    got = synthetic_rows(spark.createDataFrame(rows, "id long, y int, a double, b double"), "id", ["a", "b"], "y").collect()
    mean = np.mean([r[3] for r in rows if r[3] is not None])
    place = {r[0]: (r[2], mean if r[3] is None else r[3]) for r in rows}
    assert len(got) == len({r.synthetic_id for r in got}) == want
    for r in got:
        assert r.base_id != r.neighbour_id and max(r.base_id, r.neighbour_id) < leavers and 0 <= r.share <= 1
        for j, c in enumerate("ab"):
            assert abs(r[c] - (place[r.base_id][j] + r.share * (place[r.neighbour_id][j] - place[r.base_id][j]))) < 1e-9
    used = [sum(r.base_id == i for r in got) for i in range(leavers)]
    assert not got or max(used) - min(used) <= 1


def test_synthetic_leavers_balance_the_classes(spark, base):
    people = workforce.workforce_frame(spark, base).agg(F.sum("left"), F.count(F.lit(1))).first()
    assert workforce.synthetic_leavers(spark, base).count() == people[1] - 2 * people[0] > 0


def test_cutoffs_match_direct_counting(spark):
    rng = np.random.default_rng(2)
    rows = [(int(rng.random() < 0.3), round(float(rng.random()), 2)) for _ in range(700)]
    got = cutoff_counts(spark.createDataFrame(rows, "y int, p double"), "y", "p").collect()
    want = sorted((t, sum(y for y, p in rows if p >= t), sum(1 - y for y, p in rows if p >= t)) for t in {p for _, p in rows})
    assert sorted((r.threshold, r.tp, r.fp) for r in got) == want
    assert {r.tp + r.fn for r in got} == {sum(y for y, _ in rows)} and {r.tp + r.fp + r.fn + r.tn for r in got} == {700}
    none = cutoff_counts(spark.createDataFrame([(0, 0.5), (0, 0.7)], "y int, p double"), "y", "p").collect()
    assert [(r.recall, r.f1) for r in none] == [(None, 0.0)] * 2


def test_components_match_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) * [1, 1000, 1, 1] + [0, 1e6, 0, 0]
    rows = spark.createDataFrame([(*map(float, p), 1.0, float(p[0] * 2)) for p in x], "a double, b double, c double, d double, e double, f double")
    got = principal_components(rows, rows.columns).collect()
    full = np.column_stack([x, x[:, 0] * 2])
    values = np.sort(np.linalg.eigvalsh(np.corrcoef(full.T)))[::-1]
    assert {r.feature for r in got} == set("abcdf") and max(r.component for r in got) == 4
    for k in range(1, 5):
        part = [r for r in got if r.component == k]
        assert abs(part[0].explained - values[k - 1] / 5) < 1e-9 and abs(sum(r.loading ** 2 for r in part) - values[k - 1]) < 1e-9
        assert sorted(part, key=lambda r: r["rank"]) == sorted(part, key=lambda r: (-round(abs(r.loading), 12), r.feature))


def test_staff_components_explain_all_variance(spark, base):
    got = workforce.staff_components(spark, base).collect()
    assert abs(max(r.cumulative for r in got) - 1) < 1e-9
    assert {"age", "tenure"} < {r.feature for r in got} and any(r.feature.startswith("role=") for r in got)


def test_service_correlations(spark, data_root, odd):
    for folder in (os.path.join(data_root, "sf0.01"), odd):
        out = contact_centre.service_kpi_correlation(spark, folder)
        assert_same(out, duck(folder), contact_centre.SERVICE_KPI_CORRELATION_SQL)
    flat = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 1.0), (None, 1.0, 1.0)], "a double, b double, c double")
    assert sorted(tuple(r) for r in correlation_matrix(flat, ["a", "b", "c"]).collect()) == [
        (x, y, 2, 1.0) for x in "ab" for y in "ab"]
    assert correlation_matrix(flat, ["a", "c"]).count() == 0


def test_turnover_cutoffs_keep_their_laws(spark, base):
    got = sorted(workforce.turnover_cutoffs(spark, base).collect(), key=lambda r: r.threshold)
    assert len({r.tp + r.fn for r in got}) == 1 and got[0].fn == got[0].tn == 0 and sum(r.chosen for r in got) == 1
    best = next(r for r in got if r.chosen)
    assert best.recall >= 0.85 and best.f1 == max(r.f1 for r in got if r.recall >= 0.85)


def test_headcount_is_published_once_for_each_employee(spark, base):
    out = workforce.headcount_master(spark, base, name="headcount_of_tests")
    rows = spark.table("headcount_of_tests").collect()
    assert len(rows) == len({r.employee_id for r in rows}) == out.count() > 0
    assert all(r.cluster is not None and r.predicted_turnover in (0, 1) and r.risk_level for r in rows)
