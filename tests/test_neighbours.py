"""Shared ephemerides and close stars against a comparison of all pairs, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from tabkit.operators import cells
from tabkit.plans.neighbours import close_stars, matching_ephemerides


@pytest.mark.parametrize("cell_points", [5, 2000])
def test_ephemerides_match_all_pairs(spark, monkeypatch, cell_points):
    monkeypatch.setattr(cells, "CELL_POINTS", cell_points)
    rng = random.Random(1)
    rows = [(900, 1, math.nan, 5.0, 1.0), (901, 2, None, 5.0, 1.0), (902, 3, -2.0, 5.0, 1.0), (903, 4, 2.0, math.inf, 1.0)]
    for number in range(260):
        period = rng.choice([0.3, 2.0, 2.0, 45.0]) * (1 + rng.uniform(-2e-4, 2e-4))
        epoch = 120 + period * rng.randrange(int(480 / period)) + rng.gauss(0, 0.01) + rng.choice([0, 0, 0, 0.1])
        rows.append((number, rng.choice([7, 7, *range(20, 60)]), period, epoch, rng.choice([None, math.nan, 3.0, 3.0, 8.0])))
    df = spark.createDataFrame(rows + rows[5:9], "rowid long, kepid long, koi_period double, koi_time0bk double, koi_depth double")
    expected = defaultdict(list)
    for a in rows[4:]:
        for b in rows[4:]:
            p, apart = min(a[2], b[2]), abs(a[3] - b[3])
            if a[1] != b[1] and abs(a[2] - b[2]) <= 1e-4 * p and abs(apart - round(apart / p) * p) <= 0.02:
                expected[a[0]].append((-b[4] if b[4] and b[4] == b[4] else math.inf, b[0]))
    got = {r.rowid: (r.n_matches, r.deepest_rowid) for r in matching_ephemerides(df).collect()}
    assert got == {k: (len(v), min(v)[1]) for k, v in expected.items()} and len(got) > 150
    assert matching_ephemerides(df.limit(0)).count() == 0


def test_close_stars_match_all_pairs_at_the_poles_and_across_zero(spark):
    rng, arcsec = random.Random(2), 1 / 3600
    stars = []
    for ra, dec in ((0, 10), (359.9999, -60), (123, 90), (40, -90), (290, 45)):
        for _ in range(25):
            at = max(-90.0, min(90.0, dec + rng.uniform(-70, 70) * arcsec))
            wide = 360 if abs(dec) == 90 else 70 * arcsec / math.cos(math.radians(dec))
            stars.append((ra + rng.uniform(-wide, wide), at))
    stars += [(360.0, 10.0), (0.0, 10.0), (720.0, 10.0), (math.nan, 10.0), (1.0, 90.5), (1.0, math.inf)]
    rows = [(i, 1000 - i, ra, dec) for i, (ra, dec) in enumerate(stars)]
    moved = [(5000 + i, 1000 - i, 200.0, 0.0) for i in range(40)]  # later rows do not move a star
    df = spark.createDataFrame(rows + moved, "rowid long, kepid long, ra double, dec double")

    def apart(a, b):
        (a1, d1), (a2, d2) = (tuple(map(math.radians, s)) for s in (a, b))
        half = math.sin((d1 - d2) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((a1 - a2) / 2) ** 2
        return math.degrees(2 * math.asin(min(1, math.sqrt(half)))) * 3600

    good = [(1000 - i, s) for i, s in enumerate(stars[:-3])]
    expected = {}
    for star, place in good:
        near = [(round(d, 6), other) for other, at in good if other != star and (d := apart(place, at)) <= 60]
        if near:
            expected[star] = (len(near), min(near)[1], min(near)[0])
    got = {r.kepid: (r.n_neighbours, r.nearest_kepid, pytest.approx(r.separation, abs=1e-4)) for r in close_stars(df).collect()}
    assert got == expected
