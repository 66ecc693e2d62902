"""Closest competitors compared with measuring the distance of every pair of outlets."""

from __future__ import annotations

import math
import random

import pytest
from helpers import most_rows_sent, staged

from reviewlake.plans.competitors import EARTH_KM, nearest_competitors
from reviewlake.plans.graph import category_edges


def plain_km(a, b):
    """Distance by the angle between the two points seen from the centre of the globe."""
    (x, y, z), (u, v, w) = (
        (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))
        for la, lo in ((math.radians(o["latitude"]), math.radians(o["longitude"])) for o in (a, b)))
    across = math.hypot(y * w - z * v, z * u - x * w, x * v - y * u)
    return EARTH_KM * math.atan2(across, x * u + y * v + z * w)


def check(spark, outlets, k=3):
    business = staged(spark, business=outlets).business
    found: dict = {}
    for r in nearest_competitors(business, category_edges(business), k).orderBy("business_id", "rank").collect():
        found.setdefault(r["business_id"], []).append((r["rank"], r["km"], r["competitor_id"]))
    for a in outlets:
        tags = set(a["categories"].split(", "))
        rivals = sorted((plain_km(a, b), b["business_id"]) for b in outlets
                        if a["name"] != b["name"] and tags & set(b["categories"].split(", ")))[:k]
        got = found.get(a["business_id"], [])
        assert [rank for rank, _, _ in got] == list(range(1, len(rivals) + 1))
        assert [km for _, km, _ in got] == pytest.approx([km for km, _ in rivals], abs=1e-5)
    return found


def outlet(n, name, latitude, longitude, categories="Food"):
    return {"business_id": f"b{n:04}", "name": name, "latitude": latitude, "longitude": longitude, "categories": categories}


def test_all_over_the_globe(spark):
    chance = random.Random(6)
    places = [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.9, 180.0), (10.0, 180.0), (10.0, -180.0), (10.0, -179.99), (0.0, 90.0)]
    places += [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(60)]
    places += [(40 + chance.gauss(0, 0.01), -75 + chance.gauss(0, 0.01)) for _ in range(60)]
    kinds = ["Food", "Food, Bars", "Bars", "Cars, Food", "Cars"]
    check(spark, [outlet(n, f"brand {chance.randrange(40)}", *place, chance.choice(kinds)) for n, place in enumerate(places)])


def test_chain_with_few_others(spark):
    chain = [outlet(n, "Chain", 50 + n / 100, 8.0) for n in range(80)]
    check(spark, [*chain, outlet(900, "Other", -33.0, 151.0), outlet(901, "Third", 50.005, 8.0)])


def test_one_position_ties_go_to_the_smaller_id(spark):
    found = check(spark, [outlet(n, f"brand {n % 3}", 1.0, 1.0) for n in range(30)])
    assert [i for _, _, i in found["b0000"]] == ["b0001", "b0002", "b0004"]
    assert [i for _, _, i in found["b0029"]] == ["b0000", "b0001", "b0003"]


def test_unknown_positions_take_no_part(spark):
    rows = [outlet(1, "a", 0.0, 0.0), outlet(2, "b", None, 1.0), outlet(3, "c", 91.0, 1.0), outlet(4, "d", 1.0, float("nan")), outlet(5, "e", 1.0, 1.0)]
    business = staged(spark, business=rows).business
    assert nearest_competitors(business, category_edges(business)).collect() == []


def test_only_pairs_within_reach_are_sent(spark):
    """Each outlet of a town has dozens of neighbours in the cubes around it, but only a few that can be closest."""
    chance = random.Random(2)
    rows = [outlet(n, f"brand {n}", 40 + chance.random() / 9, -75 + chance.random() / 9) for n in range(1500)]
    business = staged(spark, business=rows).business
    found = nearest_competitors(business, category_edges(business))
    assert most_rows_sent(found) <= 18 * len(rows)  # one row per outlet and size of cube
