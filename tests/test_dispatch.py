"""Zones, driver moves and forecast scores against plain versions."""

import itertools
import os

import numpy as np
import pandas as pd
import pytest
from conftest import data_root
from gpsflow.operators.dispatch import cheapest_moves
from gpsflow.plans import allocation as PA


def test_moves_cost_the_least_possible():
    rng = np.random.default_rng(5)
    for _ in range(50):
        give, take = rng.multinomial(6, [1 / 3] * 3), rng.multinomial(6, [1 / 4] * 4)
        cost = rng.uniform(0, 9, (3, 4)).round(1)
        flow = cheapest_moves(give, take, cost)
        assert (flow.sum(axis=1) == give).all() and (flow.sum(axis=0) == take).all() and (flow >= 0).all()
        givers, takers = np.repeat(np.arange(3), give), np.repeat(np.arange(4), take)
        least = min(cost[givers, list(order)].sum() for order in set(itertools.permutations(takers)))
        assert np.isclose((flow * cost).sum(), least)


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_driver_moves_turn_one_allocation_into_the_next(spark):
    folder = os.path.join(data_root(), "sf0.1")
    allocation = PA.exact_allocation(spark, folder).toPandas()
    allocation["h3_index"] = allocation.h3_index.str.strip().str.lower()
    drivers = allocation.groupby(["run_id", "h3_index"]).driver_allocation.sum()
    moves = PA.driver_moves(spark, folder).toPandas()
    assert len(moves) and (moves.drivers > 0).all()
    for (run, before), m in moves.groupby(["run_id", "previous_run_id"]):
        change = drivers[run].sub(drivers[before], fill_value=0)
        moved = m.groupby("to_h3_index").drivers.sum().sub(m.groupby("from_h3_index").drivers.sum(), fill_value=0)
        assert moved.to_dict() == change[change != 0].to_dict()
        assert not set(m.to_h3_index) & set(m.from_h3_index)
