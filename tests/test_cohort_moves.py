"""People with ids in two cohorts: planted moves among namesakes. All people are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from staffscope import schema as S
from staffscope.plans.cohort_moves import same_person_in_two_cohorts
from tests.rows import TS, employee, frame

DEPARTMENTS = ["Sales", "Legal", "Finance", "Operations", "Marketing", "Technology"]
COHORTS = ["Origin", "Entity_A", "Entity_B"]


def person(eid, name, cohort, department, level, pay, hired, left=None):
    day = lambda n: None if n is None else dt.date(2010, 1, 1) + dt.timedelta(int(n))
    return (eid, name, department, cohort, level, "active" if left is None else "departed", day(hired), day(left),
            None, None, None, pay, TS)


def staff_with_moves(n_moves: int, seed: int = 3):
    """4,000 people with many chance namesakes, some of whom moved; returns rows and planted (old, new) ids."""
    rng = np.random.default_rng(seed)
    any_of = lambda values: values[rng.integers(len(values))]
    rows, moves = [], set()
    for eid in range(4000):
        name = f"Anna{rng.integers(60)} Berg{rng.integers(60)}"
        hired = rng.integers(0, 5000)
        left = hired + rng.integers(30, 2000) if rng.random() < 0.4 else None
        old = person(eid, name, any_of(COHORTS), any_of(DEPARTMENTS), int(rng.integers(1, 7)),
                     float(rng.integers(30_000, 150_000)), hired, left)
        rows.append(old)
    for i in range(n_moves):
        name, hired = f"Émile{i} Ruiz", rng.integers(0, 4000)
        left = hired + rng.integers(100, 1000)
        cohort, other = rng.permutation(COHORTS)[:2].tolist()
        department, level, pay = any_of(DEPARTMENTS), int(rng.integers(1, 7)), float(rng.integers(30_000, 150_000))
        rows.append(person(10_000 + i, name, cohort, department, level, pay, hired, left))
        rows.append(person(20_000 + i, f" EMILE{i}  ruiz", other, department, level, pay, left + rng.integers(-3, 20)))
        moves.add((10_000 + i, 20_000 + i))
    return rows, moves


def test_planted_moves_are_found_and_namesakes_are_not(spark, scratch_dir):
    rows, moves = staff_with_moves(120)
    found = {(r.employee_id, r.new_employee_id)
             for r in same_person_in_two_cohorts(frame(spark, S.EMPLOYEES, rows), scratch_dir).collect()}
    assert len(found & moves) >= 0.9 * len(moves)
    assert len(found & moves) >= 0.95 * len(found)


def test_chance_namesakes_alone_are_hardly_ever_one_person(spark, scratch_dir):
    rows, _ = staff_with_moves(0)
    assert same_person_in_two_cohorts(frame(spark, S.EMPLOYEES, rows), scratch_dir).count() <= 4


def test_missing_values_and_empty_tables(spark, scratch_dir):
    odd = [employee(1, name=None), employee(2, name="  "), employee(3, cohort=None), employee(3, cohort=None),
           person(4, "A B", "Origin", None, None, None, None, 10), person(5, "A B", "Entity_A", None, None, -1.0, 12)]
    for i, rows in enumerate(([], odd)):
        found = same_person_in_two_cohorts(frame(spark, S.EMPLOYEES, rows), f"{scratch_dir}/{i}", least=0.0).collect()
        assert [(r.employee_id, r.new_employee_id) for r in found] == [(4, 5)][:len(rows)]
