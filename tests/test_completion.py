"""The odds of completing, against a plain fit over every single apprentice."""

import datetime as dt
import itertools
import random

import numpy as np

from ledgerlark.plans.completion import PENALTY, TRAITS, completion_drivers, latest_traits

COLUMNS = "apprentice_number string, fiscal_year date, apprentice_status_code string, " + ", ".join(f"{t} string" for t in TRAITS)


def made_up_rows(n: int) -> list[tuple]:
    """Made-up apprentices whose odds depend on occupation and state; some traits are missing or empty."""
    chance = random.Random(5)
    rows = []
    for i in range(n):
        occupation, state = chance.choice(["Cook", "Welder", "Welder", None]), chance.choice(["VA", "TX", ""])
        done = chance.random() < 0.3 + 0.3 * (occupation == "Welder") + 0.2 * (state == "VA")
        rows.append((str(i), dt.date(2020, 9, 30), "CO" if done else "CA", occupation, "Trade", state,
                     chance.choice(["F", "M"]), None, chance.choice(["16-24", "25-54"])))
    return rows


def plain_fit(rows: list[tuple]) -> dict[tuple[str, str | None], float]:
    """Newton's method over one row per apprentice."""
    names = sorted({(t, row[3 + i]) for row in rows for i, t in enumerate(TRAITS)}, key=repr)
    flags = np.array([[1.0] + [float(row[3 + TRAITS.index(t)] == v) for t, v in names] for row in rows])
    label = np.array([float(row[2] == "CO") for row in rows])
    penalty = np.diag([0.0] + [2 * PENALTY] * len(names))
    weights = np.zeros(flags.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-flags @ weights))
        slope = flags.T @ (chance - label) / len(rows) + penalty @ weights
        weights -= np.linalg.solve((flags.T * (chance * (1 - chance))) @ flags / len(rows) + penalty, slope)
    return dict(zip(names, np.exp(weights[1:]), strict=True))


def test_odds_equal_a_plain_fit(spark):
    rows = made_up_rows(600)
    ignored = [("900", dt.date(2020, 9, 30), "RE", *rows[0][3:]), (None, dt.date(2020, 9, 30), "CO", *rows[0][3:])]
    got = completion_drivers(spark.createDataFrame(rows + rows[:100] + ignored, COLUMNS)).collect()
    wanted = plain_fit(rows)
    assert {(r.trait, r.value) for r in got} == set(wanted)
    for r in got:
        place = 3 + TRAITS.index(r.trait)
        same = [row for row in rows if row[place] == r.value]
        assert (r.n_apprentices, r.n_completed) == (len(same), sum(row[2] == "CO" for row in same))
        assert abs(r.odds_ratio - wanted[r.trait, r.value]) < 1e-6


def test_one_outcome_or_no_rows_gives_nothing(spark):
    completed = [row for row in made_up_rows(40) if row[2] == "CO"]
    for rows in ([], completed):
        assert completion_drivers(spark.createDataFrame(rows, COLUMNS)).count() == 0


def test_traits_come_from_the_latest_year(spark):
    old, new = dt.date(2019, 9, 30), dt.date(2021, 9, 30)
    rows = [("1", old, "CA", "A"), ("1", new, "CO", None), ("1", new, None, "C"), ("1", new, "CO", "B"), ("1", None, "CA", "A"),
            ("2", None, "CO", "Z"), ("2", None, "CA", "Y"), ("3", old, "CO", "A"), ("3", new, None, None)]
    for order in itertools.islice(itertools.permutations(rows), 0, 3000, 1000):
        frame = spark.createDataFrame(list(order), "apprentice_number string, fiscal_year date, apprentice_status_code string, occupation string")
        got = latest_traits(frame, ["apprentice_status_code", "occupation"]).collect()
        assert sorted(map(tuple, got)) == [("1", "CO", "B"), ("2", "CA", "Y"), ("3", None, None)]
