"""Revised totals, the register of apprentices and publishable counts, against plain recounts."""

from collections import Counter, defaultdict
from ledgerlark.plans import disclosure, reruns
from ledgerlark.tables import read_table


def test_register_reunites_spellings(spark):
    # Made-up records: number, start, fiscal year and status.
    rows = [("007", "2020-01-02", "2020-09-30", "RE"), ("7", "2019-01-02", "2021-09-30", "CO"), ("07", None, "2021-09-30", "CA"), ("70", None, None, None),
            ("000", None, None, "RE"), (None, "2001-01-01", "2022-09-30", "CO"), ("7", "2019-01-02", "2021-09-30", "CO")]
    table = spark.createDataFrame(rows, "apprentice_number string, start string, year string, apprentice_status_code string")
    got = reruns.apprentice_registry(table.selectExpr("*", "date(start) start_date", "date(year) fiscal_year")).collect()
    assert {(r.apprentice_number, r.n_spellings, str(r.first_start_date), str(r.latest_fiscal_year), r.apprentice_status_code, r.n_records) for r in got} == {
        ("007", 3, "2019-01-02", "2021-09-30", "CA", 4), ("70", 1, "None", "None", None, 1), ("000", 1, "None", "None", "RE", 1)}


def test_published_counts_equal_a_plain_recount(spark, tiny_root):
    snapshot = read_table(spark, tiny_root, "apprentice_snapshot")
    rows = [((r.fiscal_year.year if r.fiscal_year else None, r.state, r.occupation, r.sex, r.age, r.race), r.apprentice_number)
            for r in snapshot.collect() if r.apprentice_number is not None]
    wanted = Counter()
    for withheld in range(6):
        people, records = defaultdict(set), Counter()
        for traits, person in rows:
            people[traits[:6 - withheld]].add(person)
            records[traits[:6 - withheld]] += 1
        done = {group for group, found in people.items() if len(found) >= 10}
        wanted.update((withheld, *group, *[None] * withheld, len(people[group]), records[group]) for group in done)
        rows = [(traits, person) for traits, person in rows if traits[:6 - withheld] not in done]
    assert Counter(map(tuple, disclosure.public_counts(snapshot).collect())) == wanted
