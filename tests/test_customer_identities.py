"""Customers recorded twice. All people below are made up for the tests."""

import datetime as dt
import random

from retail_spark.plans.customer_identities import EQUAL, VALUES, _meetings, customer_identities, linkage_quality, match_probabilities
from retail_spark.sources.tables import read_table

SCHEMA = "customer_id long, first_name string, last_name string, email string, city string, state string, join_date date"


def test_misspelt_copies_find_their_originals(spark, data_dir):
    found = linkage_quality(read_table(spark, f"{data_dir}/sf0.1", "shop_customers")).first()
    assert found.copies > 150
    assert found.recall >= 0.95 and found.precision >= 0.95


def test_groups_of_made_up_people(spark):
    rng = random.Random(1)
    first, last, city = (["".join(rng.choices("abcdefghijklmnoprstuvy", k=8)) for _ in range(n)] for n in (40, 60, 15))
    people = {}
    for i in range(1, 600):
        names, place = (rng.choice(first), rng.choice(last)), rng.randrange(15)
        people[i] = [*names, f"{'.'.join(names)}{i}@mail.test", city[place], f"state {place}", dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(700))]

    def like(original, **changes):
        return [changes.get(c, v) for c, v in zip(VALUES, people[original])]

    rows = [(i, *values) for i, values in people.items()]
    rows += [
        (1001, *like(5, first_name=f" {people[5][0].upper()} ", email=people[5][2].upper(), city="x", state=None, join_date=None)),
        (1002, *like(7, last_name=people[7][1][:-1], email=people[7][2].replace("mail", "nail"))),
        (1003, *like(7, email=None)),
        (1004, *like(9, email="stranger@post.test", join_date=dt.date(2019, 1, 1))),  # a namesake in the same city
        (1005, None, None, None, None, None, None),
        (1006, None, None, None, None, None, None),
        (1007, None, None, people[11][2], None, None, None),  # too little to tell
        (12, "someone", "else", "new@mail.test", "y", "z", None),  # an id used twice
        (None, *people[1]),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.customer_id: r.person_id for r in customer_identities(frame).collect()}
    assert len(found) == 599 + 7
    assert {i: p for i, p in found.items() if i != p} == {1001: 5, 1002: 7, 1003: 7}
    assert customer_identities(frame.limit(0)).count() == 0


def test_rarer_agreement_is_stronger_evidence():
    one, other = (EQUAL,) * len(VALUES), (1, 1, 1, EQUAL, EQUAL, EQUAL)
    strangers = {(1,) * len(VALUES): 900, (1, 1, 1, EQUAL, EQUAL, 1): 100}
    found = match_probabilities({one: 50, other: 40}, strangers, 1e5)
    assert found[one] > 0.99 > 0.5 > found[other]


def test_records_meet_without_sending_all_keys_to_every_task(spark):
    values = ["ann", "lee", "ann@mail.test", "york", "north", dt.date(2023, 1, 1)]
    people = spark.createDataFrame([(1, 1, *values), (2, 2, *values[:-1], None), (3, 3, "bo", *values[1:3], "x", "y", None)], "n long, id long, " + SCHEMA.split(", ", 1)[1])
    met = _meetings(people)
    assert [(r.x.id, r.y.id) for r in met.collect()] == [(1, 2)]
    assert "Broadcast" not in met._jdf.queryExecution().toString()
