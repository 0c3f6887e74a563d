import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import identity, matching
from tessera.sources.payloads import decode_entries
from tessera.sources.tables import read_source

ENTRY = "subject_id long, first_name string, last_name string, dob string"


def _slip(rng, name):
    at = rng.randrange(len(name))
    return name[:at] + rng.choice(["", name[at] * 2, rng.choice([c for c in "aeiknrst" if c != name[at].lower()])]) + name[at + 1:]


@pytest.mark.parametrize("seed", [1, 2])
def test_second_entries_with_a_slip_are_found(spark, data_root, seed):
    entries = decode_entries(read_source(spark, f"{data_root}/sf0.1", "link_payloads"))
    people = [tuple(r) for r in entries.select("subject_id", "first_name", "last_name", "dob").distinct().collect()]
    rng = random.Random(seed)  # the second entries are made up for the test
    planted, second = set(), []
    for i, first, last, dob in rng.sample(sorted(people), len(people) // 10):
        new = 10_000_000 + i
        second.append((new, *((_slip(rng, first), last) if rng.random() < 0.5 else (first.upper(), f" {_slip(rng, last)} ")), dob))
        planted.add((i, new))
    rows = people + second + second[:50]
    rng.shuffle(rows)
    found = matching.build_subject_match_scores(spark.createDataFrame(rows, ENTRY)).collect()
    pairs = {(r.subject_a, r.subject_b) for r in found}
    assert len(pairs) == len(found) and all(0.5 < r.score <= 1 for r in found)
    assert len(pairs & planted) >= 0.95 * len(planted) and len(pairs & planted) >= 0.95 * len(pairs)


def test_few_or_no_subjects(spark):
    table = spark.createDataFrame([(1, "Ann", "Lee", "2000-01-01"), (2, "", "Lee", "2000-01-01"), (3, "Bo", None, "2000-01-01")], ENTRY)
    assert matching.build_subject_match_scores(table).count() == 0
    assert matching.build_subject_match_scores(table.limit(0)).count() == 0


def test_every_candidate_comes_once(spark):
    rng = random.Random(4)  # made-up people over few values, so that all agreements occur
    rows = [(i, rng.choice(["ann", "anna", "bo"]), rng.choice(["lee", "li"]), f"200{rng.randrange(2)}-0{rng.randrange(1, 3)}-0{rng.randrange(1, 3)}")
            for i in range(60)]
    people = spark.createDataFrame(rows, "subject_id long, fn string, ln string, dob string")
    got = sorted(tuple(r) for r in matching.candidate_pairs(people).select("subject_a", "subject_b").collect())

    def near(x, y):
        return sum(p != q for p, q in zip(x.split("-"), y.split("-"))) <= 1

    assert got == sorted((a[0], b[0]) for a in rows for b in rows if a[0] < b[0]
                         and ((a[3] == b[3] and (a[1] == b[1] or a[2] == b[2])) or (a[1:3] == b[1:3] and near(a[3], b[3]))))


def test_names_are_trimmed_of_any_white_space(spark):
    rows = [(1, " Ann　", "Lee", "2000-01-01"), (2, "ANN", "lee\n", "2000-01-01")]
    people = identity.named_subjects(spark.createDataFrame(rows, ENTRY))
    assert people.select("fn", "ln").distinct().count() == 1 and people.where(F.col("fn") == "ann").count() == 2


def test_duplicate_entries_point_to_the_smallest_id(spark):
    import json

    from tessera.plans.identity import build_duplicate_entries
    # Made-up subjects: three are one person, one differs by birth date, one has no name.
    people = [(7, " Ann", "Lee", "2001-01-01"), (3, "ann", "LEE ", "2001-01-01"), (9, "Ann", "Lee", "2001-01-01"),
              (1, "Ann", "Lee", "2001-01-02"), (2, "", "Lee", "2001-01-01")]
    body = json.dumps({"count": len(people), "subjects": [
        {"id": i, "first_name": first, "last_name": last, "dob": dob, "organization_id": 1} for i, first, last, dob in people]})
    pages = spark.createDataFrame([(n, 1, 101, n, body) for n in range(2)],
                                  "payload_id long, protocol_id long, data_source_id long, page int, body string")
    assert sorted(map(tuple, build_duplicate_entries(pages).collect())) == [(7, 3), (9, 3)]
