"""Subjects entered twice with misspelt names: the probability that two entries are one person.

Pairs are judged by how closely first name, last name and birth date agree.
How often each agreement occurs by chance is counted over all subjects and a
bounded number of random pairs; how often it occurs between entries of one
person, and how many such pairs there are, is fitted to the candidate pairs by
expectation maximisation.  No labelled pairs are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.identity import named_subjects
from tessera.session import checkpointed
from tessera.sources.payloads import decode_entries
from tessera.sources.tables import read_source

FIELDS = ("fn", "ln", "dob")
# Agreement of a field: equal, nearly equal (one letter, or one part of a date), different.
EQUAL, NEAR, DIFFERENT = range(3)
# What is assumed of entries of one person, with the weight of this many pairs, until the data say more.
EXPECTED = (0.85, 0.1, 0.05)
EXPECTED_PAIRS = 10
RANDOM_PAIRS = 1_000_000
LEAST_SCORE = 0.5
DATE_PARTS = ((1, 4), (6, 2), (9, 2))


def _parts(dob: Column, left_out: int) -> list[Column]:
    return [F.substring(dob, *p) for k, p in enumerate(DATE_PARTS) if k != left_out]


def agreements(a: str = "a", b: str = "b") -> list[Column]:
    """How closely the fields of two subjects agree, in the order of ``FIELDS``."""
    def name(c: str) -> Column:
        x, y = F.col(f"{a}.{c}"), F.col(f"{b}.{c}")
        return F.when(x == y, EQUAL).when(F.levenshtein(x, y, 1) == 1, NEAR).otherwise(DIFFERENT).alias(c)

    x, y = F.col(f"{a}.dob"), F.col(f"{b}.dob")
    same = sum((F.substring(x, *p) == F.substring(y, *p)).cast("int") for p in DATE_PARTS)
    return [name("fn"), name("ln"), F.when(x == y, EQUAL).when(same == 2, NEAR).otherwise(DIFFERENT).alias("dob")]


def candidate_pairs(people: DataFrame) -> DataFrame:
    """Pairs that agree in two of the three fields, each found by exactly one rule.

    Entries that differ in a name share the other one and the birth date;
    entries that differ in one part of the date share both names.
    """
    a, b = people.alias("a"), people.alias("b")

    def equal(*columns: str) -> Column:
        same = F.lit(True)
        for c in columns:
            same = same & (F.col(f"a.{c}") == F.col(f"b.{c}"))
        return same

    rules = [equal("fn", "dob"), equal("ln", "dob") & (F.col("a.fn") != F.col("b.fn"))]
    for k in range(len(DATE_PARTS)):
        near = equal("fn", "ln") & (F.col("a.dob") != F.col("b.dob"))
        for x, y in zip(_parts(F.col("a.dob"), k), _parts(F.col("b.dob"), k)):
            near = near & (x == y)
        rules.append(near)
    found = None
    for rule in rules:
        pairs = a.join(b, rule & (F.col("a.subject_id") < F.col("b.subject_id"))).select(
            F.col("a.subject_id").alias("subject_a"), F.col("b.subject_id").alias("subject_b"), *agreements())
        found = pairs if found is None else found.unionByName(pairs)
    return found


def chance_agreements(people: DataFrame, n: int) -> list[tuple[float, float, float]]:
    """For each field, the shares of equal, nearly equal and different values between random subjects."""
    total = n * (n - 1)
    equal = [people.groupBy(c).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] / total for c in FIELDS]
    # Two subjects in a bucket on average, dealt anew in every round, give about n pairs a round.
    rounds = max(1, min(20, RANDOM_PAIRS // n))
    some = people.where(F.pmod(F.xxhash64("subject_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, RANDOM_PAIRS / n))
    dealt = (some.withColumn("round", F.explode(F.sequence(F.lit(1), F.lit(rounds))))
             .withColumn("bucket", F.pmod(F.xxhash64("round", "subject_id"), F.lit(max(1, min(n, RANDOM_PAIRS) // 2)))))
    pairs = dealt.alias("a").join(dealt.alias("b"), (F.col("a.round") == F.col("b.round")) & (F.col("a.bucket") == F.col("b.bucket"))
                                  & (F.col("a.subject_id") < F.col("b.subject_id"))).select(*agreements())
    seen = pairs.agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col(c) == NEAR).alias(c) for c in FIELDS)).first()
    near = [(seen[c] + 0.5) / (seen["n"] + 1) for c in FIELDS]
    return [(max(e, 0.5 / total), x, max(1e-9, 1 - e - x)) for e, x in zip(equal, near)]


def fit_scores(patterns: dict[tuple[int, ...], int], chance: Sequence[Sequence[float]], pairs: float) -> dict[tuple[int, ...], float]:
    """Probability that a pair is one person, for each pattern of agreement.

    ``patterns`` counts the candidates by pattern; of all ``pairs``, the others
    are taken to be different persons.
    """
    def product(shares, pattern) -> float:
        out = 1.0
        for share, level in zip(shares, pattern):
            out *= share[level]
        return out

    same, matches = [EXPECTED] * len(chance), max(1.0, 0.01 * sum(patterns.values()))
    scores: dict[tuple[int, ...], float] = {}
    for _ in range(1000):
        before, prior = matches, matches / pairs
        for pattern in patterns:
            one, two = prior * product(same, pattern), (1 - prior) * product(chance, pattern)
            scores[pattern] = one / (one + two)
        matches = min(0.5 * pairs, sum(n * scores[p] for p, n in patterns.items()))
        same = [tuple((EXPECTED_PAIRS * EXPECTED[level] + sum(n * scores[p] for p, n in patterns.items() if p[f] == level))
                      / (EXPECTED_PAIRS + matches) for level in range(3)) for f in range(len(chance))]
        if abs(matches - before) <= 1e-9 * before:
            break
    return scores


def build_subject_match_scores(entries: DataFrame) -> DataFrame:
    """``(subject_a, subject_b, score)`` of all pairs that are more likely one person than two.

    Subjects without a name or birth date have no pairs.  Where entries of one
    subject disagree, its best pair counts.
    """
    people = checkpointed(named_subjects(entries))
    n = people.count()
    schema = "fn int, ln int, dob int, score double"
    pairs = checkpointed(candidate_pairs(people))
    patterns = {(r.fn, r.ln, r.dob): r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}
    found = fit_scores(patterns, chance_agreements(people, n), n * (n - 1) / 2) if patterns else {}
    scores = people.sparkSession.createDataFrame([(*p, s) for p, s in found.items() if s > LEAST_SCORE], schema)
    return (pairs.join(F.broadcast(scores), list(FIELDS)).groupBy("subject_a", "subject_b").agg(F.max("score").alias("score")))


def subject_match_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_subject_match_scores(decode_entries(read_source(spark, source_dir, "link_payloads")))
