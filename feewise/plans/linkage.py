"""Students entered under more than one admission number.

Two entries are compared by name, parents, phone number and birth date,
each of which can be missing or misspelt.  How much an agreement counts is
learned from the data without labels: pairs of entries are a mixture of the
same student, of siblings (who share parents and phone, but neither name nor
birth date) and of strangers, and each kind agrees on a detail with a
probability of its own.  Only the numbers of pairs with each pattern of
agreements are needed for that, at most a few hundred rows however many
students there are.

Entries are compared only if they share a detail and the first or the last
letters of the name.  One slip of the pen leaves one of the two as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.functions.parse import DAY_FIRST_FORMATS, parse_date
from feewise.functions.text import clean_text, clean_upper
from feewise.operators.graph import linked_components
from feewise.plans.roster import normalized_phone
from feewise.session import checkpoint_dir

SHARED = ("mother_name", "father_name", "phone_no", "dob")
DETAILS = ("name", *SHARED, "gender")
NAME_END = 4
CERTAIN = 0.9

# For the same student, siblings and strangers: how often names differ, are alike, are one slip apart or are equal.
NAMES = np.array([[0.01, 0.04, 0.25, 0.7], [0.9, 0.08, 0.015, 0.005], [0.9, 0.08, 0.01, 0.01]])
# And how often the other details agree, in the order of DETAILS. These are starting points; the data decide.
AGREE = np.array([[0.95, 0.95, 0.9, 0.95, 0.98], [0.95, 0.95, 0.95, 0.02, 0.5], [0.2, 0.2, 0.05, 0.2, 0.5]])
TRUST = 10  # pairs that a starting point weighs as much as


def student_details(roster: DataFrame) -> DataFrame:
    """One row per admission number with each detail from its latest sheet row that has it."""

    def one_space(value: Column) -> Column:
        return F.regexp_replace(value, r"\s+", " ")

    values = {c: one_space(clean_upper(c)) for c in ("name", "mother_name", "father_name")}
    values |= {"phone_no": normalized_phone("phone_no"), "dob": parse_date("dob", DAY_FIRST_FORMATS), "gender": F.left(clean_upper("gender"), F.lit(1))}
    rows = roster.select(clean_text("adm_no").alias("adm_no"), F.struct("doc_id", "row_no").alias("at"), *[v.alias(c) for c, v in values.items()])
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("at"))).alias(c) for c in DETAILS]
    return rows.filter("adm_no is not null").groupBy("adm_no").agg(*latest)


def candidate_pairs(students: DataFrame) -> DataFrame:
    """``(a, b)``: entries that share a detail and an end of the name.

    Entries that are equal in everything are each paired with the first of
    them only, and only that one is paired with others.
    """
    same = students.groupBy(*DETAILS).agg(F.min("adm_no").alias("a"))
    null_safe = [students[c].eqNullSafe(same[c]) for c in DETAILS]
    copies = students.join(same, null_safe).filter(students["adm_no"] != same["a"]).select("a", F.col("adm_no").alias("b"))
    ends = [F.left("name", F.lit(NAME_END)), F.right("name", F.lit(NAME_END))]
    keys = [
        F.when(F.col(c).isNotNull() & F.col("name").isNotNull(), F.xxhash64(F.lit(c), c, F.lit(i), end))
        for c in SHARED
        for i, end in enumerate(ends)
    ]
    keyed = same.select("a", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    met = keyed.join(keyed.withColumnRenamed("a", "b"), "key").filter("a < b").select("a", "b")
    return copies.union(met).distinct()


def _compared() -> list[Column]:
    """How the details of ``x`` and ``y`` agree: 0 to 3 for the name, 0 or 1 for the others, null where one is missing."""
    x, y = F.col("x.name"), F.col("y.name")
    edits = F.levenshtein(x, y)
    letters = [F.array_sort(F.split(name, "")) for name in (x, y)]
    slip = (edits == 1) | ((edits == 2) & (F.length(x) == F.length(y)) & (letters[0] == letters[1]))
    name = F.when(edits == 0, 3).when(slip, 2).when(edits <= 3, 1).when(edits.isNotNull(), 0)
    return [name.alias("name"), *[(F.col(f"x.{c}") == F.col(f"y.{c}")).cast("int").alias(c) for c in DETAILS[1:]]]


def same_student(patterns: Sequence[Sequence[int | None]], counts: Sequence[int], rounds: int = 200) -> np.ndarray:
    """For each pattern of agreements the probability that it is one student, by expectation maximisation."""
    n = np.asarray(counts, float)
    level = np.array([[-1 if v is None else v for v in p] for p in patterns], int).reshape(len(n), len(DETAILS))
    names, agree, share = NAMES.copy(), AGREE.copy(), np.full(3, 1 / 3)
    likely = np.zeros((len(n), 3))
    for _ in range(rounds):
        fit = np.tile(share, (len(n), 1))
        fit *= np.where(level[:, :1] < 0, 1, names.T[level[:, 0]])
        for i in range(agree.shape[1]):
            own = level[:, i + 1, None]
            fit *= np.where(own < 0, 1, np.where(own == 1, agree[:, i], 1 - agree[:, i]))
        likely = fit / np.maximum(fit.sum(1, keepdims=True), 1e-300)
        weight = likely * n[:, None]
        share = (weight.sum(0) + TRUST) / (n.sum() + 3 * TRUST)
        known = [weight[level[:, 0] == v].sum(0) for v in range(4)]
        names = (np.array(known).T + TRUST * NAMES) / (np.sum(known, axis=0)[:, None] + TRUST)
        for i in range(agree.shape[1]):
            yes, no = (weight[level[:, i + 1] == v].sum(0) for v in (1, 0))
            agree[:, i] = (yes + TRUST * AGREE[:, i]) / (yes + no + TRUST)
    return likely[:, 0]


def duplicate_students(spark: SparkSession, roster: DataFrame) -> DataFrame:
    """``adm_no`` and ``person_id``: the smallest number among those of one student.

    Numbers stripped of white space are the entries; blank ones are left out.
    Numbers, files and positions say nothing about who is who.
    """
    checkpoint_dir(spark)
    students = student_details(roster).checkpoint()
    x, y = (students.select(F.col("adm_no").alias(k), F.struct(*DETAILS).alias(v)) for k, v in (("a", "x"), ("b", "y")))
    pairs = candidate_pairs(students).join(x, "a").join(y, "b").select("a", "b", *_compared()).checkpoint()
    patterns = pairs.groupBy(*DETAILS).count().collect()
    chance = same_student([p[:-1] for p in patterns], [p["count"] for p in patterns])
    certain = [tuple(p[:-1]) for p, c in zip(patterns, chance, strict=True) if c >= CERTAIN]
    accepted = spark.createDataFrame(certain, ", ".join(f"{c} int" for c in DETAILS))
    links = pairs.join(F.broadcast(accepted), [pairs[c].eqNullSafe(accepted[c]) for c in DETAILS], "left_semi")
    groups = linked_components(spark, links, "a", "b").withColumnRenamed("node", "adm_no")
    return students.select("adm_no").join(groups, "adm_no", "left").select(
        "adm_no", F.coalesce("component", "adm_no").alias("person_id")
    )
