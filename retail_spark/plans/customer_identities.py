"""Customers recorded more than once under different ids.

Two records may be one person if they agree in at least four of six values, or in both names and
the e-mail. Every such pair agrees in some four values, so records meet under each choice of four.
Names and places alone are shared by many people; records that agree only in those meet if
their e-mails are also at most one letter apart.

How much each agreement counts is learnt from the records themselves. Random pairs show how often strangers agree.
Expectation maximisation over the counts of the agreement patterns then tells
how often records of one person do, and how likely each pattern is one person. State is
judged only where the city differs, as a city implies its state.
"""

from __future__ import annotations

from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.functions.text import fold_key
from retail_spark.session import checkpointed
from retail_spark.sources.tables import read_table

TEXTS = ("first_name", "last_name", "email", "city", "state")
VALUES = (*TEXTS, "join_date")
UNKNOWN, DIFFERENT, NEAR, EQUAL = range(4)
NEAR_EDITS = 1
CERTAINTY = 0.9


def _levels(a: str, b: str) -> Column:
    """How far two records agree in each value, as an array."""
    found = []
    for c in VALUES:
        x, y = F.col(f"{a}.{c}"), F.col(f"{b}.{c}")
        level = F.when(x.isNull() | y.isNull(), UNKNOWN).when(x == y, EQUAL)
        if c in TEXTS:
            level = level.when(F.levenshtein(x, y, NEAR_EDITS) >= 0, NEAR)
        found.append(level.otherwise(DIFFERENT))
    return F.array(*found)


def _meeting_keys() -> Column:
    """Hashes under which records with four equal values meet."""
    keys = []
    for i, chosen in enumerate(combinations(VALUES, 4)):
        known = F.lit(True)
        for c in chosen:
            known &= F.col(c).isNotNull()
        if {"email", "join_date"}.isdisjoint(chosen):
            # With one letter left out in the same place, texts one letter apart are equal.
            shorter = F.transform(F.sequence(F.lit(1), F.length("email")), lambda at: F.concat(at.cast("string"), F.lit(" "), F.overlay("email", F.lit(""), at, F.lit(1))))
            keys.append(F.when(known & (F.length("email") > 0), F.transform(shorter, lambda x: F.xxhash64(F.lit(i), *chosen, x))))
        else:
            keys.append(F.when(known, F.array(F.xxhash64(F.lit(i), *chosen))))
    names = F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull(), F.array(F.xxhash64("first_name", "last_name", "email")))
    return F.explode(F.flatten(F.array_compact(F.array(*keys, names))))


def _meetings(people: DataFrame) -> DataFrame:
    """Records ``x`` and ``y`` that have a key in common, each pair once.

    Each record has dozens of keys, many times the size of the table from which Spark would judge whether
    one side of a join fits into memory. Therefore sides are merged, and only numbers are dealt out by key.
    """
    keyed = people.select("n", _meeting_keys().alias("key"))
    pairs = keyed.join(keyed.withColumnRenamed("n", "m").hint("merge"), "key").where("n < m").select("n", "m").distinct()
    for number, name in (("n", "x"), ("m", "y")):
        pairs = pairs.join(people.select(F.col("n").alias(number), F.struct("id", *VALUES).alias(name)).hint("merge"), number)
    return pairs.select("x", "y")


def _weights(pattern: tuple[int, ...], chances: list[list[float]]) -> float:
    """How likely a pattern is if values agree independently."""
    state, city = VALUES.index("state"), VALUES.index("city")
    return prod(chances[i][level] for i, level in enumerate(pattern) if level != UNKNOWN and not (i == state and pattern[city] == EQUAL))


def match_probabilities(patterns: dict[tuple[int, ...], int], strangers: dict[tuple[int, ...], int], pairs: float, rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each agreement pattern is one person.

    ``patterns`` counts those of records that met, ``strangers`` those of random pairs, and ``pairs`` is the
    number of all pairs of records.
    """

    def chances(counts: dict[tuple[int, ...], float], few: float) -> list[list[float]]:
        out = []
        for i in range(len(VALUES)):
            n = [few + sum(c for p, c in counts.items() if p[i] == level) for level in range(4)]
            out.append([x / sum(n[1:]) for x in n])
        return out

    apart = chances(strangers, 0.5)
    found = {p: 1.0 for p in patterns}
    for _ in range(rounds):
        same = {p: n * found[p] for p, n in patterns.items()}
        together, total = chances(same, 0.5), sum(same.values())
        for p in patterns:
            one, two = total * _weights(p, together), pairs * _weights(p, apart)
            found[p] = one / (one + two) if one else 0.0
    return found


def _least_reachable(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to from each id; groups are small, so a few rounds do."""
    both = checkpointed(links.union(links.select("b", "a")).distinct())
    label = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    while True:
        label = checkpointed(label)
        near = both.join(label.select(F.col("a").alias("b"), F.col("least").alias("other")).hint("merge"), "b").groupBy("a").agg(F.min("other").alias("other"))
        moved = label.join(near.hint("merge"), "a").select("a", F.least("least", "other").alias("least"), (F.col("other") < F.col("least")).alias("moved"))
        moved = checkpointed(moved)
        if moved.where("moved").isEmpty():
            return label
        label = moved.drop("moved")


def customer_identities(customers: DataFrame, certainty: float = CERTAINTY) -> DataFrame:
    """The lowest ``customer_id`` of each person, as ``person_id``, for every distinct id.

    Case, accents and surrounding blanks don't count, and nulls speak neither for nor against
    a match. Rows with the same id are one person; null ids are left out. Records match if
    their agreement pattern is one person with a probability of at least ``certainty``.
    """
    folded = {c: F.nullif(fold_key(c, trim=True), F.lit("")) for c in TEXTS}
    records = customers.where("customer_id is not null").select("customer_id", "join_date", *(v.alias(c) for c, v in folded.items()))
    # Equal records go on as one.
    groups = checkpointed(records.groupBy(*VALUES).agg(F.min("customer_id").alias("id"), F.collect_set("customer_id").alias("ids")))
    known = sum(F.col(c).isNotNull().cast("int") for c in VALUES)
    enough = (known >= 4) | (F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("email").isNotNull())
    people = checkpointed(groups.select(F.xxhash64("id", *VALUES).alias("n"), "id", *VALUES))

    order = Window.partitionBy(F.pmod("n", F.lit(1024))).orderBy(F.xxhash64("n"))
    following = F.lead(F.struct(*VALUES)).over(order)
    random = people.select(F.struct(*VALUES).alias("x"), following.alias("y")).where("y is not null")
    strangers = {tuple(r.p): r.n for r in random.groupBy(_levels("x", "y").alias("p")).agg(F.count("*").alias("n")).collect()}

    met = _meetings(people).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), _levels("x", "y").alias("p"))
    met = checkpointed(met)
    counts = {tuple(r.p): r.c for r in met.groupBy("p").agg(F.count("*").alias("c")).collect()}
    size = people.count()
    likely = match_probabilities(counts, strangers, size * (size - 1) / 2)
    names = [VALUES.index(c) for c in ("first_name", "last_name", "email")]
    accepted = [p for p, chance in likely.items() if all(p[i] == EQUAL for i in names) or (chance >= certainty and p.count(EQUAL) >= 4)]
    pattern = F.concat_ws(",", F.transform("p", lambda x: x.cast("string")))
    links = met.where(pattern.isin([",".join(map(str, p)) for p in accepted])).select("a", "b")

    equal = groups.where(enough).select(F.explode("ids").alias("a"), F.col("id").alias("b"))
    person = _least_reachable(links.union(equal).where("a != b"))
    found = records.select("customer_id").distinct().join(person.hint("merge"), F.col("customer_id") == F.col("a"), "left")
    return found.select("customer_id", F.coalesce("least", "customer_id").alias("person_id"))


def linkage_quality(customers: DataFrame, every: int = 20) -> DataFrame:
    """How well copies of customers are recognised, where the answer is known.

    Every 20th customer gets a copy under a new id, with one letter changed in a name and one
    in the e-mail. ``recall`` is the share of copies that join their original's group,
    ``precision`` that of copies whose group holds nobody who wasn't grouped with the original before.
    """
    least = F.struct("batch_id", *VALUES) if "batch_id" in customers.columns else F.struct(*VALUES)
    one = customers.where(F.col("customer_id") % every == 0).groupBy("customer_id").agg(F.min_by(F.struct(*VALUES), least).alias("r")).select("customer_id", "r.*")

    def misspelt(c: str) -> Column:
        at = 1 + F.pmod(F.xxhash64("customer_id", F.lit(c)), F.greatest(F.lit(1), F.length(c))).cast("int")
        return F.overlay(c, F.when(F.substring(c, at, F.lit(1)) == "q", "z").otherwise("q"), at, F.lit(1))

    first = F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 0
    copies = one.withColumns({"first_name": F.when(first, misspelt("first_name")).otherwise(F.col("first_name")), "last_name": F.when(first, F.col("last_name")).otherwise(misspelt("last_name")), "email": misspelt("email")})
    copies = checkpointed(copies.withColumn("customer_id", -F.col("customer_id") - 1))
    columns = ["customer_id", *VALUES]
    before, after = customer_identities(customers), checkpointed(customer_identities(customers.select(columns).union(copies.select(columns))))
    group = after.where("customer_id >= 0").join(before.withColumnRenamed("person_id", "was"), "customer_id")
    group = group.groupBy("person_id").agg(F.countDistinct("was").alias("people"))
    pair = after.where("customer_id < 0").select((-F.col("customer_id") - 1).alias("original"), "person_id")
    originals = after.select(F.col("customer_id").alias("original"), F.col("person_id").alias("person"))
    judged = pair.join(originals, "original").join(group, "person_id", "left")
    right = F.col("person_id") == F.col("person")
    alone = F.coalesce("people", F.lit(0))
    return judged.agg(F.count("*").alias("copies"), F.avg(right.cast("double")).alias("recall"), F.avg((alone <= right.cast("int")).cast("double")).alias("precision"))


def shop_customer_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer id of the shop with the lowest id of the same person."""
    return customer_identities(read_table(spark, base_dir, "shop_customers"))
