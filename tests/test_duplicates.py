"""Duplicate buyers against a comparison of all pairs, on invented company names."""

import random

from logyard.plans.duplicates import duplicate_groups


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    names = ["".join(rng.choice("abя ") for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    names += [None, "", "  ", "Saw  Mill", "saw mill ", "SAW MIL", "saw mall", "a" * 600, "a" * 601]
    rows = [(i * 3 + 1, "retail", name) for i, name in enumerate(names)]
    rng.shuffle(rows)
    plain = {i: " ".join((name or "").lower().split()) for i, _, name in rows}
    group = {i: i for i, name in plain.items() if name}
    for a in group:
        for b in group:
            if a < b and _near(plain[a], plain[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    several = {i: g for i, g in group.items() if list(group.values()).count(g) > 1}
    buyers = spark.createDataFrame(rows, "id bigint, client_type string, name string")
    assert {r.id: r.group_id for r in duplicate_groups(buyers).collect()} == several
    assert duplicate_groups(buyers.where("false")).count() == 0
