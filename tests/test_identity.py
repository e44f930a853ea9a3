"""Identity resolution equals a brute-force union-find over the same records."""

from collections import Counter

from donorlens.plans import identity
from donorlens.sources.tables import load_tables
from tests.builders import tables, ts
from tests.helpers import spark_rows


def _union_find(records):
    parent = {r[0]: r[0] for r in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for cid, email, stripe in records:
        keys = []
        if email is not None and email.strip():
            keys.append(("email", email.strip().lower()))
        if stripe is not None:
            keys.append(("stripe", stripe))
        for key in keys:
            if key in first:
                a, b = find(cid), find(first[key])
                parent[max(a, b)] = min(a, b)
            else:
                first[key] = cid
    roots = {c: find(c) for c in parent}
    sizes = Counter(roots.values())
    return {c: (r, sizes[r]) for c, r in roots.items()}


def test_matches_union_find(spark, sf001_dir):
    t = load_tables(spark, sf001_dir)
    records = spark_rows(t.dim_customer.select("id_customer", "email", "id_customer_stripe"))
    got = {r[0]: (r[1], r[2]) for r in spark_rows(identity.member_identity_resolution(t))}
    assert got == _union_find(records)


def test_long_chain_and_placeholders(spark):
    # Made-up records: a chain linked alternately by email and provider id, plus blanks.
    rows = []
    for i in range(1, 11):
        email = f"p{(i + 1) // 2}@example.org"
        stripe = f"cus_{i // 2}"
        rows.append((i, stripe, email, "A", "B", "F", ts("2022-01-01 00:00:00")))
    rows += [(20, None, " ", "A", "B", "F", None), (21, None, "", "A", "B", "F", None), (22, None, None, "A", "B", "F", None)]
    t = tables(spark, dim_customer=rows)
    got = {r[0]: (r[1], r[2]) for r in spark_rows(identity.member_identity_resolution(t))}
    assert {got[i] for i in range(1, 11)} == {(1, 10)}
    assert got[20] == (20, 1) and got[21] == (21, 1) and got[22] == (22, 1)
