"""Person linking against a brute-force union-find over small made-up registrations."""

from peloton.operators.identity import connected_persons


def brute_force(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for rid, uci, lic, email in rows:
        for key in (("u", uci), ("l", lic), ("e", email.strip().lower() if email is not None else None)):
            if key[1] is None:
                continue
            if key in seen:
                a, b = find(rid), find(seen[key])
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = rid
    return {rid: find(rid) for rid in parent}


def test_components_match_brute_force(spark):
    # Made-up registrations: a chain linked by different identifiers, case-varying e-mail, and loners.
    rows = [
        (1, "U1", None, None), (2, "U1", "L1", None), (3, None, "L1", "a@x.org"), (4, None, None, " A@X.org "),
        (5, "U5", None, None), (6, None, None, None), (7, "U7", "L7", "b@x.org"), (8, None, "L8", "B@X.ORG"),
        (9, "U9", None, "c@x.org"), (10, "U10", None, None), (11, "U10", None, "c@x.org"), (4, None, None, " A@X.org "),
    ]
    df = spark.createDataFrame(
        [(r, u, lic, e) for r, u, lic, e in rows], "rider_id long, uci_id string, licence string, email string"
    )
    got = {r.rider_id: r.person_id for r in connected_persons(df).collect()}
    assert got == brute_force(list(dict.fromkeys(rows)))


def test_long_chain_in_unfavourable_order(spark):
    # A made-up chain of 300 registrations, each sharing one licence with the next, with shuffled ids.
    ids = [(i * 7919) % 300 for i in range(300)]
    rows = [(a, None, f"L{i}", None) for i, a in enumerate(ids)] + [(b, None, f"L{i}", None) for i, b in enumerate(ids[1:])]
    df = spark.createDataFrame([*rows, (1000, None, None, "\tx@x.org\n"), (1001, None, None, "X@x.org")], "rider_id long, uci_id string, licence string, email string")
    got = {r.rider_id: r.person_id for r in connected_persons(df).collect()}
    assert got == dict.fromkeys(ids, 0) | {1000: 1000, 1001: 1000}
