"""Account groups against a plain search through the links."""

from __future__ import annotations

import random

from streamtally.operators.account_groups import shared_account_groups
from streamtally.sources.tables import read_table

NO_KEY = (None, "", "null")


def search(pairs):
    around, accounts = {}, {a for a, _ in pairs if a not in NO_KEY}
    for a, t in pairs:
        if a not in NO_KEY and t not in NO_KEY:
            around.setdefault(("a", a), set()).add(("t", t))
            around.setdefault(("t", t), set()).add(("a", a))
    out, seen = set(), set()
    for account in accounts:
        if account in seen:
            continue
        group, stack = {("a", account)}, [("a", account)]
        while stack:
            new = around.get(stack.pop(), set()) - group
            group |= new
            stack.extend(new)
        members = sorted(x for kind, x in group if kind == "a")
        seen.update(members)
        out |= {(m, members[0], len(members), len(group) - len(members)) for m in members}
    return out


def run(spark, pairs):
    rows = spark.createDataFrame([("user_guid", a, t) for a, t in pairs] + [("user", "other", "t1")],
                                 "metric string, user_guid string, token_md5 string")
    got = shared_account_groups(rows).collect()
    assert len(got) == len({r.user_guid for r in got})
    return set(map(tuple, got))


def test_a_chain_of_a_thousand_accounts_is_one_group(spark):
    pairs = [(f"u{i:04}", f"t{i + d}") for i in range(1000) for d in (0, 1)]
    random.Random(1).shuffle(pairs)
    assert run(spark, pairs) == {(f"u{i:04}", "u0000", 1000, 1001) for i in range(1000)}


def test_odd_keys_and_a_token_of_many_accounts(spark):
    pairs = [(f"u{i}", "shared") for i in range(500)] + [("A", "x"), ("a", "X"), ("a ", "x"), ("b", None), ("b", "null"), ("c", ""), (None, "x"),
                                                        ("", "x"), ("null", "x"), ("x", "x"), ("é", "y"), ("z", "y")] * 2
    assert run(spark, pairs) == search(pairs)


def test_no_accounts(spark):
    assert run(spark, [(None, "x")]) == set()


def test_stored_metrics(spark, data_root):
    store = read_table(spark, f"{data_root}/odd", "metric_rows")
    pairs = [tuple(r) for r in store.where("metric = 'user_guid'").select("user_guid", "token_md5").collect()]
    assert set(map(tuple, shared_account_groups(store).collect())) == search(pairs)
