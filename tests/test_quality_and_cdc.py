"""Quality rules and change data capture: counts, failures and order independence."""

import random

import pytest
from hypothesis import  strategies as st
from lakeshore.operators.quality import DROP, FAIL, WARN, Rule, RuleViolation, check_fail_rules, keep_passing, rule_counts


def test_null_rule_counts_as_failure(spark):
    df = spark.createDataFrame([(1,), (None,), (-3,)], "x INT")
    rules = [Rule("positive", "x > 0", DROP), Rule("present", "x IS NOT NULL", WARN)]
    counts = {r.rule: (r.passed_records, r.failed_records) for r in rule_counts(df, rules).collect()}
    assert counts == {"positive": (1, 2), "present": (2, 1)}
    assert keep_passing(df, rules).count() == 1
    with pytest.raises(RuleViolation):
        check_fail_rules(df, [Rule("positive", "x > 0", FAIL)])


CHANGE_DDL = "customer_id STRING, operation STRING, timestamp STRING, name STRING"


def _brute_force(changes):
    best = {}
    for cid, op, ts, name in changes:
        key = (float(ts), op == "DELETE")
        if cid not in best or key > best[cid][0]:
            best[cid] = (key, op, ts, name)
    return {cid: (ts, name) for cid, (_, op, ts, name) in best.items() if op != "DELETE"}


changes_strategy = st.lists(
    st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from(["NEW", "UPDATE", "DELETE"]),
              st.integers(1, 12), st.sampled_from(["a", "b", "c"])),
    min_size=1, max_size=10, unique_by=lambda t: (t[0], t[2]),
)
