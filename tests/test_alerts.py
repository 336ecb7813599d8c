"""Alert states, transitions and hold times against a plain-Python evaluation of the rules."""

from __future__ import annotations

import pandas as pd
import pytest

from vireo.plans import alerts
from vireo.sources.tables import read_table


def _eval(ev, params, v):
    if ev == "no_value":
        return v is None
    if v is None:
        return False
    if ev == "gt":
        return v > params[0]
    if ev == "lt":
        return v < params[0]
    lo, hi = min(params[0], params[1]), max(params[0], params[1])
    return lo < v < hi if ev == "within_range" else (v < lo or v > hi)


@pytest.fixture(scope="module")
def expected(spark, small):
    vals = alerts.alert_condition_values(spark, small).toPandas()
    vals["value"] = vals["value"].astype(object).where(vals["value"].notna(), None)
    conds = read_table(spark, small, "alert_conditions").toPandas().drop_duplicates(["rule_id", "position"])
    rules = read_table(spark, small, "alert_rules").toPandas()
    rules = rules[~rules["paused"]]
    by_key = {}
    for r in vals.itertuples(index=False):
        by_key.setdefault((r.rule_id, r.position, pd.Timestamp(r.tick)), []).append(r.value)
    out = {}
    for _, rule in rules.iterrows():
        rc = conds[conds.rule_id == rule.rule_id].sort_values("position")
        freq = int(rule.frequency_sec)
        ticks = [pd.Timestamp("2018-01-20") + pd.Timedelta(seconds=freq * k) for k in range(1, 172800 // freq + 1)]
        state = "pending"
        run_start = None
        for t in ticks:
            firing = nodata = None
            matches = 0
            for _, c in rc.iterrows():
                v = by_key.get((c.rule_id, c.position, t), [])
                if not v:
                    fired = _eval(c.evaluator, list(c.params), None)
                    nd = True
                    matches += int(fired)
                else:
                    hits = [_eval(c.evaluator, list(c.params), x) for x in v]
                    fired, nd = any(hits), all(x is None for x in v)
                    matches += sum(hits)
                if firing is None:
                    firing, nodata = fired, nd
                elif c.operator == "or":
                    firing, nodata = firing or fired, nodata or nd
                else:
                    firing, nodata = firing and fired, nodata and nd
            prev = state
            if firing:
                state = "alerting"
            elif nodata:
                state = state if rule.no_data_state == "keep_state" else rule.no_data_state
            else:
                state = "ok"
            run_start = (run_start or t) if firing else None
            held = int((t - run_start).total_seconds()) if firing else None
            out[(rule.rule_id, t)] = dict(firing=firing, no_data=nodata, state=state, prev=prev, matches=matches,
                                          sustained=bool(firing and held >= rule.for_sec), held=held)
    return out


def _key(r):
    return (r.rule_id, pd.Timestamp(r.tick).tz_localize(None) if pd.Timestamp(r.tick).tzinfo else pd.Timestamp(r.tick))


def test_state_history(spark, small, expected):
    rows = alerts.alert_state_history_rows(spark, small).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[_key(r)]
        assert (r.firing, r.no_data, r.state) == (e["firing"], e["no_data"], e["state"])


def test_transitions(spark, small, expected):
    rows = {_key(r): r for r in alerts.alert_transitions(spark, small).collect()}
    want = {k: e for k, e in expected.items() if e["state"] != e["prev"]}
    assert set(rows) == set(want)
    for k, r in rows.items():
        assert (r.prev_state, r.new_state, r.n_matches) == (want[k]["prev"], want[k]["state"], want[k]["matches"])
        assert r.notify == (not (r.prev_state == "pending" and r.new_state == "ok"))


def test_sustained(spark, small, expected):
    for r in alerts.sustained_conditions(spark, small).collect():
        e = expected[_key(r)]
        assert (r.firing, r.sustained, r.held_sec) == (e["firing"], e["sustained"], e["held"])
