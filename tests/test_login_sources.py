"""Login attempts by source and by rule, against plain Python over the parsed events and the report."""

from collections import defaultdict

from vigil.plans import login


def test_source_hours_and_rule_outcomes(spark, small_dir):
    events = login.login_line_parse(spark, small_dir).collect()
    succeeded = {(e.app, e.username, e.uuid) for e in events if e.kind == "SUCCESS"}
    groups = defaultdict(list)
    for e in events:
        if e.kind == "EVALUATE":
            groups[e.device, e.city, e.ts.replace(minute=0, second=0, microsecond=0)].append(e)
    failed = lambda es: [e for e in es if (e.app, e.username, e.uuid) not in succeeded]
    users = lambda es: len({(e.app, e.username) for e in es})
    got = {(r.device, r.city, r.hour): tuple(r)[3:] for r in login.login_source_hours(spark, small_dir).collect()}
    assert got == {k: (len(es), users(es), len(failed(es)), users(failed(es))) for k, es in groups.items()}

    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in login.login_risk_report(spark, small_dir).collect():
        won = (r.app, r.username, r.uuid) in succeeded
        for rule in ("area", "inputfeature", "similarity", "speed", "timeslot"):
            counts, at = want[r.app, rule], 0 if r[f"risk_{rule}"] else 2
            counts[at] += 1
            counts[at + 1] += won
    assert {(r.app, r.rule): list(r)[2:] for r in login.login_rule_outcomes(spark, small_dir).collect()} == dict(want)
