"""Restatement on random crosswalks against a literal simulation of applying the rules.

The simulation walks the edges in (rule_no, edge_no) order for one year: each active edge adds
weight * value of its source to its target and then deletes the source, which is how the
one-by-one rules behave. The intended (apportion) semantics are simulated directly.
"""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from gemfin.operators.restatement import APPORTION, SEQUENTIAL, restate
from tests import builders as b

SOURCES = ["s1", "s2", "s3", "s4"]
TARGETS = ["t1", "t2", "t3"]
OTHERS = ["k1"]
YEARS = [2017, 2018, 2019, 2020]


@st.composite
def crosswalks(draw):
    rows = []
    for rule_no, target in enumerate(draw(st.lists(st.sampled_from(TARGETS), min_size=1, max_size=3, unique=True)), 1):
        last_year = draw(st.sampled_from(YEARS[:3]))
        members = draw(st.lists(st.sampled_from(SOURCES), min_size=1, max_size=3, unique=True))
        if draw(st.booleans()):
            members.insert(draw(st.integers(0, len(members))), target)
        for edge_no, source in enumerate(members, 1):
            weight = draw(st.sampled_from(["1", "0.5", "0.25", "0.3333"]))
            rows.append((rule_no, target, last_year, edge_no, source, weight))
    return rows


@st.composite
def values(draw):
    names = SOURCES + TARGETS + OTHERS
    return {
        (y, n): Decimal(draw(st.integers(-50, 500)))
        for y in YEARS
        for n in names
        if draw(st.booleans())
    }


def simulate(rules, facts, mode):
    out = {}
    for year in YEARS:
        current = {n: v for (y, n), v in facts.items() if y == year}
        active = [r for r in sorted(rules, key=lambda r: (r[0], r[3])) if year <= r[2]]
        if mode == SEQUENTIAL:
            for _, target, _, _, source, weight in active:
                if source in current:
                    current[target] = current.get(target, Decimal(0)) + Decimal(weight) * current[source]
                    del current[source]
        else:
            moved = {}
            sources = {r[4] for r in active}
            for name, v in current.items():
                if name not in sources:
                    moved[name] = moved.get(name, Decimal(0)) + v
            for _, target, _, _, source, weight in active:
                if source in current:
                    moved[target] = moved.get(target, Decimal(0)) + Decimal(weight) * current[source]
            current = moved
        out.update({(year, n): v for n, v in current.items()})
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rules=crosswalks(), facts=values())
def test_restatement_matches_rule_by_rule_simulation(spark, rules, facts):
    rows = [(y, "Begroting", "0.1 Bestuur", n, v, Decimal(0)) for (y, n), v in facts.items()]
    df = spark.createDataFrame(
        rows,
        "Jaar int, Document string, TaakveldBalanspost string, Gemeenten string, "
        "Baten decimal(28,3), Lasten decimal(28,3)",
    )
    cw = b.crosswalk(spark, rules)
    for mode in (APPORTION, SEQUENTIAL):
        got = {
            (r["Jaar"], r["Gemeenten"]): r["Baten"]
            for r in restate(df, cw, ["Jaar", "Document", "TaakveldBalanspost"], ["Baten"], mode).collect()
        }
        expected = simulate(rules, facts, mode)
        assert got == expected, (mode, rules, facts)
