"""The order of creation follows references; cycles and what needs them have no wave."""

import json
import re

import pytest

from fleetfold.operators import documents
from fleetfold.operators.create_order import template_create_order
from fleetfold.sources.tables import read_table

# Made up for the test: a ring of two, a ring of one, a resource between them, and plain chains.
RESOURCES = {
    "Net": {"Type": "A::B::C"},
    "Disk": None,
    "Host": {"DependsOn": "Disk", "Properties": {"Net": {"Fn::GetAtt": ["Net", "Id"]}, "P": {"Ref": "Size"}}},
    "Name": {"Properties": {"Fn::Sub": "${Host.Arn}-${!Loop}-${AWS::Region}-${net}"}},
    "Own": {"Properties": {"Fn::Sub": ["${Host}${Net}", {"Host": {"Ref": "Disk"}}]}},
    "Choice": {"Properties": {"Fn::If": ["Big", {"Ref": "Name"}, {"Ref": "Net"}]}},
    "Ping": {"DependsOn": ["Pong", "Missing"]},
    "Pong": {"Properties": [{"Ref": "Ping"}, {"Ref": "Between"}]},
    "Between": {"DependsOn": "Loop"},
    "Loop": {"Properties": {"Ref": "Loop"}},
    "After": {"DependsOn": ["Ping", "Net"]},
}
EXPECTED = {
    "Net": (0, False),
    "Disk": (0, False),
    "Host": (1, False),
    "Name": (2, False),
    "Own": (1, False),
    "Choice": (3, False),
    "Ping": (None, True),
    "Pong": (None, True),
    "Between": (None, False),
    "Loop": (None, True),
    "After": (None, False),
}


def test_waves_and_cycles_of_a_small_document(spark):
    rows = [
        (1, "json", json.dumps({"Parameters": {"Size": {}}, "Resources": RESOURCES})),
        (2, "yaml", "Resources:\n  A: {P: !Sub '${B.Arn}'}\n  B: {P: !GetAtt C.Id}\n  C: {}\n"),
        (3, "json", "{"),
        (4, "yaml", "Resources: none\n"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, format string, body string")
    found = template_create_order(documents.parse_documents(docs)).collect()
    assert {r.resource: (r.wave, r.on_cycle) for r in found if r.doc_id == 1} == EXPECTED
    assert {r.resource: r.wave for r in found if r.doc_id == 2} == {"A": 2, "B": 1, "C": 0}
    assert {r.doc_id for r in found} == {1, 2}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_order_matches_repeated_relaxation(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "template_docs")
    parsed = documents.parse_documents(docs).cache()
    needs = {(r.doc_id, r.name): set() for r in parsed.filter("row_kind = 'decl' AND section = 'Resources'").collect()}
    for r in documents.template_references(parsed).filter("section = 'Resources'").collect():
        if r.kind in ("Ref", "GetAtt", "DependsOn") and (r.doc_id, r.target) in needs:
            needs[r.doc_id, r.source].add((r.doc_id, r.target))
    texts = parsed.filter("row_kind = 'leaf' AND section = 'Resources' AND path RLIKE 'Fn::Sub([.]0)?$'")
    for r in texts.collect():
        for name in re.findall(r"\$\{(\w+)", r.value or ""):
            if (r.doc_id, name) in needs:
                needs[r.doc_id, r.name].add((r.doc_id, name))
    below = {n: set(t) for n, t in needs.items()}
    while True:  # all that a resource depends on, at any distance
        wider = {n: t.union(*(below[x] for x in t)) for n, t in below.items()}
        if wider == below:
            break
        below = wider
    stuck = {n for n, t in below.items() if n in t or any(x in below[x] for x in t)}
    waves = dict.fromkeys(needs.keys() - stuck, 0)
    for _ in waves:
        longer = {n: max((waves[x] + 1 for x in needs[n]), default=0) for n in waves}
        if longer == waves:
            break
        waves = longer
    found = template_create_order(parsed).collect()
    assert len(found) == len(needs)
    assert {(r.doc_id, r.resource): (r.wave, r.on_cycle) for r in found} == {
        n: (waves.get(n), n in below[n]) for n in needs
    }
