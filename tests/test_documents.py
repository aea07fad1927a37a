"""Template documents: JSON and YAML forms agree, broken documents are reported."""

import json

from fleetfold.operators import documents

# A small made-up template in both forms; the YAML form uses short tags.
DOC = {
    "AWSTemplateFormatVersion": "2010-09-09",
    "Description": "two line\ndescription",
    "Parameters": {"Size": {"Type": "Number", "Default": 2}, "Env": {"Type": "String"}},
    "Conditions": {"IsProd": {"Fn::Equals": [{"Ref": "Env"}, "prod"]}},
    "Resources": {
        "Bucket": {"Type": "AWS::S3::Bucket", "Properties": {"Tags": [{"Key": "a", "Value": True}]}},
        "Fn": {
            "Type": "AWS::Lambda::Function",
            "DependsOn": ["Bucket", "Missing"],
            "Condition": "IsProd",
            "Properties": {
                "Role": {"Fn::GetAtt": ["Bucket", "Arn"]},
                "Size": {"Fn::If": ["IsProd", {"Ref": "Size"}, 1.5]},
                "Empty": None,
                "Region": {"Ref": "AWS::Region"},
            },
        },
        "Odd": {"Type": "Custom"},
    },
    "Outputs": {"Arn": {"Value": {"Fn::GetAtt": ["Fn", "Arn"]}}},
}

YAML = """AWSTemplateFormatVersion: "2010-09-09"
Description: "two line\\ndescription"
Parameters:
  Size:
    Type: Number
    Default: 2
  Env:
    Type: String
Conditions:
  IsProd:
    Fn::Equals: [!Ref Env, prod]
Resources:
  Bucket:
    Type: AWS::S3::Bucket
    Properties:
      Tags:
        - Key: a
          Value: true
  Fn:
    Type: AWS::Lambda::Function
    DependsOn: [Bucket, Missing]
    Condition: IsProd
    Properties:
      Role: !GetAtt Bucket.Arn
      Size: !If [IsProd, !Ref Size, 1.5]
      Empty:
      Region: !Ref AWS::Region
  Odd:
    Type: Custom
Outputs:
  Arn:
    Value: !GetAtt [Fn, Arn]
"""


def _docs(spark):
    rows = [
        (1, "a.json", "json", json.dumps(DOC, indent=2)),
        (2, "a.yaml", "yaml", YAML),
        (3, "cut.json", "json", json.dumps(DOC)[:40]),
        (4, "list.yaml", "yaml", "- a\n- b\n"),
    ]
    return spark.createDataFrame(rows, "doc_id long, path string, format string, body string")


def _rows(df, doc_id):
    return sorted(
        tuple(v for k, v in r.asDict().items() if k != "doc_id")
        for r in df.where(f"doc_id = {doc_id}").collect()
    )


def test_json_and_yaml_forms_give_the_same_rows(spark):
    parsed = documents.parse_documents(_docs(spark))
    flat = documents.flatten_templates(parsed)
    assert _rows(flat, 1) == _rows(flat, 2)
    refs = documents.template_references(parsed)
    assert _rows(refs, 1) == _rows(refs, 2)
    types = documents.resource_types(parsed)
    assert _rows(types, 1) == _rows(types, 2)


def test_flatten_values_paths_and_types(spark):
    flat = {(r.section, r.name, r.path): r.value for r in documents.flatten_templates(
        documents.parse_documents(_docs(spark))).where("doc_id = 1").collect()}
    assert flat[("Description", None, "")] == "two line\ndescription"
    assert flat[("Parameters", "Size", "Default")] == "2"
    assert flat[("Resources", "Bucket", "Properties.Tags.0.Value")] == "true"
    assert flat[("Resources", "Fn", "Properties.Size.Fn::If.2")] == "1.5"
    assert flat[("Resources", "Fn", "Properties.Empty")] is None
    assert flat[("Resources", "Fn", "DependsOn.1")] == "Missing"


def test_references_and_declared_targets(spark):
    refs = {
        (r.section, r.source, r.kind, r.target): r.declared
        for r in documents.template_references(documents.parse_documents(_docs(spark)))
        .where("doc_id = 2")
        .collect()
    }
    assert refs == {
        ("Conditions", "IsProd", "Ref", "Env"): True,
        ("Resources", "Fn", "DependsOn", "Bucket"): True,
        ("Resources", "Fn", "DependsOn", "Missing"): False,
        ("Resources", "Fn", "Condition", "IsProd"): True,
        ("Resources", "Fn", "GetAtt", "Bucket"): True,
        ("Resources", "Fn", "If", "IsProd"): True,
        ("Resources", "Fn", "Ref", "Size"): True,
        ("Resources", "Fn", "Ref", "AWS::Region"): True,
        ("Outputs", "Arn", "GetAtt", "Fn"): True,
    }


def test_resource_types_and_parse_errors(spark):
    docs = _docs(spark)
    parsed = documents.parse_documents(docs)
    types = {(r.service, r.kind, r.n_resources) for r in documents.resource_types(parsed).where("doc_id = 1").collect()}
    assert types == {("s3", "Bucket", 1), ("awslambda", "Function", 1), ("", "Custom", 1)}
    errors = sorted(r.doc_id for r in documents.template_parse_errors(docs, parsed).collect())
    assert errors == [3, 4]


def test_real_documents_parse_in_both_forms(spark, sf001):
    from fleetfold.plans import template_jobs

    flat = template_jobs.flatten_templates(spark, sf001)
    errors = template_jobs.template_parse_errors(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/template_docs.parquet")
    parsed_ids = flat.select("doc_id").distinct().count()
    assert parsed_ids + errors.count() >= docs.count() - docs.where("body = ''").count()


def _brute_force_types(docs):
    """Resource type counts and unreadable documents, walking each parsed document in Python."""
    counts, errors = {}, set()
    for d in docs:
        doc = documents.parse_document(d.body, d.format)
        if doc is None:
            errors.add(d.doc_id)
            continue
        resources = doc.get("Resources")
        if not isinstance(resources, dict):
            continue
        for entry in resources.values():
            t = entry.get("Type") if isinstance(entry, dict) else None
            if not isinstance(t, str):
                continue
            parts = t.split("::")
            if len(parts) == 3:
                service = parts[1].lower()
                key = (d.doc_id, "awslambda" if service == "lambda" else service, parts[2])
            else:
                key = (d.doc_id, "", t)
            counts[key] = counts.get(key, 0) + 1
    return counts, errors


def test_resource_types_and_errors_match_brute_force(spark, sf001, odd_dir):
    from fleetfold.plans import template_jobs

    for root in (sf001, odd_dir):
        docs = spark.read.parquet(f"{root}/template_docs.parquet").collect()
        counts, errors = _brute_force_types(docs)
        got = {(r.doc_id, r.service, r.kind): r.n_resources for r in template_jobs.resource_types(spark, root).collect()}
        assert got == counts
        assert {r.doc_id for r in template_jobs.template_parse_errors(spark, root).collect()} == errors


def _scalar_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return str(v)


def _walk_leaves(node, path):
    if isinstance(node, dict):
        for k, v in node.items():
            yield from _walk_leaves(v, path + [k if isinstance(k, str) else _scalar_text(k)])
    elif isinstance(node, list):
        for i, v in enumerate(node):
            yield from _walk_leaves(v, path + [str(i)])
    else:
        yield ".".join(path), _scalar_text(node)


def _walk_refs(node, section, top):
    """(kind, target) of every reference below one entry, at any depth."""
    if isinstance(node, list):
        for v in node:
            yield from _walk_refs(v, section, False)
    elif isinstance(node, dict):
        for k, v in node.items():
            if k == "Ref" and isinstance(v, str):
                yield "Ref", v
            if k == "Fn::GetAtt" and isinstance(v, str):
                yield "GetAtt", v.split(".")[0]
            if k == "Fn::GetAtt" and isinstance(v, list) and v and isinstance(v[0], str):
                yield "GetAtt", v[0]
            if k == "Fn::If" and isinstance(v, list) and v and isinstance(v[0], str):
                yield "If", v[0]
            if k == "Condition" and isinstance(v, str) and section in ("Resources", "Outputs"):
                yield "Condition", v
            if k == "DependsOn" and top and section == "Resources":
                for t in v if isinstance(v, list) else [v]:
                    if isinstance(t, str):
                        yield "DependsOn", t
            yield from _walk_refs(v, section, False)


def _brute_force_walk(docs):
    leaves, refs = set(), set()
    for d in docs:
        doc = documents.parse_document(d.body, d.format)
        if doc is None:
            continue
        declared = set()
        for s in ("Parameters", "Resources", "Conditions"):
            if isinstance(doc.get(s), dict):
                declared |= set(doc[s])
        for section, body in doc.items():
            if isinstance(body, dict):
                for name, entry in body.items():
                    for path, value in _walk_leaves(entry, []):
                        leaves.add((d.doc_id, section, name, path, value))
                    for kind, target in _walk_refs(entry, section, True):
                        ok = target in declared or target.startswith("AWS::")
                        refs.add((d.doc_id, section, name, kind, target, ok))
            elif isinstance(body, list):
                for path, value in _walk_leaves(body, []):
                    leaves.add((d.doc_id, section, None, path, value))
            elif body is not None:
                leaves.add((d.doc_id, section, None, "", _scalar_text(body)))
    return leaves, refs


def test_flatten_and_references_match_brute_force(spark, sf001, odd_dir):
    from fleetfold.plans import template_jobs

    for root in (sf001, odd_dir):
        docs = spark.read.parquet(f"{root}/template_docs.parquet").collect()
        leaves, refs = _brute_force_walk(docs)
        flat = template_jobs.flatten_templates(spark, root).collect()
        assert len(flat) == len(leaves)
        assert {tuple(r) for r in flat} == leaves
        got = template_jobs.template_references(spark, root).collect()
        assert len(got) == len(refs)
        assert {tuple(r) for r in got} == refs
