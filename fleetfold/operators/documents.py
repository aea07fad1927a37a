"""Infrastructure template documents (JSON or YAML) as rows.

Parsing a document is the one step Spark has no built-in for when YAML short
tags are involved, so a small Python decoder runs per document inside
``mapInPandas`` (Arrow batches, on the executors). It emits one row per scalar
leaf, per reference and per declared name, plus one row for a document that does
not parse. Everything after that (deduplication, the declared-target join, type
splitting) is ordinary Spark.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sections whose entry names can be the target of a reference.
DECLARING_SECTIONS = ("Parameters", "Resources", "Conditions")

# Rows that a Python worker holds before it hands them on.
MAX_CHUNK_ROWS = 50_000

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
    ]
)

# ${Name} or ${Name.Attribute} in a Fn::Sub text; ${!Name} stands for the text ${Name}.
_PLACEHOLDER = re.compile(r"\$\{([^!}][^}]*)\}")

_LOADER = None


def _yaml_loader():
    """A safe YAML loader that reads short tags as their long forms: ``!Sub`` as ``Fn::Sub``.

    Dates stay text, as they are in the JSON form of the same document.
    """
    global _LOADER
    if _LOADER is not None:
        return _LOADER
    import yaml

    base = getattr(yaml, "CSafeLoader", yaml.SafeLoader)

    class Loader(base):
        pass

    Loader.yaml_implicit_resolvers = {
        k: [(tag, rx) for tag, rx in v if tag != "tag:yaml.org,2002:timestamp"]
        for k, v in yaml.SafeLoader.yaml_implicit_resolvers.items()
    }

    def content(loader, node):
        if isinstance(node, yaml.ScalarNode):
            return loader.construct_scalar(node)
        if isinstance(node, yaml.SequenceNode):
            return loader.construct_sequence(node, deep=True)
        return loader.construct_mapping(node, deep=True)

    def short(loader, suffix, node):
        return {suffix if suffix in ("Ref", "Condition") else f"Fn::{suffix}": content(loader, node)}

    def get_att(loader, node):
        if isinstance(node, yaml.ScalarNode):
            head, _, tail = loader.construct_scalar(node).partition(".")
            return {"Fn::GetAtt": [head, tail]}
        return {"Fn::GetAtt": loader.construct_sequence(node, deep=True)}

    Loader.add_multi_constructor("!", short)
    Loader.add_constructor("!GetAtt", get_att)
    _LOADER = Loader
    return Loader


def _contains_itself(doc) -> bool:
    """Whether a YAML alias puts a list or mapping inside itself."""
    open_nodes, ahead = set(), [(doc, False)]
    while ahead:
        node, done = ahead.pop()
        if done:
            open_nodes.discard(id(node))
        elif id(node) in open_nodes:
            return True
        elif isinstance(node, (dict, list)):
            open_nodes.add(id(node))
            ahead.append((node, True))
            ahead += [(v, False) for v in (node.values() if isinstance(node, dict) else node)]
    return False


def parse_document(body: str, fmt: str):
    """The document as Python data, or None when it does not parse to a mapping."""
    try:
        if (fmt or "").lower() == "json":
            doc = json.loads(body)
        else:
            import yaml

            doc = yaml.load(body, Loader=_yaml_loader())
            if "*" in body and _contains_itself(doc):
                return None
    except Exception:
        return None
    return doc if isinstance(doc, dict) else None


def _text(v) -> tuple[str | None, str]:
    if v is None:
        return None, "null"
    if isinstance(v, str):
        return v, "string"
    if isinstance(v, bool):
        return json.dumps(v), "boolean"
    if isinstance(v, (int, float)):
        return json.dumps(v), "number"
    return str(v), "string"


def key_text(k) -> str:
    return k if isinstance(k, str) else _text(k)[0]


def _leaves(node) -> Iterator[tuple[str, object]]:
    """(path, value) of every scalar below ``node``; deep documents need no deep call stack."""
    ahead = [((), node)]
    while ahead:
        parts, node = ahead.pop()
        if isinstance(node, dict):
            ahead += [((*parts, key_text(k)), v) for k, v in node.items()]
        elif isinstance(node, list):
            ahead += [((*parts, str(i)), v) for i, v in enumerate(node)]
        else:
            yield ".".join(parts), node


def references(entry, section: str) -> Iterator[tuple[str, str]]:
    """(kind, target) pairs under one entry.

    ``Sub`` stands for a name in a ``Fn::Sub`` text; names that the call defines itself don't count.
    """
    ahead = [entry]
    while ahead:
        node = ahead.pop()
        if isinstance(node, list):
            ahead += node
        if not isinstance(node, dict):
            continue
        for k, v in node.items():
            first = v[0] if isinstance(v, list) and v else v
            if k == "Ref" and isinstance(v, str):
                yield "Ref", v
            elif k == "Fn::GetAtt" and isinstance(first, str):
                yield "GetAtt", first if isinstance(v, list) else v.split(".", 1)[0]
            elif k == "Fn::If" and isinstance(v, list) and isinstance(first, str):
                yield "If", first
            elif k == "Fn::Sub" and isinstance(first, str):
                own = v[1] if isinstance(v, list) and len(v) > 1 and isinstance(v[1], dict) else {}
                own = {key_text(x) for x in own}
                for name in _PLACEHOLDER.findall(first):
                    if not own & {name, name.partition(".")[0]}:
                        yield "Sub", name.partition(".")[0]
            elif k == "Condition" and isinstance(v, str) and section in ("Resources", "Outputs"):
                yield "Condition", v
            elif k == "DependsOn" and node is entry and section == "Resources":
                yield from (("DependsOn", t) for t in (v if isinstance(v, list) else [v]) if isinstance(t, str))
            ahead.append(v)


def document_rows(doc_id: int, body: str, fmt: str):
    """All output rows of one document (see ``PARSED_SCHEMA``)."""
    doc = parse_document(body, fmt)
    if doc is None:
        yield (doc_id, "error", None, None, None, None, None)
        return
    for sec_key, sec in doc.items():
        section = key_text(sec_key)
        if isinstance(sec, dict):
            for name_key, entry in sec.items():
                name = key_text(name_key)
                if section in DECLARING_SECTIONS:
                    yield (doc_id, "decl", section, name, None, None, None)
                for path, leaf in _leaves(entry):
                    value, vtype = _text(leaf)
                    yield (doc_id, "leaf", section, name, path, value, vtype)
                for kind, target in set(references(entry, section)):
                    yield (doc_id, "ref", section, name, kind, target, None)
        elif isinstance(sec, list):
            for path, leaf in _leaves(sec):
                value, vtype = _text(leaf)
                yield (doc_id, "leaf", section, None, path, value, vtype)
        elif sec is not None:
            value, vtype = _text(sec)
            yield (doc_id, "leaf", section, None, "", value, vtype)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in PARSED_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for doc_id, body, fmt in zip(pdf["doc_id"], pdf["body"], pdf["format"]):
            rows.extend(document_rows(int(doc_id), body, fmt))
            if len(rows) >= MAX_CHUNK_ROWS:
                yield pd.DataFrame(rows, columns=cols).astype({"doc_id": "int64"})
                rows = []
        yield pd.DataFrame(rows, columns=cols).astype({"doc_id": "int64"})


def parse_documents(docs: DataFrame) -> DataFrame:
    """Leaf, reference, declaration and error rows of every document."""
    return docs.select("doc_id", "body", "format").mapInPandas(_parse_batches, PARSED_SCHEMA)


def flatten_templates(parsed: DataFrame) -> DataFrame:
    """One row per scalar leaf: section, entry name, path below it, value as text."""
    return parsed.where(F.col("row_kind") == "leaf").select("doc_id", "section", "name", "path", "value")


def template_parse_errors(docs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Documents that do not parse to a mapping, with their path and format."""
    bad = parsed.where(F.col("row_kind") == "error").select("doc_id")
    return docs.select("doc_id", "path", "format").join(bad, "doc_id", "left_semi")


def template_references(parsed: DataFrame) -> DataFrame:
    """Every reference between entries and whether the document declares its target.

    Names in ``Fn::Sub`` texts are no entries of this list.
    """
    refs = parsed.where("row_kind = 'ref' AND path != 'Sub'").select(
        "doc_id", "section", F.col("name").alias("source"), F.col("path").alias("kind"),
        F.col("value").alias("target"),
    ).distinct()
    decl = parsed.where(F.col("row_kind") == "decl").select(
        "doc_id", F.col("name").alias("target"), F.lit(True).alias("known")
    ).distinct()
    return refs.join(decl, ["doc_id", "target"], "left").select(
        "doc_id",
        "section",
        "source",
        "kind",
        "target",
        (F.coalesce("known", F.lit(False)) | F.col("target").startswith("AWS::")).alias("declared"),
    )


def _entry_key():
    """(document, entry) as one column, to be joined on as a pair."""
    return F.struct("doc_id", F.col("name").alias("resource"))


def resource_needs(parsed: DataFrame) -> DataFrame:
    """(user, needed) pairs of resources of one document, each a struct of doc_id and resource."""
    declared = parsed.where("row_kind = 'decl' AND section = 'Resources'").select(_entry_key().alias("needed"))
    named = parsed.where("row_kind = 'ref' AND section = 'Resources' AND path IN ('Ref', 'GetAtt', 'DependsOn', 'Sub')")
    named = named.select(
        _entry_key().alias("user"), F.struct("doc_id", F.col("value").alias("resource")).alias("needed")
    )
    return named.join(declared, "needed", "left_semi").select("user", "needed").distinct()


def shared_resources(parsed: DataFrame) -> DataFrame:
    """Resources that another document defines with the same paths and values.

    An entry is known by sums of hashes of its (path, value) pairs, so neither
    its name nor the order of its keys matters and no entry is gathered in a row.
    Entries without a scalar are left out.
    """
    pair = F.sha2(F.to_json(F.struct("path", "value"), {"ignoreNullFields": "false"}), 256)
    part = lambda i: F.conv(F.substring(pair, 15 * i + 1, 15), 16, 10).cast("decimal(20,0)")
    leaves = parsed.where("row_kind = 'leaf' AND section = 'Resources' AND name IS NOT NULL")
    entries = leaves.groupBy("doc_id", F.col("name").alias("resource")).agg(
        F.struct(F.count(F.lit(1)), *[F.sum(part(i)) for i in range(3)]).alias("content")
    )
    groups = entries.groupBy("content").agg(
        F.min(F.struct("doc_id", "resource")).alias("first"),
        F.max("doc_id").alias("last_doc_id"),
        F.count_distinct("doc_id").alias("n_docs"),
        F.count(F.lit(1)).alias("n_resources"),
    )
    shared = groups.where("last_doc_id != first.doc_id").drop("last_doc_id")
    return entries.join(shared, "content").select(
        "doc_id",
        "resource",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.resource").alias("first_resource"),
        "n_docs",
        "n_resources",
    )


def resource_types(parsed: DataFrame) -> DataFrame:
    """Distinct resource types per document, split into service and kind."""
    types = parsed.where(
        (F.col("row_kind") == "leaf")
        & (F.col("section") == "Resources")
        & (F.col("path") == "Type")
        & (F.col("value_type") == "string")
    )
    parts = F.split("value", "::", -1)
    three = F.size(parts) == 3
    service = F.lower(F.get(parts, 1))
    service = F.when(service == "lambda", F.lit("awslambda")).otherwise(service)
    return (
        types.select(
            "doc_id",
            F.when(three, service).otherwise(F.lit("")).alias("service"),
            F.when(three, F.get(parts, 2)).otherwise(F.col("value")).alias("kind"),
        )
        .groupBy("doc_id", "service", "kind")
        .agg(F.count(F.lit(1)).alias("n_resources"))
    )
