"""Input that is rare but valid: other line breaks, deep documents, repeated rows, paths without folders."""

import json
from datetime import datetime

from fleetfold.operators import backups, documents, records, templates

LINES = "file_path string, line_no int, line string"


def test_values_keep_unicode_line_breaks(spark):
    lines = spark.createDataFrame(
        [
            ("templates/1/host.tpt", 1, "motto: one two\u0085three"),
            ("templates/1/hosts.ini", 1, "[a b]"),
            ("templates/1/hosts.ini", 2, "k = v\u0085w"),
            ("backups/site-1/a_b/etc/config.ini", 1, "1/args=--name=x y|--port=7"),
        ],
        LINES,
    )
    assert [r.value for r in templates.scan_kv_templates(lines).collect()] == ["one two\u0085three"]
    ini = templates.scan_inventory_templates(lines).collect()
    assert [(r.section, r.key, r.value) for r in ini] == [("a b", "k", "v\u0085w")]
    args = backups.parse_process_args(backups.scan_backup_tree(lines)).collect()
    assert {r.key: r.value for r in args} == {"name": "x y", "port": "7"}


def test_a_backup_loaded_twice_gives_its_facts_once(spark):
    tree = backups.scan_backup_tree(
        spark.createDataFrame(
            [
                ("backups/site-1/a_b/etc/config.ini", 1, "1/label=TcsTcpServer_COMMON_LTE"),
                ("backups/site-1/a_b/etc/config.ini", 2, "1/args=--certificate-file=/c/x.pem|--private-key-file=/k/y.key"),
            ]
            * 2,
            LINES,
        )
    )
    facts = backups.extract_tls_paths(backups.parse_process_args(tree), backups.detect_roles(tree)).collect()
    assert sorted((r.field, r.value) for r in facts) == [
        ("ssl_cert_dir", "/c"),
        ("ssl_cert_file", "x.pem"),
        ("ssl_key_dir", "/k"),
        ("ssl_key_file", "y.key"),
    ]


def test_deep_documents_are_flattened(spark):
    depth = 1500
    deep = '{"a":' * depth + '{"Ref": "Net"}' + "}" * depth
    rows = [
        (1, "json", f'{{"Resources": {{"Net": {{}}, "Disk": {deep}}}}}'),
        (2, "yaml", "Resources: &all\n  Self: [*all]\n"),
    ]
    parsed = documents.parse_documents(spark.createDataFrame(rows, "doc_id long, format string, body string")).cache()
    leaves = documents.flatten_templates(parsed).collect()
    assert [(r.name, r.path, r.value) for r in leaves] == [("Disk", "a." * depth + "Ref", "Net")]
    assert [r.source for r in documents.template_references(parsed).collect()] == ["Disk"]
    assert [r.doc_id for r in parsed.where("row_kind = 'error'").collect()] == [2]


def test_shared_resources_ignore_names_key_order_and_format(spark):
    disk = {"Type": "A::B::Disk", "Size": [1, "2"]}
    rows = [
        (3, "json", json.dumps({"Resources": {"Y": disk, "X": {"Size": [1, "2"], "Type": "A::B::Disk"}}})),
        (5, "yaml", "Resources:\n  D: {Type: 'A::B::Disk', Size: [1, '2']}\n  E: {Size: ['2', 1], Type: 'A::B::Disk'}\n"),
        (6, "json", json.dumps({"Resources": {"F": {}, "G": {"Own": 1}, "H": {"Own": 1}}})),
        (7, "json", json.dumps({"Resources": {"F": {}, "N": None}, "Outputs": {"D": disk}})),
        (8, "json", json.dumps({"Resources": {"N": None}})),
    ]
    parsed = documents.parse_documents(spark.createDataFrame(rows, "doc_id long, format string, body string"))
    found = sorted(tuple(r) for r in documents.shared_resources(parsed).collect())
    same = (3, "X", 2, 3)
    assert found == [(3, "X", *same), (3, "Y", *same), (5, "D", *same), (7, "N", 7, "N", 2, 2), (8, "N", 7, "N", 2, 2)]


def test_record_files_outside_a_folder_have_no_server(spark):
    at = datetime(2026, 1, 1), datetime(2026, 1, 2)
    rows = [(1, "a/s1/x.gz", *at), (2, "x.gz", *at)]
    found = records.server_peak_sessions(
        spark.createDataFrame(rows, "session_id long, source_file string, start_time timestamp_ntz, end_time timestamp_ntz")
    ).collect()
    assert [(r.server, r.peak) for r in found] == [("s1", 1)]
