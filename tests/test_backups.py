"""Backup facts: drift, new host columns and access settings match plain-Python versions; facts are keyed once."""

from fleetfold.operators import backups
from fleetfold.plans import backup_jobs


def _norm(v):
    if v is None or v == "" or v == "nan":
        return None
    return v.lower() if v.lower() in ("true", "false") else v


def test_fact_drift_matches_brute_force(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        facts = backup_jobs.collect_host_facts(spark, root).toPandas()
        fields = spark.read.parquet(f"{root}/sheet_fields.parquet").toPandas()
        cells = spark.read.parquet(f"{root}/sheet_cells.parquet").toPandas()
        fields = fields.drop_duplicates(["sheet_id", "field_pos"])
        name = {(r.sheet_id, r.field_pos): r.field.strip() for r in fields.itertuples()}
        fact = {}
        for r in facts.itertuples():
            if r.site.isdigit() and _norm(r.value) is not None:
                fact[(int(r.site), r.host, r.field)] = _norm(r.value)
        expected = set()
        for r in cells.itertuples():
            f = name.get((r.sheet_id, r.field_pos))
            b = fact.get((r.sheet_id, r.host, f))
            if f is None or b is None:
                continue
            s = _norm(r.value)
            if s is None:
                expected.add((r.sheet_id, r.host_pos, f, None, b, "missing"))
            elif s != b:
                expected.add((r.sheet_id, r.host_pos, f, s, b, "differs"))
        got = {
            (r.sheet_id, r.host_pos, r.field, r.sheet_value, r.backup_value, r.status)
            for r in backup_jobs.fact_drift(spark, root).collect()
        }
        assert got == expected


def test_collected_facts_have_one_value_per_field(spark, sf001):
    facts = backup_jobs.collect_host_facts(spark, sf001).toPandas()
    assert not facts.duplicated(["site", "host", "field"]).any()
    kinds = set(facts.field)
    assert {"inventory_hostname", "vdr_tech", "server_type", "timezone"} <= kinds


def _strip(s):
    """White space stripped as Spark's regex class ``\\s`` sees it."""
    import re

    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)


def test_attach_host_facts_matches_brute_force(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        facts = backup_jobs.collect_host_facts(spark, root).collect()
        fields = spark.read.parquet(f"{root}/sheet_fields.parquet").collect()
        cells = spark.read.parquet(f"{root}/sheet_cells.parquet").collect()
        known = {(c.sheet_id, c.host) for c in cells}
        last = {}
        for c in cells:
            last[c.sheet_id] = max(last.get(c.sheet_id, -1), c.host_pos)
        value = {}
        new = {}
        for f in facts:
            if not f.site.isdigit():
                continue
            sheet = int(f.site)
            value[(sheet, f.host, f.field)] = f.value
            if sheet in last and (sheet, f.host) not in known:
                new.setdefault(sheet, set()).add(f.host)
        expected = set()
        for sheet, hosts in new.items():
            for i, host in enumerate(sorted(hosts), start=1):
                for f in fields:
                    if f.sheet_id == sheet:
                        name = _strip(f.field)
                        expected.add((sheet, f.field_pos, last[sheet] + i, host, value.get((sheet, host, name))))
        got = backup_jobs.attach_host_facts(spark, root).collect()
        assert expected, root
        assert len(got) == len(expected)
        assert {tuple(r) for r in got} == expected


def _ini_entries(lines):
    """{(section, key): value} of one INI file's (line_no, line) pairs; the last repeated key wins."""
    import re

    entries, section, seen = {}, None, set()
    for _, line in sorted(set(lines)):
        t = _strip(line)
        if t == "" or t.startswith("#") or t.startswith(";"):
            continue
        m = re.fullmatch(r"\[(.*)\]", t)
        if m:
            section = m.group(1)
            seen.add(section)
            continue
        if section is None:
            continue
        key = _strip(re.match(r"[^=:]*", t).group(0))
        if section == "LDAP":
            key = {"BaseDN": "SearchBase", "BindUser": "SuperUserDn", "BindPassword": "SuperUserPassword"}.get(key, key)
        rest = re.match(r"[^=:]*[=:](.*)$", t)
        entries[(section, key)] = _strip(rest.group(1)) if rest else None
    return entries, seen


def test_access_settings_match_brute_force(spark, sf001, odd_dir):
    from fleetfold.operators import backups

    for root in (sf001, odd_dir):
        tree = backup_jobs.scan_backup_tree(spark, root)
        detected = backups.detect_roles(tree)
        detected = detected.unionByName(backups.qams_roles(backups.parse_process_args(tree), detected))
        roles = {}
        for r in detected.collect():
            roles.setdefault((r.site, r.host_dir, r.host), set()).add(r.role)
        files = {}
        for r in tree.where("file = 'etc/tcaccess.ini'").collect():
            files.setdefault((r.site, r.host_dir, r.host), []).append((r.line_no, r.line))
        expected = set()
        for key, lines in files.items():
            entries, sections = _ini_entries(lines)
            if key not in roles or not (entries or sections):
                continue
            has = roles[key]
            if "tcs" in has:
                expected.add((*key, "tcs_host", key[2]))
                enabled = (entries.get(("LDAP", "Enable")) or "") != ""
                for k, field in backups.LDAP_FACTS:
                    if enabled and ("LDAP", k) in entries:
                        v = entries[("LDAP", k)] or ""
                        expected.add((*key, field, "********" if k == "SuperUserPassword" else v))
            else:
                db = entries.get(("Database", "DbHost"))
                if db is not None and ((db != "localhost" and "etl" in has) or "cyl" in has or "lsr" in has):
                    expected.add((*key, "tcs_host", db))
        got = backup_jobs.extract_access_settings(spark, root).collect()
        assert expected, root
        assert len(got) == len(expected)
        assert {tuple(r) for r in got} == expected


def _facts_from_args(detected, args, cfg):
    """Service facts by the role rules, walking each host's argument lines in Python."""
    import re

    def as_int(text):
        m = re.match(r"([0-9]+)/", text)
        return int(m.group(1)) if m and int(m.group(1)) < 2**31 else None

    first = {}
    for r in detected:
        first[((r.site, r.host_dir, r.host), r.role)] = r.line_no
    label_text = {((r.site, r.host_dir, r.host), r.line_no): r.line for r in cfg}
    cyl_process = {hk: as_int(label_text[(hk, ln)]) for (hk, role), ln in first.items() if role == "cyl"}
    lines = {}
    for a in args:
        entry = lines.setdefault(((a.site, a.host_dir, a.host), a.line_no), [a.process, {}])
        entry[1][a.key] = a.value
    facts = {}

    def put(hk, field, line_no, value):
        if (hk, field) not in facts or facts[(hk, field)][0] < line_no:
            facts[(hk, field)] = (line_no, value)

    for (hk, ln), (proc, a) in lines.items():
        cyl, tcs, etl = (first.get((hk, r)) for r in ("cyl", "tcs", "etl"))
        if cyl is not None and ln >= cyl:
            if proc is not None and proc == cyl_process.get(hk) and "port" in a:
                put(hk, "common_lte_cyl_port", ln, a["port"])
                if "ne-db-connection" in a:
                    put(hk, "tcs_host", ln, a["ne-db-connection"])
            if "tmp-dir" in a:
                put(hk, "lsr_tmp_dir", ln, a["tmp-dir"])
                if "out-dir" in a:
                    put(hk, "lsr_out_dir", ln, a["out-dir"])
        addr = a.get("cylinderd-address")
        if tcs is not None and ln >= tcs and addr is not None:
            no_ports = re.sub(r":[0-9]+", "", addr)
            if len(addr.split(",")) == 1:
                put(hk, "cyl_list", ln, no_ports)
                if "port" in a:
                    put(hk, "common_lte_tcs_port", ln, a["port"])
            else:
                put(hk, "qams_cyl_list", ln, no_ports)
                if "port" in a:
                    put(hk, "qams_port", ln, a["port"])
        if etl is not None and ln >= etl and "input-stream-port" in a:
            put(hk, "common_lte_etl_port", ln, a["input-stream-port"])
            if "cyl-host" in a:
                put(hk, "cyl_host", ln, a["cyl-host"])
            if "ne-db-connection" in a:
                put(hk, "tcs_host", ln, a["ne-db-connection"])
    out = {(*hk, field, value) for (hk, field), (_, value) in facts.items()}
    for hk in cyl_process:
        if (hk, "cyl_host") not in facts:
            out.add((*hk, "cyl_host", hk[2]))
    return out


def test_service_settings_match_brute_force(spark, sf001, odd_dir):
    from fleetfold.operators import backups

    for root in (sf001, odd_dir):
        tree = backup_jobs.scan_backup_tree(spark, root)
        expected = _facts_from_args(
            backups.detect_roles(tree).collect(),
            backups.parse_process_args(tree).collect(),
            tree.where("file = 'etc/config.ini'").collect(),
        )
        got = backup_jobs.extract_service_settings(spark, root).collect()
        assert expected, root
        assert len(got) == len(expected)
        assert {tuple(r) for r in got} == expected


def test_service_topology_of_a_small_site(spark):
    config = "backups/site-{}/{}/etc/config.ini"
    lines = [  # made up: two storage hosts, a front end with two folders, and peers that don't fit
        (config.format(1, "m_1"), "1/label=cylinderd_COMMON_LTE"),
        (config.format(1, "m_1"), "1/args=--port=7|--ne-db-connection= m_3 :5432"),
        (config.format(1, "m_2_old"), "1/label=LSR_Server_COMMON_LTE"),
        (config.format(1, "m_3"), "1/label=TcsTcpServer_COMMON_LTE"),
        (config.format(1, "m_3"), "1/args=--cylinderd-address=m_1:1,m_2:2,m_9:3,localhost,"),
        (config.format(1, "m_3_b"), "1/label=TcsTcpServer_COMMON_LTE"),
        (config.format(1, "m_3_b"), "1/args=--cylinderd-address=m_1:1"),
        (config.format(2, "m_9"), "1/label=cylinderd_COMMON_LTE"),
    ]
    rows = [(path, i, text) for i, (path, text) in enumerate(lines)]
    tree = backups.scan_backup_tree(spark.createDataFrame(rows, "file_path string, line_no int, line string"))
    found = backups.service_topology(tree, backups.detect_roles(tree), backups.parse_process_args(tree)).collect()
    assert sorted((r.site, r.host_dir, r.service, r.peer, r.status) for r in found) == [
        ("1", "m_1", "cyl", "m_1", "ok"),
        ("1", "m_1", "tcs", "m_3", "ok"),
        ("1", "m_3", "cyl", "m_1", "ok"),
        ("1", "m_3", "cyl", "m_2", "no_role"),
        ("1", "m_3", "cyl", "m_3", "no_role"),
        ("1", "m_3", "cyl", "m_9", "unknown_host"),
        ("1", "m_3_b", "cyl", "m_1", "ok"),
        ("2", "m_9", "cyl", "m_9", "ok"),
    ]
