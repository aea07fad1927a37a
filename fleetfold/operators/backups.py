"""Facts extracted from host backup trees.

A backup tree holds one folder per host (``<a>_<b>[_anything]``) with up to
four known files. Lines arrive numbered, as (file_path, line_no, line). Each
extractor is a grouped aggregation keyed by host folder: a folder's lines are
few, and conditional aggregates (``min_by``, ``max_by``, ``bool_or``) combine
map-side, so no host is ever gathered into one Python object.

Role labels, argument names and access-file keys are parameters with the
defaults of the fleet these backups come from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfold.functions import strip_chars, strip_ws

# The four backup files read per host folder.
BACKUP_FILES = (
    "sys_info/pre_upgrade_info.txt",
    "etc/config.ini",
    "cron/daemon",
    "etc/tcaccess.ini",
)

# Radio technologies, strongest first; the first found in config.ini wins.
TECHNOLOGIES = ("lte", "umts", "gsm")

# Role label prefixes in config.ini; the technology is appended upper-case
# (``upper``) or lower-case (``lower``).
ROLE_LABELS = (
    ("cyl", "cylinderd_COMMON_", "upper"),
    ("tcs", "TcsTcpServer_COMMON_", "upper"),
    ("etl", "processor-common-", "lower"),
    ("lsr", "LSR_Server_COMMON_", "upper"),
)

# Keys of the LDAP section of tcaccess.ini and the facts they become.
# Other names under which access files state the same settings.
LDAP_ALIASES = {"BaseDN": "SearchBase", "BindUser": "SuperUserDn", "BindPassword": "SuperUserPassword"}

LDAP_FACTS = (
    ("SearchBase", "ldap_search_base"),
    ("SuperUserDn", "ldap_superuser_dn"),
    ("SuperUserPassword", "ldap_superuser_dn_password"),
    ("URI", "ldap_uri"),
    ("Enable", "ldap_enabled"),
    ("EnableGroupSearch", "ldap_groupsearch_enabled"),
    ("SearchAttributeForGroupDn", "ldap_search_attribute_group_dn"),
    ("SearchAttributeForGroupName", "ldap_search_attribute_group_name"),
    ("SearchAttributeForUserEmail", "ldap_search_attribute_user_email"),
    ("SearchAttributeForUserFirstName", "ldap_search_attribute_user_firstname"),
    ("SearchAttributeForUserLastName", "ldap_search_attribute_user_lastname"),
    ("UsernameFilter", "ldap_username_filter"),
)

HOST_KEYS = ["site", "host_dir", "host"]
FACT_COLS = ["site", "host_dir", "host", "field", "value"]


def scan_backup_tree(lines: DataFrame) -> DataFrame:
    """Lines of the four known files with site, host folder and host name."""
    m = r"(?:^|/)site-([^/]+)/([^/]+)/([^/]+/[^/]+)$"
    parsed = lines.select(
        F.regexp_extract("file_path", m, 1).alias("site"),
        F.regexp_extract("file_path", m, 2).alias("host_dir"),
        F.regexp_extract("file_path", m, 3).alias("file"),
        "line_no",
        "line",
    ).where(F.col("file").isin(*BACKUP_FILES))
    return parsed.select(
        "site",
        "host_dir",
        F.substring_index("host_dir", "_", 2).alias("host"),
        "file",
        "line_no",
        "line",
    )


def _file(tree: DataFrame, name: str) -> DataFrame:
    return tree.where(F.col("file") == name)


def _uncommented():
    return ~F.col("line").startswith("#")


def distinct_matching_lines(lines: DataFrame, pattern: str = "zoneinfo") -> DataFrame:
    """Sorted distinct line texts in which the regular expression finds a match."""
    return (
        lines.where(F.col("line").rlike(pattern)).select("line").distinct().orderBy("line")
    )


def extract_timezone(tree: DataFrame) -> DataFrame:
    """The time zone named by each host's first ``zoneinfo`` line of its upgrade info."""
    zl = _file(tree, "sys_info/pre_upgrade_info.txt").where(F.col("line").contains("zoneinfo"))
    first = zl.groupBy(*HOST_KEYS).agg(F.min_by("line", F.col("line_no")).alias("line"))
    return first.select(
        *HOST_KEYS,
        F.lit("timezone").alias("field"),
        strip_ws(F.substring_index("line", "/", -2)).alias("value"),
    )


def detect_roles(tree: DataFrame, labels=ROLE_LABELS, technologies=TECHNOLOGIES) -> DataFrame:
    """Each host's technology and roles, with the first label line of each role.

    One aggregation per host folder computes, for every technology, whether it
    occurs and the first label line of every role under it; the strongest
    technology found then picks its column set.
    """
    cfg = _file(tree, "etc/config.ini")
    low = F.lower("line")
    label_line = _uncommented() & F.col("line").contains("label=")
    aggs = []
    for tech in technologies:
        aggs.append(F.bool_or(low.contains(tech)).alias(f"has_{tech}"))
        for role, prefix, case in labels:
            text = prefix + (tech.upper() if case == "upper" else tech)
            aggs.append(
                F.min(F.when(label_line & F.col("line").contains(text), F.col("line_no"))).alias(
                    f"{tech}_{role}"
                )
            )
    per_host = cfg.groupBy(*HOST_KEYS).agg(*aggs)
    tech = F.lit(None).cast("string")
    for t in reversed(technologies):
        tech = F.when(F.col(f"has_{t}"), F.lit(t)).otherwise(tech)
    per_host = per_host.withColumn("tech", tech).where(F.col("tech").isNotNull())
    choices = []
    for role, _, _ in labels:
        line_no = F.lit(None).cast("int")
        for t in reversed(technologies):
            line_no = F.when(F.col("tech") == t, F.col(f"{t}_{role}")).otherwise(line_no)
        choices.append(F.struct(F.lit(role).alias("role"), line_no.alias("line_no")))
    return (
        per_host.select(
            *HOST_KEYS,
            F.concat(F.lit("common_"), "tech").alias("vdr_tech"),
            F.inline(F.array(*choices)),
        )
        .where(F.col("line_no").isNotNull())
        .select(*HOST_KEYS, "vdr_tech", "role", F.col("line_no").cast("int").alias("line_no"))
    )


def parse_process_args(tree: DataFrame) -> DataFrame:
    """One row per ``--key=value`` of every ``<n>/args=`` line of config.ini.

    Each part is split once at its first ``=``; a key repeated within one line
    keeps its last part. Repeats are resolved inside the line with array
    functions, so this step needs no shuffle.
    """
    cfg = _file(tree, "etc/config.ini").where(_uncommented())
    m = r"(?s)^(\d+)/args=(.*)$"

    def key(p):
        return F.regexp_replace(strip_chars(F.substring_index(p, "=", 1), '"'), "^-+", "")

    def value(p):
        return F.when(p.contains("="), strip_chars(F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1), '"'))

    parts = F.filter(F.split(F.regexp_extract("line", m, 2), r"\|", -1), lambda p: p != "")
    kv = F.transform(parts, lambda p: F.struct(key(p).alias("key"), value(p).alias("value")))
    args = cfg.where(F.col("line").rlike(m)).select(
        *HOST_KEYS,
        "line_no",
        F.regexp_extract("line", m, 1).try_cast("int").alias("process"),
        kv.alias("kv"),
    )
    # Keep a part only when no later part of the same line has its key.
    last = F.filter(
        "kv",
        lambda x, i: ~F.exists(
            F.slice("kv", i + 2, F.greatest(F.size("kv") - i - 1, F.lit(0))),
            lambda y: y["key"] == x["key"],
        ),
    )
    return args.select(*HOST_KEYS, "line_no", "process", F.inline(last))


def _role_lines(detected: DataFrame, role: str) -> DataFrame:
    return detected.where(F.col("role") == role).select(
        *HOST_KEYS, F.col("line_no").alias("label_line")
    )


def _arg_lines(args: DataFrame) -> DataFrame:
    """Argument lines as one row each, with their arguments as a key-to-value map.

    Rows of a file that was loaded twice count once; should they differ, the greatest value counts.
    """
    lines = args.groupBy(*HOST_KEYS, "line_no", "process").agg(
        F.array_sort(F.collect_set(F.struct("key", "value"))).alias("a")
    )
    last = F.filter("a", lambda x, i: ~F.get("a", i + 1)["key"].eqNullSafe(x["key"]))
    return lines.withColumn("a", F.map_from_entries(last))


def _split_dir(path):
    return (
        F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1),
        F.substring_index(path, "/", -1),
    )


def extract_tls_paths(args: DataFrame, detected: DataFrame) -> DataFrame:
    """Certificate and key directory and file of each front-end server host.

    Among argument lines at or after the first ``tcs`` label line that carry
    both ``certificate-file`` and ``private-key-file``, the last one counts.
    """
    lines = _arg_lines(args).where(
        F.map_contains_key("a", "certificate-file") & F.map_contains_key("a", "private-key-file")
    )
    j = lines.join(_role_lines(detected, "tcs"), HOST_KEYS).where(
        F.col("line_no") >= F.col("label_line")
    )
    last = j.groupBy(*HOST_KEYS).agg(
        F.max_by(
            F.struct(
                F.col("a")["certificate-file"].alias("cert"),
                F.col("a")["private-key-file"].alias("key"),
            ),
            F.col("line_no"),
        ).alias("p")
    )
    cert_dir, cert_file = _split_dir(F.col("p.cert"))
    key_dir, key_file = _split_dir(F.col("p.key"))
    facts = F.array(
        F.struct(F.lit("ssl_cert_dir").alias("field"), cert_dir.alias("value")),
        F.struct(F.lit("ssl_cert_file").alias("field"), cert_file.alias("value")),
        F.struct(F.lit("ssl_key_dir").alias("field"), key_dir.alias("value")),
        F.struct(F.lit("ssl_key_file").alias("field"), key_file.alias("value")),
    )
    return last.select(*HOST_KEYS, F.inline(facts))


def extract_retention(tree: DataFrame, detected: DataFrame) -> DataFrame:
    """Cleanup retention days and fragment counts of storage (``cyl``) hosts.

    The value is the seventh single-space token of the cron line, without
    surrounding dashes; the latest matching line wins.
    """
    cyl = detected.where(F.col("role") == "cyl").select(*HOST_KEYS).distinct()
    cron = _file(tree, "cron/daemon").where(_uncommented()).join(cyl, HOST_KEYS, "left_semi")
    tokens = F.split("line", " ", -1)
    value = F.btrim(F.get(tokens, 6), F.lit("-"))
    rows = cron.where(F.size(tokens) >= 7).select(
        *HOST_KEYS,
        "line_no",
        value.alias("value"),
        F.inline(
            F.array(
                F.struct(
                    F.lit("cyl_days_to_keep").alias("field"),
                    F.col("line").contains("cylinder-cleanup.sh").alias("hit"),
                ),
                F.struct(
                    F.lit("cyl_fragments_to_keep").alias("field"),
                    F.col("line").contains("cylinder-cleanup-fragments.sh").alias("hit"),
                ),
            )
        ),
    ).where("hit")
    return rows.groupBy(*HOST_KEYS, "field").agg(
        F.max_by("value", F.col("line_no")).alias("value")
    ).select(*FACT_COLS)


def extract_service_settings(tree: DataFrame, args: DataFrame, detected: DataFrame) -> DataFrame:
    """Ports, peer hosts, peer lists and directories by role, from each label line on.

    * ``cyl``: ``--port`` on its own process's argument line gives
      ``common_lte_cyl_port`` and ``--ne-db-connection`` gives ``tcs_host``;
      ``--tmp-dir``/``--out-dir`` give ``lsr_tmp_dir``/``lsr_out_dir``; the host
      is its own ``cyl_host``.
    * ``tcs``: ``--cylinderd-address`` with one address gives ``cyl_list`` and
      ``common_lte_tcs_port``; with several, ``qams_cyl_list`` and ``qams_port``
      (the host then also has role ``qams``). Ports are removed from addresses.
    * ``etl``: ``--input-stream-port`` gives ``common_lte_etl_port``, with
      ``cyl_host`` from ``--cyl-host`` and ``tcs_host`` from ``--ne-db-connection``.

    For each fact the latest line wins. Process numbers match exactly.
    """
    lines = _arg_lines(args)
    a = F.col("a")
    roles = detected.groupBy(*HOST_KEYS).agg(
        F.min(F.when(F.col("role") == "cyl", F.col("line_no"))).alias("cyl_line"),
        F.min(F.when(F.col("role") == "tcs", F.col("line_no"))).alias("tcs_line"),
        F.min(F.when(F.col("role") == "etl", F.col("line_no"))).alias("etl_line"),
    )
    j = lines.join(roles, HOST_KEYS)
    # The storage process number is read from its label line (``<n>/label=``).
    cyl_label = detected.where(F.col("role") == "cyl").join(
        _file(tree, "etc/config.ini").select(*HOST_KEYS, "line_no", "line"), [*HOST_KEYS, "line_no"]
    )
    cyl_label = cyl_label.select(
        *HOST_KEYS, F.regexp_extract("line", r"^(\d+)/", 1).try_cast("int").alias("cyl_process")
    )
    j = j.join(cyl_label, HOST_KEYS, "left")

    def after(c):
        return F.col(c).isNotNull() & (F.col("line_no") >= F.col(c))

    addrs = F.split(a["cylinderd-address"], ",", -1)
    no_ports = F.regexp_replace(a["cylinderd-address"], r":\d+", "")
    single = F.size(addrs) == 1
    cand = []

    def fact(name, cond, value):
        cand.append(F.struct(F.lit(name).alias("field"), F.when(cond, value).alias("value"), cond.alias("hit")))

    own_cyl = (
        after("cyl_line")
        & (F.col("process") == F.col("cyl_process"))
        & F.map_contains_key("a", "port")
    )
    fact("common_lte_cyl_port", own_cyl, a["port"])
    fact("tcs_host", own_cyl & F.map_contains_key("a", "ne-db-connection"), a["ne-db-connection"])
    tmp = after("cyl_line") & F.map_contains_key("a", "tmp-dir")
    fact("lsr_tmp_dir", tmp, a["tmp-dir"])
    fact("lsr_out_dir", tmp & F.map_contains_key("a", "out-dir"), a["out-dir"])
    tcs = after("tcs_line") & F.map_contains_key("a", "cylinderd-address")
    fact("cyl_list", tcs & single, no_ports)
    fact("common_lte_tcs_port", tcs & single & F.map_contains_key("a", "port"), a["port"])
    fact("qams_cyl_list", tcs & ~single, no_ports)
    fact("qams_port", tcs & ~single & F.map_contains_key("a", "port"), a["port"])
    etl = after("etl_line") & F.map_contains_key("a", "input-stream-port")
    fact("common_lte_etl_port", etl, a["input-stream-port"])
    fact("cyl_host", etl & F.map_contains_key("a", "cyl-host"), a["cyl-host"])
    fact("tcs_host", etl & F.map_contains_key("a", "ne-db-connection"), a["ne-db-connection"])
    exploded = j.select(*HOST_KEYS, "line_no", F.inline(F.array(*cand))).where("hit")
    facts = exploded.groupBy(*HOST_KEYS, "field").agg(
        F.max_by("value", F.col("line_no")).alias("value")
    )
    own = detected.where(F.col("role") == "cyl").select(
        *HOST_KEYS, F.lit("cyl_host").alias("field"), F.col("host").alias("value")
    ).distinct()
    # An explicit --cyl-host wins over the host naming itself.
    own = own.join(facts.where(F.col("field") == "cyl_host"), [*HOST_KEYS, "field"], "left_anti")
    return facts.select(*FACT_COLS).unionByName(own.select(*FACT_COLS))


def qams_roles(args: DataFrame, detected: DataFrame) -> DataFrame:
    """Front-end hosts that address several storage hosts also take the ``qams`` role."""
    lines = _arg_lines(args)
    tcs = _role_lines(detected, "tcs")
    many = (
        lines.join(tcs, HOST_KEYS)
        .where(
            (F.col("line_no") >= F.col("label_line"))
            & (F.size(F.split(F.col("a")["cylinderd-address"], ",", -1)) > 1)
        )
        .groupBy(*HOST_KEYS)
        .agg(F.min("line_no").alias("line_no"))
    )
    vdr = detected.select(*HOST_KEYS, "vdr_tech").distinct()
    return many.join(vdr, HOST_KEYS).select(
        *HOST_KEYS, "vdr_tech", F.lit("qams").alias("role"), "line_no"
    )


def access_entries(tree: DataFrame) -> DataFrame:
    """Key-value entries of ``[LDAP]`` and ``[Database]`` in each host's tcaccess.ini."""
    from fleetfold.operators.templates import scan_inventory_templates

    acc = _file(tree, "etc/tcaccess.ini").select(
        F.concat_ws("/", "site", "host_dir", "host").alias("file_path"),
        F.col("line_no"),
        F.col("line"),
        *HOST_KEYS,
    )
    keys = acc.select(*HOST_KEYS, "file_path").distinct()
    entries = scan_inventory_templates(
        acc.select(F.concat("file_path", F.lit(".ini")).alias("file_path"), "line_no", "line")
    ).select(F.regexp_replace("file_path", r"\.ini$", "").alias("file_path"), "section", "key", "value")
    return entries.join(keys, "file_path").drop("file_path")


def extract_access_settings(
    tree: DataFrame, detected: DataFrame, ldap_facts=LDAP_FACTS, reveal_secrets: bool = False
) -> DataFrame:
    """Directory-service facts for front-end hosts, database host facts for others.

    A ``tcs`` host becomes its own ``tcs_host``, and takes the LDAP facts when
    ``Enable`` is any non-empty text. Any other host takes ``DbHost`` as its
    ``tcs_host`` when it is ``cyl`` or ``lsr``, or ``etl`` with a ``DbHost`` other
    than ``localhost``; without a ``DbHost`` there is no fact. LDAP keys absent from the file give no fact. The
    password is masked unless ``reveal_secrets``.
    """
    aliases = F.create_map(*[F.lit(x) for pair in LDAP_ALIASES.items() for x in pair])
    named = F.when(F.col("section") == "LDAP", F.coalesce(aliases[F.col("key")], F.col("key")))
    entries = access_entries(tree).withColumn("key", F.coalesce(named, F.col("key")))
    roles = detected.groupBy(*HOST_KEYS).agg(F.collect_set("role").alias("roles"))
    per_host = entries.groupBy(*HOST_KEYS).agg(
        *[
            F.max(
                F.when((F.col("section") == "LDAP") & (F.col("key") == k), F.coalesce("value", F.lit("")))
            ).alias(f"ldap_{i}")
            for i, (k, _) in enumerate(ldap_facts)
        ],
        F.max(F.when((F.col("section") == "Database") & (F.col("key") == "DbHost"), F.col("value"))).alias(
            "db_host"
        ),
    ).join(roles, HOST_KEYS)

    def has(r):
        return F.array_contains("roles", r)

    enable_idx = [k for k, _ in ldap_facts].index("Enable")
    enabled = F.coalesce(F.col(f"ldap_{enable_idx}") != "", F.lit(False))
    facts = []
    for i, (key, field) in enumerate(ldap_facts):
        v = F.col(f"ldap_{i}")
        if key == "SuperUserPassword" and not reveal_secrets:
            v = F.when(v.isNotNull(), F.lit("********"))
        hit = has("tcs") & enabled & v.isNotNull()
        facts.append(F.struct(F.lit(field).alias("field"), v.alias("value"), hit.alias("hit")))
    facts.append(F.struct(F.lit("tcs_host").alias("field"), F.col("host").alias("value"), has("tcs").alias("hit")))
    other = F.col("db_host").isNotNull() & ~has("tcs") & (
        ((F.coalesce(F.col("db_host"), F.lit("")) != "localhost") & has("etl")) | has("cyl") | has("lsr")
    )
    facts.append(F.struct(F.lit("tcs_host").alias("field"), F.col("db_host").alias("value"), other.alias("hit")))
    return per_host.select(*HOST_KEYS, F.inline(F.array(*facts))).where("hit").select(*FACT_COLS)


def staged_facts(tree: DataFrame, detected: DataFrame, args: DataFrame, detected_all: DataFrame) -> DataFrame:
    """Facts of every host folder with the ``stage`` that found them; a later stage overrides an earlier one."""
    found = [
        extract_timezone(tree),
        extract_service_settings(tree, args, detected),
        extract_tls_paths(args, detected),
        extract_retention(tree, detected),
        extract_access_settings(tree, detected_all),
    ]
    return reduce(DataFrame.unionByName, [df.withColumn("stage", F.lit(i)) for i, df in enumerate(found)])


# Facts that name the hosts whose services a host uses.
PEER_FACTS = {"cyl_host": "cyl", "cyl_list": "cyl", "qams_cyl_list": "cyl", "tcs_host": "tcs"}


def service_topology(tree: DataFrame, detected: DataFrame, args: DataFrame) -> DataFrame:
    """Which host uses which host's storage (``cyl``) and front-end (``tcs``) services, per host folder.

    A peer is ``ok`` if a folder of that host, at the same site, has the service's
    role, ``no_role`` if none of its folders has it, and ``unknown_host`` without a
    folder. ``localhost`` is the host itself; ports are left out.
    """
    detected_all = detected.unionByName(qams_roles(args, detected))
    facts = staged_facts(tree, detected, args, detected_all).where(F.col("field").isin(*PEER_FACTS))
    facts = facts.groupBy(*HOST_KEYS, "field").agg(F.max_by("value", "stage").alias("value"))
    service = reduce(lambda c, f: c.when(F.col("field") == f, PEER_FACTS[f]), PEER_FACTS, F)
    named = facts.select(*HOST_KEYS, service.alias("service"), F.explode(F.split("value", ",")).alias("named"))
    named = named.withColumn("named", strip_ws(F.substring_index("named", ":", 1))).where("named != ''")
    peer = F.when(F.col("named") == "localhost", F.col("host")).otherwise(F.col("named"))
    uses = named.select(*HOST_KEYS, "service", peer.alias("peer")).distinct()
    hosts = tree.select("site", F.col("host").alias("peer")).distinct()
    roles = detected.select("site", F.col("host").alias("peer"), F.col("role").alias("service")).distinct()
    uses = uses.join(hosts.withColumn("known", F.lit(True)), ["site", "peer"], "left")
    uses = uses.join(roles.withColumn("fit", F.lit(True)), ["site", "peer", "service"], "left")
    status = F.when(F.col("known").isNull(), "unknown_host").when(F.col("fit").isNull(), "no_role").otherwise("ok")
    return uses.select(*HOST_KEYS, "service", "peer", status.alias("status"))


def collect_host_facts(
    tree: DataFrame, detected: DataFrame | None = None, args: DataFrame | None = None
) -> DataFrame:
    """All extracted facts per host, later stages overriding earlier ones.

    Stages in order: time zone, service settings, TLS paths, retention, access
    settings; then name, technology and the comma-joined role list in label
    order. The host key is the host name; of several backup folders of one host
    the last by name wins within a stage, whatever the order of the rows.
    ``detected`` and ``args`` may be passed in when the caller has materialized
    them, since every extractor reads them.
    """
    if detected is None:
        detected = detect_roles(tree)
    if args is None:
        args = parse_process_args(tree)
    detected_all = detected.unionByName(qams_roles(args, detected))
    facts = staged_facts(tree, detected, args, detected_all)
    per_host = detected_all.groupBy("site", "host").agg(
        F.max_by("vdr_tech", F.struct("host_dir", "line_no", "vdr_tech")).alias("vdr_tech"),
        F.array_sort(F.collect_set(F.struct("line_no", "role"))).alias("roles"),
    )
    ident = per_host.select(
        "site",
        "host",
        F.inline(
            F.array(
                F.struct(F.lit("inventory_hostname").alias("field"), F.col("host").alias("value")),
                F.struct(F.lit("vdr_tech").alias("field"), F.col("vdr_tech").alias("value")),
                F.struct(
                    F.lit("server_type").alias("field"),
                    F.array_join(
                        F.array_distinct(
                            F.transform("roles", lambda r: F.concat(F.col("vdr_tech"), F.lit("_"), r["role"]))
                        ),
                        ",",
                    ).alias("value"),
                ),
            )
        ),
    ).withColumns({"stage": F.lit(99), "host_dir": F.lit("")})
    merged = facts.select("site", "host", "field", "value", "stage", "host_dir").unionByName(ident)
    return merged.groupBy("site", "host", "field").agg(
        F.max_by("value", F.struct("stage", "host_dir", "value")).alias("value")
    )
