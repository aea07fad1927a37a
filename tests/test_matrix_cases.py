"""Hand-worked cases for default filling, validation and the session rollup."""

from fleetfold.operators import matrix, records

FIELD_SCHEMA = (
    "sheet_id long, field_pos int, server_type string, field string, default_value string, mandatory string"
)
CELL_SCHEMA = "sheet_id long, field_pos int, host_pos int, host string, value string"


def _sheet(spark, scopes, cell_values=None):
    fields = [(1, 5, "all", "server_type", None, "TRUE"), (1, 6, "all", "vdr_tech", None, "TRUE")]
    for i, scope in enumerate(scopes):
        fields.append((1, 7 + i, scope, f"f{i}", "d", "TRUE"))
    cells = [
        (1, 5, 0, "a", "common_lte_tcs"),
        (1, 5, 1, "b", "common_lte_cyl"),
        (1, 6, 0, "a", "common_lte"),
        (1, 6, 1, "b", " common_lte "),
    ]
    for i, _ in enumerate(scopes):
        for hp, host in enumerate("ab"):
            value = None if cell_values is None else cell_values[i][hp]
            cells.append((1, 7 + i, hp, host, value))
    return spark.createDataFrame(fields, FIELD_SCHEMA), spark.createDataFrame(cells, CELL_SCHEMA)


def test_default_filling_by_scope(spark):
    fields, cells = _sheet(spark, ["cyl", "all", "qams", "cyl,qams", " cyl , "])
    got = {
        (r.field_pos, r.host): (r.value, r.filled)
        for r in matrix.fill_scoped_defaults(fields, cells).where("field_pos >= 7").collect()
    }
    expected_values = {
        7: (None, "d"),
        8: ("d", "d"),
        9: ("d", "d"),
        10: (None, "d"),
        11: (None, "d"),
    }
    for pos, (a, b) in expected_values.items():
        assert got[(pos, "a")] == (a, a is not None)
        assert got[(pos, "b")] == (b, b is not None)


def test_filling_twice_changes_nothing(spark):
    fields, cells = _sheet(spark, ["cyl", "all"], [["nan", ""], ["TRUE", None]])
    once = matrix.fill_scoped_defaults(fields, cells)
    refill = once.select("sheet_id", "field_pos", "host_pos", "host", "value")
    twice = matrix.fill_scoped_defaults(fields, cells.where("field_pos < 6").unionByName(refill))
    a = sorted((r.field_pos, r.host_pos, r.value) for r in once.collect())
    b = sorted((r.field_pos, r.host_pos, r.value) for r in twice.collect())
    assert a == b
    assert ("true" in {r.value for r in once.collect()})


def test_session_rollup_case(spark):
    rows = [
        (1, "f", "s1", "New Connection", "False", "2"),
        (2, "f", "s1", "Handover", "False", "1"),
        (3, "f", "s2", "Handover", "False", " 4"),
        (4, "f", "s3", "New Connection", "True", "9"),
        (2, "f", "s1", "Handover", "False", "1"),
        (5, "f", "s2", "New Connection", "FALSE", "7"),
        (6, "f", "s2", "new connection", "False", "NA"),
    ]
    df = spark.createDataFrame(
        rows, "session_id long, source_file string, subscriber string, conn_type string, flag string, bearers string"
    )
    got = [tuple(r) for r in records.session_rollup(df).collect()]
    assert got == [("s1", 1, 3.0), ("s2", 0, 4.0)]
