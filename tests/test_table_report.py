"""The report of stored tables that depart from their declared columns and keys."""

from courtside.sinks.contracts import check_tables
from courtside.sinks.store import TableStore


def test_reports_each_departure(spark, tmp_path):
    st = TableStore(spark, str(tmp_path))
    rows = [("a", 1, 1), ("a", 1, 2), ("a", 2, 3), (None, 1, 4), (None, 1, 5)]
    st.overwrite("wrong", spark.createDataFrame(rows, "game string, team int, other int"))
    st.overwrite("right", spark.createDataFrame([("a", 1)], "game string, team bigint"))
    st.overwrite("keyless", spark.createDataFrame([("a",)], "game string"))
    key = ["game", "team"]
    declared = {
        "wrong": ("game string, team bigint, date date, arena string", key),
        "right": ("team bigint, game string", key),
        "keyless": ("game string, team bigint", key),
        "absent": ("game string", ["game"]),
    }
    assert {r[0]: tuple(r[1:]) for r in check_tables(st, declared).collect()} == {
        "wrong": (True, "arena,date", "other", "team", 1),
        "right": (True, "", "", "", 0),
        "keyless": (True, "team", "", "", None),
        "absent": (False, None, None, None, None),
    }
