"""Reading and writing the tab-separated register dump."""

from __future__ import annotations

from popreg.sources.dump import read_dump, write_dump
from popreg.sources.tables import CITIZEN_COLUMNS

SCHEMA = "uid long, " + ", ".join(f"{c} string" for c in CITIZEN_COLUMNS[1:])


def _person(uid: int, **over) -> dict:
    row = {c: f"{c[:3].upper()}{uid}" for c in CITIZEN_COLUMNS[1:]}
    row["uid"] = uid
    row.update(over)
    return row


def test_round_trip_and_width_check(spark, tmp_path):
    # Made-up persons; the fourth holds a lone double quote and trailing empty fields.
    people = [_person(1), _person(2, misc=""), _person(3, gender="", birth_date="31/2/1949"),
              _person(4, street_address='5 "MAIN', door_no="", misc="")]
    df = spark.createDataFrame([tuple(p[c] for c in CITIZEN_COLUMNS) for p in people], SCHEMA)
    path = str(tmp_path / "dump")
    write_dump(df, path)
    extra = tmp_path / "dump" / "zz-extra.txt"
    bad = ["", "# comment line", "\t".join(["9"] * 16), "\t".join(["9"] * 18)]
    extra.write_text("\n".join(bad) + "\n", encoding="utf-8")
    back = read_dump(spark, path)
    assert back.columns == CITIZEN_COLUMNS
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in df.collect())
    assert got == want


def test_nulls_become_empty_fields(spark, tmp_path):
    p = _person(7, misc=None, gender=None)
    df = spark.createDataFrame([tuple(p[c] for c in CITIZEN_COLUMNS)], SCHEMA)
    path = str(tmp_path / "dump")
    write_dump(df, path)
    row = read_dump(spark, path).collect()[0]
    assert row["misc"] == "" and row["gender"] == "" and row["uid"] == 7
