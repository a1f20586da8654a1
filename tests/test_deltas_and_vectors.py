"""Change-file merge semantics and vector arithmetic on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from popreg.operators import benchmarks as bench
from popreg.operators import deltas as ops
from popreg.plans import deltas as jobs
from popreg.sources import deltas as src
from popreg.sources.tables import CITIZEN_COLUMNS, CITIZEN_TEXT_COLUMNS
from tests.conftest import scale_dir

SCHEMA = "uid long, " + ", ".join(f"{c} string" for c in CITIZEN_TEXT_COLUMNS)


def _fields(uid, city, surname="OLD"):
    vals = {c: f"{c}-{uid}" for c in CITIZEN_TEXT_COLUMNS}
    vals.update(address_city=city, last_name=surname, misc="")
    return vals


def _line(uid, city, surname="OLD"):
    v = _fields(uid, city, surname)
    return "\t".join([str(uid)] + [v[c] for c in CITIZEN_TEXT_COLUMNS])


def _raw(spark, rows):
    return spark.createDataFrame(rows, src.RAW_DELTA_SCHEMA)


def test_classification_of_lines(spark):
    t = dt.datetime(2009, 3, 1)
    rows = [("f", t, t, 0, "\t".join(CITIZEN_COLUMNS)), ("f", t, t, 1, ""), ("f", t, t, 2, "# note"),
            ("f", t, t, 3, _line(5, "A") + "\r"), ("f", t, t, 4, _line(6, "A") + "\tEXTRA"),
            ("f", t, t, 5, "\t".join(_line(7, "A").split("\t")[:16])), ("f", t, t, 6, "X" + _line(8, "A")),
            ("f", t, t, 7, _line(9, 'A"B'))]
    recs, bad = src.parse_change_lines(_raw(spark, rows))
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {0: "header", 1: "blank", 2: "comment", 4: "field_count", 5: "field_count", 6: "bad_uid"}
    got = {r["uid"]: r for r in recs.collect()}
    assert set(got) == {5, 9}
    assert got[5]["misc"] == "" and got[9]["address_city"] == 'A"B'


def test_merge_newest_extract_wins_in_any_order(spark):
    e1, e2 = dt.datetime(2009, 1, 1), dt.datetime(2009, 2, 1)
    late = dt.datetime(2009, 3, 1)
    snap = spark.createDataFrame([(1, *_fields(1, "A").values()), (2, *_fields(2, "B").values()),
                                  (2, *_fields(2, "B").values())], SCHEMA)
    rows = [
        ("new.tsv", e2, e2, 1, _line(1, "C", "NEW")),
        ("old.tsv", e1, late, 1, _line(1, "D", "STALE")),          # older extract delivered later
        ("old.tsv", e1, late + dt.timedelta(days=1), 1, _line(1, "D", "STALE")),  # redelivered
        ("new.tsv", e2, e2, 2, _line(3, "E")),                      # a new person
        ("new.tsv", e2, e2, 3, _line(3, "F")),                      # same file, later line wins
    ]
    recs = src.records(src.classify_lines(_raw(spark, rows)))
    merged = {r["uid"]: r for r in ops.merge_snapshot(snap, recs).collect()}
    again = {r["uid"]: r for r in ops.merge_snapshot(snap, recs.repartition(3).orderBy(F.rand(5))).collect()}
    assert merged == again
    assert merged[1]["address_city"] == "C" and merged[1]["last_name"] == "NEW"
    assert merged[2]["address_city"] == "B" and merged[3]["address_city"] == "F"
    changed = ops.changed_persons(snap.distinct(), recs)
    assert [(r["uid"], r["new_city"]) for r in ops.address_moves(changed).collect()] == [(1, "C")]
    assert {r["reg_city"]: r["new_persons"] for r in ops.new_registrations(snap, recs).collect()} == {
        "reg_city-3": 1}


def test_upsert_is_idempotent(spark):
    first = jobs.upsert_register_deltas(spark, scale_dir("odd"))
    second = jobs.upsert_register_deltas(spark, scale_dir("odd"))
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    assert len(a) == len({r[0] for r in a})


def test_vectors(spark):
    pairs = spark.createDataFrame(
        [(1, [1.0, 2.0, 99.0], [3.0, None, 99.0]), (2, None, [1.0]), (3, [1.0], None), (4, [1.0, 2.0], [1.0]),
         (5, [16777216.0], [1.0])],
        "pair_id long, a array<float>, b array<float>")
    added = sorted(tuple(r) for r in bench.add_vectors(pairs).collect())
    assert added == [(1, 0, 4.0), (1, 1, None), (1, 2, 198.0), (5, 0, 16777216.0)]
    sums = {r["pair_id"]: r for r in bench.vector_checksums(pairs).collect()}
    assert sums[1]["total"] == 202.0 and sums[1]["null_elements"] == 1 and sums[1]["length"] == 3
    assert sums[5]["total"] == 16777216.0
    rejected = {r["pair_id"]: r["reason"] for r in bench.rejected_pairs(pairs).collect()}
    assert rejected == {2: "a_null", 3: "b_null", 4: "length_mismatch"}


def test_export_reads_back_and_replaces(spark, tmp_path):
    from popreg.sources.tables import table_path

    src_path = table_path(scale_dir("odd"), "citizens")
    out = str(tmp_path / "export")
    first = {r["reg_city"]: r["rows_written"] for r in jobs.export_citizens(spark, src_path, out).collect()}
    second = {r["reg_city"]: r["rows_written"] for r in jobs.export_citizens(spark, src_path, out).collect()}
    assert first == second
    original = spark.read.parquet(src_path).distinct()
    back = spark.read.schema(original.schema).parquet(out).select(*original.columns)
    assert back.count() == original.count() == sum(first.values())
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_export_keeps_empty_cities(spark, tmp_path):
    rows = [(1, *["x"] * 8, "", *["y"] * 7), (1, *["x"] * 8, "", *["y"] * 7), (2, *[None] * 8, "IĞDIR", *[""] * 7)]
    schema = "uid long, " + ", ".join(f"{c} string" for c in CITIZEN_COLUMNS[1:])
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "register"))
    counts = jobs.export_citizens(spark, str(tmp_path / "register"), str(tmp_path / "export")).collect()
    assert sorted(map(tuple, counts)) == [("", 1), ("IĞDIR", 1)]
    assert sorted(map(tuple, jobs.read_export(spark, str(tmp_path / "export")).collect())) == rows[1:]


def test_surname_changes_read_only_what_they_compare(spark):
    plan = jobs.surname_changes(spark, scale_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<uid:bigint,last_name:string>" in plan


def test_slow_outliers_against_exact_medians(spark):
    import statistics

    runs = [(i, "h", "CPU", 10, t) for i, t in enumerate([1.0, 1.1, 0.9, 1.05, 5.0, 1.0, None])]
    runs += [(100 + i, "h", "GPU", 10, t) for i, t in enumerate([2.0, 2.2, 9.0])]
    df = spark.createDataFrame(runs, "run_id long, host string, device string, vector_length long, real_s double")
    got = {r["run_id"]: r for r in bench.slow_outliers(df).collect()}
    cpu_med = statistics.median_low([t for *_, t in runs[:7] if t is not None])
    assert set(got) == {4, 102}
    assert got[4]["median_s"] == cpu_med


def test_crossover_of_two_lines(spark):
    lines = spark.createDataFrame([("CPU", 0.1, 0.5), ("GPU", 0.3, 0.4)],
                                  "device string, intercept double, slope_per_1e7 double")
    row = bench.crossover(lines).collect()[0]
    assert abs(row["crossover_length"] - 2e7) < 1e-6 and row["faster_above"] == "GPU"
