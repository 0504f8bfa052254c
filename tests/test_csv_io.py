"""CSV extracts in, CSV folders out, and the manifest-driven batch job.

Every file here is written by the test with made-up rows.
"""

from __future__ import annotations

import glob
import json
import os

import pytest

from crashlens.model import SCHEMAS, CrashTables
from crashlens.plans.batch import OUTPUT_KEYS, check_manifest, extract_tables, run_batch_job, stage_distinct_tables
from crashlens.sources.csv import read_crash_csv, read_csv_folder, write_csv_folder
from tests.tables import person, rows, table, unit


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_columns_bound_by_header_name(spark, tmp_path):
    path = _write(
        tmp_path / "units.csv",
        'EXTRA,VEH_COLOR_ID,UNIT_NBR,CRASH_ID,VEH_BODY_STYL_ID,VIN,VEH_MOD_YEAR,VEH_MAKE_ID,UNIT_DESC_ID,'
        'VEH_LIC_STATE_ID,FIN_RESP_TYPE_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,CONTRIB_FACTR_1_ID\n'
        'x,"NA","2","10000001","PASSENGER CAR, 4-DOOR","00501",,"FORD","MOTOR VEHICLE","CO","NA",'
        '"DAMAGED 5",,"NA"\n'
        'x,"NA","2","10000001","PASSENGER CAR, 4-DOOR","00501",,"FORD","MOTOR VEHICLE","CO","NA",'
        '"DAMAGED 5",,"NA"\n'
        'y,"99","3","10000001"," PICKUP ","VIN ""Q""","2004","KIA","MOTOR VEHICLE","co","","","",""\n',
    )
    df = read_crash_csv(spark, str(path), "crash_units")
    names = [f.name for f in SCHEMAS["crash_units"].fields]
    assert df.columns == names
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: r[1])
    assert len(got) == 2
    first, second = got
    assert first[:3] == (10000001, 2, "MOTOR VEHICLE")
    assert first[names.index("VEH_COLOR_ID")] == "NA"
    assert first[names.index("VIN")] == "00501"
    assert first[names.index("VEH_MOD_YEAR")] is None
    assert first[names.index("VEH_BODY_STYL_ID")] == "PASSENGER CAR, 4-DOOR"
    assert second[names.index("VEH_BODY_STYL_ID")] == " PICKUP "
    assert second[names.index("VIN")] == 'VIN "Q"'
    assert second[names.index("VEH_MOD_YEAR")] == 2004


def test_missing_column_and_empty_path_fail(spark, tmp_path):
    path = _write(tmp_path / "d.csv", "CRASH_ID\n1\n")
    with pytest.raises(ValueError):
        read_crash_csv(spark, str(path), "crash_damages")
    with pytest.raises(ValueError):
        read_crash_csv(spark, "", "crash_damages")


def test_sink_overwrites_keeps_header_and_one_part(spark, tmp_path):
    out = str(tmp_path / "result.csv")
    rows = table(spark, "crash_damages", [{"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE, post"},
                                           {"CRASH_ID": 2, "DAMAGED_PROPERTY": "  MAILBOX  "},
                                           {"CRASH_ID": 3, "DAMAGED_PROPERTY": None}])
    write_csv_folder(rows, out)
    write_csv_folder(rows, out)
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1
    back = sorted(tuple(r) for r in read_csv_folder(spark, out, SCHEMAS["crash_damages"]).collect())
    assert back == [(1, "FENCE, post"), (2, "MAILBOX"), (3, None)]
    write_csv_folder(rows.limit(0), out)
    (part,) = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part, encoding="utf-8") as fh:
        assert fh.read().strip() == "CRASH_ID,DAMAGED_PROPERTY"
    with pytest.raises(ValueError):
        write_csv_folder(rows, "")
    with pytest.raises(ValueError):
        write_csv_folder(None, out)


def _csv_of(spark, name, rows, path):
    table(spark, name, rows).coalesce(1).write.mode("overwrite").option("header", "true").option(
        "escape", '"').csv(path)
    return path


def _manifest(spark, tmp_path):
    inputs = {
        "PRIMARY_PERSON_DATA_PATH": _csv_of(spark, "crash_persons", [
            person(1, 1, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="Utah"),
            person(2, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah", DRVR_LIC_TYPE_ID="DRIVER LICENSE",
                   PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="00501"),
        ], str(tmp_path / "in" / "persons")),
        "UNITS_DATA_PATH": _csv_of(spark, "crash_units", [
            unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN="M1", VEH_MAKE_ID="BMW", VEH_COLOR_ID="BLK"),
            unit(2, 1, VEH_BODY_STYL_ID="VAN", VIN="V1", VEH_MAKE_ID="FORD", VEH_COLOR_ID="RED",
                 VEH_LIC_STATE_ID="UT"),
        ], str(tmp_path / "in" / "units")),
        "CHARGES_DATA_PATH": _csv_of(spark, "crash_charges", [
            {"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": "SPEEDING"},
        ], str(tmp_path / "in" / "charges")),
        "DAMAGES_DATA_PATH": _csv_of(spark, "crash_damages", [
            {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"},
        ], str(tmp_path / "in" / "damages")),
    }
    outputs = {key: str(tmp_path / "out" / key) for key in OUTPUT_KEYS}
    return {"INPUT_FILE_PATH": inputs, "OUTPUT_FILE_PATH": outputs, "STAGING_PATH": str(tmp_path / "staging")}


def test_batch_job_writes_eight_folders(spark, tmp_path):
    manifest = _manifest(spark, tmp_path)
    os.makedirs(manifest["OUTPUT_FILE_PATH"]["ANALYSIS_1"])
    _write(os.path.join(manifest["OUTPUT_FILE_PATH"]["ANALYSIS_1"], "part-stale.csv"), "CRASH_ID\n999\n")
    path = _write(tmp_path / "manifest.json", json.dumps(manifest))
    counts = dict(tuple(r) for r in run_batch_job(spark, str(path)).collect())
    assert counts == {"ANALYSIS_1": 1, "ANALYSIS_2": 1, "ANALYSIS_3": 1, "ANALYSIS_4": 0,
                      "ANALYSIS_5": 2, "ANALYSIS_6": 1, "ANALYSIS_7": 0, "ANALYSIS_8": 1}
    for key in OUTPUT_KEYS:
        parts = glob.glob(os.path.join(manifest["OUTPUT_FILE_PATH"][key], "part-*.csv"))
        assert len(parts) == 1
    a1 = spark.read.option("header", "true").csv(manifest["OUTPUT_FILE_PATH"]["ANALYSIS_1"]).collect()
    assert [r.CRASH_ID for r in a1] == ["1"]
    a6 = spark.read.option("header", "true").csv(manifest["OUTPUT_FILE_PATH"]["ANALYSIS_6"]).collect()
    assert [(r.DRVR_ZIP, r.crash_count) for r in a6] == [("00501", "1")]
    # The staging folder the run created is gone; the parent is kept.
    assert os.listdir(manifest["STAGING_PATH"]) == []


def test_only_repeated_rows_are_compared_in_full(spark, tmp_path):
    once = [person(i, i % 3, DRVR_ZIP=None if i % 5 else f"{i:05}") for i in range(500)]
    twice = [person(1000 + i, None, PRSN_NBR=None) for i in range(4)] * 2
    given = table(spark, "crash_persons", once + twice + [person(2000, 1)] * 30).repartition(5)
    staged = stage_distinct_tables(CrashTables(given, given.where("false"), given, given), str(tmp_path / "staged"))
    assert rows(staged.persons) == rows(given.distinct()) and staged.persons.count() == 505
    assert rows(staged.units) == []
    assert staged.distinct_rows and staged.persons.schema == given.schema
    assert spark.read.parquet(str(tmp_path / "staged" / "crash_persons" / "compared")).count() == 5


def test_manifest_paths_checked_before_any_work(spark, tmp_path):
    manifest = _manifest(spark, tmp_path)
    manifest["OUTPUT_FILE_PATH"]["ANALYSIS_8"] = ""
    with pytest.raises(ValueError):
        run_batch_job(spark, manifest)
    assert not os.path.exists(manifest["OUTPUT_FILE_PATH"]["ANALYSIS_1"])
    del manifest["INPUT_FILE_PATH"]["DAMAGES_DATA_PATH"]
    with pytest.raises(ValueError):
        check_manifest(manifest)
    with pytest.raises(ValueError):
        extract_tables(spark, manifest)


def test_bad_integer_fails_strict_read_and_nulls_lenient_read(spark, tmp_path):
    path = _write(tmp_path / "d.csv", 'CRASH_ID,DAMAGED_PROPERTY\n"12x","FENCE"\n"7","NONE"\n')
    with pytest.raises(Exception):
        read_crash_csv(spark, str(path), "crash_damages").collect()
    lenient = sorted(tuple(r) for r in read_crash_csv(spark, str(path), "crash_damages", strict=False).collect()
                     if r.CRASH_ID is not None)
    assert lenient == [(7, "NONE")]
    assert read_crash_csv(spark, str(path), "crash_damages", strict=False).count() == 2


def test_command_line_report_and_batch(spark, tmp_path, data_root, capsys):
    from crashlens.cli import main, report_names

    assert "top_speeding_makes" in report_names()
    out = str(tmp_path / "report")
    assert main(["report", "male_fatality_crashes", "--tables", os.path.join(data_root, "sf0.001"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    manifest = _manifest(spark, tmp_path)
    path = _write(tmp_path / "m.json", json.dumps(manifest))
    assert main(["batch", "--manifest", str(path)]) == 0
    printed = capsys.readouterr().out
    assert "ANALYSIS_1\t1" in printed and "ANALYSIS_8\t1" in printed
