"""Overviews, extract comparison, spellings, misread numbers and broken extracts, on hand-worked rows.

All values are made up for the tests.
"""

from __future__ import annotations

import json
import random

import pytest

from crashlens.model import CHARGES, UNITS, CrashTables
from crashlens.plans import batch, cleaning, overviews
from crashlens.sources.csv import sort_out_crash_csv
from tests.tables import person, rows, table, tables, unit

KILLED = {"PRSN_INJRY_SEV_ID": "KILLED"}


def test_crash_table_adds_up_each_table_by_itself(spark):
    given = tables(
        spark,
        persons=[person(1, 1, **KILLED), person(1, 1, PRSN_INJRY_SEV_ID="POSSIBLE INJURY"), person(1, None, PRSN_NBR=None),
                 person(1, 2, PRSN_INJRY_SEV_ID="POSSIBLE INJURY"), person(2, 1, PRSN_INJRY_SEV_ID="killed ")],
        units=[unit(1, 1, VEH_DMAG_SCL_2_ID="DAMAGED 6"), unit(1, 1), unit(1, 2), unit(3, 1, VEH_DMAG_SCL_1_ID="DAMAGED 4")],
        charges=[{"CRASH_ID": 1, "CHARGE": "Speeding"}] * 2 + [{"CRASH_ID": 1, "CHARGE": None}, {"CRASH_ID": 4, "CHARGE": "DUI"}],
        damages=[{"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE"}, {"CRASH_ID": 5}],
    )
    assert rows(overviews.crash_case_table(given)) == [
        (1, 2, 3, 1, 1, 2, 1, True, True), (2, 0, 1, 0, 0, 0, 0, False, False), (3, 1, 0, 0, 0, 0, 0, False, False),
        (4, 0, 0, 0, 0, 1, 0, False, False), (5, 0, 0, 0, 0, 0, 1, False, False),
    ]


def test_cube_equals_counting_each_subtotal(spark):
    chance = random.Random(2)
    units = [unit(chance.randrange(6), chance.randrange(3), VEH_LIC_STATE_ID=chance.choice(["CO", None, "NA"]),
                  VEH_BODY_STYL_ID=chance.choice(['V"AN', None]), VEH_MAKE_ID=chance.choice(["KIA", "BMW"])) for _ in range(25)]
    persons = [person(chance.randrange(7), chance.randrange(3), PRSN_INJRY_SEV_ID=chance.choice(["KILLED", None])) for _ in range(12)]
    pairs = []
    for u in units:
        met = [p["PRSN_INJRY_SEV_ID"] for p in persons if (p["CRASH_ID"], p["UNIT_NBR"]) == (u["CRASH_ID"], u["UNIT_NBR"])] or [None]
        pairs += [((u["VEH_LIC_STATE_ID"], u["VEH_BODY_STYL_ID"], u["VEH_MAKE_ID"], sev), u["CRASH_ID"], u["UNIT_NBR"]) for sev in met]
    expected: dict = {}
    for totalled in range(16):
        for labels, crash, number in pairs:
            key = (totalled, *[None if totalled >> (3 - i) & 1 else label for i, label in enumerate(labels)])
            expected.setdefault(key, set()).add((crash, number))
    found = overviews.crash_cube(table(spark, UNITS, units), table(spark, "crash_persons", persons)).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == {k: (len({c for c, _ in v}), len(v)) for k, v in expected.items()}


def test_risk_profile(spark):
    persons = table(spark, "crash_persons", [
        person(1, 1, PRSN_GNDR_ID="MALE", **KILLED), person(1, 1, PRSN_GNDR_ID="FEMALE"),  # one person with two values
        person(2, 1, PRSN_GNDR_ID="MALE"), person(3, 9, PRSN_GNDR_ID=None, **KILLED), person(4, 1, PRSN_GNDR_ID="NA"),
    ])
    units = table(spark, UNITS, [unit(1, 1, VEH_BODY_STYL_ID="VAN"), unit(2, 1), unit(4, 1, VEH_BODY_STYL_ID="VAN")])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in overviews.fatality_risk_profile(persons, units).collect()}
    assert found["PRSN_GNDR_ID", "MALE"] == (2, 1, 0.5, 1.0)
    assert found["PRSN_GNDR_ID", "FEMALE"] == (1, 1, 1.0, 3.0)
    assert found["PRSN_GNDR_ID", None] == (1, 1, 1.0, 3.0)
    assert found["PRSN_TYPE_ID", None] == (4, 2, 0.5, None)  # nobody else
    assert found["VEH_BODY_STYL_ID", "VAN"] == (2, 1, 0.5, 1.0)
    assert found["VEH_BODY_STYL_ID", None] == (1, 0, 0.0, 0.0)  # crash 3 has no such unit, so no value


def test_collision_partners(spark):
    units = [unit(1, 1, VEH_BODY_STYL_ID="VAN"), unit(1, 1, VEH_BODY_STYL_ID="BUS"), unit(1, 2, VEH_BODY_STYL_ID="VAN"),
             unit(1, 3, VEH_BODY_STYL_ID="NA"), unit(2, 1, VEH_BODY_STYL_ID="VAN"), unit(2, 1, VEH_BODY_STYL_ID="BUS")]
    persons = [person(1, 1, **KILLED), person(1, 1, PRSN_NBR=None, **KILLED), person(1, 2, **KILLED), person(2, 1, **KILLED)]
    found = overviews.collision_partner_deaths(table(spark, UNITS, units), table(spark, "crash_persons", persons * 2))
    assert rows(found) == [("BUS", "VAN", 1, 2), ("VAN", "BUS", 1, 1), ("VAN", "VAN", 1, 3)]


def test_commonest_spelling_replaces_the_others(spark):
    styles = ["VAN", "Van ", "VAN", " van", "PICK  UP", "pick up", "NA", None, "SUV\t", "SUV"]
    given = tables(spark, units=[unit(i, 1, VEH_BODY_STYL_ID=s) for i, s in enumerate(styles)], charges=[{"CRASH_ID": 1, "CHARGE": "x"}])
    variants = cleaning.label_variants(given)
    style = "VEH_BODY_STYL_ID"
    assert rows(variants) == [(UNITS, style, " van", "VAN", 1), (UNITS, style, "Van ", "VAN", 1), (UNITS, style, "pick up", "PICK  UP", 1)]
    cleaned = cleaning.with_replaced_labels(given, variants)
    assert [r[8] for r in rows(cleaned.units)] == ["VAN"] * 4 + ["PICK  UP"] * 2 + ["NA", None, "SUV\t", "SUV"]
    assert cleaned.charges.columns == given.charges.columns and cleaning.label_variants(cleaned).count() == 0


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misread_vins_equal_comparing_all_pairs(spark):
    chance = random.Random(1)
    vins = ["".join(chance.choices("AB", k=chance.randrange(6))) for _ in range(60)] + ["UNKNOWN"] * 50 + ["UNKNOWM", "Ü1", "Ü", None, "12", "21"]
    crashes: dict = {}
    for i, vin in enumerate(vins):
        if vin is not None:
            crashes.setdefault(vin, set()).add(i // 2)
    expected = {(a, b, len(crashes[a]), len(crashes[b])) for a in crashes for b in crashes if a < b and _one_apart(a, b)}
    found = cleaning.misread_vins(table(spark, UNITS, [unit(i // 2, i, VIN=v) for i, v in enumerate(vins)])).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_shortened_vins_are_shuffled_once_and_as_hashes(spark):
    plan = cleaning.misread_vins(table(spark, UNITS, [unit(1, 1, VIN="AB1")]))._jdf.queryExecution().executedPlan().toString()
    assert len([line for line in plan.splitlines() if "Exchange" in line and "rest#" in line]) == 1
    assert "xxhash64(if ((place#" in plan


def test_broken_records_are_set_aside_as_they_are(spark, tmp_path):
    path = tmp_path / "charges.csv"
    path.write_text('CHARGE,EXTRA,UNIT_NBR,CRASH_ID,PRSN_NBR,CITATION_NBR\n"a, b",1,2,7,,\n"a, b",3,2,7,,\nc,,two,8,,\nd,,1,,1,\nd,,1, ,x,\n,,,9,,\n')
    good, aside = sort_out_crash_csv(spark, str(path), CHARGES, str(tmp_path / "out"))
    assert rows(good) == [(7, 2, None, "a, b", None), (9, None, None, None, None)]
    assert good.dtypes[0] == ("CRASH_ID", "bigint")
    assert [(r["reason"], r["CHARGE"], r["UNIT_NBR"]) for r in aside.orderBy("CHARGE", "PRSN_NBR").collect()] == [
        ("unreadable", "c", "two"), ("missing_key", "d", "1"), ("missing_key", "d", "1")
    ]
    with pytest.raises(ValueError):
        sort_out_crash_csv(spark, "", CHARGES, str(tmp_path / "none"))


def test_the_manifest_comes_from_a_uri_or_the_shipped_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch, "read_extracts", lambda *a, **k: pytest.fail("read before the manifest was found"))
    with pytest.raises(ValueError):
        batch.run_batch_job(spark)
    for name in ("notes.json", "file configs.json"):
        (tmp_path / name).write_text(json.dumps({"from": name}))
        spark.sparkContext.addFile(str(tmp_path / name))
    assert batch.load_manifest(None, spark) == {"from": "file configs.json"}
    assert batch.load_manifest(f"file://{tmp_path}/notes.json", spark) == {"from": "notes.json"}
    with pytest.raises(FileNotFoundError):
        batch.load_manifest(f"file://{tmp_path}/missing.json", spark)


def test_overviews_of_empty_tables(spark):
    none = tables(spark)
    assert overviews.crash_case_table(none).count() == overviews.crash_cube(none.units, none.persons).count() == 0
    assert cleaning.misread_vins(none.units).count() == cleaning.label_variants(CrashTables(*none.by_name().values())).count() == 0
