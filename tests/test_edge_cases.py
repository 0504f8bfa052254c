"""Hand-built tables, one per trap in how the analyses are defined.

Every row here is made up for the test.
"""

from __future__ import annotations

import pytest

from crashlens.operators.aggregates import count_distinct_by, count_entities_by
from crashlens.plans import analyses as A
from crashlens.plans import breakdowns as B
from crashlens.plans import quality as Q
from crashlens.plans import relations as J
from tests.tables import person, rows, table, tables, unit

CAR = "PASSENGER CAR, 4-DOOR"


def test_male_fatalities_one_row_per_crash(spark):
    t = tables(
        spark,
        persons=[
            person(1, 1, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE"),
            person(1, 2, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE"),
            person(1, 2, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE"),
            person(2, 1, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="FEMALE"),
            person(2, 2, PRSN_INJRY_SEV_ID="POSSIBLE INJURY", PRSN_GNDR_ID="MALE"),
            person(3, 1, PRSN_INJRY_SEV_ID="Killed", PRSN_GNDR_ID="MALE"),
            person(4, 1, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE "),
            person(5, 1, PRSN_INJRY_SEV_ID=None, PRSN_GNDR_ID="MALE"),
        ],
    )
    assert rows(A.male_fatality_crashes(t.persons)) == [(1,)]


def test_two_wheeler_vins_exact_and_distinct(spark):
    t = tables(
        spark,
        units=[
            unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN="ABC"),
            unit(2, 1, VEH_BODY_STYL_ID="POLICE MOTORCYCLE", VIN="ABC"),
            unit(3, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN=None),
            unit(4, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN="SHORT1"),
            unit(5, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN="abc"),
            unit(6, 1, VEH_BODY_STYL_ID="MOTORCYCLE ", VIN="TRAILING"),
            unit(7, 1, VEH_BODY_STYL_ID=CAR, VIN="CARVIN"),
        ],
    )
    assert rows(A.two_wheeler_vins(t.units)) == [("ABC",), ("SHORT1",), ("abc",)]


def test_top_female_state_counts_crashes_not_persons(spark):
    t = tables(
        spark,
        persons=[
            person(1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Texas"),
            person(1, 2, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Texas"),
            person(2, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah"),
            person(3, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah"),
            person(4, 1, PRSN_GNDR_ID="Female", DRVR_LIC_STATE_ID="Texas"),
            person(5, 1, PRSN_GNDR_ID="Female", DRVR_LIC_STATE_ID="Texas"),
        ],
    )
    assert rows(A.top_state_female_crashes(t.persons)) == [("Utah", 2)]


def test_top_female_state_tie_and_empty(spark):
    t = tables(
        spark,
        persons=[
            person(1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah"),
            person(2, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Texas"),
        ],
    )
    assert rows(A.top_state_female_crashes(t.persons)) == [("Texas", 1)]
    empty = tables(spark, persons=[person(1, 1, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="Utah")])
    assert rows(A.top_state_female_crashes(empty.persons)) == []
    summary = A.headline_summary(empty.persons, empty.units, empty.damages).collect()
    assert [tuple(r) for r in summary] == [(0, 0, None, 0)]


def _injury_tables(spark, counts):
    """Makes with the given number of injury crashes each (one unit per crash)."""
    persons, units = [], []
    crash = 100
    for make, n in counts.items():
        for _ in range(n):
            crash += 1
            units.append(unit(crash, 1, VEH_MAKE_ID=make))
            persons.append(person(crash, 1, PRSN_INJRY_SEV_ID="POSSIBLE INJURY"))
    return tables(spark, persons=persons, units=units)


def test_rank_band_keeps_ties_and_skips_na(spark):
    counts = {"NA": 30, "M1": 20, "M2": 19, "M3": 18, "M4": 17, "T5a": 16, "T5b": 16}
    counts.update({f"R{i:02d}": 15 - i for i in range(0, 10)})  # ranks 6..15
    counts.update({"T15b": 6, "LOW": 5})  # T15b ties rank 15, LOW is rank 16
    t = _injury_tables(spark, counts)
    got = {r[0] for r in A.injury_make_rank_band(t.persons, t.units).collect()}
    want = {"T5a", "T5b", "T15b"} | {f"R{i:02d}" for i in range(10)}
    assert got == want


def test_rank_band_empty_with_few_counts(spark):
    t = _injury_tables(spark, {"A": 3, "B": 2, "C": 1, "D": 1})
    assert rows(A.injury_make_rank_band(t.persons, t.units)) == []


def test_rank_band_counts_crashes_not_persons(spark):
    # Two injured persons on one unit and a killed person on another unit of
    # the same crash: still one crash for the make.
    t = tables(
        spark,
        persons=[
            person(1, 1, PRSN_INJRY_SEV_ID="KILLED"),
            person(1, 1, PRSN_NBR=2, PRSN_INJRY_SEV_ID="INCAPACITATING INJURY"),
            person(1, 2, PRSN_INJRY_SEV_ID="KILLED"),
            person(2, 1, PRSN_INJRY_SEV_ID="NOT INJURED"),
        ],
        units=[unit(1, 1, VEH_MAKE_ID="FORD"), unit(1, 2, VEH_MAKE_ID="FORD"), unit(2, 1, VEH_MAKE_ID="FORD")],
    )
    assert rows(A.injury_crashes_by_make(t.persons, t.units)) == [("FORD", 1, 1)]


def test_ethnicity_leaders_ties_and_units_without_persons(spark):
    t = tables(
        spark,
        units=[
            unit(1, 1, VEH_BODY_STYL_ID="VAN"),
            unit(2, 1, VEH_BODY_STYL_ID="VAN"),
            unit(3, 1, VEH_BODY_STYL_ID="BUS"),
            unit(4, 1, VEH_BODY_STYL_ID="UNKNOWN"),
            unit(5, 1, VEH_BODY_STYL_ID=None),
        ],
        persons=[
            person(1, 1, PRSN_ETHNICITY_ID="WHITE"),
            person(2, 1, PRSN_ETHNICITY_ID="BLACK"),
            person(4, 1, PRSN_ETHNICITY_ID="WHITE"),
            person(9, 1, PRSN_ETHNICITY_ID="ASIAN"),
        ],
    )
    got = [tuple(r) for r in A.top_ethnicity_by_body_style(t.units, t.persons).collect()]
    assert got == [("BUS", None), ("VAN", "BLACK"), ("VAN", "WHITE")]


def test_alcohol_zip_exact_result_cars_and_leading_zeros(spark):
    t = tables(
        spark,
        persons=[
            person(1, 1, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="00501"),
            person(2, 1, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="00501"),
            person(3, 1, PRSN_ALC_RSLT_ID="POSITIVE", DRVR_ZIP="11111"),
            person(4, 1, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="22222"),
            person(5, 1, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP=None),
        ],
        units=[
            unit(1, 1, VEH_BODY_STYL_ID=CAR),
            unit(2, 1, VEH_BODY_STYL_ID="VAN"),
            unit(3, 1, VEH_BODY_STYL_ID=CAR),
            unit(4, 1, VEH_BODY_STYL_ID="PICKUP"),
            unit(5, 1, VEH_BODY_STYL_ID=CAR),
        ],
    )
    assert rows(A.top_alcohol_zip_codes(t.persons, t.units)) == [("00501", 2)]


def _severe_car(crash, unit_nbr=1, **cols):
    base = dict(VEH_DMAG_SCL_1_ID="DAMAGED 6", VEH_BODY_STYL_ID=CAR, FIN_RESP_TYPE_ID="PROOF OF LIABILITY INSURANCE")
    base.update(cols)
    return unit(crash, unit_nbr, **base)


def test_insured_severe_no_damage_texts(spark):
    t = tables(
        spark,
        units=[
            _severe_car(1), _severe_car(2), _severe_car(3), _severe_car(4), _severe_car(5),
            _severe_car(6),
            _severe_car(7, VEH_DMAG_SCL_1_ID=None, VEH_DMAG_SCL_2_ID="DAMAGED 7 HIGHEST"),
            _severe_car(8, FIN_RESP_TYPE_ID=None),
            _severe_car(9, FIN_RESP_TYPE_ID="NA"),
            _severe_car(10, VEH_DMAG_SCL_1_ID="damaged 5"),
            # Crash 11: the badly damaged unit is uninsured, another unit is insured.
            _severe_car(11, 1, FIN_RESP_TYPE_ID="NA"),
            _severe_car(11, 2, VEH_DMAG_SCL_1_ID="DAMAGED 1 MINIMUM"),
        ],
        damages=[
            {"CRASH_ID": 1, "DAMAGED_PROPERTY": "Curb - no damage"},
            {"CRASH_ID": 2, "DAMAGED_PROPERTY": "NONE"},
            {"CRASH_ID": 3, "DAMAGED_PROPERTY": None},
            {"CRASH_ID": 5, "DAMAGED_PROPERTY": "NO DAMAGE"},
            {"CRASH_ID": 5, "DAMAGED_PROPERTY": "FENCE"},
            {"CRASH_ID": 6, "DAMAGED_PROPERTY": "NO DAMAGES"},
            {"CRASH_ID": 7, "DAMAGED_PROPERTY": "no damage"},
            {"CRASH_ID": 8, "DAMAGED_PROPERTY": "NO DAMAGE"},
            {"CRASH_ID": 9, "DAMAGED_PROPERTY": "NO DAMAGE"},
            {"CRASH_ID": 10, "DAMAGED_PROPERTY": "NO DAMAGE"},
            {"CRASH_ID": 11, "DAMAGED_PROPERTY": "NO DAMAGE"},
        ],
    )
    assert rows(A.insured_severe_no_property_damage(t.units, t.damages)) == [(1,), (5,), (6,), (7,)]


def _speeding_setup(spark, extra_units=(), extra_persons=(), extra_charges=()):
    units = [unit(1, 1, VEH_MAKE_ID="HONDA", VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="CO", VEH_BODY_STYL_ID=CAR)]
    persons = [person(1, 1, DRVR_LIC_TYPE_ID="DRIVER LICENSE")]
    charges = [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "unsafe speed"}]
    return tables(
        spark,
        persons=persons + list(extra_persons),
        units=units + list(extra_units),
        charges=charges + list(extra_charges),
    )


def test_speeding_unit_counted_once_and_any_style(spark):
    t = _speeding_setup(
        spark,
        extra_units=[unit(2, 1, VEH_MAKE_ID="YAMAHA", VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="CO",
                          VEH_BODY_STYL_ID="MOTORCYCLE")],
        extra_persons=[person(2, 1, DRVR_LIC_TYPE_ID="OCCUPATIONAL")],
        extra_charges=[{"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": "SPEEDING"},
                       {"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": "FAIL TO CONTROL SPEED"}],
    )
    got = rows(A.top_speeding_makes(t.persons, t.units, t.charges, with_metrics=True))
    assert got == [("HONDA", 1), ("YAMAHA", 1)]


def test_speeding_charge_on_other_unit_does_not_count(spark):
    t = tables(
        spark,
        units=[unit(1, 1, VEH_MAKE_ID="FORD", VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="CO", VEH_BODY_STYL_ID=CAR),
               unit(1, 2, VEH_MAKE_ID="KIA", VEH_COLOR_ID="BLK", VEH_LIC_STATE_ID="CO", VEH_BODY_STYL_ID=CAR)],
        persons=[person(1, 1, DRVR_LIC_TYPE_ID="DRIVER LICENSE"), person(1, 2, DRVR_LIC_TYPE_ID="UNLICENSED")],
        charges=[{"CRASH_ID": 1, "UNIT_NBR": 2, "CHARGE": "SPEEDING"}],
    )
    assert rows(A.top_speeding_makes(t.persons, t.units, t.charges)) == []


def test_null_state_in_top_list_matches_no_unit(spark):
    units = [unit(c, 1, VEH_BODY_STYL_ID=CAR, VEH_LIC_STATE_ID=None, VEH_COLOR_ID="BLK", VEH_MAKE_ID="NULLSTATE")
             for c in range(1, 4)]
    units += [unit(10, 1, VEH_BODY_STYL_ID=CAR, VEH_LIC_STATE_ID="NA", VEH_COLOR_ID="BLK", VEH_MAKE_ID="NASTATE")]
    persons = [person(c, 1, DRVR_LIC_TYPE_ID="DRIVER LICENSE") for c in (1, 2, 3, 10)]
    charges = [{"CRASH_ID": c, "UNIT_NBR": 1, "CHARGE": "SPEEDING"} for c in (1, 2, 3, 10)]
    t = tables(spark, persons=persons, units=units, charges=charges)
    states = rows(A.top_car_crash_states(t.units, k=2))
    assert states == [("NA", 1), (None, 3)]
    assert rows(A.top_speeding_makes(t.persons, t.units, t.charges)) == [("NASTATE",)]


def test_top_colours_dedupe_full_rows_only(spark):
    t = tables(
        spark,
        units=[
            unit(1, 1, VEH_COLOR_ID="RED", VIN="A"),
            unit(1, 1, VEH_COLOR_ID="RED", VIN="A"),
            unit(2, 1, VEH_COLOR_ID="BLU", VIN="B"),
            unit(2, 1, VEH_COLOR_ID="BLU", VIN="C"),
            unit(3, 1, VEH_COLOR_ID="NA"),
            unit(4, 1, VEH_COLOR_ID="NA"),
            unit(5, 1, VEH_COLOR_ID="NA"),
            unit(6, 1, VEH_COLOR_ID=None),
        ],
    )
    assert rows(A.top_vehicle_colors(t.units)) == [("BLU", 2), ("RED", 1)]


def test_entity_and_distinct_counts_treat_null_differently(spark):
    df = spark.createDataFrame([("g", 1), ("g", 1), ("g", None)], "grp string, id int")
    assert rows(count_entities_by(df, ["grp"], ["id"], "n")) == [("g", 2)]
    assert rows(count_distinct_by(df, ["grp"], "id", "n")) == [("g", 1)]


def test_joins_never_match_null_keys(spark):
    t = tables(
        spark,
        persons=[person(1, None, PRSN_INJRY_SEV_ID="KILLED"), person(2, 1)],
        units=[unit(1, 1, VEH_MAKE_ID="FORD"), unit(2, 1, VEH_MAKE_ID="KIA")],
    )
    assert rows(J.join_person_unit(t.persons, t.units)) == [(2, 1, 1, None, "KIA", None)]
    outer = rows(J.join_person_unit_outer(t.persons, t.units))
    assert outer == [(1, 1, None, None, "FORD", None), (1, None, 1, "KILLED", None, None),
                     (2, 1, 1, None, "KIA", None)]
    keys = dict(tuple(r) for r in Q.unmatched_person_unit_keys(t.persons, t.units).collect())
    assert keys == {"both": 1, "person_only": 1, "unit_only": 1}


def test_resubmitted_unit_pairs_twice(spark):
    t = tables(
        spark,
        persons=[person(1, 1), person(1, 1)],
        units=[unit(1, 1, VEH_COLOR_ID="RED"), unit(1, 1, VEH_COLOR_ID="BLU")],
    )
    assert len(rows(J.join_person_unit(t.persons, t.units))) == 2


def test_killed_persons_by_make_counts_both_makes(spark):
    t = tables(
        spark,
        persons=[person(1, 1, PRSN_INJRY_SEV_ID="KILLED"), person(1, 1, PRSN_INJRY_SEV_ID="KILLED")],
        units=[unit(1, 1, VEH_MAKE_ID="FORD"), unit(1, 1, VEH_MAKE_ID="KIA")],
    )
    assert rows(B.killed_persons_by_make(t.persons, t.units)) == [("FORD", 1), ("KIA", 1)]


def test_speeding_charges_filter_unicode_and_case(spark):
    from crashlens.plans.unit_summaries import speeding_charges

    texts = ["Unsafe Speed", "speeding", "SPEEDOMETER INOPERATIVE", "EXCESO DE VELOCIDAD",
             "ＳＰＥＥＤ", "SP​EED", None, "speeding"]
    df = table(spark, "crash_charges", [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": c} for c in texts])
    got = sorted(r.CHARGE for r in speeding_charges(df).collect())
    assert got == ["SPEEDOMETER INOPERATIVE", "Unsafe Speed", "speeding"]


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_rows_change_no_count(spark, copies):
    base = tables(
        spark,
        persons=[person(1, 1, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE", PRSN_ETHNICITY_ID="WHITE")],
        units=[unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN="V1", VEH_MAKE_ID="BMW", VEH_COLOR_ID="BLK")],
    )
    dup = tables(
        spark,
        persons=[person(1, 1, PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE", PRSN_ETHNICITY_ID="WHITE")] * copies,
        units=[unit(1, 1, VEH_BODY_STYL_ID="MOTORCYCLE", VIN="V1", VEH_MAKE_ID="BMW", VEH_COLOR_ID="BLK")] * copies,
    )
    for build in (
        lambda t: A.male_fatality_crashes(t.persons),
        lambda t: A.two_wheeler_vins(t.units),
        lambda t: A.top_ethnicity_by_body_style(t.units, t.persons),
        lambda t: A.top_vehicle_colors(t.units),
        lambda t: B.fatal_crashes_by_body_style(t.persons, t.units),
        lambda t: B.two_wheeler_fatal_crashes(t.persons, t.units),
    ):
        assert rows(build(dup)) == rows(build(base))


def test_full_outer_join_by_parts_equals_full_join(spark):
    from crashlens.operators.joins import full_outer_join

    left = spark.createDataFrame([(1, 1, "a"), (1, None, "b"), (2, 2, "c"), (2, 2, "d"), (None, 5, "e")],
                                 "k1 int, k2 int, l string")
    right = spark.createDataFrame([(1, 1, "x"), (2, 2, "y"), (3, 3, "z"), (None, None, "n"), (2, 2, "w")],
                                  "k1 int, k2 int, r string")
    got = rows(full_outer_join(left, right, ["k1", "k2"]).select("k1", "k2", "l", "r"))
    want = rows(left.join(right, ["k1", "k2"], "full").select("k1", "k2", "l", "r"))
    assert got == want
