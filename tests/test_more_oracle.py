"""Breakdowns, data-quality views, joins and operator summaries equal the SQL of their expected result."""

from __future__ import annotations

import os

import pytest

from crashlens import reports as R
from crashlens.plans import analyses as A
from crashlens.plans import breakdowns as B
from crashlens.plans import overviews as O
from crashlens.plans import quality as Q
from crashlens.plans import relations as J
from crashlens.plans import row_filters as RF
from crashlens.plans import unit_summaries as S
from tests.oracle import assert_matches

CASES = {
    "female_crashes_by_state": (R.female_crashes_by_state, A.FEMALE_CRASHES_BY_STATE_SQL),
    "fatal_crashes_by_body_style": (R.fatal_crashes_by_body_style, B.FATAL_CRASHES_BY_BODY_STYLE_SQL),
    "two_wheeler_fatal_crashes": (R.two_wheeler_fatal_crashes, B.TWO_WHEELER_FATAL_CRASHES_SQL),
    "uninsured_severe_car_crashes": (R.uninsured_severe_car_crashes, B.UNINSURED_SEVERE_CAR_CRASHES_SQL),
    "top_make_per_body_style": (R.top_make_per_body_style, B.TOP_MAKE_PER_BODY_STYLE_SQL),
    "injury_severity_by_gender": (R.injury_severity_by_gender, B.INJURY_SEVERITY_BY_GENDER_SQL),
    "repeat_crash_vins": (R.repeat_crash_vins, B.REPEAT_CRASH_VINS_SQL),
    "licence_vs_registration_state": (R.licence_vs_registration_state, B.LICENCE_VS_REGISTRATION_STATE_SQL),
    "speeding_units_by_licence_type": (R.speeding_units_by_licence_type, B.SPEEDING_UNITS_BY_LICENCE_TYPE_SQL),
    "no_damage_property_crashes": (R.no_damage_property_crashes, B.NO_DAMAGE_PROPERTY_CRASHES_SQL),
    "top_damaged_property_texts": (R.top_damaged_property_texts, B.TOP_DAMAGED_PROPERTY_TEXTS_SQL),
    "top_charge_texts": (R.top_charge_texts, B.TOP_CHARGE_TEXTS_SQL),
    "speeding_make_leader_by_state": (R.speeding_make_leader_by_state, B.SPEEDING_MAKE_LEADER_BY_STATE_SQL),
    "severe_damage_crashes_by_make": (R.severe_damage_crashes_by_make, B.SEVERE_DAMAGE_CRASHES_BY_MAKE_SQL),
    "killed_persons_by_make": (R.killed_persons_by_make, B.KILLED_PERSONS_BY_MAKE_SQL),
    "top_contributing_factors": (R.top_contributing_factors, B.TOP_CONTRIBUTING_FACTORS_SQL),
    "driver_age_band_fatalities": (R.driver_age_band_fatalities, B.DRIVER_AGE_BAND_FATALITIES_SQL),
    "crash_case_table": (R.crash_case_table, O.CRASH_CASE_TABLE_SQL),
    "crash_dashboard_cube": (R.crash_dashboard_cube, O.CRASH_CUBE_SQL),
    "fatality_risk_profile": (R.fatality_risk_profile, O.FATALITY_RISK_PROFILE_SQL),
    "collision_partner_deaths": (R.collision_partner_deaths, O.COLLISION_PARTNER_DEATHS_SQL),
    "dedupe_rows": (R.dedupe_rows, Q.DEDUPE_ROWS_SQL),
    "unmatched_person_unit_keys": (R.unmatched_person_unit_keys, Q.UNMATCHED_PERSON_UNIT_KEYS_SQL),
    "units_per_crash_histogram": (R.units_per_crash_histogram, Q.UNITS_PER_CRASH_HISTOGRAM_SQL),
    "join_person_unit": (R.join_person_unit, J.JOIN_PERSON_UNIT_SQL),
    "join_person_unit_outer": (R.join_person_unit_outer, J.JOIN_PERSON_UNIT_OUTER_SQL),
    "join_unit_damage": (R.join_unit_damage, J.JOIN_UNIT_DAMAGE_SQL),
    "join_person_unit_charge": (R.join_person_unit_charge, J.JOIN_PERSON_UNIT_CHARGE_SQL),
    "body_style_make_pairs": (R.body_style_make_pairs, S.BODY_STYLE_MAKE_PAIRS_SQL),
    "unit_rows_by_colour": (R.unit_rows_by_colour, S.UNIT_ROWS_BY_COLOUR_SQL),
    "units_by_injury_severity": (R.units_by_injury_severity, S.UNITS_BY_INJURY_SEVERITY_SQL),
    "crashes_by_style_and_colour": (R.crashes_by_style_and_colour, S.CRASHES_BY_STYLE_AND_COLOUR_SQL),
    "state_rank_band": (R.state_rank_band, S.STATE_RANK_BAND_SQL),
    "top_colour_per_style": (R.top_colour_per_style, S.TOP_COLOUR_PER_STYLE_SQL),
    "top_charges_by_rows": (R.top_charges_by_rows, S.TOP_CHARGES_BY_ROWS_SQL),
    "speeding_charges": (R.speeding_charges, S.SPEEDING_CHARGES_SQL),
    "units_in_top_colours": (R.units_in_top_colours, S.UNITS_IN_TOP_COLOURS_SQL),
    "person_gender_columns": (R.person_gender_columns, RF.PERSON_GENDER_COLUMNS_SQL),
    "killed_male_rows": (R.killed_male_rows, RF.KILLED_MALE_ROWS_SQL),
    "known_make_rows": (R.known_make_rows, RF.KNOWN_MAKE_ROWS_SQL),
    "car_rows": (R.car_rows, RF.CAR_ROWS_SQL),
    "insured_rows": (R.insured_rows, RF.INSURED_ROWS_SQL),
    "rows_with_vin": (R.rows_with_vin, RF.ROWS_WITH_VIN_SQL),
    "severe_damage_rows": (R.severe_damage_rows, RF.SEVERE_DAMAGE_ROWS_SQL),
    "car_crash_states_by_count": (R.car_crash_states_by_count, RF.CAR_CRASH_STATES_BY_COUNT_SQL),
    "style_make_pairs_sorted": (R.style_make_pairs_sorted, RF.STYLE_MAKE_PAIRS_SORTED_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, scale):
    report, sql = CASES[name]
    folder = os.path.join(data_root, scale)
    assert_matches(report(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ["car_crash_states_by_count", "style_make_pairs_sorted"])
def test_sorted_reports_keep_their_order(spark, data_root, name):
    from tests.oracle import duck_rows

    report, sql = CASES[name]
    folder = os.path.join(data_root, "odd")
    got = [tuple(r) for r in report(spark, folder).collect()]
    assert got == duck_rows(folder, sql)
