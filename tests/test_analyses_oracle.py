"""Each analysis equals the SQL of its expected result, run by DuckDB, on whole tables."""

from __future__ import annotations

import os

import pytest

from crashlens import reports as R
from crashlens.plans import analyses as A
from tests.oracle import assert_matches

CASES = {
    "male_fatality_crashes": (R.male_fatality_crashes, A.MALE_FATALITY_CRASHES_SQL),
    "two_wheeler_vins": (R.two_wheeler_vins, A.TWO_WHEELER_VINS_SQL),
    "top_state_female_crashes": (R.top_state_female_crashes, A.TOP_STATE_FEMALE_CRASHES_SQL),
    "injury_make_rank_band": (R.injury_make_rank_band, A.INJURY_MAKE_RANK_BAND_SQL),
    "top_ethnicity_by_body_style": (R.top_ethnicity_by_body_style, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "top_alcohol_zip_codes": (R.top_alcohol_zip_codes, A.TOP_ALCOHOL_ZIP_CODES_SQL),
    "insured_severe_no_property_damage": (
        R.insured_severe_no_property_damage,
        A.INSURED_SEVERE_NO_PROPERTY_DAMAGE_SQL,
    ),
    "top_speeding_makes": (R.top_speeding_makes, A.TOP_SPEEDING_MAKES_SQL),
    "top_car_crash_states": (R.top_car_crash_states, A.TOP_CAR_CRASH_STATES_SQL),
    "top_vehicle_colors": (R.top_vehicle_colors, A.TOP_VEHICLE_COLORS_SQL),
    "headline_summary": (R.headline_summary, A.HEADLINE_SUMMARY_SQL),
    "injury_crashes_by_make": (R.injury_crashes_by_make, A.INJURY_CRASHES_BY_MAKE_SQL),
    "female_crashes_by_state": (R.female_crashes_by_state, None),
    "alcohol_positive_crashes_by_zip": (R.alcohol_positive_crashes_by_zip, A.ALCOHOL_POSITIVE_CRASHES_BY_ZIP_SQL),
    "car_crash_counts_by_state": (R.car_crash_counts_by_state, A.CAR_CRASH_COUNTS_BY_STATE_SQL),
    "speeding_units_by_make": (R.speeding_units_by_make, A.SPEEDING_UNITS_BY_MAKE_SQL),
    "ethnicity_by_body_style_counts": (R.ethnicity_by_body_style_counts, A.ETHNICITY_BY_BODY_STYLE_COUNTS_SQL),
}

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(n for n, (_, sql) in CASES.items() if sql))
def test_matches_sql(spark, data_root, name, scale):
    report, sql = CASES[name]
    folder = os.path.join(data_root, scale)
    assert_matches(report(spark, folder), folder, sql)
