"""Named reports over a folder of crash tables.

Each function takes a ``SparkSession`` and a folder holding
``crash_persons.parquet``, ``crash_units.parquet``, ``crash_charges.parquet``
and ``crash_damages.parquet``, and returns the lazy result DataFrame of one
analysis or operator over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import analyses as A
from crashlens.plans import approximate as X
from crashlens.plans import linkage as L
from crashlens.plans import models as M
from crashlens.plans import overviews as O
from crashlens.plans import breakdowns as B
from crashlens.plans import quality as Q
from crashlens.plans import relations as J
from crashlens.plans import row_filters as RF
from crashlens.plans import unit_summaries as S
from crashlens.sources.parquet import load_tables, read_table


def male_fatality_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.male_fatality_crashes(load_tables(spark, folder).persons)


def two_wheeler_vins(spark: SparkSession, folder: str) -> DataFrame:
    return A.two_wheeler_vins(load_tables(spark, folder).units)


def top_state_female_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_state_female_crashes(load_tables(spark, folder).persons)


def injury_make_rank_band(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.injury_make_rank_band(t.persons, t.units)


def top_ethnicity_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.top_ethnicity_by_body_style(t.units, t.persons)


def top_alcohol_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.top_alcohol_zip_codes(t.persons, t.units)


def insured_severe_no_property_damage(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.insured_severe_no_property_damage(t.units, t.damages)


def top_speeding_makes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.top_speeding_makes(t.persons, t.units, t.charges)


def top_car_crash_states(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_car_crash_states(load_tables(spark, folder).units)


def top_vehicle_colors(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_vehicle_colors(load_tables(spark, folder).units)


def headline_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.headline_summary(t.persons, t.units, t.damages)


def injury_crashes_by_make(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.injury_crashes_by_make(t.persons, t.units)


def female_crashes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.female_crashes_by_state(load_tables(spark, folder).persons)


def alcohol_positive_crashes_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.alcohol_positive_crashes_by_zip(t.persons, t.units)


def car_crash_counts_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.car_crash_counts_by_state(load_tables(spark, folder).units)


def speeding_units_by_make(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.speeding_units_by_make(t.persons, t.units, t.charges)


def ethnicity_by_body_style_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return A.ethnicity_by_body_style_counts(t.units, t.persons)


# Further breakdowns.


def fatal_crashes_by_body_style(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return B.fatal_crashes_by_body_style(t.persons, t.units)


def two_wheeler_fatal_crashes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return B.two_wheeler_fatal_crashes(t.persons, t.units)


def uninsured_severe_car_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return B.uninsured_severe_car_crashes(load_tables(spark, folder).units)


def top_make_per_body_style(spark: SparkSession, folder: str) -> DataFrame:
    return B.top_make_per_body_style(load_tables(spark, folder).units)


def injury_severity_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return B.injury_severity_by_gender(load_tables(spark, folder).persons)


def repeat_crash_vins(spark: SparkSession, folder: str) -> DataFrame:
    return B.repeat_crash_vins(load_tables(spark, folder).units)


def licence_vs_registration_state(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return B.licence_vs_registration_state(t.persons, t.units)


def speeding_units_by_licence_type(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return B.speeding_units_by_licence_type(t.persons, t.charges)


def no_damage_property_crashes(spark: SparkSession, folder: str) -> DataFrame:
    return B.no_damage_property_crashes(load_tables(spark, folder).damages)


def top_damaged_property_texts(spark: SparkSession, folder: str) -> DataFrame:
    return B.top_damaged_property_texts(load_tables(spark, folder).damages)


def top_charge_texts(spark: SparkSession, folder: str) -> DataFrame:
    return B.top_charge_texts(load_tables(spark, folder).charges)


def speeding_make_leader_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return B.speeding_make_leader_by_state(t.units, t.charges)


def severe_damage_crashes_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return B.severe_damage_crashes_by_make(load_tables(spark, folder).units)


def killed_persons_by_make(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return B.killed_persons_by_make(t.persons, t.units)


def top_contributing_factors(spark: SparkSession, folder: str) -> DataFrame:
    return B.top_contributing_factors(load_tables(spark, folder).units)


def driver_age_band_fatalities(spark: SparkSession, folder: str) -> DataFrame:
    return B.driver_age_band_fatalities(load_tables(spark, folder).persons)


# Data quality.


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dedupe_rows(load_tables(spark, folder))


def unmatched_person_unit_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return Q.unmatched_person_unit_keys(t.persons, t.units)


def units_per_crash_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return Q.units_per_crash_histogram(load_tables(spark, folder).units)


# Row-level joins.


def join_person_unit(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return J.join_person_unit(t.persons, t.units)


def join_person_unit_outer(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return J.join_person_unit_outer(t.persons, t.units)


def join_unit_damage(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return J.join_unit_damage(t.units, t.damages)


def join_person_unit_charge(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return J.join_person_unit_charge(t.persons, t.units, t.charges)


# Single-table summaries, one per operator.


def body_style_make_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return S.body_style_make_pairs(load_tables(spark, folder).units)


def unit_rows_by_colour(spark: SparkSession, folder: str) -> DataFrame:
    return S.unit_rows_by_colour(load_tables(spark, folder).units)


def units_by_injury_severity(spark: SparkSession, folder: str) -> DataFrame:
    return S.units_by_injury_severity(load_tables(spark, folder).persons)


def crashes_by_style_and_colour(spark: SparkSession, folder: str) -> DataFrame:
    return S.crashes_by_style_and_colour(load_tables(spark, folder).units)


def state_rank_band(spark: SparkSession, folder: str) -> DataFrame:
    return S.state_rank_band(load_tables(spark, folder).units)


def top_colour_per_style(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_colour_per_style(load_tables(spark, folder).units)


def top_charges_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_charges_by_rows(load_tables(spark, folder).charges)


def speeding_charges(spark: SparkSession, folder: str) -> DataFrame:
    return S.speeding_charges(load_tables(spark, folder).charges)


def units_in_top_colours(spark: SparkSession, folder: str) -> DataFrame:
    return S.units_in_top_colours(load_tables(spark, folder).units)


# Approximate counts.


def approx_female_crashes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_female_crashes_by_state(load_tables(spark, folder).persons)


def approx_injury_crashes_by_make(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return X.approx_injury_crashes_by_make(t.persons, t.units)


def approx_alcohol_zip_crash_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return X.approx_alcohol_zip_crash_counts(t.persons, t.units)


# Crash linkage.


def vin_linked_crash_groups(spark: SparkSession, folder: str) -> DataFrame:
    return L.vin_linked_crash_groups(load_tables(spark, folder).units)


# Row-level selections and orderings.


def person_gender_columns(spark: SparkSession, folder: str) -> DataFrame:
    return RF.person_gender_columns(load_tables(spark, folder).persons)


def killed_male_rows(spark: SparkSession, folder: str) -> DataFrame:
    return RF.killed_male_rows(load_tables(spark, folder).persons)


def known_make_rows(spark: SparkSession, folder: str) -> DataFrame:
    return RF.known_make_rows(load_tables(spark, folder).units)


def car_rows(spark: SparkSession, folder: str) -> DataFrame:
    return RF.car_rows(load_tables(spark, folder).units)


def insured_rows(spark: SparkSession, folder: str) -> DataFrame:
    return RF.insured_rows(load_tables(spark, folder).units)


def rows_with_vin(spark: SparkSession, folder: str) -> DataFrame:
    return RF.rows_with_vin(load_tables(spark, folder).units)


def severe_damage_rows(spark: SparkSession, folder: str) -> DataFrame:
    return RF.severe_damage_rows(load_tables(spark, folder).units)


def car_crash_states_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return RF.car_crash_states_by_count(load_tables(spark, folder).units)


def style_make_pairs_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return RF.style_make_pairs_sorted(load_tables(spark, folder).units)


# Predictive models (fitting runs Spark jobs when called).


def fatal_unit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return M.fatal_unit_classifier(t.units, t.persons)


def injury_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return M.injury_severity_model(t.persons, t.units, t.charges)


def crash_case_table(spark: SparkSession, folder: str) -> DataFrame:
    return O.crash_case_table(load_tables(spark, folder))


def crash_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return O.crash_cube(t.units, t.persons)


def fatality_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Over the rural crash records, where injuries follow the circumstances of the crash."""
    return O.fatality_risk_profile(read_table(spark, folder, "rural_persons"), read_table(spark, folder, "rural_units"))


def collision_partner_deaths(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return O.collision_partner_deaths(t.units, t.persons)
