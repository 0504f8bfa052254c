"""Streams over files arriving in waves, stopped and restarted from their checkpoints.

The rows are made up for the test; copies of a row arrive in different waves.
"""

from __future__ import annotations

import os
from crashlens.streaming import incremental as S
from crashlens.streaming.ingest import ingest_crash_tables, ingest_table, ingested_row_counts
from tests.tables import person, rows, table, unit


def _waves(spark, name, waves, root):
    """Deliver the waves not delivered yet, each as a new parquet folder."""
    src = os.path.join(root, "arrivals", name)
    for i, wave in enumerate(waves):
        folder = os.path.join(src, f"wave-{i}")
        if not os.path.exists(folder):
            table(spark, name, wave).write.parquet(folder)
    return os.path.join(src, "wave-*")


def test_emit_once_across_batches_and_restarts(spark, tmp_path):
    killed_male = dict(PRSN_INJRY_SEV_ID="KILLED", PRSN_GNDR_ID="MALE")
    first = [person(1, 1, **killed_male), person(1, 2, **killed_male), person(2, 1, PRSN_GNDR_ID="MALE")]
    second = [person(1, 1, **killed_male), person(3, 1, **killed_male), person(2, 1, **killed_male)]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    src = _waves(spark, "crash_persons", [first], str(tmp_path))
    S.stream_male_fatality_crashes(spark, src, out, ckpt).awaitTermination()
    assert rows(spark.read.parquet(out)) == [(1,)]
    # Restart with nothing new: no repeated output.
    S.stream_male_fatality_crashes(spark, src, out, ckpt).awaitTermination()
    assert rows(spark.read.parquet(out)) == [(1,)]
    _waves(spark, "crash_persons", [first, second], str(tmp_path))
    S.stream_male_fatality_crashes(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert rows(spark.read.parquet(out)) == [(1,), (2,), (3,)]


def test_running_counts_count_each_crash_once(spark, tmp_path):
    waves = [
        [person(1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah"),
         person(1, 2, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah")],
        [person(1, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah"),
         person(2, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID=None),
         person(3, 1, PRSN_GNDR_ID="Female", DRVR_LIC_STATE_ID="Utah")],
        [person(4, 1, PRSN_GNDR_ID="FEMALE", DRVR_LIC_STATE_ID="Utah")],
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    src = _waves(spark, "crash_persons", waves[:2], str(tmp_path))
    S.stream_female_crashes_by_state(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert rows(S.current_counts(spark, out)) == [("Utah", 1), (None, 1)]
    _waves(spark, "crash_persons", waves, str(tmp_path))
    S.stream_female_crashes_by_state(spark, src, out, ckpt).awaitTermination()
    assert rows(S.current_counts(spark, out)) == [("Utah", 2), (None, 1)]


def test_stream_joined_to_fixed_units(spark, tmp_path):
    units = table(spark, "crash_units", [unit(1, 1, VEH_MAKE_ID="FORD"), unit(2, 1, VEH_MAKE_ID="NA"),
                                         unit(3, 1, VEH_MAKE_ID="KIA"), unit(3, 2, VEH_MAKE_ID="KIA")])
    waves = [[person(1, 1, PRSN_INJRY_SEV_ID="KILLED"), person(2, 1, PRSN_INJRY_SEV_ID="KILLED")],
             [person(3, 1, PRSN_INJRY_SEV_ID="POSSIBLE INJURY"), person(3, 2, PRSN_INJRY_SEV_ID="KILLED"),
              person(1, 1, PRSN_INJRY_SEV_ID="KILLED")]]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    src = _waves(spark, "crash_persons", waves[:1], str(tmp_path))
    S.stream_injury_crashes_by_make(spark, src, units, out, ckpt).awaitTermination()
    assert rows(S.current_counts(spark, out)) == [("FORD", 1)]
    _waves(spark, "crash_persons", waves, str(tmp_path))
    S.stream_injury_crashes_by_make(spark, src, units, out, ckpt).awaitTermination()
    assert rows(S.current_counts(spark, out)) == [("FORD", 1), ("KIA", 1)]


def test_ingest_keeps_distinct_rows_once(spark, tmp_path):
    a, b = unit(1, 1, VEH_COLOR_ID="RED"), unit(1, 1, VEH_COLOR_ID="BLU")
    src = _waves(spark, "crash_units", [[a, a, b], [a], [b, unit(2, 1)]], str(tmp_path))
    outputs = ingest_crash_tables(
        spark, {"crash_units": src}, str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1
    )
    assert rows(ingested_row_counts(spark, outputs)) == [("crash_units", 3)]


def test_batches_do_not_multiply_with_the_files(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    table(spark, "crash_units", [unit(i, 1) for i in range(60)]).repartition(12).write.parquet(src)
    state = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(state)
    query = ingest_table(spark, "crash_units", src, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [60]
    assert any(name.startswith("rocksdb") for name in query.recentProgress[0]["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(state) == before
