"""Latest-version merges, streamed merges with restarts, incremental loads.
All case rows here are made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from vitalstats.operators.versions import latest_versions
from vitalstats.sources import tables
from vitalstats.sources.sinks import publish, read_current
from vitalstats.streaming.cases import CONFIRMED_DAILY, COVID_DEATHS_BY_MONTH, current_cases, run_case_stream
from vitalstats.streaming.registers import RejectedFile, load_register_files, read_register

T0 = datetime.datetime(2021, 1, 1, 0, 0, 0)


def case(i, minutes, status="Confirmado", died="NO", death_date="", prov=6):
    row = dict.fromkeys(tables.LINE_LIST_COLUMNS)
    row.update(id_evento_caso=i, ultima_actualizacion=T0 + datetime.timedelta(minutes=minutes),
               clasificacion_resumen=status, fallecido=died, fecha_fallecimiento=death_date,
               residencia_pais_nombre="Argentina", residencia_provincia_id=prov, sexo="F", edad=70,
               edad_anios_meses="Años", fecha_apertura="2021-01-02")
    return tuple(row[c] for c in tables.LINE_LIST_COLUMNS)


BASE = [case(1, 0), case(1, 0), case(2, 0), case(3, 5, died="SI", death_date="2021-03-01")]
UPDATES = [case(1, 10, died="SI", death_date="2021-02-10"),  # newer: now a death
           case(2, 0, status="Descartado"),                   # tie: the update wins
           case(3, 1, died="NO"),                             # stale: older than the kept version
           case(4, 3), case(4, 3)]                            # new case, repeated


def frame(spark, rows):
    return spark.createDataFrame(rows, tables.LINE_LIST_SCHEMA)


def expected_current():
    return {1: ("SI", "Confirmado"), 2: ("NO", "Descartado"), 3: ("SI", "Confirmado"), 4: ("NO", "Confirmado")}


def current_status(df):
    return {r.id_evento_caso: (r.fallecido, r.clasificacion_resumen) for r in df.collect()}


def test_latest_versions(spark):
    merged = latest_versions(frame(spark, BASE), frame(spark, UPDATES), "id_evento_caso", "ultima_actualizacion")
    assert merged.count() == 4
    assert current_status(merged) == expected_current()
    again = latest_versions(merged, frame(spark, UPDATES), "id_evento_caso", "ultima_actualizacion")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_versions_are_sorted_only_where_their_case_is(spark):
    merged = latest_versions(frame(spark, BASE), frame(spark, UPDATES), "id_evento_caso", "ultima_actualizacion")
    before_shuffle = merged._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert len(before_shuffle) == 2 and "Sort" in before_shuffle[0] and "Sort" not in before_shuffle[1]


def test_repeats_are_looked_for_where_their_case_is(spark, scratch, monkeypatch):
    from vitalstats.plans import cases
    frame(spark, BASE).write.parquet(f"{scratch}/covid_cases.parquet")
    plans = []
    monkeypatch.setattr(cases, "publish_table", lambda df, base: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    assert sorted(r.id_evento_caso for r in cases.distinct_case_rows(spark, scratch).collect()) == [1, 2, 3]
    assert "Aggregate" not in plans[0].split("Exchange hashpartitioning")[1]


def test_clean_and_quarantined_rows_are_published_apart(spark, scratch):
    from vitalstats.plans.cases import case_validation_quarantine
    spark.createDataFrame([(6, "Buenos Aires")], tables.PROVINCES_SCHEMA).write.parquet(f"{scratch}/provinces.parquet")
    rows = [case(1, 0), case(2, 0, died="SI"), case(2, 0, died="SI"), case(3, 0, prov=7)]
    for k, (kept, expected) in enumerate([(rows, {(2, "death_without_date"), (3, "bad_province")}), ([], set())]):
        frame(spark, kept).write.mode("overwrite").parquet(f"{scratch}/covid_cases.parquet")
        found = case_validation_quarantine(spark, scratch, f"{scratch}/out{k}")
        assert sorted((r.id_evento_caso, r.reason) for r in found.collect()) == sorted(expected)
        published = read_current(spark, f"{scratch}/out{k}")
        assert published.filter("not quarantined").count() == min(len(kept), 1) and published.count() == len(kept)


def write_split(spark, rows, folder, parts):
    for k in range(parts):
        frame(spark, rows[k::parts]).coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    return [os.path.join(folder, f"part{k}") for k in range(parts)]


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_merge_restart_and_counts(spark, scratch, parts):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    dirs = write_split(spark, UPDATES, os.path.join(scratch, "staging"), parts)
    state_dir = os.path.join(scratch, "state")
    views = (COVID_DEATHS_BY_MONTH, CONFIRMED_DAILY)
    # first run sees only the first part, the rerun resumes with the rest
    for d in dirs[:1]:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(inbox, f"{os.path.basename(d)}-{f}"))
    run_case_stream(spark, frame(spark, BASE), inbox, state_dir, views, max_files_per_trigger=1)
    for d in dirs[1:]:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(inbox, f"{os.path.basename(d)}-{f}"))
    run_case_stream(spark, frame(spark, BASE), inbox, state_dir, views, max_files_per_trigger=1, compact_after=2)
    state = run_case_stream(spark, frame(spark, BASE), inbox, state_dir, views, max_files_per_trigger=1)
    assert current_status(current_cases(state)) == expected_current()
    deaths = {(r.prov_id, r.anio_def, r.mes_def): r.n for r in state.read(COVID_DEATHS_BY_MONTH.name).collect()}
    assert deaths == {(6, 2021, 2): 1, (6, 2021, 3): 1}
    daily = {(r.prov_id, r.fecha): r.n for r in state.read(CONFIRMED_DAILY.name).collect()}
    assert daily == {(6, datetime.date(2021, 1, 2)): 3}


def test_a_batch_writes_only_what_it_changes(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    frame(spark, UPDATES).coalesce(1).write.parquet(inbox)
    state = run_case_stream(spark, frame(spark, BASE + [case(i, 0) for i in range(100, 400)]), inbox, os.path.join(scratch, "state"))
    snapshot, changes = state.parts("cases")
    assert snapshot.count() == 303
    assert sorted(r.id_evento_caso for r in changes.collect()) == [1, 2, 4]


@pytest.mark.parametrize("view", [None, CONFIRMED_DAILY, COVID_DEATHS_BY_MONTH])
def test_only_updates_are_stored_on_the_way(spark, scratch, monkeypatch, view):
    from vitalstats.streaming import cases as streams
    stored = []
    monkeypatch.setattr(streams, "materialize", lambda df, kept=streams.materialize: stored.append(kept(df)) or stored[-1])
    inbox = os.path.join(scratch, "inbox")
    frame(spark, UPDATES).coalesce(1).write.parquet(inbox)
    state = run_case_stream(spark, frame(spark, BASE + [case(i, 0) for i in range(100, 400)]), inbox, os.path.join(scratch, "state"), (view,) if view else ())
    # The newest version of each updated case, and those that replace an older one.
    assert [sorted(r.id_evento_caso for r in s.collect()) for s in stored] == [[1, 2, 3, 4], [1, 2, 4]]
    if view:
        expected = view.full(current_cases(state))
        assert sorted(state.read(view.name).collect()) == sorted(expected.collect())


def test_count_streams_keep_only_what_they_count(spark, scratch):
    from vitalstats.streaming import cases as streams
    # Two rows differ only in which of two columns has the text; both are counted, their repeats are not.
    place = [tables.LINE_LIST_COLUMNS.index(c) for c in ("clasificacion", "origen_financiamiento")]
    base = [case(i, 0, died="SI", death_date="2021-03-01") for i in range(20)]
    base += [tuple("x" if i == k else v for i, v in enumerate(base[0])) for k in place] * 2
    frame(spark, base).write.parquet(f"{scratch}/covid_cases.parquet")
    frame(spark, [case(1, 7)]).write.parquet(f"{scratch}/case_updates.parquet")
    for view, expected in ((COVID_DEATHS_BY_MONTH, 21), (CONFIRMED_DAILY, 22)):
        state = streams._streamed(spark, scratch, view.name, (view,))
        assert [r.n for r in state.read(view.name).collect()] == [expected]
        for path in state.tables["cases"]:
            assert set(spark.read.parquet(path).columns) == {"id_evento_caso", "ultima_actualizacion", "bucket", *view.columns}


def test_streamed_table_equals_the_merged_one_and_resumes(spark, scratch):
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir
    from vitalstats.plans.cases import case_snapshot_upsert
    from vitalstats.streaming.cases import case_updates_stream_merge
    streamed = case_updates_stream_merge(spark, data_dir("odd"))
    assert_same_rows(map(tuple, streamed.collect()), map(tuple, case_snapshot_upsert(spark, data_dir("odd")).collect()))
    # A second run finds the finished state and reads the same files.
    assert sorted(case_updates_stream_merge(spark, data_dir("odd")).inputFiles()) == sorted(streamed.inputFiles())


def test_a_registered_stream_goes_on_with_new_files(spark, scratch):
    from vitalstats.streaming import cases as streams
    base = [case(i, 0) for i in range(1, 500)]
    frame(spark, base).write.parquet(f"{scratch}/covid_cases.parquet")
    frame(spark, [case(1, 5, died="SI")]).write.parquet(f"{scratch}/case_updates.parquet")
    first = streams._streamed(spark, scratch, "job")
    frame(spark, [case(2, 7, died="SI"), case(1, 3)]).write.mode("append").parquet(f"{scratch}/case_updates.parquet")
    second = streams._streamed(spark, scratch, "job")
    assert (second.folder, second.last_epoch) == (first.folder, first.last_epoch + 1)
    assert second.tables["cases"][:-1] == first.tables["cases"] and [r.id_evento_caso for r in second.parts("cases")[-1].collect()] == [2]
    ids = streams.in_buckets(frame(spark, [case(2, 7)])).select("id_evento_caso", "bucket")
    read = streams.current_cases(second, ids)
    assert [(r.id_evento_caso, r.fallecido) for r in read.collect()] == [(2, "SI")]
    assert f"PartitionFilters: [isnotnull(bucket" in read._jdf.queryExecution().toString()
    assert {r.id_evento_caso: r.fallecido for r in streams.current_cases(second).collect()} == {r[0]: "SI" if r[0] < 3 else "NO" for r in base}


def test_the_annual_register_grows_as_files_arrive(spark, scratch):
    from tests.conftest import data_dir
    from vitalstats.streaming.registers import annual_deaths_incremental_load
    early, late = (spark.read.parquet(f"{data_dir('odd')}/{t}.parquet") for t in ("annual_deaths", "annual_deaths_2023"))
    early.write.parquet(f"{scratch}/annual_deaths.parquet")
    first = annual_deaths_incremental_load(spark, scratch)
    assert first.count() == early.count()
    late.write.parquet(f"{scratch}/annual_deaths_2023.parquet")
    second = annual_deaths_incremental_load(spark, scratch)
    assert second.count() == early.count() + late.count() and set(first.inputFiles()) < set(second.inputFiles())
    # A corrected file replaces its own rows.
    late.limit(5).write.mode("append").parquet(f"{scratch}/annual_deaths_2023.parquet")
    third = annual_deaths_incremental_load(spark, scratch)
    assert third.count() == early.count() + late.count() + 5 and set(first.inputFiles()) < set(third.inputFiles())


def test_repeated_loads_skip_loaded_files_and_replace_outputs(spark):
    from tests.conftest import data_dir
    from vitalstats.plans.population import population_table
    from vitalstats.sources.sinks import log_records, output_folder
    from vitalstats.streaming.registers import annual_deaths_incremental_load
    first, second = (annual_deaths_incremental_load(spark, data_dir("odd")) for _ in range(2))
    assert sorted(first.inputFiles()) == sorted(second.inputFiles())
    base = output_folder(spark, "population_table", data_dir("odd"))
    for runs in (1, 2):
        population_table(spark, data_dir("odd"))
        assert log_records(spark, base).count() == runs


def test_publish_keeps_old_versions(spark, scratch):
    base = os.path.join(scratch, "out")
    first = publish(spark.range(3), base)
    publish(spark.range(5), base)
    assert read_current(spark, base).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_incremental_register_load(spark, scratch):
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    spark.createDataFrame([(2020, 6, "x", "E11", "c", 1, "femenino", "02.De 15 a 34 anios", 3)] * 2,
                          tables.ANNUAL_REGISTER_SCHEMA).write.parquet(a)
    spark.createDataFrame([(2023, 1, "femenino", "E10")], "anio int, cantidad long, SEXO string, `CIE10 causa id` string") \
        .withColumns({"sexo_id": F.lit(2), "jurisdiccion_de_residencia_id": F.lit(2),
                      "jurisdicion_residencia_nombre": F.lit("y"), "cie10_clasificacion": F.lit("c"),
                      "grupo_edad": F.lit("03.De 35 a 54 anios")}).write.parquet(b)
    reg = os.path.join(scratch, "register")
    load_register_files(spark, [("a", a)], reg)
    out = load_register_files(spark, [("a", a), ("b", b)], reg)
    assert out.count() == 3
    assert load_register_files(spark, [("a", a), ("b", b)], reg).count() == 3
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([(1,)], "unexpected int").write.parquet(bad)
    with pytest.raises(RejectedFile):
        load_register_files(spark, [("bad", bad)], reg)
    assert read_register(spark, reg).count() == 3


def test_cause_stream_matches_batch_table(spark):
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir
    from vitalstats.plans.causes import cause_deaths_monthly
    from vitalstats.streaming.registers import cause_deaths_stream
    folder = data_dir("odd")
    streamed = cause_deaths_stream(spark, folder)
    batch = cause_deaths_monthly(spark, folder)
    assert_same_rows([tuple(r) for r in streamed.select(*batch.columns).collect()],
                     [tuple(r) for r in batch.collect()])
