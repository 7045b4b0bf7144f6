"""Validate estimates and models against exact results and held-out data. All sentences are synthetic."""

import logging
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortlake.models.assertions import (
    assertion_accuracy,
    classify_mentions,
    mention_assertion_model,
)
from cohortlake.models.lab_profiles import lab_profile_clusters
from cohortlake.models.long_stay import long_stay_model
from cohortlake.plans.clinical.labs import QUANTILES, approx_lab_percentiles
from cohortlake.plans.warehouse.codes import approx_patients_per_code
from tests.support import (
    assert_rows_equal,
    parse_ts,
    create_df,
    note,
    run_sql,
    get_sample_warehouse_path,
    collect_tuples,
    write_warehouse,
)


@pytest.fixture(scope="module")
def large() -> str:
    return get_sample_warehouse_path("sf0.1")


@pytest.fixture(params=["large", "awkward", "empty"])
def warehouse(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_patient_counts_are_within_tolerance(spark, warehouse):
    query = """
        WITH coded(domain, code, patient) AS (
            SELECT 'diagnosis', code, patient_ref FROM codings WHERE source = 'diagnostics'
            UNION ALL SELECT 'lab', lab_sap_ref, patient_ref FROM measurements WHERE source = 'labs'
            UNION ALL SELECT 'drug_class', atc_ref, patient_ref FROM medications WHERE source = 'prescriptions'
            UNION ALL SELECT 'provision', prov_ref, patient_ref FROM provisions)
        SELECT domain, code, count(*), count(DISTINCT patient) FROM coded
        WHERE code IS NOT NULL AND patient IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in collect_tuples(run_sql(warehouse, query))}
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(approx_patients_per_code(spark, warehouse))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, warehouse):
    query = """SELECT lab_sap_ref, units, list(result_num ORDER BY result_num) FROM measurements
        WHERE source = 'labs' AND lab_sap_ref IS NOT NULL AND isfinite(result_num) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in collect_tuples(run_sql(warehouse, query))}
    rows = collect_tuples(approx_lab_percentiles(spark, warehouse))
    assert len(rows) == len(exact)
    for code, units, count, min_value, max_value, *estimates in rows:
        values = exact[code, units]
        tolerance = 0.005 * count + 1
        assert (count, min_value, max_value) == (
            len(values),
            values[0],
            values[-1],
        ) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_clusters_report_exact_centroid_distances(spark, warehouse, large):
    query = """
        WITH labs AS (SELECT * FROM measurements WHERE source = 'labs' AND patient_ref IS NOT NULL
                      AND lab_sap_ref IS NOT NULL AND isfinite(result_num)),
        routine AS (SELECT lab_sap_ref FROM labs GROUP BY ALL ORDER BY count(*) DESC, lab_sap_ref LIMIT 4),
        means AS (SELECT patient_ref, lab_sap_ref, count(*) AS n, avg(result_num) AS mean
                  FROM labs JOIN routine USING (lab_sap_ref) GROUP BY ALL)
        SELECT patient_ref, sum(n)::bigint, list(mean ORDER BY lab_sap_ref) FROM means
        GROUP BY ALL HAVING count(*) = 4"""
    exact = sorted(collect_tuples(run_sql(warehouse, query)))
    rows = sorted(collect_tuples(lab_profile_clusters(spark, warehouse)))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    if rows:
        means = np.array([row[2] for row in exact])
        clusters = np.array([row[2] for row in rows])
        profiles = (means - means.mean(axis=0)) / means.std(axis=0)
        centroids = np.array(
            [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
        )
        assert [row[3] for row in rows] == pytest.approx(
            np.linalg.norm(profiles - centroids, axis=1), abs=1e-9
        )
    if warehouse == large:
        assert (
            set(clusters) == set(range(6))
            and np.mean([row[3] ** 2 for row in rows]) <= 1.8
        )


def test_well_separated_profiles_are_recovered(spark, tmp_path):
    labs = [
        {"source": "labs", "patient_ref": patient, "lab_sap_ref": code}
        | {"result_num": 100.0 * (patient % 6 >> bit & 1) + patient / 100}
        for patient in range(120)
        for bit, code in zip((0, 1, 2, 0), "ABCD")
    ]
    edge_cases = [
        labs[0] | override
        for override in (
            {"result_num": float("nan")},
            {"patient_ref": None},
            {"patient_ref": 999},
        )
    ]
    actual = collect_tuples(
        lab_profile_clusters(
            spark, write_warehouse(tmp_path, measurements=labs + edge_cases)
        )
    )
    assert len(actual) == 120
    assert (
        len({(patient % 6, cluster) for patient, _, cluster, _ in actual})
        == len({row[2] for row in actual})
        == 6
    )


def test_identical_profiles_have_zero_distance(spark, tmp_path):
    labs = [
        {
            "source": "labs",
            "patient_ref": patient,
            "lab_sap_ref": code,
            "result_num": 0.1,
        }
        for patient in (1, 2, 2, 3, 3, 3)
        for code in "ABCD"
    ]
    result = lab_profile_clusters(spark, write_warehouse(tmp_path, measurements=labs))
    assert_rows_equal(result, [(1, 4, 0, 0.0), (2, 8, 0, 0.0), (3, 12, 0, 0.0)])


def test_long_stay_model_auc_on_held_out_stays(spark, large, caplog):
    caplog.set_level(logging.INFO, "cohortlake")
    rows = collect_tuples(long_stay_model(spark, large))
    query = """SELECT episode_ref, end_date > start_date + INTERVAL 168 HOUR FROM episodes
        WHERE episode_type_ref IN ('HOSP', 'HOSP_IQ') AND year(start_date) >= 2025 AND end_date >= start_date"""
    assert_rows_equal(run_sql(large, query), [row[:2] for row in rows])
    long_risks, short_risks = (
        np.array([risk for _, outcome, risk in rows if outcome is label])
        for label in (True, False)
    )
    auc = (np.sign(long_risks[:, None] - short_risks).mean() + 1) / 2
    assert auc >= 0.7 and f"{auc:.3f}" in caplog.text
    assert all(0 < risk < 1 for _, _, risk in rows)


def test_long_stay_model_trains_only_on_earlier_stays(spark, tmp_path):
    def make_stay(episode: int, patient: int | None, year: int, days: int) -> dict:
        start = parse_ts(f"{year}-06-01")
        period = {"start_date": start, "end_date": start + timedelta(days=days)}
        return {
            "episode_ref": episode,
            "patient_ref": patient,
            "episode_type_ref": "HOSP",
        } | period

    patients = [
        {"patient_ref": age, "birth_date": date(2024 - age, 1, 1)}
        for age in range(20, 90)
    ]
    train_stays = [
        make_stay(age, age, 2024, 10 if age > 60 else 2) for age in range(20, 90)
    ]
    # The held-out stays have inverted labels, so leaking them into training would reverse the ranking.
    held_out_stays = [
        make_stay(1_000 + n, age, 2025, 2 if age > 60 else 10)
        for n, age in enumerate([25, 85] * 100)
    ]
    edge_cases = [
        make_stay(2_000, None, 2025, 1),
        make_stay(2_001, 7, 2025, 1),
        make_stay(2_002, 25, 2025, -1),
    ]
    warehouse = write_warehouse(
        tmp_path,
        demographics=patients,
        episodes=train_stays + held_out_stays + edge_cases,
    )
    risks = dict(
        collect_tuples(long_stay_model(spark, warehouse), "episode_ref", "risk")
    )
    assert risks[1_000] < 0.1 and risks[1_001] > 0.9 and 2_002 not in risks
    assert risks[1_000] < risks[2_000] == risks[2_001] < risks[1_001]


def test_long_stay_model_ignores_row_order_and_post_admission_data(
    spark, sample, tmp_path
):
    episodes, patients = (
        pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in ("episodes", "demographics")
    )
    for episode in episodes:
        start = episode["start_date"]
        end = episode["end_date"]
        if start and end and start.year >= 2025 and end >= start:
            episode.update(end_date=start + timedelta(days=99), load_date=None)
    living_patients = [patient | {"exitus_date": None} for patient in patients]
    modified_warehouse = write_warehouse(
        tmp_path, episodes=reversed(episodes), demographics=living_patients
    )
    risks = [
        dict(collect_tuples(long_stay_model(spark, path), "episode_ref", "risk"))
        for path in (sample, modified_warehouse)
    ]
    assert risks[0] == risks[1]


def test_long_stay_model_handles_empty_training_set(spark, tmp_path, empty):
    start = parse_ts("2025-01-01")
    stay = {
        "episode_ref": 1,
        "episode_type_ref": "HOSP",
        "start_date": start,
        "end_date": start + timedelta(hours=168),
    }
    assert collect_tuples(
        long_stay_model(spark, write_warehouse(tmp_path, episodes=[stay]))
    ) == [(1, False, 0.5)]
    assert long_stay_model(spark, empty).isEmpty()


LABELLED_SENTENCES = {
    "Diabetes tipo 2 mal controlada.": ["affirmed"],
    "Pacient diabètic amb febre.": ["affirmed", "affirmed"],
    "No fuma. Diabetis de fa anys.": ["affirmed"],
    "Sense al·lèrgies amb diabetis.": ["affirmed"],
    "No tos pero fiebre de 38,5.": ["affirmed"],
    "No recorda quan li van trobar la diabetis.": ["affirmed"],
    "Niega diabetes.": ["negated"],
    "Sense febre ni infecció.": ["negated", "negated"],
    "Sin signos de infección, dolor torácico.": ["negated", "negated"],
    "Niega HTA, diabetes, fiebre": ["negated", "negated"],
    "Antecedentes familiares: HTA, diabetes": ["family_history"],
    "Acude con su madre por fiebre": ["affirmed"],
    "no cede la fiebre": ["affirmed"],
    "Fiebre o infección por confirmar; diabetes: no. Psicosis: no tratada": [
        *["suspected"] * 2,
        "negated",
        "affirmed",
    ],
    "Mare sense diabetis": ["family_history"],
    "niega" + " " * 5_000 + "diabetes": ["negated"],
    "paciente anciano" + " " * 198 + "diabetes": ["affirmed"],
    "Psicosis descartada.": ["negated"],
    "Dubte d'endoftalmits.": ["suspected"],
    "Posible hipoacuisa bilateral.": ["suspected"],
    "No se descarta infección.": ["suspected"],
    "Diabetes? Fiebre.": ["suspected", "affirmed"],
    "Mare amb diabetis.": ["family_history"],
    "Antecedentes familiares: esquizofrenia.": ["family_history"],
    "Diabetes en la madre.": ["family_history"],
    "Control al febrer; prediabetes.": [],
}


def test_classify_mentions_matches_labelled_sentences(spark):
    sections = create_df(
        spark,
        "sentence string, section_text string",
        [(text, text) for text in LABELLED_SENTENCES],
    )
    actual = {text: [] for text in LABELLED_SENTENCES}
    mentions = classify_mentions(sections).orderBy("char_pos")
    for text, assertion in collect_tuples(mentions, "sentence", "assertion"):
        actual[text].append(assertion)
    assert actual == LABELLED_SENTENCES


# Synthetic sentences with one mention each.
TYPICAL_SENTENCES = {
    "affirmed": [
        "Ingresa por fiebre de tres días de evolución.",
        "Diabetis mellitus tipus 2 en tractament amb metformina.",
        "Refereix dolor toràcic opressiu des d'ahir.",
        "No cede la fiebre a pesar del antibiótico.",
        "Acude con su madre por fiebre.",
        "Esquizofrenia paranoide en seguimiento.",
        "Sin cambios; persiste la hipoacusia izquierda.",
        "Es confirma infecció urinària per E. coli.",
        "Endoftalmitis postquirúrgica resolta.",
        "Paciente diabético sin complicaciones.",
    ],
    "negated": [
        "No ha presentado fiebre durante el ingreso.",
        "No refereix dolor toràcic.",
        "Sin evidencia clínica de infección.",
        "Se descarta endoftalmitis.",
        "Absència de símptomes psicòtics.",
        "Nunca ha tenido fiebre.",
        "No diabético.",
        "Cribratge de diabetis negatiu.",
        "Fiebre: no.",
        "No se observan en la exploración signos de infección.",
    ],
    "suspected": [
        "Sospecha de infección de la herida.",
        "Probable brot psicòtic.",
        "Quadre compatible amb endoftalmitis.",
        "Se solicita analítica para descartar diabetes.",
        "Podría tratarse de una infección.",
        "Hipoacúsia en estudi.",
        "Imagen sugestiva de infección.",
        "No es pot descartar psicosi.",
    ],
    "family_history": [
        "Padre diabético.",
        "Germana amb esquizofrènia.",
        "Su abuela materna tenía diabetes.",
        "Història familiar d'hipoacúsia.",
        "Un hijo con diabetes tipo 1.",
        "AF: diabetes.",
    ],
}


def test_assertion_accuracy_on_typical_sentences(spark):
    labelled = [
        (label, text) for label, texts in TYPICAL_SENTENCES.items() for text in texts
    ]
    predictions = collect_tuples(
        classify_mentions(
            create_df(spark, "label string, section_text string", labelled)
        ),
        "label",
        "assertion",
    )
    assert len(predictions) == len(labelled)
    assert np.mean([label == assertion for label, assertion in predictions]) >= 0.9


def test_assertion_accuracy_per_class_on_annotated_test_split(spark, sample):
    rows = collect_tuples(
        assertion_accuracy(spark, sample).filter("origin = 'passages'"),
        "readings",
        "located",
        "accuracy",
    )
    assert len(rows) == 4
    assert all(
        located > 0.97 * readings and accuracy > 0.75
        for readings, located, accuracy in rows
    )


def test_assertion_model_scans_full_text_and_deduplicates_reports(spark, tmp_path):
    report = note(
        "1",
        "0",
        ("EVOL", "paraula " * 20_000 + "sense diabetis"),
        ("ANTEC", None),
        (None, "\ufdd0febre"),
    )
    result = mention_assertion_model(
        spark, write_warehouse(tmp_path, clinical_reports=[report, report])
    )
    expected = [(1, "diabetes", "negated", "sense"), (3, "fever", "affirmed", None)]
    assert_rows_equal(
        result.select("section_pos", "condition", "assertion", "cue"), expected
    )
