"""Declared schemas for the warehouse tables and the study inputs stored alongside them."""

from typing import NamedTuple

from pyspark.sql.types import StringType, StructType


class TableSpec(NamedTuple):
    """A table's Parquet dataset, its column DDL, and the SQL predicate that selects its rows from that dataset."""

    dataset: str
    columns: str
    rows: str = "true"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


def _define_shared_tables(
    dataset: str, **columns_by_table: str
) -> dict[str, TableSpec]:
    """Build specs for event tables that share one dataset, with ``source`` as the discriminator column."""
    return {
        name: TableSpec(
            dataset,
            f"patient_ref bigint, episode_ref bigint, {columns}, load_date timestamp_ntz",
            f"source = '{name}'",
        )
        for name, columns in columns_by_table.items()
    }


# Key column names in a warehouse that stores the hospital's original identifiers.
HOSPITAL_KEYS = {"patient_ref": "nhc", "episode_ref": "episode_sap"}

_PERIOD_COLUMNS = "start_date timestamp_ntz, end_date timestamp_ntz"
_RESULT_COLUMNS = "result_date timestamp_ntz, result_num double, result_txt string, units string, ou_med_ref string"
_CODING_COLUMNS = "code string, catalog string, class string"
_PRODUCT_COLUMNS = """treatment_ref bigint, drug_ref string, drug_descr string, atc_ref string, atc_descr string,
    route_descr string, prn string"""
_ISOLATE_COLUMNS = """extrac_date timestamp_ntz, result_date timestamp_ntz, sample_ref string, sample_descr string,
    antibiogram_ref string, micro_ref string, micro_descr string"""

SHARED_DATASET_TABLES = {
    **_define_shared_tables(
        "measurements",
        labs=f"extrac_date timestamp_ntz, lab_sap_ref string, lab_descr string, lab_group_ref string, {_RESULT_COLUMNS}",
        rc=f"rc_sap_ref string, rc_descr string, meas_type_ref string, ou_loc_ref string, {_RESULT_COLUMNS}",
    ),
    **_define_shared_tables(
        "codings",
        diagnostics=f"{_CODING_COLUMNS}, diag_date timestamp_ntz, diag_descr string, poa string",
        procedures=f"{_CODING_COLUMNS}, start_date timestamp_ntz, descr string",
    ),
    **_define_shared_tables(
        "medications",
        prescriptions=f"""{_PRODUCT_COLUMNS}, start_drug_date timestamp_ntz, end_drug_date timestamp_ntz,
            freq_ref string, dose float, unit string""",
        administrations=f"""{_PRODUCT_COLUMNS}, administration_date timestamp_ntz, given string,
            not_given_reason_ref int, quantity float, quantity_unit string""",
        perfusions=f"treatment_ref bigint, infusion_rate float, rate_change_counter int, {_PERIOD_COLUMNS}",
    ),
    **_define_shared_tables(
        "microbiology",
        micro=f"{_ISOLATE_COLUMNS}, positive string, num_micro int, result_text string",
        antibiograms=f"""{_ISOLATE_COLUMNS}, antibiotic_ref string, antibiotic_descr string, result string,
            sensitivity string""",
    ),
}
SHARED_DATASETS = tuple(
    dict.fromkeys(table.dataset for table in SHARED_DATASET_TABLES.values())
)

CLINICAL_TABLES = {
    "demographics": TableSpec(
        "demographics",
        """patient_ref bigint, birth_date date, sex int, natio_ref string, natio_descr string,
        health_area string, postcode string, exitus_date date, load_date timestamp_ntz""",
    ),
    "exitus": TableSpec(
        "demographics",
        "patient_ref bigint, exitus_date date, load_date timestamp_ntz",
        "exitus_date IS NOT NULL",
    ),
    "episodes": TableSpec(
        "episodes",
        f"episode_ref bigint, patient_ref bigint, episode_type_ref string, {_PERIOD_COLUMNS}, load_date timestamp_ntz",
    ),
    "movements": TableSpec(
        "movements",
        f"""patient_ref bigint, episode_ref bigint, {_PERIOD_COLUMNS}, place_ref bigint, ou_med_ref string,
        ou_med_descr string, ou_loc_ref string, ou_loc_descr string, care_level_type_ref string,
        facility string, load_date timestamp_ntz""",
    ),
    "provisions": TableSpec(
        "provisions",
        f"""accession_number string, patient_ref bigint, episode_ref bigint, ou_med_ref_order string,
        prov_ref string, prov_descr string, level_1_ref string, level_1_descr string, level_2_ref string,
        level_2_descr string, level_3_ref string, level_3_descr string, category int, {_PERIOD_COLUMNS},
        ou_med_ref_exec string, start_date_plan timestamp_ntz, end_date_plan timestamp_ntz""",
    ),
    **SHARED_DATASET_TABLES,
    "clinical_reports": TableSpec(
        "clinical_reports",
        """id string, version string, creation_date string, type string, patient_ref string,
        episode_ref string,
        identifiable_data struct<first_name: string, last_name1: string, last_name2: string, cip: string,
            phone: string, address: string, email: string, dni: string, ssn: string, prosthesis_code: string>,
        demographic_data struct<birth_date: string, postal_code: string, sex: string, nation: string>,
        sections array<struct<section_id: string, section_index: int, section_text: string>>""",
    ),
}

STUDY_TABLES = {
    "roster": TableSpec(
        "roster",
        "line_no bigint, nhc bigint, status string, data_donacio string, codi_cas string, diagnostic string",
    ),
    "workbook_cells": TableSpec(
        "workbook_cells",
        "workbook string, sheet string, row_no int, col_no int, cell_type string, cell_value string",
    ),
    "code_sets": TableSpec(
        "code_sets",
        "set_name string, kind string, code string, units string, loinc_code string",
    ),
}

TABLES = CLINICAL_TABLES | STUDY_TABLES
DATASETS = frozenset(table.dataset for table in TABLES.values())


def resolve_table(name: str) -> tuple[str, str]:
    """Return a table's dataset and SQL row filter. An undeclared table maps to the dataset of the same name."""
    return (
        (TABLES[name].dataset, TABLES[name].rows) if name in TABLES else (name, "true")
    )


def dataset_schema(dataset: str) -> StructType:
    """Return the merged schema of all declared tables stored in a dataset."""
    tables = (table for table in TABLES.values() if table.dataset == dataset)
    schema = StructType(
        list({field.name: field for table in tables for field in table.schema}.values())
    )
    return schema.add("source", StringType()) if dataset in SHARED_DATASETS else schema
