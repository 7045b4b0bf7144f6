"""Code lookups. The warehouse has almost no lookup tables; code descriptions are denormalized into the fact rows."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_agg, hll_sketch_estimate

from cohortlake.functions.predicates import contains_any, present
from cohortlake.operators.counts import most_frequent
from cohortlake.sources.files import new_checkpoint_path
from cohortlake.sources.tables import save_table
from cohortlake.sources.warehouse import TableSelection, Warehouse


class CodeColumn(NamedTuple):
    table: str
    code: str
    descr: str


CODE_COLUMNS = {
    "lab": CodeColumn("labs", "lab_sap_ref", "lab_descr"),
    "rc": CodeColumn("rc", "rc_sap_ref", "rc_descr"),
    "service": CodeColumn("movements", "ou_med_ref", "ou_med_descr"),
    "unit": CodeColumn("movements", "ou_loc_ref", "ou_loc_descr"),
    "diagnosis": CodeColumn("diagnostics", "code", "diag_descr"),
    "procedure": CodeColumn("procedures", "code", "descr"),
    "surgery": CodeColumn("surgery", "surgery_code", "surgery_code_descr"),
    "drug": CodeColumn("prescriptions", "drug_ref", "drug_descr"),
    "drug_class": CodeColumn("prescriptions", "atc_ref", "atc_descr"),
    "provision": CodeColumn("provisions", "prov_ref", "prov_descr"),
    "organism": CodeColumn("micro", "micro_ref", "micro_descr"),
    "antibiotic": CodeColumn("antibiograms", "antibiotic_ref", "antibiotic_descr"),
}

EXAMPLE_TERMS = {
    "lab": ["urea"],
    "rc": ["presi"],
    "service": ["cardiolog"],
    "unit": ["uci"],
    "diagnosis": ["diabet"],
    "procedure": ["trasplant"],
    "drug": ["omeprazol"],
    "provision": ["TC"],
    "organism": ["coli"],
    "antibiotic": ["vancomicin"],
}

# 2**14 HyperLogLog registers give a standard error of about 0.8% and near-exact counts for rare codes.
SKETCH_BITS = 14


def _get_code_columns(kinds: Collection[str]) -> dict[str, CodeColumn]:
    if unknown := set(kinds) - CODE_COLUMNS.keys():
        raise ValueError(
            f"No kind of code {', '.join(sorted(unknown))}. These exist: {', '.join(CODE_COLUMNS)}"
        )
    return {kind: CODE_COLUMNS[kind] for kind in kinds}


def _read_coded_rows(
    source: Warehouse, kind_column: str, kinds: Collection[str]
) -> DataFrame:
    columns = _get_code_columns(kinds)
    selections = {
        kind: TableSelection(table, present(code), code=code, descr=descr)
        for kind, (table, code, descr) in columns.items()
    }
    return source.stack(kind_column, selections, keep=["patient_ref"])


def code_lookup(
    spark: SparkSession,
    warehouse: str,
    terms: Mapping[str, Sequence[str]] = EXAMPLE_TERMS,
    regex: bool = False,
) -> DataFrame:
    """Find the codes whose description contains a search term, for each kind of code in ``terms``.

    Matching is case- and accent-sensitive, and descriptions mix Catalan and Spanish, so pass several spellings.
    If ``regex`` is true, the terms are treated as regular expressions.
    """
    selections = {}
    for kind, (table, code, descr) in _get_code_columns(terms).items():
        search_terms = [terms[kind]] if isinstance(terms[kind], str) else terms[kind]
        is_match = (
            col(descr).rlike("|".join(search_terms))
            if regex
            else contains_any(descr, search_terms)
        )
        selections[kind] = TableSelection(table, is_match, code=code, descr=descr)
    return Warehouse(spark, warehouse).stack("lookup", selections).distinct()


def code_dictionary(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    kinds: Sequence[str] = ("lab", "rc", "service", "unit", "diagnosis", "provision"),
) -> DataFrame:
    """Rebuild and save code dictionaries from the fact tables, using each code's most frequent description."""
    descr_counts = (
        _read_coded_rows(Warehouse(spark, warehouse), "dictionary", kinds)
        .groupBy("dictionary", "code", "descr")
        .count()
    )
    entries = descr_counts.groupBy("dictionary", "code").agg(
        most_frequent("descr", "count").alias("descr"),
        count("descr").alias("n_descriptions"),
        F.sum("count").alias("n_rows"),
    )
    return save_table(entries, output or new_checkpoint_path(spark, "code-dictionary"))


def approx_patients_per_code(
    spark: SparkSession,
    warehouse: str,
    kinds: Sequence[str] = ("diagnosis", "lab", "drug_class", "provision"),
) -> DataFrame:
    """Estimate the number of distinct patients per code, to assess study feasibility.

    Only HyperLogLog sketches are shuffled, not the patient IDs.
    """
    coded_rows = _read_coded_rows(Warehouse(spark, warehouse), "domain", kinds).filter(
        present("patient_ref")
    )
    approx_patients = hll_sketch_estimate(hll_sketch_agg("patient_ref", SKETCH_BITS))
    return coded_rows.groupBy("domain", "code").agg(
        count("*").alias("n_rows"), approx_patients.alias("approx_patients")
    )
