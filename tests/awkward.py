"""Generate a small test warehouse with a high rate of edge cases. All data is synthetic.

Keys have low cardinality and are skewed, with one hot key in a third of the rows. Timestamps cluster around year
ends, a daylight-saving gap and the jobs' tolerance boundaries. Any column may be null and any row duplicated.
"""

import random
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
TIMESTAMPS = [
    datetime(2019, 12, 31, 12),
    datetime(2023, 8, 31),
    datetime(2023, 12, 31, 18),
    datetime(2024, 2, 29),
    datetime(2024, 3, 31, 2),
    datetime(2024, 8, 31),
    datetime(2024, 12, 30),
    datetime(2025, 2, 28),
    datetime(2026, 6, 29),
]
TIME_OFFSETS = [
    timedelta(hours=hours) for hours in (0, 0, 6, 6, 12, 24, 24, 48, 168, 720)
]
TIME_JITTERS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 0, 0, 1, -1, 0.5, 359, 359.5, 360, -359, -360)
]
NUMBERS = [0.0, -0.0, 1.5, 36.6, 80.0, 80.0, 120.0, 999.0, -3.25, NAN, INF, -INF]
TEXTS = [
    "plain",
    " padded ",
    'say "so", twice',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "d'alta",
    "ñ€😀",
    "",
]
DATE_TEXTS = [
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "0000-01-01",
    "01/03/2024",
    "2024",
    "",
    "n/a",
]
LABELS = [
    "CRC",
    "CRC",
    "LynchP",
    "LynchP",
    " CRC\t",
    "LynchP\xa0",
    "\u3000CRC",
    "crc",
    "Control",
    "",
    " ",
]
CODES = [
    "250.00",
    "E10.9",
    "E11",
    "1250",
    "e11",
    "I10",
    "J4",
    "",
    "K70",
    "37.51",
    "02YA0",
    "50.59",
    "150.5",
    "55.6",
]
ATC_CODES = ["J01CA04", "J01DD", "AJ01", "j01", "A10AB", "N02"]
ANALYTES = ["LAB110", "LAB4016", "LAB4029", "LAB9", "lab110"]
SECTION_CODES = [
    "ANTEC",
    "OTR_ANTPER",
    "PLAN_TER",
    "MOTIV_CONS",
    "MOTIV_CON2",
    "CONCL",
    "PROC_ACTL",
    "EVOL",
    "antec",
]
PHRASES = [
    "Diabetes tipo 2",
    "sense diabetis",
    "no  diabetes",
    "INSULINA",
    "insulna, diabètes",
    "HIPOACÚSIA",
    "hipoacu\u0301sia",
    "Endophthalmitis",
    "dolor toràcic",
    "INFECCIÓ i febre",
    "FG 45 ml/min",
    "brot psicòtic o psicosi",
    "😀" * 999 + " endoftalmitis",
    "",
]
HEADERS = [
    "SAP",
    "ＳＡＰ",
    "S.A.P.",
    "sap_2",
    "Date\xa0of\nbirth:",
    "date_of__birth",
    "Stàtus",
    "???",
    "Row no",
    " ",
]
IDS = [
    "1",
    " 2\xa0",
    "2.5",
    "3.5",
    "-0.5",
    "4E0",
    "1e40",
    "9" * 24,
    "HC-1",
    "1,5",
    ".",
    "null",
]
BIRTH_DATE_TEXTS = ["5/3/65", "1.1-29", "1/1/30", "31/02/90", "5/3/965", "1965-03-05"]
CELL_VALUES_BY_TYPE = {
    "text": [*IDS, *BIRTH_DATE_TEXTS, *LABELS, *TEXTS, "a_x0041_\x01<&>"],
    "number": ["3", "4.0", "5.0E0", "6.5", "7", "NaN", "word"],
    "date": [
        "1965-03-05T00:00:00",
        "1899-12-31T23:59:59",
        "1900-02-28T12:00:01",
        "2024-03-31T02:30:00",
        "5/3/65",
    ],
}


class RandomDataGenerator(random.Random):
    def skewed(self, max_key: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(2, max_key)

    def time(self) -> datetime:
        return (
            self.choice(TIMESTAMPS)
            + self.choice(TIME_OFFSETS)
            + self.choice(TIME_OFFSETS)
            + self.choice(TIME_JITTERS)
        )

    def period(self) -> dict:
        start = self.time()
        end = (
            start
            + self.choice([*TIME_OFFSETS, -TIME_OFFSETS[2]])
            + self.choice(TIME_JITTERS)
        )
        outlier_draw = self.random()
        return {
            "start_date": datetime(1900, 1, 1) if outlier_draw < 0.01 else start,
            "end_date": datetime(9999, 12, 31) if outlier_draw > 0.99 else end,
        }

    def keys(self) -> dict:
        episode_ref = self.skewed(60)
        patient_ref = episode_ref % 12 if self.random() < 0.9 else self.skewed(14)
        return {
            "patient_ref": patient_ref,
            "episode_ref": episode_ref,
            "load_date": self.time(),
        }

    def picks(self, **choices: list) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def day_text(self) -> str:
        return (
            self.choice(DATE_TEXTS)
            if self.random() < 0.2
            else self.time().date().isoformat()
        )

    def with_nulls(self, row: dict, *required_cols: str) -> dict:
        return {
            name: value
            for name, value in row.items()
            if name in required_cols or self.random() > 0.06
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows[: len(rows) // 10], k=len(rows) // 5)


def _make_report(rng: RandomDataGenerator, report_no: int, version: str) -> dict:
    def make_section() -> dict | None:
        text = ". ".join(rng.sample(PHRASES, rng.randint(1, 3)))
        fields = {
            "section_id": rng.choice(SECTION_CODES),
            "section_index": 0,
            "section_text": text,
        }
        return rng.with_nulls(fields) if rng.random() > 0.05 else None

    report_rng = RandomDataGenerator(report_no)
    birth_dates = [
        "5.3.1965",
        "29.02.2000",
        "31.02.1990",
        "01.07.2026",
        "02.07.2028",
        "5.3.65",
        " 5.3.1965",
        "1.1.0000",
    ]
    row = {
        "id": f"1,{report_no:03d}",
        "version": version,
        "creation_date": (report_rng if rng.random() < 0.7 else rng).day_text(),
        "type": rng.choice(["IA_ALTA", "IA_UDT", "IQ", "ia_alta", "OTHER"]),
        "patient_ref": report_rng.choice(
            [f"{report_no % 12:07d}"] * 6 + ["x1", " 1", "-1", "9" * 20, "0" * 25 + "1"]
        ),
        "episode_ref": f"{report_no:010d}",
        # The name and national ID number are synthetic.
        "identifiable_data": {"first_name": "Madeup", "dni": "00000000T"},
        "demographic_data": rng.with_nulls(
            rng.picks(birth_date=birth_dates, postal_code=["08000"], sex=["1", "2"])
        ),
        "sections": [make_section() for _ in range(rng.randint(0, 5))],
    }
    return rng.with_nulls(row, "id", "version")


def _make_cells(rng: RandomDataGenerator) -> list[dict]:
    cells = []
    for workbook in [
        "a.xlsx",
        "B (còpia) 100%.xlsx",
        "_c.xlsx",
        "d/e:f.xlsx",
        *map(str, range(8)),
    ]:
        for sheet in rng.choice(
            [["Hoja1"], ["Hoja1"], ["Hoja1", "Full <1>"], ["hoja1"]]
        ):
            for row_no in [0, *rng.sample(range(1, 40), rng.randint(0, 25))]:
                for col_no in rng.sample([0, 1, 2, 3, 4, 5, 27], 6):
                    cell_type = (
                        rng.choice(["text", "text", "text", "number", "date"])
                        if row_no
                        else "text"
                    )
                    value = (
                        rng.choice(
                            CELL_VALUES_BY_TYPE[cell_type] if row_no else HEADERS
                        )
                        if rng.random() > 0.1
                        else None
                    )
                    cell_key = {
                        "workbook": workbook,
                        "sheet": sheet,
                        "row_no": row_no,
                        "col_no": col_no,
                    }
                    cells.append(
                        cell_key | {"cell_type": cell_type, "cell_value": value}
                    )
    return cells


def _make_code_sets() -> list[dict]:
    code_sets = {
        ("provision", "ct_abdominal"): ["9632", "BOTH"],
        ("provision", "mri_abdominal"): ["9530", "BOTH"],
        ("report_type", "discharge"): ["IA_ALTA", "IA_UDT"],
        ("report_type", "surgical"): ["IQ", "IA_UDT"],
        ("report_type", "unused"): ["NONE"],
        ("section", "history"): ["ANTEC", "OTR_ANTPER"],
        ("section", "wide"): ["ANTEC", "CONCL"],
        ("section", "silent"): ["NONE"],
        ("lab", "lab_loinc"): ["LAB110", "LAB4016"],
    }
    return [
        {
            "kind": kind,
            "set_name": name,
            "code": code,
            "units": "mg/dL",
            "loinc_code": f"L-{code}",
        }
        for (kind, name), codes in code_sets.items()
        for code in codes
    ]


def make_edge_case_datasets(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)

    def make_unique_rows(key_col: str, keys: list, row_factory) -> list[dict]:
        return [
            rng.with_nulls(row_factory(key) | {key_col: key}, key_col)
            for key in rng.sample(keys, len(keys))
        ]

    def make_events(
        count: int, timestamp_cols: list[str], **choices: list
    ) -> list[dict]:
        def make_row() -> dict:
            return (
                rng.keys()
                | rng.period()
                | {name: rng.time() for name in timestamp_cols}
                | rng.picks(**choices)
            )

        return rng.with_repeats(
            [rng.with_nulls(make_row(), "source") for _ in range(count)]
        )

    def make_patient(_: int) -> dict:
        birth_dates = [
            date(1950, 12, 31),
            date(2000, 2, 29),
            date(1980, 3, 31),
            date(2027, 1, 1),
        ]
        death_dates = [None, rng.time().date(), date(2026, 7, 1), date(2026, 7, 2)]
        return rng.picks(
            birth_date=birth_dates,
            exitus_date=death_dates,
            sex=[1, 2, 3, -1],
            natio_descr=TEXTS,
        )

    def make_episode(episode_ref: int) -> dict:
        episode_type = rng.choice(
            ["EM", "EM", "HOSP", "HOSP", "HOSP_IQ", "HOSP_RN", "HAH", "AM", "hosp"]
        )
        patient_ref = episode_ref % 12 if episode_ref < 60 else rng.skewed(14)
        return rng.period() | {
            "patient_ref": patient_ref,
            "episode_type_ref": episode_type,
        }

    def make_provision(_: str) -> dict:
        classification = rng.picks(
            category=[6, 6, 6, 2],
            level_1_ref=["DIM"] * 4 + ["DIM_inferido"],
            level_2_ref=["039", "039", "038", "39"],
        )
        service = rng.picks(
            prov_ref=["9632", "9530", "BOTH", "9632 "], prov_descr=[*TEXTS, "null"]
        )
        return rng.keys() | rng.period() | classification | service

    def make_roster_row(_: int) -> dict:
        case = rng.picks(status=LABELS, codi_cas=["007", *TEXTS], diagnostic=TEXTS)
        return case | {"nhc": rng.skewed(20), "data_donacio": rng.day_text()}

    versions = [
        "0",
        "1",
        "01",
        "+1",
        "-1",
        "9",
        "10",
        "1.5",
        " 11",
        "x",
        "",
        "2147483648",
    ]
    reports = [
        _make_report(rng, n, version)
        for n in range(1, 90)
        for version in rng.sample(versions, rng.randint(1, 4))
    ]
    return {
        "code_sets": _make_code_sets(),
        "workbook_cells": _make_cells(rng),
        "roster": make_unique_rows("line_no", list(range(3, 300, 4)), make_roster_row),
        "demographics": make_unique_rows("patient_ref", list(range(11)), make_patient),
        "episodes": make_unique_rows(
            "episode_ref", [n for n in range(1, 420) if n % 17], make_episode
        ),
        "provisions": make_unique_rows(
            "accession_number", [f"A{n}" for n in range(500)], make_provision
        ),
        "clinical_reports": rng.with_repeats(reports),
        "movements": make_events(
            900,
            [],
            place_ref=[1] * 8 + list(range(2, 18)),
            ou_loc_ref=["E073", "E073", "I073", "G093"],
            ou_loc_descr=["uci", "UCI", "planta"],
            ou_med_ref=["CAR"],
            ou_med_descr=["cardiologia", "Cardiologia"],
            care_level_type_ref=["WARD", "WARD", "ICU"],
        ),
        "measurements": make_events(
            2_500,
            ["extrac_date", "result_date"],
            source=["labs"] * 5 + ["rc"] * 5 + ["other"],
            result_num=NUMBERS,
            result_txt=TEXTS,
            units=["mg/dL", "mmol/L"],
            lab_sap_ref=ANALYTES,
            lab_descr=["urea", "Urea"],
            lab_group_ref=["P1", "P2"],
            rc_sap_ref=["TAS", "TAD", "FC", "TEMP", "PES"],
            rc_descr=["presión", "pols"],
        ),
        "codings": make_events(
            700,
            ["diag_date"],
            source=["diagnostics", "diagnostics", "procedures", "labs"],
            code=CODES,
            diag_descr=["prediabetes", "Diabetes", "diabetis"],
            descr=["trasplantament", *TEXTS],
            poa=["Y", "N"],
            **{"class": ["P", "S"]},
        ),
        "medications": make_events(
            900,
            ["start_drug_date", "administration_date"],
            source=[
                "prescriptions",
                "administrations",
                "administrations",
                "perfusions",
            ],
            treatment_ref=[1, 1, 2, 3, 4, 5],
            atc_ref=ATC_CODES,
            drug_ref=["D1", "D2", "D3"],
            drug_descr=["omeprazol", "OMEPRAZOL"],
            prn=["X", "x", None],
            given=["X", "x", None, None],
            not_given_reason_ref=[1, 2, 3],
            dose=NUMBERS,
            quantity=NUMBERS,
            infusion_rate=NUMBERS,
        ),
        "microbiology": make_events(
            160,
            ["extrac_date"],
            source=["micro", "antibiograms", "antibiograms"],
            positive=["X", "X", "x"],
            antibiogram_ref=["10", "9", "A"],
            sample_ref=["S1", "S2"],
            sample_descr=TEXTS,
            micro_ref=["M1", "M2"],
            micro_descr=["E. coli", "S. aureus", "Ésser"],
            antibiotic_ref=["B1", "B2"],
            antibiotic_descr=["vancomicina"],
            sensitivity=["S"] * 6 + ["R", "I", "r"],
        ),
    }
