"""Generate random tables that are far dirtier than real data, to exercise edge cases in every job.

Values are sampled from short lists around the relevant thresholds, so ties, duplicates and boundary values
are common. All data is synthetic, and the malformed lines are intentional.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from doseledger.sources.schemas import OBSERVATION_SCHEMA, SCHEDULE_SCHEMA
from tests.builders import (
    get_schedule_codes,
    days_ago,
    make_code_lookup,
    at_noon,
    make_rule,
    write_tables,
    make_incompatibility_fields,
)

PLACEHOLDER_PATIENT_ID = "P000000000000"
FILES_PER_TABLE = 3

EDGE_CASE_SCHEDULE = [
    # Dose numbers ordered differently from the IDs, and wrong-product lists that differ within the series.
    make_rule(
        9,
        "Tri",
        "1",
        40,
        400,
        minimum_age_days=35,
        next_dose_vaccine_id=2,
        diseases_protected_against="A, b,a ,",
    )
    | make_incompatibility_fields("DUO_GIVEN,TRI_DRUG,, STRAY", 7, "first"),
    make_rule(
        2,
        "Tri",
        "2",
        70,
        410,
        minimum_interval_days=28,
        next_dose_vaccine_id=10,
        eligible_age_to_days=200,
    )
    | make_incompatibility_fields("TRI_REFUSED,OLD,OLD,DUO_GIVEN", 1, "Ωmega"),
    make_rule(
        10, "Tri", "003", 100, 900, minimum_interval_days=30, next_dose_vaccine_id=6
    )
    | {"administered_cluster_id": "TRI_LAST", "diseases_protected_against": "B,É"},
    # Dose 2's age window starts and ends earlier than dose 1's, and its administered and drug codes are swapped.
    make_rule(
        3,
        "Duo",
        "1",
        90,
        2000,
        next_dose_vaccine_id=4,
        diseases_protected_against="é, ,",
    ),
    make_rule(4, "Duo", "2", 60, 300, minimum_interval_days=200, next_dose_vaccine_id=6)
    | {"administered_cluster_id": "DUO_DRUG", "drug_cluster_id": "DUO_GIVEN"},
    # One code with multiple roles, and a cycle of next-dose links reachable from two courses.
    make_rule(
        6,
        "boost",
        "Booster",
        380,
        800,
        next_dose_vaccine_id=7,
        minimum_interval_days=90,
    )
    | {"drug_cluster_id": "BOOST_GIVEN", "declined_cluster_id": "BOOST_BARRED"},
    make_rule(
        7,
        "Boost",
        "9999999999",
        1200,
        9300,
        next_dose_vaccine_id=16,
        contraindicated_cluster_id=None,
    )
    | make_incompatibility_fields("BOOST_DRUG,BOOST_DRUG", None, None),
    # An Annual rule between two numbered doses.
    make_rule(11, "Year", "1", 500, 3000, next_dose_vaccine_id=404),
    make_rule(12, "Year", "Annual", 700, 5000, minimum_interval_days=200)
    | make_incompatibility_fields("OLD", 2, "stale"),
    make_rule(13, "Year", "2", 900, 9124, next_dose_vaccine_id=13),
    # An inverted age window, a dose due before birth, and a series that requires more doses than it has rules.
    make_rule(14, "Évian", "Annual", 300, 200, incompatible_cluster_ids=""),
    make_rule(15, "Early", "0", -20, 10, drug_cluster_id=None),
    make_rule(
        16,
        "Kay",
        "4",
        0,
        9000,
        administered_cluster_id="K_GIVEN",
        next_dose_vaccine_id=6,
    )
    | make_incompatibility_fields("K_GIVEN ", 12, "padded"),
]

INVALID_CODES = ["", "VISIT", "tri_given", "Tri_Given  ", " TRI_GIVEN", "TRI_GIVEN\t"]
INVALID_CODES += ["évian_given", "\N{KELVIN SIGN}_GIVEN"]
AGES = [
    -400,
    -21,
    -20,
    -1,
    0,
    10,
    11,
    39,
    40,
    59,
    60,
    69,
    85,
    200,
    290,
    364,
    365,
    366,
    395,
    400,
    401,
    699,
    729,
    730,
]
AGES += [790, 1190, 1432, 1826, 2500, 4990, 9095, 9123, 9124, 9125, 20000]
EVENT_AGES = [
    -30,
    -1,
    0,
    34,
    35,
    40,
    60,
    63,
    68,
    70,
    70,
    77,
    78,
    98,
    100,
    130,
    300,
    364,
    365,
    400,
    401,
    411,
    729,
]
EVENT_AGES += [730, 901, 950, 1101, 1300, 2001, 5001]
FIXED_DATES = [
    date(2023, 1, 31),
    date(2023, 6, 30),
    date(2023, 8, 31),
    date(2023, 9, 1),
    date(2023, 11, 30),
]
FIXED_DATES += [
    date(2023, 12, 30),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 1),
]
NAMES = [
    "a",
    "É",
    "an",
    "Ann",
    "ann a",
    "Anya",
    "nna",
    "Hannah",
    "hanna",
    "Johanna",
    "Jóhanna",
    "Johannah",
    " ",
    None,
]
CONFLICTS = [(16, 9), (9, 16), (16, 7), (3, 11), (3, 11), (12, 12), (6, None), (404, 2)]

BAD_FIELDS = [
    "",
    "NULL",
    '""',
    '"NULL"',
    "null",
    '"',
    'a"b',
    '"a"b',
    '"a,""b"""',
    '""""',
    "1,2",
    " 1",
    "+1",
    "-1",
]
BAD_FIELDS += [
    "2",
    "01",
    '"1"',
    "1\n",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "2147483648",
    "9" * 19,
]
BAD_FIELDS += ["2023-02-29", "2024-02-29", "2024-2-1"]
BAD_FIELDS += [
    "0000-01-01",
    "1500-02-28",
    "2024-02-01 24:00:00",
    "2024-02-01 10:00:60",
    "2024-02-01T10:00:00",
]
BAD_FIELDS += ["2024-03-10 02:30:00", '"' + 'long, ""note"" ' * 3000 + '"']


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all input tables, each shuffled and split across several files."""
    generator = _TestDataGenerator(seed)
    for name, rows in generator.tables().items():
        generator.shuffle(rows)
        for part in range(FILES_PER_TABLE):
            write_tables(folder, **{name: rows[part::FILES_PER_TABLE]})
    return str(folder)


class _TestDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        patient_ids = [f"p{i}" for i in range(110)] + [
            "",
            "P1",
            "p1 ",
            "\N{FULLWIDTH TILDE}",
            "\U0001f600",
        ]
        self.births = {
            patient_id: days_ago(self.choice(AGES)) for patient_id in patient_ids
        }
        self.births[PLACEHOLDER_PATIENT_ID] = days_ago(3000)
        self.codes = get_schedule_codes(EDGE_CASE_SCHEDULE)

    def tables(self) -> dict[str, list[dict]]:
        patients = [
            self.registration(pid)
            for pid in self.births
            for _ in range(self.choice([1, 1, 1, 2, 3]))
        ]
        patients += [self.registration(None) for _ in range(5)]
        observations = [self.observation(i * 7919 % 10007 - 5000) for i in range(2400)]
        changed_ids = [row["observation_id"] for row in observations[:200]] + list(
            range(20000, 20100)
        )
        changed_patients = [
            *list(self.births)[:40],
            "newcomer",
            *[PLACEHOLDER_PATIENT_ID] * 20,
        ]
        known_codes = [code for code in self.codes if code != "YEAR_DRUG"]
        return {
            "immunisation_schedule": list(EDGE_CASE_SCHEDULE),
            "schedule_file": self.schedule_lines(),
            "codes_lut": make_code_lookup(
                [
                    *known_codes,
                    None,
                    "",
                    "VISIT",
                    "TRI_DRUG",
                    "DUO_REFUSED",
                    "tri_given ",
                    "duo_given",
                ]
            ),
            "practice": [self.practice(i) for i in range(1, 9)],
            "patient_identifiable": self.with_copies(patients),
            "observation": self.with_copies(observations) + [observations[7]] * 60,
            "observation_changes": self.with_copies(
                [
                    self.observation(self.choice(changed_ids)) | {"change_id": i}
                    for i in range(600)
                ]
            ),
            "patient_changes": self.with_copies(
                [
                    self.registration(self.choice(changed_patients))
                    | {"change_id": i, "updated_at": self.time()}
                    for i in range(-5, 90)
                ]
            ),
            "observation_extract": self.extract_lines(observations[:500]),
            "practice_registration": self.with_copies(
                [self.period(i) for i in range(700)]
            ),
            "patient_identity": self.with_copies(
                [self.details(self.anyone()) for _ in range(300)]
            ),
            "unmatched_details": self.with_copies(
                [
                    self.details(self.anyone())
                    | {"observation_id": row["observation_id"]}
                    for row in observations[:2000]
                ]
            ),
            "vaccine_property": [
                {"vaccine_id": n, "is_live": [True, False, None][n % 3]}
                for n in range(15)
            ],
            "vaccine_conflict": [
                {"vaccine_id_a": a, "vaccine_id_b": b} for a, b in CONFLICTS
            ],
        }

    def sometimes(self, default: object, *alternatives: object) -> object:
        return self.choice(alternatives) if self.random() < 0.1 else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def time(self) -> datetime:
        return at_noon(self.choice(FIXED_DATES[-3:]))

    def practice(self, practice_id: int) -> dict:
        areas = {
            "region_name": self.choice(["North", "north", None]),
            "district_name": self.choice(["Mid", None]),
        }
        return {"practice_id": practice_id, **areas}

    def registration(self, patient_id: str | None) -> dict:
        random_dob = days_ago(self.choice(AGES))
        return {
            "patient_id": patient_id,
            "date_of_birth": self.sometimes(
                self.births.get(patient_id, random_dob), None, random_dob, random_dob
            ),
            "is_deleted": self.sometimes(0, 1, 1, None, 2, -1),
            "practice_id": self.sometimes(
                self.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7]), None, 99
            ),
            "updated_at": self.sometimes(self.time(), None),
        }

    def observation(self, observation_id: int) -> dict:
        patient_id = (
            PLACEHOLDER_PATIENT_ID
            if self.random() < 1 / 3
            else self.choice(list(self.births))
        )
        dose_weight = 0 if patient_id.endswith("0") else 5
        weights = [
            1 if code.endswith(("REFUSED", "BARRED")) else dose_weight
            for code in self.codes
        ]
        event_date = self.births[patient_id] + timedelta(days=self.choice(EVENT_AGES))
        event_date = self.choice(
            [event_date, event_date, event_date, self.choice(FIXED_DATES)]
        )
        recorded_at = datetime(
            event_date.year,
            event_date.month,
            event_date.day,
            self.choice([0, 23]),
            tzinfo=UTC,
        )
        return {
            "observation_id": observation_id,
            "patient_id": self.sometimes(
                patient_id, None, "newcomer", "stranger", patient_id
            ),
            "core_concept_id": self.sometimes(
                self.choices(self.codes, weights)[0], None, *INVALID_CODES
            ),
            "clinical_effective_date": self.sometimes(
                event_date, None, None, date(1900, 1, 1)
            ),
            "is_deleted": self.sometimes(0, 1, None, 2),
            "recorded_at": recorded_at
            + timedelta(days=self.choice([0, 0, 0, -1, 1, 40, 500])),
            "note": self.sometimes(None, "", 'said "ouch", twice', "größer "),
        }

    def anyone(self) -> str | None:
        return self.sometimes(
            self.choice(list(self.births)),
            None,
            "stranger",
            PLACEHOLDER_PATIENT_ID,
            *["p1"] * 5,
        )

    def period(self, registration_id: int) -> dict:
        start = days_ago(self.choice(AGES) + self.choice([0, 1, 31, 32]))
        return {
            "registration_id": registration_id,
            "patient_id": self.anyone(),
            "practice_id": self.sometimes(self.choice([1, 2, 3]), None, 99),
            "start_date": self.sometimes(start, None, date(1900, 1, 1)),
            "end_date": self.sometimes(
                start + timedelta(days=self.choice([-1, 0, 1, 30, 365, 700, 4000])),
                None,
            ),
        }

    def details(self, patient_id: str | None) -> dict:
        return {
            "patient_id": patient_id,
            "given_name": self.choice(NAMES),
            "family_name": self.choice(NAMES),
            "postcode": self.choice(["QA 1", "qa1", "QB 2", "", None]),
            "date_of_birth": self.births.get(patient_id),
            "practice_id": self.choice([1, 2, 3, None]),
        }

    def spoiled_line(
        self, row: dict, columns: list[str], corruption_rate: float
    ) -> str:
        fields = [_format_csv_field(row.get(column)) for column in columns]
        if self.random() < corruption_rate:
            fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
        return ",".join(fields)

    def schedule_lines(self) -> list[dict]:
        proposed_rules = [
            rule | self.sometimes({}, {"maximum_age_days": 380})
            for rule in EDGE_CASE_SCHEDULE[:-1]
        ]
        proposed_rules[0] |= make_incompatibility_fields("TRI_GIVEN", 18, "longer")
        proposed_rules += [
            make_rule(30, "Tri", "4", 300, 2500, next_dose_vaccine_id=9),
            *self.choices(EDGE_CASE_SCHEDULE[:5], k=4),
        ]
        lines = [",".join(SCHEDULE_SCHEMA.names), "", None]
        lines += [
            self.spoiled_line(rule, SCHEDULE_SCHEMA.names, 0.3)
            for rule in proposed_rules
        ]
        return [{"line_no": i, "line_text": line} for i, line in enumerate(lines)]

    def extract_lines(self, observations: list[dict]) -> list[dict]:
        lines = [",".join(OBSERVATION_SCHEMA.names), "", " ", None, ",,,,,,"]
        lines += [
            self.spoiled_line(row, OBSERVATION_SCHEMA.names, 0.8)
            for row in observations
        ]
        return [
            {"line_id": i, "file_name": "a.csv", "line_text": line}
            for i, line in enumerate(lines * 2)
        ]


def _format_csv_field(value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([value])
    return buffer.getvalue()
