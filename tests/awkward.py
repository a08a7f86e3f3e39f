"""Synthetic hospital tables that cover edge cases while respecting key constraints.

Other columns may contain nulls or orphaned foreign keys, amounts and dates include boundary values,
strings include CSV special characters, and one hot key accounts for a third of each large table.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from wardledger.schemas import FLAT_EXTRACT_SCHEMA

NUM_PATIENTS = 600
NUM_ROWS = 9_000
SKEWED_ID = 7

# Synthetic, deliberately malformed test strings.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "None",
    "NULL",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends\\",
    '\\"',
    "two\nlines",
    "dos\r\nlines",
    "bare\rreturn",
    "\n",
    "#hash",
    "tab\t",
    " Private",
    "Émile",
    "émile",
    "𠀋岚",
    "'; DROP TABLE billing; --",
]
EDGE_CASE_AMOUNTS = [
    "0",
    "0.01",
    "-0.01",
    "99999.99",
    "-99999.99",
    "100",
    "-100",
    "999999999999999.99",
]
EDGE_CASE_DATES = [
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1900, 1, 1),
    date(2024, 2, 29),
    date(2015, 6, 30),
    date(2015, 7, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(9999, 11, 30),
]
EDGE_CASE_FIELDS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "١٢",
    "1\n",
    "-0",
    "-0.00",
    "-0.001",
    "0.005",
    "-2.675",
    "99999.99",
    "99999.990",
    "1" * 15 + ".995",
    "1" * 16,
    "9" * 18,
    "9" * 19,
    "0." + "4" * 60,
    "0000-01-01",
    "0001-01-01",
    "2023-02-29",
    "2024-02-29",
    "2024-1-1",
    "2024-01-01 ",
    *EDGE_CASE_STRINGS,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "patients": [self.patient(row_id) for row_id in range(-3, NUM_PATIENTS)],
            "billing": [
                self.bill(row_id) for row_id in [*range(-3, NUM_ROWS), 2**63 - 1]
            ],
            "appointments": [self.appointment(row_id) for row_id in range(NUM_ROWS)],
            "doctors": [self.doctor(row_id) for row_id in range(60)],
            "departments": [
                {
                    "department_id": row_id,
                    "department_name": self.pick("Heart", "Skin", None),
                }
                for row_id in range(1, 12)
            ],
            "billing_changes": self.shuffled_with_repeats(
                [self.change(n) for n in range(NUM_ROWS)]
            ),
            "flat_records": [self.flat_record(row_id) for row_id in range(1_500)],
            "query_history": self.shuffled_with_repeats(
                [self.query() for _ in range(800)]
            ),
        }

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, alternatives, rate=0.1):
        return (
            self.random.choice(alternatives) if self.random.random() < rate else default
        )

    def with_gaps(self, **values) -> dict:
        return {
            name: self.mostly(value, [None], 0.04) for name, value in values.items()
        }

    def link(self, num_keys: int) -> int:
        """Return the hot key over a third of the time, otherwise a random, possibly orphaned key."""
        return self.mostly(
            self.random.randrange(num_keys + num_keys // 10), [SKEWED_ID], 0.38
        )

    def day(self) -> date:
        typical_date = date(2025, 7, 20) - timedelta(days=self.random.randrange(420))
        return self.mostly(typical_date, EDGE_CASE_DATES[1:], 0.03)

    def moment(self, day: date) -> datetime:
        return datetime(
            day.year, day.month, day.day, self.pick(0, 2, 23), self.pick(0, 59)
        )

    def amount(self, limit: int) -> Decimal:
        typical_amount = Decimal(self.random.randrange(limit * 100)) / 100
        return Decimal(self.mostly(typical_amount, EDGE_CASE_AMOUNTS, 0.06))

    def shuffled_with_repeats(self, rows: list[dict]) -> list[dict]:
        rows += self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def patient(self, patient_id: int) -> dict:
        letters = "".join(self.random.choices("abÉ𠀋", k=self.random.randint(1, 6)))
        return {"patient_id": patient_id} | self.with_gaps(
            first_name=self.mostly(
                self.pick("Ann", " ann", "ANN ", "Bo"), EDGE_CASE_STRINGS, 0.2
            ),
            last_name=self.mostly(
                self.pick("", "", "van der ", "x" * 14) + letters,
                EDGE_CASE_STRINGS,
                0.2,
            ),
            email=self.mostly(
                f"{self.pick('a', ' A')}{self.random.randrange(300)}@x.example",
                EDGE_CASE_STRINGS,
            ),
            phone=self.mostly(
                f"{self.pick('(5) ', '5-')}{self.random.randrange(300)}", ["0-0", "n/a"]
            ),
            date_of_birth=self.mostly(date(1980, 5, 5), EDGE_CASE_DATES, 0.5),
            gender=self.mostly(self.pick("F", "M", "f "), EDGE_CASE_STRINGS),
            city=self.mostly("Dunmarsh", EDGE_CASE_STRINGS, 0.6),
            insurance_type=self.mostly(
                self.pick("Private", "Corporate", "private"), EDGE_CASE_STRINGS, 0.3
            ),
            registered_at=self.day(),
            blood_group=self.pick("O-", "B-", "0-", "o-", "B- ", "A+"),
        )

    def bill(self, bill_id: int) -> dict:
        typical_charge = self.with_gaps(
            patient_id=self.random.randrange(NUM_PATIENTS // 5, NUM_PATIENTS + 20),
            appointment_id=self.random.randrange(NUM_ROWS + 500),
            amount_charged=self.amount(900),
            bill_date=self.day(),
        )
        duplicate_charge = {
            "patient_id": SKEWED_ID,
            "appointment_id": SKEWED_ID,
            "amount_charged": Decimal(450),
            "bill_date": self.mostly(date(2025, 3, 9), [None, self.day()]),
        }
        return (
            {"bill_id": bill_id}
            | self.mostly(typical_charge, [duplicate_charge], 0.4)
            | self.with_gaps(
                insurance_paid=self.amount(400),
                patient_paid=self.amount(300),
                payment_status=self.pick(
                    "paid", "pending", "denied", "partial", "Paid", ""
                ),
                payment_method=self.mostly(
                    self.pick("Card", "Wire"), EDGE_CASE_STRINGS
                ),
            )
        )

    def appointment(self, row_id: int) -> dict:
        if row_id < 150:
            parent_id = row_id - 1
        elif row_id < 160:
            parent_id = 150 + (row_id + 1) % 5
        else:
            parent_id = self.mostly(
                self.link(NUM_ROWS), [None, None, None, row_id], 0.15
            )
        row = {
            "appointment_id": row_id,
            "follows_appointment_id": parent_id,
        } | self.with_gaps(
            patient_id=self.link(NUM_PATIENTS),
            doctor_id=self.link(50),
            booked_on=self.day(),
            scheduled_at=self.moment(self.day()),
            duration_minutes=self.pick(15, 30, 60, 0, -15, 999),
            visit_type=self.pick("checkup", "procedure", "Checkup"),
            visit_status=self.mostly(
                "completed", ["no_show", "cancelled", "Completed"], 0.15
            ),
        )
        return (
            row | {"scheduled_at": datetime(2025, 3, 9, 2, 30)}
            if row_id == SKEWED_ID
            else row
        )

    def doctor(self, base_id: int) -> dict:
        return {"doctor_id": base_id * self.mostly(1, [100])} | self.with_gaps(
            last_name=self.pick(*EDGE_CASE_STRINGS), department_id=self.link(8)
        )

    def change(self, change_id: int) -> dict:
        # DST starts in New York on this date, so 02:00-02:59 does not exist there.
        changed_at = self.moment(date(2025, 3, 9))
        delay = self.pick(
            timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)
        )
        bill_id = self.mostly(
            self.link(1_500), [self.random.randrange(NUM_ROWS, NUM_ROWS + 100)], 0.05
        )
        change_type = self.pick(
            "insert", "update", "update", "update", "delete", "Delete"
        )
        bill = self.bill(bill_id) | {
            "payment_status": self.mostly("paid", ["denied", None], 0.3)
        }
        return self.mostly(
            bill, [{"bill_id": bill_id}], 0.9 if change_type == "delete" else 0
        ) | {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
        }

    def flat_record(self, record_id: int) -> dict:
        defaults = {
            "bigint": "12",
            "date": "2024-03-01",
            "decimal(18,2)": "10.5",
            "string": "x",
        }
        file_id = self.link(150)
        fields = [
            (
                self.mostly(
                    defaults[column.dataType.simpleString()], EDGE_CASE_FIELDS, 0.07
                )
                if index != file_id
                else ""
            )
            for index, column in enumerate(FLAT_EXTRACT_SCHEMA)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        ).writerow(fields)
        text = buffer.getvalue().removesuffix("\r\n")
        malformed = [
            None,
            "",
            ",".join(FLAT_EXTRACT_SCHEMA.names),
            "," * 20,
            text + ",",
            text + "\n",
            text[:40],
            '"' + text,
            text + '"',
            text.replace(",", ";"),
        ]
        return {
            "record_id": record_id,
            "file_name": f"{file_id}.csv",
            "csv_text": self.mostly(text, malformed),
        }

    def query(self) -> dict:
        return {
            "run_id": self.random.randrange(40),
            "started_at": self.moment(date(2025, 1, 1)),
            "sql_preview": self.mostly(
                "SELECT 1", ["select 1", *EDGE_CASE_STRINGS], 0.1
            ),
            "num_rows": self.random.randrange(3),
            "num_cols": 1,
            "duration_ms": self.mostly(self.random.randrange(500) / 10, [0.0, 1e9]),
            "status": self.mostly("success", ["error: no", "Success"], 0.4),
        }
