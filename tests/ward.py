"""Sample hospital data, small enough to verify every job by hand. The run date is 2025-06-30."""

from tests.support import records

BILL_COLUMNS = (
    "bill_id patient_id appointment_id amount_charged insurance_paid patient_paid payment_status"
    " bill_date payment_method"
)

_FLAT_FIELDS = "Al,Ng,1990-01-02,M,O-,,,Ash,,2024-01-01,B,A,-1.005,1,2,paid,2025-01-01,Card,s,2025-06-30"
_SETTLED_BILL = (2, 1, 11, "100.05", "100.05", "0", "paid", "2024-12-22", "Card")
_NEW_BILL = (7, 3, None, "30", "0", "0", "pending", "2025-07-01", None)

# Patient 2 duplicates patient 1. Patient 3 has no bills and a birth date after registration.
_PATIENT_CONTACTS = records(
    "patient_id first_name last_name email phone",
    (1, "Ann", "Lee", "Ann@x.org", "555-01"),
    (2, "Ann", "Lea", "ann@x.org", None),
    (3, "Bo", "Ray", None, None),
)
_PATIENT_DETAILS = records(
    "date_of_birth gender city insurance_type registered_at blood_group",
    ("1980-07-01", "F", "Ash", "Private", "2024-12-05", "O-"),
    ("1980-07-01", None, "Ash", None, "2025-01-10", None),
    ("2025-03-01", "M", "Elm", "Corporate", "2025-02-01", "B-"),
)

SAMPLE_TABLES = {
    "patients": [
        contact | details
        for contact, details in zip(_PATIENT_CONTACTS, _PATIENT_DETAILS)
    ],
    "departments": records(
        "department_id department_name", (10, "Heart"), (20, "Skin")
    ),
    "doctors": records(
        "doctor_id last_name department_id", (100, "Kay", 10), (200, "Orr", 10)
    ),
    # Appointment 13 duplicates 12. Appointment 14 references an unknown doctor and has no bill.
    "appointments": records(
        "appointment_id patient_id doctor_id follows_appointment_id booked_on scheduled_at"
        " duration_minutes visit_type visit_status",
        (
            11,
            1,
            100,
            None,
            "2024-12-05",
            "2024-12-20T09:00",
            30,
            "checkup",
            "completed",
        ),
        (12, 1, 100, 11, "2025-01-09", "2025-01-10T09:00", 30, "checkup", "completed"),
        (13, 1, 100, None, "2025-01-09", "2025-01-10T09:00", 20, "checkup", "no_show"),
        (14, 2, 999, None, None, "2025-06-20T10:00", None, "therapy", "completed"),
    ),
    # Bill 2 duplicates 1. Bill 3 is overpaid, references another patient's visit, and predates it.
    "billing": records(
        BILL_COLUMNS,
        (1, 1, 11, "100.05", "60", "10", "partial", "2024-12-22", "Card"),
        (2, 1, 11, "100.05", "0", "0", "pending", "2024-12-22", "Card"),
        (3, 2, 12, "50", "40", "20", "paid", "2025-01-05", "Wire"),
        (4, 1, None, "99999.99", None, None, "denied", "2025-07-02", None),
        (5, None, None, "-20", "0", "0", None, None, "Card"),
        (6, 9, 77, None, None, "5", "paid", "2025-01-31", "card"),
    ),
    # Bill 2 is updated to paid (delivered twice), then deleted. The insert of bill 7 arrives late.
    "billing_changes": records(
        f"change_id change_type changed_at received_at {BILL_COLUMNS}",
        (101, "update", "2025-07-01T10:15", "2025-07-01T10:16", *_SETTLED_BILL),
        (103, "delete", "2025-07-01T11:00", "2025-07-01T11:00", 2, *[None] * 8),
        (102, "insert", "2025-07-01T10:30", "2025-07-01T12:00", *_NEW_BILL),
        (101, "update", "2025-07-01T10:15", "2025-07-01T10:16", *_SETTLED_BILL),
    ),
    "flat_records": records(
        "record_id file_name csv_text",
        (1, "f", "patient_id,first_name"),
        (2, "f", f"7,{_FLAT_FIELDS}"),
        (3, "f", f"x,{_FLAT_FIELDS}"),
        (4, "f", "1,2"),
    ),
    "query_history": records(
        "run_id started_at sql_preview num_rows num_cols duration_ms status",
        (1, "2025-06-01T08:00", "Q", 5, 1, 2.5, "success"),
        (1, "2025-06-01T08:00", "Q", 5, 1, 2.5, "success"),
        (1, "2025-06-01T08:01", "Q", 7, 1, 3.5, "success"),
        (2, "2025-06-02T08:00", "Q", 0, 0, 0.1, "error: no"),
    ),
}
