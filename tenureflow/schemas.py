"""Field lists and schemas of the raw inputs and the normalised tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Person fields of the wide export, in export order.
PERSON_FIELDS = [
    "last_name", "first_name", "middle_name", "suffix",
    "birth_month", "birth_day", "birth_year", "birth_city", "birth_state",
    "death_month", "death_day", "death_year", "death_city", "death_state",
    "gender", "race_or_ethnicity",
]

# Fields of one appointment slot, named ``<field>_<n>`` in the export.
APPOINTMENT_FIELDS = [
    "court_type", "court_name", "appointment_title", "appointing_president",
    "party_of_appointing_president", "reappointing_president",
    "party_of_reappointing_president", "aba_rating", "seat_id",
    "statute_authorizing_new_seat", "recess_appointment_date", "nomination_date",
    "committee_referral_date", "hearing_date", "judiciary_committee_action",
    "committee_action_date", "senate_vote_type", "ayes_nays", "confirmation_date",
    "commission_date", "service_as_chief_judge_begin", "service_as_chief_judge_end",
    "second_service_as_chief_judge_begin", "second_service_as_chief_judge_end",
    "senior_status_date", "termination", "termination_date",
]

# Fields of one education slot, named ``<field>_<n>``.
EDUCATION_FIELDS = ["school", "degree", "degree_year"]

APPOINTMENT_SLOTS = 6
EDUCATION_SLOTS = 5

# How each appointment field is typed in the appointment table.
APPOINTMENT_TEXT = [
    "court_type", "court_name", "appointment_title", "appointing_president",
    "party_of_appointing_president", "reappointing_president",
    "party_of_reappointing_president", "aba_rating", "seat_id",
    "statute_authorizing_new_seat", "judiciary_committee_action", "senate_vote_type",
    "ayes_nays", "termination",
]
APPOINTMENT_DATES = [
    "recess_appointment_date", "nomination_date", "committee_referral_date",
    "hearing_date", "committee_action_date", "confirmation_date", "commission_date",
    "senior_status_date", "termination_date",
]
APPOINTMENT_YEARS = [
    "service_as_chief_judge_begin", "service_as_chief_judge_end",
    "second_service_as_chief_judge_begin", "second_service_as_chief_judge_end",
]

JUDGE_TEXT = [
    "last_name", "first_name", "middle_name", "suffix", "birth_city", "birth_state",
    "death_city", "death_state", "gender", "race_or_ethnicity",
]
JUDGE_INTS = ["birth_month", "birth_day", "birth_year", "death_month", "death_day", "death_year"]

CONGRESS_COLUMNS = [
    ("title", T.StringType()), ("time_span", T.StringType()),
    ("start_year", T.IntegerType()), ("end_year", T.IntegerType()),
    ("total_senators", T.IntegerType()), ("senate_democrats", T.IntegerType()),
    ("senate_republicans", T.IntegerType()), ("total_house", T.IntegerType()),
    ("house_democrats", T.IntegerType()), ("house_republicans", T.IntegerType()),
    ("president", T.StringType()), ("party_of_president", T.StringType()),
    ("senate_independents", T.IntegerType()), ("house_independents", T.IntegerType()),
    ("senate_dem_caucus", T.IntegerType()), ("senate_rep_caucus", T.IntegerType()),
    ("senate_majority_party", T.StringType()),
    ("president_party_senate_majority", T.IntegerType()),
    ("president_party_senate_majority_perc", T.DoubleType()),
]
CONGRESS_NAMES = [n for n, _ in CONGRESS_COLUMNS]

FAILED_SHEET_COLUMNS = [
    "president", "congress", "congress_start_year", "congress_end_year", "nominee",
    "court_name", "nomination_date", "recess_appointment", "outcome",
]


def export_columns(appointment_slots: int = APPOINTMENT_SLOTS,
                   education_slots: int = EDUCATION_SLOTS) -> list[str]:
    """Text columns of the wide export, in export order."""
    cols = list(PERSON_FIELDS)
    for n in range(1, appointment_slots + 1):
        cols += [f"{f}_{n}" for f in APPOINTMENT_FIELDS]
    for n in range(1, education_slots + 1):
        cols += [f"{f}_{n}" for f in EDUCATION_FIELDS]
    return cols


def export_schema(appointment_slots: int = APPOINTMENT_SLOTS,
                  education_slots: int = EDUCATION_SLOTS) -> T.StructType:
    """The wide export: three typed keys, then every field as text."""
    fields = [
        T.StructField("nid", T.LongType()),
        T.StructField("jid", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in export_columns(appointment_slots, education_slots)]
    return T.StructType(fields)


def congress_schema() -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in CONGRESS_COLUMNS])


def pages_schema() -> T.StructType:
    return T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ])
