"""Normalising the wide export: newest runs, repeats, conflicts, slots and types."""

from builders import RUN_1, RUN_2, RUN_3, appointment_fields, export_frame, export_row
import pytest
from pyspark.sql import functions as F

from tenureflow import schemas
from tenureflow.operators.reshape import pack_text, unpack_text
from tenureflow.plans import people, quality
from tenureflow.sources.tables import check_export_columns


def _rows():
    # Made-up people and appointments.
    a1 = appointment_fields(1, court_type="U.S. District Court", court_name="Court A ",
                            party_of_appointing_president="\tRepublican", nomination_date="1950-01-10",
                            confirmation_date="1950-02-01", commission_date="1950-02-03",
                            service_as_chief_judge_begin="1960", service_as_chief_judge_end="19x0")
    a2 = appointment_fields(2, court_name="Court B", confirmation_date="1975-13-01", recess_appointment_date="1960-05-05",
                            termination_date="1959-01-01")
    a6 = appointment_fields(6, court_name="Court F", nomination_date="1999-01-01")
    blank3 = appointment_fields(3, court_type="  ", court_name=" ")
    edu = {"school_1": "Alder ", "degree_1": "J.D.", "degree_year_1": "ca. 1948",
           "school_2": " ", "degree_2": "\t", "school_3": "Birch", "degree_year_3": "0000"}
    return [
        # nid 1: an old run, a corrected newer run and an exact repeat of it.
        export_row(1, RUN_1, last_name="Old", **a1),
        export_row(1, RUN_2, last_name=" Ash ", first_name="Ann", birth_year="ca. 1920", death_year="1990",
                   **a1, **a2, **a6, **blank3, **edu),
        export_row(1, RUN_2, last_name=" Ash ", first_name="Ann", birth_year="ca. 1920", death_year="1990",
                   **a1, **a2, **a6, **blank3, **edu),
        # nid 2: its newest rows disagree, so it is quarantined.
        export_row(2, RUN_2, last_name="Bo", **a1),
        export_row(2, RUN_2, last_name="Bo ", **a1),
        # nid 3: a late row of an older run arrives after the newest one.
        export_row(3, RUN_3, last_name="New", birth_year="0000", **a1),
        export_row(3, RUN_1, last_name="Stale", **a1, **a2),
    ]


def test_newest_rows_repeats_and_conflicts(spark):
    ppl = people.select_people(export_frame(spark, _rows()))
    kept = {r.nid: r.last_name for r in ppl.kept.collect()}
    assert kept == {1: " Ash ", 3: "New"}
    assert [(r.nid, r.exported_at) for r in ppl.conflicts.collect()] == [(2, RUN_2)]


def test_appointment_table(spark):
    appts = {r.id: r for r in people.appointment_table(people.select_people(export_frame(spark, _rows())).kept).collect()}
    assert sorted(appts) == [101, 102, 106, 301]
    a = appts[101]
    assert (a.court_name, a.party_of_appointing_president) == ("Court A", "Republican")
    assert str(a.start_date) == "1950-02-01" and a.start_year == 1950 and a.end_date is None
    assert a.days_to_confirm == 22
    assert (a.service_as_chief_judge_begin, a.service_as_chief_judge_end) == (1960, None)
    b = appts[102]
    assert b.confirmation_date is None and str(b.start_date) == "1960-05-05"
    assert b.end_year == 1959 and b.days_to_confirm is None
    assert appts[106].slot == 6 and appts[106].start_date is None


def test_narrow_payload_gives_the_same_appointments(spark):
    export = export_frame(spark, _rows())
    full = people.appointment_table(people.select_people(export).kept)
    narrow = people.appointment_table(people.select_people(export, people.CORE_APPOINTMENT_FIELDS, education=False).kept)
    cols = narrow.columns
    assert sorted(full.select(*cols).collect()) == sorted(narrow.collect())


def test_judge_and_education_tables(spark):
    kept = people.select_people(export_frame(spark, _rows())).kept
    judges = {r.nid: r for r in people.judge_table(kept).collect()}
    assert judges[1].last_name == "Ash" and judges[1].birth_year == 1920 and judges[1].death_year == 1990
    assert judges[3].birth_year is None
    edu = sorted((r.id, r.school, r.degree, r.degree_year) for r in people.education_table(kept).collect())
    assert edu == [(101, "Alder", "J.D.", 1948), (103, "Birch", None, None)]


def test_partitioning_of_the_scan_does_not_matter(spark):
    export = export_frame(spark, _rows()).coalesce(1)
    a = sorted(people.appointment_table(people.select_people(export).kept).collect())
    b = sorted(people.appointment_table(people.select_people(export.repartition(5)).kept).collect())
    assert a == b


def test_export_with_unread_slots_or_without_person_columns_is_refused():
    columns = ["nid", "jid", "exported_at", *schemas.export_columns()]
    check_export_columns([c for c in columns if not c.endswith("_6")] + ["note"])
    with pytest.raises(ValueError, match="court_name_7"):
        check_export_columns([*columns, "court_name_7"])
    with pytest.raises(ValueError, match="last_name"):
        check_export_columns([c for c in columns if c != "last_name"])


def test_conflict_report_and_anomalies(spark):
    export = export_frame(spark, _rows())
    ppl = people.select_people(export)
    rows = quality.quarantined_rows(export, ppl.conflicts)
    report = quality.conflict_report(rows)
    assert [(r.nid, r.n_versions) for r in report.collect()] == [(2, 2)]
    assert rows.count() == 2
    typed = people.typed_people(ppl.kept)
    issues = sorted((r.id, r.issue) for r in quality.tenure_anomalies(
        people.appointment_table(typed, carry=["death_year"])).collect())
    assert issues == [(102, "inverted"), (106, "no_start")]
    bad = [(r.nid, r.slot, r.field, r.text) for r in people.bad_date_texts(ppl.kept).collect()]
    assert bad == [(1, 2, "confirmation_date", "1975-13-01")]


def test_packed_text_takes_few_fields_and_comes_back_as_it_was(spark):
    """Empty text, NULL and other types survive, also in fields beyond the 63rd."""
    names = [f"text {i}" for i in range(130)]
    filled = [{0: "a", 62: "", 63: "b", 129: "ä"}, {}, {i: str(i) for i in range(130)}]
    df = spark.createDataFrame([(k, *[r.get(i) for i in range(130)]) for k, r in enumerate(filled)],
                               "key long, " + ", ".join(f"`{n}` string" for n in names))
    whole = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    fields = whole.schema["row"].dataType
    packed = whole.select(pack_text("row", fields).alias("row"))
    assert len(packed.schema["row"].dataType) <= 7
    assert sorted(packed.select(unpack_text("row", fields).alias("row")).select("row.*").collect()) == sorted(df.collect())
