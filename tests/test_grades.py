"""Grade reward jobs against their SQL statements, plus the worked pricing cases."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duck_for
from rewardflow.plans import grades, sql_text
from rewardflow.schemas import GRADE_EVENTS

CASES = {
    "eligible_grade_events": grades.eligible_grade_events,
    "grade_mark_extraction": grades.grade_mark_extraction,
    "grade_reward_rows": grades.grade_reward_rows,
    "grade_reward_errors": grades.grade_reward_errors,
    "grade_ingest_after_cursor": grades.grade_ingest_after_cursor,
    "grade_backfill_lookback": grades.grade_backfill_lookback,
    "grade_student_rewards": grades.grade_student_rewards,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, name, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(CASES[name](spark, path), duck_for(path), sql_text.statement(name))


def _event(uuid, kind, entity, action, new, old=None, student="000500000001"):
    return (uuid, "2026-06-10T10:00:00Z", "2026-06-10", 1, "Math", kind, entity, action, 7, student,
            "2026-06-01T00:00:00Z", "2026-06-10T10:00:00Z", old, new)


WORKED = [
    ("a1", "student_mark_formatted_score", "student_mark", "created", {"mark": "10"}, 100, 0),
    ("a2", "student_mark_formatted_score", "student_mark", "created", {"mark": "9"}, 0, 0),
    ("a3", "student_mark_formatted_score", "student_mark", "updated", {"mark": "9"}, 100, 1),
    ("a4", "student_mark_formatted_score", "student_mark", "deleted", {}, 100, 1),
    ("a5", "student_mark_sor", "student_mark", "created", {"mark": "17", "markMax": "20"}, 200, 0),
    ("a6", "student_mark_sor", "student_mark", "created", {"mark": "20"}, 0, 0),
    ("a7", "student_mark_soch", "student_mark", "updated", {"mark": "16", "markMax": "20"}, 200, 1),
    ("a8", "attestation_quarter", "attestation", "created", {"mark": "exemption"}, 0, 0),
    ("a9", "final_score", "final_score", "updated", {"year_score": "5"}, 300, 0),
]


def test_worked_cases(spark):
    df = spark.createDataFrame([_event(u, k, e, a, n) for u, k, e, a, n, _, _ in WORKED], GRADE_EVENTS)
    got = {r.event_id: (r.amount, r.is_return) for r in grades.reward_rows(df).collect()}
    assert got == {u: (amt, ret) for u, _, _, _, _, amt, ret in WORKED}


def test_unreadable_marks_are_quarantined(spark):
    rows = [
        _event("b1", "student_mark_formatted_score", "student_mark", "created", {"mark": "7.5"}),
        _event("b2", "student_mark_sor", "student_mark", "created", {"mark": "5", "markMax": "0"}),
        _event("b3", "student_mark_sor", "student_mark", "created", {"mark": "5"}, old={"mark": "abc"}),
        _event("b4", "final_score", "final_score", "created", {"year_score": "5"}, student=None),
        _event("b5", "final_score", "final_score", "created", {"year_score": " 5 "}),
        _event("b5", "final_score", "final_score", "created", {"year_score": " 5 "}),
        _event("b6", "student_mark_formatted_score", "student_mark", "created", None),
    ]
    df = spark.createDataFrame(rows, GRADE_EVENTS)
    errors = sorted((r.event_uuid, r.reason) for r in grades.error_reasons(df).collect())
    assert errors == [("b1", "bad_mark"), ("b2", "bad_max"), ("b3", "bad_mark"), ("b4", "missing_student"), ("b5", "duplicate")]
    ok = {r.event_id: (r.new_mark, r.amount) for r in grades.reward_rows(df).collect()}
    assert ok == {"b5": (5, 300), "b6": (0, 0)}


def test_accepted_plus_rejected_equals_eligible(spark, odd):
    events = spark.read.schema(GRADE_EVENTS).parquet(f"{odd}/grade_events.parquet")
    n = grades.eligible(events).count()
    assert grades.reward_rows(events).count() + grades.error_reasons(events).count() == n


def test_marks_of_any_size_and_with_line_ends(spark):
    events = spark.createDataFrame(
        [
            _event("b1", "student_mark_sor", "student_mark", "created", {"mark": "30000000", "markMax": "30000000"}),
            _event("b2", "student_mark_formatted_score", "student_mark", "created", {"mark": "10\n"}),
        ],
        GRADE_EVENTS,
    )
    rows = {r["event_uuid"]: (r["reason"], r["new_mark"]) for r in grades.priced_events(events).collect()}
    assert rows == {"b1": (None, 30000000), "b2": ("bad_mark", None)}
