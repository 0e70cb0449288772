"""User jobs against their DuckDB statements over the stored tables."""

from __future__ import annotations

import pytest

from martkit.plans import user_steps, users
from tests.conftest import tables
from tests.oracle import assert_same

CASES = [
    ("current_users", users.current_users, users.CURRENT_USERS_SQL),
    ("scd2_double_current", users.scd2_double_current, users.SCD2_DOUBLE_CURRENT_SQL),
    ("users_as_of", users.users_as_of, users.USERS_AS_OF_SQL),
    ("feed_with_state_then", users.feed_with_state_then, users.FEED_WITH_STATE_THEN_SQL),
    ("user_history_from_log", users.user_history_from_log, users.USER_HISTORY_FROM_LOG_SQL),
    ("new_records", users.new_records, users.NEW_RECORDS_SQL),
    ("changed_records", users.changed_records, users.CHANGED_RECORDS_SQL),
    ("quality_check", users.quality_check, users.QUALITY_CHECK_SQL),
    ("quarantine", users.quarantine, users.QUARANTINE_SQL),
    ("bronze_land", users.bronze_land, users.BRONZE_LAND_SQL),
    ("gold_materialize", users.gold_materialize, users.GOLD_MATERIALIZE_SQL),
    ("scd2_apply", users.scd2_apply, users.SCD2_APPLY_SQL),
    ("history_repair", users.history_repair, users.HISTORY_REPAIR_SQL),
    ("user_retention", users.user_retention, users.USER_RETENTION_SQL),
    ("surrogate_key", user_steps.surrogate_key, user_steps.SURROGATE_KEY_SQL),
    ("scd2_prepare", user_steps.scd2_prepare, user_steps.SCD2_PREPARE_SQL),
    ("merge_insert", user_steps.merge_insert, user_steps.MERGE_INSERT_SQL),
    ("late_feed_records", users.late_feed_records, users.LATE_FEED_RECORDS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, sf, name, job, sql):
    folder = tables(sf)
    assert_same(job(spark, folder), sql, folder)
