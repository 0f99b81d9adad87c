"""DuckDB SQL that computes the expected results of the user lookups."""

from millrace.jobs.sql_fragments import to_utc

ALL_USERS_SQL = f"SELECT user_id, gender, home_town, {to_utc('signed_up_at')} AS signed_up_at FROM users_many"

USER_BY_KEY_SQL = f"{ALL_USERS_SQL} WHERE user_id = 10"
USERS_BY_GENDER_SQL = f"{ALL_USERS_SQL} WHERE gender = '10'"
USERS_IN_KEY_RANGE_SQL = f"{ALL_USERS_SQL} WHERE user_id >= 1999 AND user_id <= 2000"
USERS_IN_KEY_LIST_SQL = f"{ALL_USERS_SQL} WHERE user_id IN (3884632855, 3562535987)"
