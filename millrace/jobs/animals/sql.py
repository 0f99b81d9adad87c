"""DuckDB reference SQL for the keyed-table queries."""

from millrace.jobs.sql_fragments import to_utc

_VALIDATED_CTE = """
judged AS (
    SELECT * REPLACE (coalesce(named_columns, []) AS named_columns),
           dense_rank() OVER (ORDER BY written_at, write_id) AS step,
           CASE WHEN animal_id IS NULL THEN 'null_key'
                WHEN op IS NULL OR op NOT IN ('insert', 'delete') THEN 'unknown_op'
                WHEN list_contains(named_columns, 'animal_id') THEN 'key_column'
                WHEN len(list_filter(
                    named_columns, lambda c: c IS NULL OR c NOT IN ('animal_name', 'animal_size')
                )) > 0 THEN 'unknown_column' END AS reason
    FROM animal_writes
)"""


def _build_final_table_cte(operations: str) -> str:
    """Build CTEs ending in ``final``, the table after all valid statements for ``operations``."""
    return f"""
{_VALIDATED_CTE},
statements AS (
    SELECT animal_id, step, op, named_columns, written_at,
           CASE WHEN op = 'insert' THEN animal_name END AS animal_name,
           CASE WHEN op = 'insert' THEN animal_size END AS animal_size
    FROM judged WHERE reason IS NULL AND op IN ({operations})
    UNION ALL
    SELECT animal_id, 0, 'insert', ['animal_name', 'animal_size'], NULL, animal_name, animal_size
    FROM animals
),
since_removal AS (
    SELECT * FROM statements
    QUALIFY step > max(CASE WHEN op = 'delete' AND len(named_columns) = 0 THEN step ELSE -1 END)
        OVER (PARTITION BY animal_id)
),
final AS (
    SELECT animal_id,
           last(animal_name ORDER BY step)
               FILTER (WHERE list_contains(named_columns, 'animal_name')) AS animal_name,
           last(animal_size ORDER BY step)
               FILTER (WHERE list_contains(named_columns, 'animal_size')) AS animal_size,
           max(written_at) FILTER (WHERE len(named_columns) > 0) AS changed_at
    FROM since_removal
    GROUP BY animal_id
    HAVING bool_or(op = 'insert')
)"""


_AFTER_INSERTS_CTE = _build_final_table_cte("'insert'")
_AFTER_ALL_STATEMENTS_CTE = _build_final_table_cte("'insert', 'delete'")

ALL_ANIMALS_SQL = "SELECT animal_id, animal_name, animal_size FROM animals"

AFTER_FULL_ROW_UPSERTS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT animal_id, animal_name, animal_size
FROM (
    SELECT animal_id, animal_name, animal_size, step FROM judged
    WHERE reason IS NULL AND op = 'insert' AND len(list_distinct(named_columns)) = 2
    UNION ALL
    SELECT animal_id, animal_name, animal_size, 0 FROM animals
)
QUALIFY row_number() OVER (PARTITION BY animal_id ORDER BY step DESC) = 1
"""

AFTER_INSERTS_SQL = (
    f"WITH {_AFTER_INSERTS_CTE} SELECT * EXCLUDE (changed_at) FROM final"
)

AFTER_ALL_STATEMENTS_SQL = (
    f"WITH {_AFTER_ALL_STATEMENTS_CTE} SELECT * EXCLUDE (changed_at) FROM final"
)

SOFT_DELETES_SQL = f"""
WITH {_AFTER_INSERTS_CTE}
SELECT animal_id, {to_utc("changed_at")} AS deleted_at,
       coalesce(animals.animal_name, animals.animal_size) IS NOT NULL AS had_value
FROM final LEFT JOIN animals USING (animal_id)
WHERE final.animal_name IS NULL AND final.animal_size IS NULL
"""

REJECTED_STATEMENTS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT DISTINCT write_id, animal_id, reason FROM judged WHERE reason IS NOT NULL
"""

NET_CHANGES_SQL = f"""
WITH {_AFTER_ALL_STATEMENTS_CTE}
SELECT animal_id,
       CASE WHEN animals.animal_id IS NULL THEN 'inserted'
            WHEN final.animal_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       animals.animal_name AS old_name, animals.animal_size AS old_size,
       final.animal_name AS new_name, final.animal_size AS new_size
FROM animals FULL JOIN final USING (animal_id)
WHERE change_type <> 'updated'
   OR old_name IS DISTINCT FROM new_name OR old_size IS DISTINCT FROM new_size
"""

CELL_VERSIONS_SQL = f"""
WITH mutations AS (
    SELECT DISTINCT * FROM animal_cells
    WHERE op = 'delete' OR op = 'put' AND cell_family IN ('name', 'size') AND cell_value IS NOT NULL
),
cells AS (SELECT *, unnest(['name', 'size']) AS family FROM mutations)
SELECT mutation_id, row_key, cell_family, cell_value, {to_utc("cell_time")} AS valid_from,
       lead(valid_from) OVER (PARTITION BY row_key, family ORDER BY cell_time, mutation_id)
           AS valid_to
FROM cells
WHERE coalesce(cell_family, family) = family
QUALIFY op = 'put'
"""


def _build_cell_pivot_sql(condition: str) -> str:
    return f"""
SELECT row_key, max(cell_value) FILTER (WHERE cell_family = 'name') AS animal_name,
       max(cell_value) FILTER (WHERE cell_family = 'size') AS animal_size
FROM ({CELL_VERSIONS_SQL})
WHERE {condition}
GROUP BY row_key
"""


CURRENT_CELLS_SQL = _build_cell_pivot_sql("valid_to IS NULL")

AS_OF_CELLS_SQL = _build_cell_pivot_sql(
    "valid_from <= '2024-03-01' AND (valid_to IS NULL OR valid_to > '2024-03-01')"
)
