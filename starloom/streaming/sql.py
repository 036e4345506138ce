"""DuckDB SQL for the expected state of each streaming job after all input is processed."""

from starloom.sql import (
    DISTINCT_CHANGES,
    DELIVERY_CTES,
    LATEST_CHANGES,
    SOURCE_COLUMNS,
    same,
)

STREAM_CSV_INGEST = (
    f"WITH {DELIVERY_CTES} SELECT file_name, {SOURCE_COLUMNS} FROM records"
)

STREAM_DAILY_ACTIVITY = f"""
    SELECT changed_at::DATE AS change_day, state, count(*) AS changes,
           count(*) FILTER (change_kind = 'add') AS adds,
           count(*) FILTER (change_kind = 'update') AS updates,
           count(*) FILTER (change_kind = 'remove') AS removes,
           adds - removes AS net_change
    FROM {DISTINCT_CHANGES} GROUP BY change_day, state
"""

STREAM_LATEST_STATE = f"""
    SELECT {SOURCE_COLUMNS}, change_id, changed_at, change_kind <> 'remove' AS is_active
    FROM {LATEST_CHANGES}
"""

STREAM_LIVE_FLEET_COUNTS = f"""
    SELECT state, county, count(*) AS vehicles
    FROM (
        SELECT vehicle_id, state, county FROM {LATEST_CHANGES} WHERE change_kind <> 'remove'
        UNION
        SELECT vehicle_id, state, county
        FROM registrations ANTI JOIN registration_changes USING (vehicle_id)
        WHERE vehicle_id IS NOT NULL
    )
    GROUP BY ALL
"""

STREAM_LATE_CHANGES = f"""
    WITH cutoffs AS (
        SELECT date_trunc('month', published_at) AS delivery,
               max(max(changed_at)) OVER (
                   ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) - INTERVAL 168 HOUR AS cutoff
        FROM registration_changes GROUP BY delivery
    )
    SELECT change_id, vehicle_id, change_kind, changed_at, published_at, cutoff
    FROM {DISTINCT_CHANGES} JOIN cutoffs ON delivery = date_trunc('month', published_at)
    WHERE changed_at < cutoff
"""

STREAM_REREGISTRATIONS = f"""
    SELECT r.change_id AS remove_change_id, a.change_id AS add_change_id, vehicle_id,
           r.changed_at AS removed_at, a.changed_at AS added_at,
           NOT ({same("r", "a", "state, county")}) AS moved
    FROM {DISTINCT_CHANGES} r JOIN {DISTINCT_CHANGES} a USING (vehicle_id)
    WHERE r.change_kind = 'remove' AND a.change_kind = 'add'
      AND a.changed_at > r.changed_at AND a.changed_at <= r.changed_at + INTERVAL 720 HOUR
    QUALIFY row_number() OVER (PARTITION BY r.change_id ORDER BY a.changed_at, a.change_id) = 1
"""
