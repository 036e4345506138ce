"""DuckDB reference SQL for the exact spatial queries."""

from starloom.sql import POINT_X, POINT_Y

_VALID_POINTS = f"""(
    SELECT *, {POINT_X} AS x, {POINT_Y} AS y FROM registrations WHERE abs(x) <= 180 AND abs(y) <= 90
)"""

MAP_GRID_DENSITY = f"""
    SELECT cells_per_degree, cell_x, cell_y, sum(n)::BIGINT AS vehicles,
           first(make ORDER BY n DESC, make) FILTER (make IS NOT NULL) AS top_make
    FROM (
        SELECT cells_per_degree, floor(x * cells_per_degree)::INTEGER AS cell_x,
               floor(y * cells_per_degree)::INTEGER AS cell_y, make, count(*) AS n
        FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM {_VALID_POINTS})
        GROUP BY ALL
    )
    GROUP BY ALL
"""

VEHICLES_WITHIN_RADIUS = f"""
    WITH points AS (
        SELECT vehicle_location, x, y, count(*) AS vehicles FROM {_VALID_POINTS} GROUP BY ALL
    )
    SELECT a.vehicle_location, a.vehicles, sum(b.vehicles)::BIGINT AS nearby_vehicles,
           count(*) AS nearby_points
    FROM points a JOIN points b ON b.y BETWEEN a.y - 0.1 AND a.y + 0.1
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.y - a.y) / 2), 2)
        + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2)
    ))) <= 10
    GROUP BY ALL
"""

DENSE_ZONES = f"""
    WITH RECURSIVE dense AS (
        SELECT floor(x * 16)::INTEGER AS cell_x, floor(y * 16)::INTEGER AS cell_y,
               count(*) AS vehicles
        FROM {_VALID_POINTS} GROUP BY cell_x, cell_y QUALIFY vehicles >= avg(count(*)) OVER ()
    ),
    touching AS (
        SELECT a AS other, b AS onward FROM dense a JOIN dense b
            ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
    ),
    reached AS (
        SELECT cell, cell AS other FROM dense cell
        UNION
        SELECT cell, onward FROM reached JOIN touching USING (other)
    )
    SELECT cell.cell_x AS cell_x, cell.cell_y AS cell_y, cell.vehicles AS vehicles,
           min(other).cell_x AS zone_x, min(other).cell_y AS zone_y,
           count(*) AS zone_cells, sum(other.vehicles)::BIGINT AS zone_vehicles
    FROM reached GROUP BY cell
"""

_SITE_NUMBERS = range(1, 11)
_SITE_CTES = ", ".join(f"""
    site_{number} AS MATERIALIZED (
        SELECT {number} AS site_no, cell_x, cell_y, sum(vehicles)::BIGINT AS new_vehicles
        FROM unserved_{number - 1} GROUP BY cell_x, cell_y
        ORDER BY new_vehicles DESC, cell_x, cell_y LIMIT 1
    ),
    unserved_{number} AS MATERIALIZED (
        SELECT * FROM unserved_{number - 1} u ANTI JOIN site_{number} s
            ON abs(u.served_x - s.cell_x) <= 1 AND abs(u.served_y - s.cell_y) <= 1
    )
    """ for number in _SITE_NUMBERS)

CHARGING_SITE_COVER = f"""
    WITH cells AS (
        SELECT floor(x * 16)::INTEGER AS cell_x, floor(y * 16)::INTEGER AS cell_y,
               count(*) AS vehicles
        FROM {_VALID_POINTS} GROUP BY cell_x, cell_y
    ),
    unserved_0 AS MATERIALIZED (
        SELECT a.cell_x, a.cell_y, b.cell_x AS served_x, b.cell_y AS served_y, b.vehicles
        FROM cells a JOIN cells b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
    ),
    {_SITE_CTES}
    SELECT *, (sum(new_vehicles) OVER (ORDER BY site_no))::BIGINT AS served_vehicles
    FROM ({" UNION ALL ".join(f"FROM site_{number}" for number in _SITE_NUMBERS)})
"""
