"""DuckDB SQL reference queries for the reports that return exact results."""

from starloom.sql import (
    DISTRICT,
    PROVIDERS,
    format_columns,
    first_row_per_vehicle,
    all_not_null,
)

_VEHICLES = """
    stage_vehicles
    JOIN stage_vehicle_types USING (vehicletype_id)
    JOIN stage_locations USING (location_id)
"""

FLEET_OVERVIEW = f"""
    SELECT state, count(*) AS vehicles, count(DISTINCT make) AS makes,
           count(DISTINCT (make, model)) FILTER ({all_not_null("make, model")}) AS models,
           count(*) FILTER (vehicle_type = 'BEV') / count(*) AS bev_share,
           count(*) FILTER (cafv_eligibility = 'Eligible') / count(*) AS eligible_share,
           avg(electric_range) FILTER (electric_range > 0) AS mean_range,
           avg(base_msrp) FILTER (base_msrp > 0) AS mean_msrp
    FROM {_VEHICLES} GROUP BY state
"""

ADOPTION_BY_MODEL_YEAR = f"""
    SELECT *, (sum(vehicles) OVER series)::BIGINT AS running_vehicles,
           vehicles / sum(vehicles) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) - 1
               AS growth
    FROM (
        SELECT state, vehicle_type, model_year, count(*) AS vehicles
        FROM {_VEHICLES} WHERE model_year IS NOT NULL GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY state, vehicle_type ORDER BY model_year::BIGINT)
"""

MAKE_SHARE_BY_YEAR = """
    WITH shares AS (
        SELECT model_year, make, count(*) AS vehicles,
               count(*) / sum(count(*)) OVER (PARTITION BY model_year) AS share
        FROM stage_vehicles JOIN stage_vehicle_types USING (vehicletype_id)
        WHERE model_year IS NOT NULL AND make IS NOT NULL GROUP BY model_year, make
    )
    SELECT *, rank() OVER (PARTITION BY model_year ORDER BY vehicles DESC) AS make_rank,
           sum(share * share) OVER (PARTITION BY model_year) AS concentration
    FROM shares
"""

TOP_MODELS_PER_COUNTY = f"""
    SELECT state, county,
           (row_number() OVER (place ORDER BY count(*) DESC, make, model))::INTEGER AS model_rank,
           make, model, count(*) AS vehicles, count(*) / sum(count(*)) OVER place AS share
    FROM {_VEHICLES} WHERE {all_not_null("state, county, make, model")}
    GROUP BY state, county, make, model
    WINDOW place AS (PARTITION BY state, county) QUALIFY model_rank <= 5
"""

GEOGRAPHY_ROLLUP = """
    WITH located AS (SELECT * FROM stage_vehicles JOIN stage_locations USING (location_id))
    SELECT 'city' AS geo_level, state, county, city, count(*) AS vehicles,
           count(DISTINCT vin_number) AS vin_prefixes,
           count(*) / sum(count(*)) OVER (PARTITION BY state, county) AS parent_share
    FROM located GROUP BY state, county, city
    UNION ALL
    SELECT 'county', state, county, NULL, count(*), count(DISTINCT vin_number),
           count(*) / sum(count(*)) OVER (PARTITION BY state)
    FROM located GROUP BY state, county
    UNION ALL
    SELECT 'state', state, NULL, NULL, count(*), count(DISTINCT vin_number),
           count(*) / sum(count(*)) OVER ()
    FROM located GROUP BY state
    UNION ALL
    SELECT 'total', NULL, NULL, NULL, count(*), count(DISTINCT vin_number), NULL
    FROM located HAVING count(*) > 0
"""

DASHBOARD_CUBE_EXTRACT = f"""
    SELECT grouping(state, model_year, vehicle_type, cafv_eligibility)::INTEGER AS all_mask,
           state, model_year, vehicle_type, cafv_eligibility, count(*) AS vehicles,
           count(*) FILTER (electric_range > 0) AS rated_vehicles,
           coalesce(sum(electric_range) FILTER (electric_range > 0), 0)::BIGINT AS range_sum,
           count(DISTINCT make) AS makes
    FROM {_VEHICLES}
    GROUP BY CUBE (state, model_year, vehicle_type, cafv_eligibility) HAVING count(*) > 0
"""

DISTRICT_TYPE_MIX = f"""
    SELECT state, {DISTRICT} AS district, count(*) AS vehicles,
           count(*) FILTER (vehicle_type = 'BEV') AS bev,
           count(*) FILTER (vehicle_type = 'PHEV') AS phev,
           vehicles - bev - phev AS other_type,
           count(*) FILTER (cafv_eligibility = 'Eligible') AS eligible,
           count(*) FILTER (cafv_eligibility = 'Not eligible, short range') AS not_eligible,
           vehicles - eligible - not_eligible AS other_eligibility
    FROM {_VEHICLES} GROUP BY state, district
"""

_STANDARDIZED = (
    "nullif(upper(trim(regexp_replace({0}, '[ \t\u00a0]+', ' ', 'g'), ' ')), '') AS {0}"
)

EMISSIONS_AVOIDED_ESTIMATE = f"""
    WITH driven AS (
        SELECT {format_columns(_STANDARDIZED, "state, county, electric_utility")},
               11500 * CASE upper(trim(vehicle_type, ' \t\u00a0'))
                   WHEN 'BEV' THEN 1
                   WHEN 'PHEV' THEN 1 - exp(
                       -if(electric_range BETWEEN 1 AND 700, electric_range, 30) / (11500 / 365))
               END AS miles
        FROM stage_vehicles
        LEFT JOIN stage_vehicle_types USING (vehicletype_id)
        LEFT JOIN stage_locations USING (location_id)
        LEFT JOIN stage_utilities USING (electric_utility_id)
    ),
    shared AS (
        SELECT state, county, miles, 1 / greatest(len(providers), 1) AS share,
               unnest(if(len(providers) > 0, providers, [NULL])) AS provider
        FROM (SELECT *, {PROVIDERS} AS providers FROM driven)
    ),
    grid AS (
        SELECT provider, co2_grams_per_kwh / 1000 AS intensity
        FROM (SELECT * REPLACE ({format_columns(_STANDARDIZED, "provider")}) FROM grid_intensity)
        WHERE co2_grams_per_kwh BETWEEN 0 AND 2000
        QUALIFY 1 = row_number() OVER (
            PARTITION BY provider ORDER BY report_year DESC NULLS LAST, report_id DESC
        )
    )
    SELECT state, county, provider, sum(share) AS vehicles,
           coalesce(sum(share) FILTER (miles IS NOT NULL), 0) AS estimated_vehicles,
           coalesce(sum(miles * share), 0) AS electric_miles,
           electric_miles / 25 AS gallons_avoided,
           electric_miles * 0.32 / 1000 AS electricity_mwh,
           gallons_avoided * 8.887 / 1000 AS tailpipe_co2_tonnes,
           electricity_mwh * coalesce(max(intensity), 0.37) AS grid_co2_tonnes,
           tailpipe_co2_tonnes - grid_co2_tonnes AS net_co2_tonnes_avoided,
           max(intensity) IS NOT NULL AS intensity_reported
    FROM shared LEFT JOIN grid USING (provider) GROUP BY state, county, provider
"""

RANGE_PRICE_STATS = """
    SELECT make, vehicle_type, count(*) AS vehicles, count(miles) AS rated_vehicles,
           avg(miles) AS mean_range, max(miles) AS max_range,
           quantile_cont(miles, 0.5) AS median_range, quantile_cont(miles, 0.9) AS p90_range,
           count(price) AS priced_vehicles, quantile_cont(price, 0.5) AS median_msrp
    FROM (
        SELECT *, CASE WHEN electric_range > 0 THEN electric_range END AS miles,
               CASE WHEN base_msrp > 0 THEN base_msrp END AS price
        FROM registrations
    )
    GROUP BY ALL
"""

UTILITY_PROVIDER_LOAD = f"""
    SELECT provider, count(*) AS vehicles, count(*) FILTER (listed = 1) AS sole_vehicles,
           count(*) FILTER (vehicle_type = 'BEV') AS bev_vehicles,
           sum(1 / listed) AS allocated_vehicles
    FROM (
        SELECT vehicle_type, unnest({PROVIDERS}) AS provider, len({PROVIDERS}) AS listed
        FROM registrations
    )
    GROUP BY provider
"""

PROVIDER_NETWORKS = f"""
    WITH RECURSIVE listings AS (
        SELECT DISTINCT electric_utility, unnest({PROVIDERS}) AS provider FROM registrations
    ),
    links AS (
        SELECT DISTINCT a.provider, b.provider AS other
        FROM listings a JOIN listings b USING (electric_utility)
    ),
    reached AS (
        SELECT * FROM links
        UNION
        SELECT r.provider, l.other FROM reached r JOIN links l ON r.other = l.provider
    )
    SELECT provider, min(other) AS network, count(*) AS network_size,
           any_value(partners) AS partners
    FROM reached
    JOIN (SELECT provider, count(*) - 1 AS partners FROM links GROUP BY provider) USING (provider)
    GROUP BY provider
"""

TRACT_GROWTH = """
    WITH tracts AS (
        SELECT state, census_tract_2020, count(*) FILTER (NOT is_newer) AS vehicles_before,
               count(*) FILTER (is_newer) AS vehicles_now, vehicles_now - vehicles_before AS gained
        FROM (
            SELECT false AS is_newer, * FROM registrations_prior
            UNION ALL SELECT true, * FROM registrations
        )
        WHERE state IS NOT NULL AND census_tract_2020 IS NOT NULL GROUP BY state, census_tract_2020
    )
    SELECT *, gained / nullif(vehicles_before, 0) AS growth,
           rank() OVER (PARTITION BY state ORDER BY gained DESC) AS gain_rank
    FROM tracts
"""

COUNTY_MOVES = f"""
    WITH moves AS (
        SELECT a.state AS from_state, a.county AS from_county,
               b.state AS to_state, b.county AS to_county, count(*) AS vehicles
        FROM {first_row_per_vehicle("registrations_prior")} a
        JOIN {first_row_per_vehicle("registrations")} b USING (vehicle_id)
        WHERE {all_not_null("a.state, a.county, b.state, b.county")}
          AND (a.state <> b.state OR a.county <> b.county)
        GROUP BY ALL
    )
    SELECT there.*, there.vehicles - coalesce(back.vehicles, 0) AS net_vehicles
    FROM moves there LEFT JOIN moves back
        ON there.from_state = back.to_state AND there.from_county = back.to_county
       AND there.to_state = back.from_state AND there.to_county = back.from_county
"""

FLEET_RETENTION_BY_MODEL_YEAR = """
    SELECT model_year, vehicle_type, count(DISTINCT vehicle_id) AS vehicles_before,
           count(DISTINCT vehicle_id) FILTER (vehicle_id IN (SELECT vehicle_id FROM registrations))
               AS retained,
           retained / vehicles_before AS retention
    FROM registrations_prior WHERE vehicle_id IS NOT NULL GROUP BY model_year, vehicle_type
"""
