"""DuckDB reference SQL for the forecast. The other models are tested on held-out groups."""

ADOPTION_FORECAST = """
    WITH counts AS (
        SELECT state, county, model_year, count(*) AS n FROM registrations
        WHERE state IS NOT NULL AND county IS NOT NULL AND model_year BETWEEN 2015 AND 2024
        GROUP BY ALL
    ),
    every_year AS (
        SELECT state, county, model_year, coalesce(n, 0) AS n
        FROM (SELECT DISTINCT state, county, unnest(range(2015, 2025)) AS model_year FROM counts)
        LEFT JOIN counts USING (state, county, model_year)
    ),
    trends AS (
        SELECT state, county, sum(n)::BIGINT AS vehicles,
               regr_slope(ln(1 + n), model_year - 2025) AS slope,
               regr_intercept(ln(1 + n), model_year - 2025) AS in_2025
        FROM every_year GROUP BY ALL
    )
    SELECT state, county, vehicles, exp(slope) AS yearly_factor,
           if(exp(in_2025) - 1 < 0.001, 0, exp(in_2025) - 1) AS forecast_2025,
           if(exp(in_2025 + slope) - 1 < 0.001, 0, exp(in_2025 + slope) - 1) AS forecast_2026
    FROM trends
"""
