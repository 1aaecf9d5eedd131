"""SQL statements of what some queries return, over the input tables as views.

They state the same results as the Spark queries in plain SQL, so an
independent engine can check them.
"""

# Overlap fractions normalised per region, vintage and current zone.
NORMALIZED_WEIGHTS_SQL = r"""
SELECT split_part(file_name, '/', 1) AS region,
       CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER) AS vintage,
       from_id AS source_id, to_id AS target_id, fraction,
       fraction / NULLIF(SUM(fraction) OVER (
           PARTITION BY split_part(file_name, '/', 1), regexp_extract(file_name, '(\d{4})', 1), to_id), 0) AS weight
FROM overlap_edges
"""

# Profile of the given overlap fractions per historical zone.
CROSSWALK_DIAGNOSTICS_SQL = r"""
SELECT split_part(file_name, '/', 1) AS region,
       CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER) AS vintage,
       from_id AS source_id,
       COUNT(*) AS targets, SUM(fraction) AS fraction_sum, MAX(fraction) AS max_fraction,
       COUNT(*) FILTER (WHERE fraction = 0) AS zero_edges,
       COUNT(*) FILTER (WHERE status = 'sliver') AS slivers
FROM overlap_edges
GROUP BY 1, 2, 3
"""

# Distinct census points summed into 1 km cells.
GRID_POPULATION_SQL = r"""
WITH p AS (SELECT DISTINCT point_id, x, y, population FROM census_points)
SELECT CAST(floor(x / 1000) AS BIGINT) AS cell_x, CAST(floor(y / 1000) AS BIGINT) AS cell_y,
       COUNT(*) AS points, SUM(COALESCE(population, 0)) AS population,
       COUNT(*) FILTER (WHERE population IS NULL) AS suppressed
FROM p GROUP BY 1, 2
"""

# Points, population and share of the total per municipality key.
MUNICIPALITY_POPULATION_SQL = r"""
WITH p AS (SELECT DISTINCT point_id, municipality, population FROM census_points),
     m AS (SELECT municipality, COUNT(*) AS points, SUM(COALESCE(population, 0)) AS population,
                  COUNT(*) FILTER (WHERE population IS NULL) AS suppressed
           FROM p GROUP BY 1)
SELECT municipality, points, population, suppressed,
       100.0 * population / NULLIF(SUM(population) OVER (), 0) AS share
FROM m
"""

# The boundary vintage of each period with a yearly report.
VINTAGE_FOR_PERIOD_SQL = r"""
WITH f AS (SELECT DISTINCT file_name FROM report_lines WHERE split_part(file_name, '/', 2) LIKE 'results_%')
SELECT CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER) AS period,
       CASE WHEN CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER) IN (1949, 1953, 1957, 1961) THEN 1949
            WHEN CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER) IN (1965, 1969, 1972) THEN 1965
            WHEN CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER) IN (1980, 1983, 1987) THEN 1980
            ELSE CAST(regexp_extract(file_name, '(\d{4})', 1) AS INTEGER) END AS vintage,
       COUNT(DISTINCT split_part(file_name, '/', 1)) AS regions
FROM f GROUP BY 1, 2
"""
