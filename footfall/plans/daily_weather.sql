-- One row per date of complete weather rows, the first in file and line order winning.
WITH weather_rows AS (
WITH hdr AS (
  SELECT file_name, string_split(line, ',') AS h FROM weather_lines WHERE line_no = 4
), rec AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM weather_lines WHERE line_no > 4 AND line <> ''
), raw AS (
  SELECT r.file_name, r.line_no,
    r.f[nullif(coalesce(list_position(h.h, 'time'), 0), 0)] AS t,
    r.f[nullif(coalesce(list_position(h.h, 'temperature_2m_max'), 0), 0)] AS tmax,
    r.f[nullif(coalesce(list_position(h.h, 'temperature_2m_mean'), 0), 0)] AS tmean,
    r.f[nullif(coalesce(list_position(h.h, 'temperature_2m_min'), 0), 0)] AS tmin,
    r.f[nullif(coalesce(list_position(h.h, 'weather_code (wmo code)'), 0), 0)] AS code,
    r.f[nullif(coalesce(list_position(h.h, 'precipitation_sum (inch)'), 0), 0)] AS prcp
  FROM rec r LEFT JOIN hdr h USING (file_name)
), clean AS (
  SELECT file_name, line_no,
    CASE WHEN t IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE t END AS t,
    CASE WHEN tmax IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE tmax END AS tmax,
    CASE WHEN tmean IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE tmean END AS tmean,
    CASE WHEN tmin IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE tmin END AS tmin,
    CASE WHEN code IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE code END AS code,
    CASE WHEN prcp IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE prcp END AS prcp
  FROM raw
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
  CAST(try_strptime(t, '%Y-%m-%d') AS DATE) AS time,
  TRY_CAST(tmax AS DOUBLE) AS temperature_2m_max,
  TRY_CAST(tmean AS DOUBLE) AS temperature_2m_mean,
  TRY_CAST(tmin AS DOUBLE) AS temperature_2m_min,
  TRY_CAST(code AS INTEGER) AS weather_code,
  TRY_CAST(prcp AS DOUBLE) AS precipitation_sum
FROM clean
), complete AS (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY file_name, line_no) AS rn
  FROM weather_rows
  WHERE time IS NOT NULL AND temperature_2m_mean IS NOT NULL AND precipitation_sum IS NOT NULL
)
SELECT time AS weather_date, temperature_2m_max AS temp_max, temperature_2m_mean AS temp_avg,
  temperature_2m_min AS temp_min, weather_code, precipitation_sum AS precipitation
FROM complete WHERE rn = 1
