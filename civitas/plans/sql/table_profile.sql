-- Column count, row count and column names of every input table.
SELECT 'persons' AS table_name,
       (SELECT count(*) FROM (DESCRIBE persons))::INTEGER AS n_columns,
       (SELECT count(*) FROM persons)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE persons)) AS columns
UNION ALL
SELECT 'county_codes' AS table_name,
       (SELECT count(*) FROM (DESCRIBE county_codes))::INTEGER AS n_columns,
       (SELECT count(*) FROM county_codes)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE county_codes)) AS columns
UNION ALL
SELECT 'census_population' AS table_name,
       (SELECT count(*) FROM (DESCRIBE census_population))::INTEGER AS n_columns,
       (SELECT count(*) FROM census_population)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE census_population)) AS columns
UNION ALL
SELECT 'report_pages' AS table_name,
       (SELECT count(*) FROM (DESCRIBE report_pages))::INTEGER AS n_columns,
       (SELECT count(*) FROM report_pages)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE report_pages)) AS columns
UNION ALL
SELECT 'enrollment' AS table_name,
       (SELECT count(*) FROM (DESCRIBE enrollment))::INTEGER AS n_columns,
       (SELECT count(*) FROM enrollment)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE enrollment)) AS columns
UNION ALL
SELECT 'absenteeism' AS table_name,
       (SELECT count(*) FROM (DESCRIBE absenteeism))::INTEGER AS n_columns,
       (SELECT count(*) FROM absenteeism)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE absenteeism)) AS columns
UNION ALL
SELECT 'district_areas' AS table_name,
       (SELECT count(*) FROM (DESCRIBE district_areas))::INTEGER AS n_columns,
       (SELECT count(*) FROM district_areas)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE district_areas)) AS columns
UNION ALL
SELECT 'broadband_coverage' AS table_name,
       (SELECT count(*) FROM (DESCRIBE broadband_coverage))::INTEGER AS n_columns,
       (SELECT count(*) FROM broadband_coverage)::BIGINT AS n_rows,
       (SELECT list(column_name) FROM (DESCRIBE broadband_coverage)) AS columns
