-- Registered unemployed (18) per district with one column per year 2015-2024.
SELECT region_code,
       max(value) FILTER (WHERE year = 2015) AS y2015, max(value) FILTER (WHERE year = 2016) AS y2016,
       max(value) FILTER (WHERE year = 2017) AS y2017, max(value) FILTER (WHERE year = 2018) AS y2018,
       max(value) FILTER (WHERE year = 2019) AS y2019, max(value) FILTER (WHERE year = 2020) AS y2020,
       max(value) FILTER (WHERE year = 2021) AS y2021, max(value) FILTER (WHERE year = 2022) AS y2022,
       max(value) FILTER (WHERE year = 2023) AS y2023, max(value) FILTER (WHERE year = 2024) AS y2024
FROM current_facts WHERE is_total AND indicator_id = 18 AND length(region_code) = 5
GROUP BY region_code
