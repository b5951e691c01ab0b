SELECT building_id, make_timestamp(hour * 3600000000)::DATE AS reading_date, count(*) AS hours,
       sum(if(level < 18, 18 - level, 0)) AS cold_degree_hours,
       sum(if(level > 26, level - 26, 0)) AS warm_degree_hours
FROM (SELECT building_id, hour, avg(value) AS level FROM ${hourly_cells} GROUP BY ALL)
WHERE hour * 3600 >= 946684800
GROUP BY ALL
