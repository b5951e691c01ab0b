-- Each timed reading once for each of its two windows.
SELECT *, (floor(second / 30)::BIGINT - unnest([0, 1])) * 30 AS start
FROM ${timed_readings}
