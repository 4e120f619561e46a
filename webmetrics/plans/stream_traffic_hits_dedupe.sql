-- Each distinct hit once with all its columns.
SELECT DISTINCT * FROM traffic_hits
