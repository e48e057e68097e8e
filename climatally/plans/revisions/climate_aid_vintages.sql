-- uses: aid_rows
SELECT year, months_after,
    count(*) FILTER (booked_at < cut_off) AS known_rows,
    coalesce(sum(net * climate_weight) FILTER (booked_at < cut_off), 0) AS known_mnok,
    coalesce(sum(net * climate_weight), 0) AS final_mnok
FROM (
    SELECT *, make_date(year + 1, 1, 1) + to_months(months_after) AS cut_off
    FROM (SELECT *, unnest([0, 3, 6, 12, 24]) AS months_after FROM aid_rows)
)
GROUP BY ALL
