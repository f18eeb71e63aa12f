SELECT row_id, rent AS weekly_rent,
    cume_dist() OVER (PARTITION BY locality, state ORDER BY rent) AS suburb_percentile,
    cume_dist() OVER (PARTITION BY state ORDER BY rent) AS state_percentile,
    cume_dist() OVER (ORDER BY rent) AS national_percentile
FROM ${priced_history}
