-- uses: monthly_means
SELECT this.*, this.mean_value - month_ago.mean_value AS month_change,
       this.mean_value - year_ago.mean_value AS year_change
FROM monthly_means AS this
LEFT JOIN monthly_means AS month_ago
    ON month_ago.location_id = this.location_id AND month_ago.variable = this.variable
    AND month_ago.month = this.month - INTERVAL 1 MONTH
LEFT JOIN monthly_means AS year_ago
    ON year_ago.location_id = this.location_id AND year_ago.variable = this.variable
    AND year_ago.month = this.month - INTERVAL 1 YEAR
