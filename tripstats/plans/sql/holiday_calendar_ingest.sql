SELECT holiday_date, (dayofweek(holiday_date) + 1)::INTEGER AS weekday FROM holidays
