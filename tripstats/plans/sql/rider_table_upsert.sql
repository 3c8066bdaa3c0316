SELECT user_id, age, sex, file_year, reg_id FROM last_registrations
