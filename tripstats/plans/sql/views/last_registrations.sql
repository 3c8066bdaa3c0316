-- Each rider's last registration.
SELECT * FROM registrations QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_year DESC, reg_id DESC) = 1
