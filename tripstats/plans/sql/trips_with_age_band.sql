SELECT trip_id, user_id, age, band_no, age_band FROM banded_trips
