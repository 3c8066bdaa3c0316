-- The repaired trips whose rider has a plausible age.
SELECT t.*, r.age FROM repaired_trips t JOIN last_registrations r USING (user_id) WHERE r.age <= 100
