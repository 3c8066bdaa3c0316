SELECT * FROM delivered_trips
