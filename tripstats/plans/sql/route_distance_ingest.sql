SELECT * FROM road_distances
