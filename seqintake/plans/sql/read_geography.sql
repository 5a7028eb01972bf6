SELECT c.alpha_3, c.alpha_2, s.name AS region FROM countries c LEFT JOIN subdivisions s ON s.alpha_2 = c.alpha_2
