SELECT * FROM funnel WHERE date BETWEEN {start} AND {end}
