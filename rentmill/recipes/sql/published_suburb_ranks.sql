SELECT * FROM ${suburb_rent_ranks}
