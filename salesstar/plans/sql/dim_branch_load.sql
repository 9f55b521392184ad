SELECT id, city, state, region, country FROM branch
