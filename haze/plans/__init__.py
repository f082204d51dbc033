"""Jobs: the star-schema build, warehouse loads, analyses and checks."""
