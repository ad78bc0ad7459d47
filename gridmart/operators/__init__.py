"""DataFrame operators: cleaning, daily roll-ups, star schema, analyses, runs, cubes, reports, quality and versioned data."""
