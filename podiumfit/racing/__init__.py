"""Racing domain logic: result cleaning and features derived from laps, pit stops and dates."""
