"""Column expressions: grid snapping, time buckets, weights, cell ids and feed-line checks."""
