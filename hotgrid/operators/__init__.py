"""DataFrame-to-DataFrame operators: gridding, cells, neighbourhoods, scores,
ranked lists, feed lines, earlier result files and connected regions."""
