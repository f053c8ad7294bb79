"""Download statistics: entry parsing, the usage report and demand analysis."""
