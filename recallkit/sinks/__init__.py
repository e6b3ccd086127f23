"""Writers: landing pages, monthly partitions, CSV exports and published month files."""
