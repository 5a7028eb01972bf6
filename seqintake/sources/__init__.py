"""Sources: sheets, mapping files, lookups, file inventory and read-file codecs."""
