"""Input tables, the delivered-file catalog and the line parser."""
